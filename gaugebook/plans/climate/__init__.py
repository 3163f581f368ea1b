"""Climate statistics: yearly summaries, normals, trends, spells and distributions."""
