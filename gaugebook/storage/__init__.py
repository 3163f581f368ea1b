"""Output storage: groups of Parquet tables with atomic commits."""
