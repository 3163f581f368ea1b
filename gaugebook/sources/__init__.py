"""Station data sources: Parquet tables, directories of text files and URLs."""
