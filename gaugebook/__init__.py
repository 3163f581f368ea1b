"""Load, validate, report on and model monthly climate-station records with PySpark."""
