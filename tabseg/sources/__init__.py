"""Reading and writing tables: Parquet, CSV, uploaded CSV text, stage tables, run history."""
