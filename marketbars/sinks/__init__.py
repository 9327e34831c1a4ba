"""Writers: staged CSV files, Parquet folders, dated snapshots and databases."""
