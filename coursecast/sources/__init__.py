"""Table schemas and I/O for Parquet, CSV, workbooks and published outputs."""
