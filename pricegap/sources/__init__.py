"""Table sources and sinks: Parquet directories, workbooks and relational databases."""
