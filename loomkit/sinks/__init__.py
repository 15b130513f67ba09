"""Writers: text, JSON, Parquet, CSV, catalog tables, cells and JDBC."""
