"""Sources and sinks: Parquet folders, catalog tables, CSV landing files and JDBC."""
