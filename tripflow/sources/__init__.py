"""Sources and sinks: raw Parquet deliveries, the stored trip table, CSV transfer
files and relational databases over JDBC."""
