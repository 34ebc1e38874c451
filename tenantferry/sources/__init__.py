"""Sources and sinks: Parquet folders, catalog tables, JDBC databases, versioned stores and scratch space."""
