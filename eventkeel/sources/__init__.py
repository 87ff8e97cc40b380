"""Sources and sinks: Parquet tables, text files, JDBC ranges, topics and line streams."""
