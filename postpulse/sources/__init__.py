"""Sources and sinks: Parquet tables, landed pages, message logs and partitioned writes."""
