"""Sources and sinks: Parquet tables, topics, SQL databases, HTTP endpoints and clocks."""
