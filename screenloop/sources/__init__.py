"""Sources and sinks: Parquet tables, CSV exports, catalog tables and evolving folders."""
