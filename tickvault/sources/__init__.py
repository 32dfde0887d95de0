"""Sources and sinks: export folders, feed streams and the Parquet tables of a store."""
