"""Sources and sinks: landing CSV files, path-based Parquet tables, layer namespaces."""
