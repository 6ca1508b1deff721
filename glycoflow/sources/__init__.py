"""Sources and sinks: named tables, file discovery, CSV, Parquet and workbooks."""
