"""Sources and sinks: table scans bound to fixed schemas, JDBC, the raw action feed, and
append-only or partition-replacing writers."""
