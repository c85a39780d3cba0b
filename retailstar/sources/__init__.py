"""Where data enters and leaves: typed feed readers, the landing-file parser
and the warehouse sinks (tables, CSV exports, JDBC, partitioned layout)."""
