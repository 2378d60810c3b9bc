"""Jobs that write tables: batch refreshes, partitioned writes and incremental merges."""
