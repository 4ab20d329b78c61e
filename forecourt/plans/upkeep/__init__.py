"""Maintenance of large tables for read performance and freshness: data layout, statistics and incremental totals."""
