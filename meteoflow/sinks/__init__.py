"""Sinks: the partitioned point store, quarantine and dimension tables, line-record export."""
