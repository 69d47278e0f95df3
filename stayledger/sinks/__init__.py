"""Output sinks: CSV files, partitioned tables, incrementally loaded stores and scratch storage."""
