"""Models fitted on the catalog. Results are deterministic regardless of input partitioning."""
