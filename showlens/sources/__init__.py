"""Data sources and sinks: dumps, Parquet tables, the warehouse and exports."""
