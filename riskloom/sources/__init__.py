"""Data sources and sinks: CSV deliveries, topics, Parquet tables and databases."""
