"""Data sources and sinks: datasets, stored tables, topics, catalog and database."""
