"""Data sources and sinks: input tables, topics, published folders and databases."""
