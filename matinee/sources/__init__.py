"""Data sources and sinks: tables, delivered files, topics, models and databases."""
