"""Data sources and sinks: tables, topics and the weather provider."""
