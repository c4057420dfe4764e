"""Data sources and sinks: input tables, dump files, topics and persisted tables."""
