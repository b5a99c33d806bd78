"""Data sources and sinks: input tables, CSV files, streams and the result store."""
