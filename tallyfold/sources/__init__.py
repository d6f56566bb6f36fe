"""Data sources and sinks: table definitions, text file I/O and fault-tolerant output writers."""
