"""Sources and sinks: reading landed data and writing catalogue tables."""
