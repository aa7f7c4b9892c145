"""Sources and sinks: input tables, change topics, JSON documents and lake tables."""
