"""Sources and sinks: declared schemas of the raw feeds, delivered-file readers, writers."""
