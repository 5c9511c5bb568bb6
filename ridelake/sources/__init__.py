"""Sources and sinks: raw table reads, the versioned table store and cursor ingest."""
