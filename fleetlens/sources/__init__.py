"""Sources and sinks: feed schemas, raw documents and job output tables."""
