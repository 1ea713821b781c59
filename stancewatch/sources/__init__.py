"""Sources and sinks: declared-schema readers, the post store, the serving
table and SQL view registration."""
