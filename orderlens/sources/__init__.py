"""Raw schema, CSV extract parsing, table reads, loads and publication."""
