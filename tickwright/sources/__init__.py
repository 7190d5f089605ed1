"""Trade data sources: tables, topics, landed frames, archives and mapped external schemas."""
