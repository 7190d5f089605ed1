"""Column expressions for timestamps, trade values, JSON, Avro and text."""
