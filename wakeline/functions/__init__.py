"""Column expressions for value formats, CSV text, Avro frames, JSON messages and UTC arithmetic."""
