"""Column expressions: JSON, envelopes, money, identifiers and time."""
