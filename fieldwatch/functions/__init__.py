"""Column expressions: message codec, labels, UTC calendar parts, number text."""
