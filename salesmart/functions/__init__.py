"""Column expressions: zone-independent date keys and calendar parts, strict casts."""
