"""Column expressions for exchange time, prices, strict text parsing and JSON."""
