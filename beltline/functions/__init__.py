"""Column expressions: 32-bit arithmetic, rate formulas, UTC time and metric records."""
