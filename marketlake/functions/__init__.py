"""Column expressions: returns, time, and loose-value typing."""
