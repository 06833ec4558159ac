"""Column expressions: timestamps, calendar parts, trip minutes, text checks."""
