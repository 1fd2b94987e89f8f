"""Column expressions: durations, display names, patterns and activity flags."""
