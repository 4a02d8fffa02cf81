"""Column expressions: field rules, weekday patterns and size bands."""
