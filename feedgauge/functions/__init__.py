"""Column expressions for UTC dates and times, ratios, number formatting and sigma-test statistics."""
