"""Column expressions: calendar attributes, exact ratios, text clean-up."""
