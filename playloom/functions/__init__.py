"""Column expressions for numbers, JSON strings, play ratios and UTC timestamps."""
