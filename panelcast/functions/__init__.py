"""Column expressions for the panel's codes, periods, names and missing values."""
