"""Column expressions for missing values, numbers, timestamps, binning and the two stress scores."""
