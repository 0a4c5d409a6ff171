"""Column expressions shared by the operators: hashing, dates, text and quantiles."""
