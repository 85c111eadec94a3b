"""Column expressions shared by the operators: cleaning, parsing, rounding, labels."""
