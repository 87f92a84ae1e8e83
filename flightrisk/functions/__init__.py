"""Column expressions shared by the operators: parsing, labels and metrics."""
