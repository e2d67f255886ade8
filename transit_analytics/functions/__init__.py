"""Column expressions shared by the operators: clock arithmetic, text and labels."""
