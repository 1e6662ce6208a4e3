"""Column expressions shared by the operators: calendar fields and statistics."""
