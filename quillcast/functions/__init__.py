"""Column expressions shared by the operators: strict parsing and value transforms."""
