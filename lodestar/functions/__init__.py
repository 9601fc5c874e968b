"""Column expressions shared by the operators: strict text parsing and geometry."""
