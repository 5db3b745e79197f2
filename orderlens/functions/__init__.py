"""Column expressions shared by the operators: dates, rules and arithmetic."""
