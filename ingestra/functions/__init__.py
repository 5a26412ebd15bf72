"""Column expressions shared by the operators: JSON kinds, names, times, coercion."""
