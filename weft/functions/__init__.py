"""Column expressions shared by the operators: text splitting, clock arithmetic, generators."""
