"""Column expressions shared by the operators, all composed of Spark built-ins."""
