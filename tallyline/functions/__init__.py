"""Column expressions shared by the operators. Everything here compiles to Spark built-ins."""
