"""Column expressions: scalar functions, history aggregates and named feature arrays."""
