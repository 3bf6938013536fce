"""Column expressions. All use Spark's built-in functions, so they benefit from code generation."""
