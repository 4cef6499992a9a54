"""Column expressions. All use Spark built-in functions, so they run inside generated code."""
