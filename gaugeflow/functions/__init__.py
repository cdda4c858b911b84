"""Column expressions, all built from Spark's built-in functions and evaluated in the JVM."""
