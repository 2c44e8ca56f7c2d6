"""Column expressions composed of Spark's built-in functions, which run in the JVM."""
