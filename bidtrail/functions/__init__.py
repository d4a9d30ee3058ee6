"""Column expressions that clean, parse and compare values without leaving the JVM."""
