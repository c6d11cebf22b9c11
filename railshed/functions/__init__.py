"""Column expressions that accept columns or column names and run natively in the JVM."""
