"""Column expressions. Arguments are column names or SQL expression strings, and everything runs in the JVM."""
