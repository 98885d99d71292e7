"""Column expressions shared across jobs. All use built-in Spark functions and are evaluated in the JVM."""
