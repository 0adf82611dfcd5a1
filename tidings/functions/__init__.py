"""Column expressions: every function takes and returns ``Column`` objects and runs inside the JVM."""
