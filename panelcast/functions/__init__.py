"""Column expressions: pure, row-level building blocks that run inside the JVM."""
