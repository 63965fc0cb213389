"""Column expressions (JVM-side, code-generated) used across the jobs."""
