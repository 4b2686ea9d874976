"""Column expressions used across operators; all run inside the JVM."""
