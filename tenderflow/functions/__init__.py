"""Column expressions used inside the jobs; all run on the JVM."""
