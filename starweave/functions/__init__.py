"""Column expressions that run in the JVM, and (in `arrays`) numpy helpers for Arrow tasks."""
