"""Row-level column expressions, all evaluated in the JVM."""
