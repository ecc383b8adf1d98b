"""Column expressions: paths, text, model replies and vector distances. All run in the JVM."""
