"""Column expressions for parsing raw values and labelling results. All of them run in the JVM."""
