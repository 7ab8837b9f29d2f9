"""Column expressions for selecting and editing nested documents; all run in the JVM."""
