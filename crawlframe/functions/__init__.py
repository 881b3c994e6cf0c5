"""Column expressions. All run in the JVM except the HTML extraction UDF in ``html``."""
