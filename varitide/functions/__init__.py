"""Native column expressions that Spark evaluates in the JVM."""
