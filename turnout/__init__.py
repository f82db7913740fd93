"""Fire-incident response analytics on Apache Spark."""
