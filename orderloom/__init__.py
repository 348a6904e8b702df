"""Order, payment and event-log processing on Apache Spark."""
