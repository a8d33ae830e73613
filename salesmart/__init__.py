"""Music store sales analytics on Spark: load, model, check and report."""
