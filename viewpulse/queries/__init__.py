"""Ready-to-run reports and jobs. Each takes a SparkSession and the root folder holding the input
tables ('<root>/<table>.parquet') and returns a DataFrame."""
