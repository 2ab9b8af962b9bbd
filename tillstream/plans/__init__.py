"""The named jobs.  Each takes a SparkSession and the folder holding the
landed tables (``<name>.parquet``) and returns a DataFrame."""
