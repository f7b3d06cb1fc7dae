"""Column functions: built-in Spark expressions shared by the jobs."""
