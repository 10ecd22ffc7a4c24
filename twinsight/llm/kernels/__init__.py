"""NumPy and Arrow helpers that run inside Spark tasks on bounded-size batches of rows."""
