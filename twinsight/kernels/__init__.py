"""NumPy helpers that run inside Spark tasks, on one bounded batch of rows at a time."""
