"""NumPy and Arrow kernels that run inside Spark tasks on size-bounded batches."""
