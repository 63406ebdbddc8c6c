"""NumPy kernels that run on executors over partition-local data."""
