"""Row-level building blocks: Spark SQL expressions and small NumPy kernels."""
