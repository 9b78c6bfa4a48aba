"""NumPy kernels that run within a single Spark task on a size-bounded chunk of data.

Point arrays have shape ``(dimensions, points)``, so each row maps to one Arrow column. Callers
sort points by id first, so breaking ties by lowest index is the same as breaking them by lowest id.
"""
