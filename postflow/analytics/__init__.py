"""Reports, audits and models that operate on DataFrames, independent of the storage backend."""
