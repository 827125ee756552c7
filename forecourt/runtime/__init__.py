"""Generic Spark and file system utilities, independent of the sales domain."""
