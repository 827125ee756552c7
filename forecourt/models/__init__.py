"""Models fitted to the sales history with Spark."""
