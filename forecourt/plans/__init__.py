"""Batch jobs that modify the lake. Each is safe to rerun after an interruption."""
