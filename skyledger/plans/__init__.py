"""Batch jobs. Each takes a lake, writes its tables, and is safe to rerun after an interruption."""
