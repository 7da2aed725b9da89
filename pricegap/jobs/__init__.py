"""Batch jobs that write to a warehouse. Each can be safely rerun after an interruption at any point."""
