"""Batch job entry points. Each takes input paths and an output folder, and is safe to interrupt and rerun."""
