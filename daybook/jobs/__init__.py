"""Batch jobs. Each takes its input tables and an output directory, and is safe to rerun."""
