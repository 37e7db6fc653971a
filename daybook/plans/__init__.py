"""Predefined queries. Each takes a SparkSession and the folder containing the input tables.

Queries that run a job write under ``out``, or to a new folder in the shared workspace.
"""
