"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job write its output to the shared directory and return a DataFrame that reads from it.
"""
