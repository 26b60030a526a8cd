"""Predefined queries. Each takes a SparkSession and a directory of source tables, and returns a DataFrame.

A load query runs its job against a temporary warehouse and returns the stored data, so it serves as both a dry run
and an example of how to call the job. If a query can be expressed in SQL, the `sql` directory contains the
equivalent statement under the query's name.
"""
