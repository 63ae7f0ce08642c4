"""The shop's jobs, with one package per domain.

In each package, ``queries`` runs the jobs on a directory of input tables and returns their results, and
``sql`` defines the equivalent DuckDB reference queries that the tests compare against.
"""
