"""Built-in queries over a data directory (see ``sources.datasets``).

Each query takes a SparkSession, the directory path and optional keyword parameters, and returns a DataFrame. Queries
that wrap a job run it end to end in scratch space and return its output. Queries that can be expressed in SQL have a
reference ``<name>.sql`` in the same package, which the tests validate them against.
"""
