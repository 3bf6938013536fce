"""Built-in queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write to a new store in the session's shared scratch folder and read the result back.
Where a query can be expressed in SQL, ``sql/<name>.sql`` is an independent reference implementation for the tests.
"""
