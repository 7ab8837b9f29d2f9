"""Runnable jobs.  Each takes a SparkSession and the folder of the store's tables.

The jobs read the tables they need, run the operators of this package, write
where the job's purpose is to write (into a fresh run database under the
session's shared folder) and return the resulting rows as a DataFrame.
"""
