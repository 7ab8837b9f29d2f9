"""docshift: keyed migration and backfill jobs for nested document tables on Spark.

A collection is a table of documents keyed by a string ``_id``.  Jobs select
documents with null-safe predicates, reshape or split them with Spark column
expressions (or a Python function where an expression cannot say it), merge
the result into a target table by key and switch readers over through a view.
Everything is an ordinary DataFrame plan: nothing is collected to the driver
except small configuration rows and per-partition counts.
"""

__version__ = "0.1.0"
