"""Link and merge customer records across two platforms, and report customer value, on Spark.

``samefolk.plans`` and ``samefolk.streaming`` hold the runnable jobs. They are built from the DataFrame
transformations in ``samefolk.operators``, the SQL expressions in ``samefolk.functions`` and the readers and
writers in ``samefolk.sources``.
"""

__version__ = "0.1.0"
