"""lakebatch: a PySpark batch pipeline for a layered data lake.

Raw CSV files land in an *ingest* zone as Parquet, daily jobs enrich them into a
*transform* zone, and reports are written to a *mart* zone.  Every operator is a
plain ``DataFrame -> DataFrame`` function or a column expression built from
``pyspark.sql.functions``, so Catalyst can prune, push down and plan them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
