"""fathom: batch learning on delimited tables and counting over streams, on Spark.

The package is organised by role:

* ``fathom.sources``   - readers that turn raw line tables into typed rows and a quarantine.
* ``fathom.functions`` - reusable column expressions (cell checks, seeded keys, word splitting).
* ``fathom.operators`` - DataFrame -> DataFrame operators: splits, scalers, linear models,
  k-means, text features and evaluation metrics.
* ``fathom.plans``     - end-to-end jobs that take ``(spark, root)`` and return a DataFrame.
* ``fathom.streaming`` - Structured Streaming counters, sinks and runners.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
