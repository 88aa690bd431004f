"""visitlens: clickstream analytics and prediction on nested e-commerce sessions, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``visitlens.operators``),
readers and writers (``visitlens.sources``), column helpers (``visitlens.functions``),
MLlib-based model jobs (``visitlens.ml``), a structured-streaming job
(``visitlens.streaming``) and ready-made jobs over a data folder (``visitlens.plans``).
"""

__version__ = "0.1.0"
