"""corater: similarity search and collaborative filtering over rating logs, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``corater.operators``),
readers and writers (``corater.sources``), column expressions (``corater.functions``),
whole jobs and table-level queries (``corater.plans``) and incremental jobs
(``corater.streaming``). Every operator is a declarative Spark plan: joins,
aggregations, windows and MLlib calls, so that Catalyst and adaptive execution
choose the physical strategy and the work stays distributed.
"""

__version__ = "0.1.0"
