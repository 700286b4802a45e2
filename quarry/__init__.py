"""quarry: order warehouse, event analytics and data-quality jobs on Spark.

The package is a set of ``DataFrame -> DataFrame`` transforms (``plans``,
``operators``, ``functions``), readers and writers (``sources``), streaming
jobs (``streaming``) and runnable jobs that take ``(spark, data_dir)``
(``jobs``). Transforms do no I/O, so the batch and streaming jobs share them.
"""

__all__ = ["session"]
