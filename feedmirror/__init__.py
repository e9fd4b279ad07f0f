"""Replicate paged API feeds into typed tables with Apache Spark.

The package is layered; each layer depends only on those listed before it:

``functions``
    Column expressions: text cleaning, safe casts, strict JSON parsing, names, paths and URLs.
``storage``
    Outputs: scratch space, atomically published tables, landing directories.
``sources``
    Inputs: tables with declared schemas, HTTP responses, service metadata, task files, run logs.
``operators``
    DataFrame transformations: pagination, merges, control table updates, profiling.
``streaming``
    The same logic applied incrementally to a file stream.
``plans``
    Runnable jobs of the form ``job(spark, data_dir, output_dir) -> DataFrame``, exposed as commands by ``cli``.
"""

__version__ = "0.1.0"
