"""postreel: turn forum-post archives into media datasets with Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
end-to-end jobs and named queries (``plans``) and streaming jobs
(``streaming``). Everything runs on Spark SQL and Structured Streaming;
Python runs on executors only where network or file-system side effects
happen (media fetches and the live archive reader).
"""

__version__ = "0.1.0"
