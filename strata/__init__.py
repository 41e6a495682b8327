"""strata: a PySpark engine that turns paged REST JSON into a queryable warehouse.

Recorded (or live) API responses are read as request chains, flattened,
cleaned and typed, loaded into staging tables and a star schema with a job
log, and explored through reporting views and profiling operators.  Every
operator is a plain ``DataFrame -> DataFrame`` function built on Spark's
DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
