"""filmtally: movie catalogue, ratings and tags analytics on Apache Spark.

Every query is a lazy DataFrame transformation; the caller owns the
SparkSession.  Sub-packages:

* :mod:`filmtally.functions` - column expressions (score parsing, labels, years, text)
* :mod:`filmtally.sources` - typed table readers, header-bound CSV readers, result writers
* :mod:`filmtally.operators` - shared relational steps (catalogue views, statistics, ranking)
* :mod:`filmtally.plans` - the queries and the batch report entry point
* :mod:`filmtally.streaming` - incremental (Structured Streaming) forms of the queries
"""

__version__ = "0.1.0"
