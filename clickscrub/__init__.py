"""clickscrub: audit and clean e-commerce clickstream deliveries with Spark.

The library reads daily deliveries of click events, profiles them, gives
anonymous sessions deterministic synthetic user ids, removes re-sent copies
and disallowed categories, and writes partitioned Parquet — once per date,
as a backfill over a range, or incrementally as files arrive.  It also audits
the shop's business exports (users, orders, order lines, products).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregates and windows, so Catalyst plans the work and it
runs unchanged from ``local[*]`` to a large cluster.
"""

__version__ = "0.1.0"
