"""funnelkit: clickstream funnel and customer-value analytics on Apache Spark.

The package turns a web-shop event log into a small star schema and reports on it:

* ``sources``   read nested daily exports, CSV extracts and stored tables; write tables.
* ``functions`` Column-level building blocks (placeholder cleaning, surrogate keys,
                exact half-up ratios, event-parameter lookup).
* ``operators`` DataFrame -> DataFrame steps: staging, the three marts, joins,
                funnel and value analyses, segments, audits and data-quality checks.
* ``plans``     runnable jobs ``job(spark, data_dir) -> DataFrame`` that read the
                input tables, compose the operators and write what they must write.
* ``streaming`` the same refresh as a restartable Structured Streaming job.

Everything is expressed with built-in DataFrame operations so that Catalyst can
prune, push down and fuse the work; no Python UDF runs in any hot path.
"""

__version__ = "0.1.0"
