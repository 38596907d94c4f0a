"""cardwatch: rule-based card-transaction monitoring on Apache Spark.

The package turns a raw feed of card transactions into behavioural
baselines, rule-based alerts, customer risk tiers and reporting tables.
Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst can prune, push down and
plan the work for a cluster.

Sub-packages:

* ``cardwatch.sources``   - declared schemas, table readers, the validated ingest
                            and storage helpers.
* ``cardwatch.functions`` - column expressions shared by all operators
                            (flags, exact percentages, UTC time buckets, text
                            normalisation).
* ``cardwatch.operators`` - the monitoring operators: profiling, baseline,
                            detection rules, scoring, reports and analytics.
* ``cardwatch.plans``     - runnable jobs that read tables from a folder, chain
                            operators and write results.
* ``cardwatch.streaming`` - Structured Streaming versions of the row-level
                            rules, hourly velocity, daily volume, alert
                            episodes and the live baseline.
"""

__version__ = "0.1.0"
