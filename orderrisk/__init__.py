"""Order-fraud analytics on Spark.

The package scores shop orders for fraud risk under two models (a weighted
score with four levels and an OR-rule with three), joins orders, customers,
lines, products and risk signals into an item-grain fraud report, validates
and loads the raw landing-zone tables, and produces the revenue, risk,
data-quality and chargeback-outcome reports a fraud team runs.

Layout:

* ``functions``  column expressions: risk models, exact money, text, hashing
* ``sources``    table reading, CSV scan/export, atomic table stores
* ``operators``  reusable DataFrame operators: latest versions, integrity
                 checks, exact top-k, seeded sampling
* ``plans``      the reports and jobs, as DataFrame -> DataFrame functions
* ``streaming``  Structured Streaming jobs over arriving files
* ``jobs``       one ``(spark, data_dir)`` entry point per report
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
