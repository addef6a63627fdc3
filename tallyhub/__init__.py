"""tallyhub: e-commerce session analytics and parcel-logistics reporting on Spark.

The package is organised by role:

* ``sources``   typed readers for the raw tables and the table sinks the jobs write;
* ``functions`` column expressions (dates, status rules, service tiers, SLA bands);
* ``operators`` reusable DataFrame operators (latest row per key, ranked event
  view, milestone pivots, keyed upsert, owner-chain resolution, ...);
* ``plans``     the reports and pipelines themselves, as functions from tables to
  a DataFrame, each with a job wrapper taking ``(spark, root)``;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
