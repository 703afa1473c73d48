"""sparkrisk: credit-applicant risk labelling, feature preparation, model training
and evaluation expressed as Spark DataFrame jobs.

The package is organised by role:

* ``sparkrisk.sources``   – declared schemas, readers, validated ingestion.
* ``sparkrisk.functions`` – column expressions (weights, bands, caps, flags).
* ``sparkrisk.operators`` – DataFrame-in / DataFrame-out building blocks
  (risk scoring, quality reports, encoders, imputers, metrics, learners).
* ``sparkrisk.plans``     – multi-stage batch jobs (training run, incremental
  refresh, account-month upsert).
* ``sparkrisk.streaming`` – Structured Streaming versions of the feed jobs.
* ``sparkrisk.jobs``      – one ``(spark, data_dir) -> DataFrame`` function per
  named query, reading the four source tables from ``data_dir``.
"""

__version__ = "0.1.0"
