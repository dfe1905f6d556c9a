"""lendscope: credit-risk analytics as Spark DataFrame, ML and Structured Streaming jobs.

The package lands and profiles related credit tables, rolls loan history up to
one feature row per applicant, audits those features for leakage, splits and
cross-validates classifiers, picks decision thresholds, analyses errors, scores
batches and streams of requests, and measures drift.

Layout:

* ``sources``   - reading, landing and writing tables (Parquet, CSV, JSON).
* ``functions`` - column expressions (safe division, decisions, request forms).
* ``operators`` - generic DataFrame operators (profiles, ordered statistics,
  ranking metrics, drift distances, splits, preprocessing).
* ``plans``     - the credit-risk jobs built from those operators.
* ``streaming`` - the same jobs over Structured Streaming sources.
"""

__all__ = ["session"]
