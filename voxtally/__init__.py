"""voxtally: customer-feedback analytics on Spark.

Turns reviews and support tickets into ranked, actionable signals: ingest and
validate raw feedback, tag it with sentiment, root cause, urgency and a summary
(offline from labels, from recorded classifier replies, or through a pluggable
batched classifier), upsert it into versioned Parquet tables, and compute daily
trends, root-cause mix, urgency-weighted pain scores and z-score spike alerts.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL built-ins, so Catalyst prunes columns, pushes time filters into the Parquet
scans and pre-aggregates before every shuffle.
"""

__version__ = "0.1.0"
