"""Schema-evolving, multi-table JSON event ingestion on Spark.

Every message carries an envelope ``{"table_name": <destination>, "data": {...}}``.
The library decodes and validates each envelope, infers column types from the
values, creates destination tables and widens them as new fields appear, stores
typed rows, and sends what it cannot store to a dead-letter destination with a
reason.  Each step is a plain DataFrame operator; :mod:`ingestra.plans.ingest`
chains them into the batch job and :mod:`ingestra.streaming` into the
restartable streaming job.
"""

__all__ = ["session"]
