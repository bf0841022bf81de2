"""fleetflow: vehicle telemetry alarms and message relay on Apache Spark.

The package turns device speed readings and raw JSON device reports into
speed alarms, relays addresses between broker topics, keeps per-project speed
rules in step with their change log, and moves rows to and from SQL databases.
Every job is a chain of DataFrame transforms, so the same code runs over stored
history (batch) and over live topics (Structured Streaming).

Layout:
  functions/  column expressions (text, time, delay levels)
  sources/    table, topic, queue and JDBC readers
  operators/  DataFrame -> DataFrame transforms
  sinks/      message store, text archive, console and table writers
  plans/      end-to-end batch jobs taking (spark, tables_dir)
  streaming/  Structured Streaming jobs with checkpointed state

Run a batch job with ``python -m fleetflow JOB TABLES_DIR`` (``--list`` names
the jobs).
"""

__version__ = "0.1.0"
