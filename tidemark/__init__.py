"""tidemark: change-data-capture analytics on Spark.

Decodes streams of row-change events for an ``orders`` source table, lands
them in a columnar lake table, turns inserts into alert messages, derives the
current and historical state of the source from the log, audits the topic and
the legacy consumers, and prepares bulk loads for the source table.  Every job
is a Spark DataFrame or Structured Streaming plan.
"""

__all__ = ["schemas", "session"]
