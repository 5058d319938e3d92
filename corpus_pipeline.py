"""The corpus pipeline: documents to token ids, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written before
the next stage reads it; ``folder`` holds the labels and the benchmark.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark import llm
from tidemark.llm.tables import saved, table

STAGES = [
    ("drop toxic documents", llm.without_toxic_documents),
    ("keep one of near duplicates", llm.one_of_each_class),
    ("cut repeated passages", llm.passages_kept_once),
    ("drop benchmark leaks", llm.without_benchmark_items),
    ("encode as pieces", llm.as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
