"""Reading input tables and saving intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then read finished files: they neither repeat the work nor
    depend on any executor that took part in it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
