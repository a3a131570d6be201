"""Reading documents and dealing them by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_source


def read_texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """``doc_id``, ``text`` and the columns ``more`` of the documents."""
    return read_source(spark, data_dir, "documents").select("doc_id", "text", *more)


NO_ID = -(1 << 63)


def by_document(docs: DataFrame) -> DataFrame:
    """``docs`` dealt by ``doc_id``, once for all joins on it that read the same columns.

    A null id becomes NO_ID, the smallest: were it null, Spark would filter the rows
    before an inner join only, and deal the texts anew for each kind of join.
    """
    return docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))).repartition("doc_id")


def original_id() -> Column:
    return F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id")
