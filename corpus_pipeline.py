"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns them with
the same columns; the last returns where each piece of each document is packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.fertility import keep_fluent
from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.mixing import mixed_documents
from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.tokens import vocabulary_path
from tidewater.session import shared_root
from tidewater.sources.tables import read_source


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither too short, nor repetitive, nor noise to a public vocabulary."""
    return keep_fluent(docs, vocabulary_path("piece_bpe_32k.model"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token sequences of one length."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``; each stage's result is kept in the shared folder."""
    docs = read_source(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/tidewater/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
