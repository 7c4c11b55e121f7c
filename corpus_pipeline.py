"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
writes it to the shared checkpoint folder and hands the written table on, so
that a lost executor never costs more than a part of one stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.byte_bpe import decode_ids, default_ranks, encoded_documents
from pedalstat.llm.decontamination import clean_documents
from pedalstat.llm.near_duplicates import one_of_each_group
from pedalstat.llm.quality_rules import accepted_documents
from pedalstat.llm.runtime import read_table, stored
from pedalstat.llm.substring_dedup import remove_repeated_passages

#: Words from which on a passage shared by documents is taken for a copy.
PASSAGE_WORDS = 50


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the rules learned from the labels reject, and longer texts of mostly repeated words.

    Length alone rejects nothing.
    """
    return accepted_documents(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop all but one document of each near-duplicate group (5-word shingles, similarity 0.8)."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_WORDS`` words or more that an earlier document holds."""
    cut = remove_repeated_passages(docs, width=PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, with the text that they decode to."""
    encoded = encoded_documents(docs.select("doc_id", "lang", "source", "text"))
    return encoded.withColumn("text", decode_ids(F.col("token_ids"), default_ranks()).cast("string"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
