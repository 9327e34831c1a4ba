"""Turns the documents of a folder into packed training sequences.

Each stage works on what the one before it kept. Its result is written to the
cluster's shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from marketbars.llm.common import stored, table, tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learnt from the labelled ones."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that repeat or nearly repeat others; those with no other lines go."""
    return line_dedup.without_repeated_lines(docs, keep_emptied=False)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of similar ones."""
    copies = jaccard_join.similar_documents(docs).where("node <> component")
    return docs.join(copies.select(F.col("node").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their token ids and places in the training sequences.

    The ids are joined back by row once all places are known, so they move only once.
    """
    pieces = packing.token_pieces(docs, tokenizer_path()).withColumn("_row", F.monotonically_increasing_id())
    pieces = stored(pieces, "token_pieces")
    return packing.pack(pieces.drop("ids")).join(pieces.select("_row", "ids"), "_row").drop("_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
