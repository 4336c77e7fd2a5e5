"""Prepares a corpus of documents for training a language model.

``run(spark, data_dir)`` takes the folder's documents through ``STAGES`` in
order: toxic documents go, repeated lines go, one document of each group of
near duplicates stays, documents holding benchmark items go, and the rest is
encoded into tokens.  Every stage's output is written before the next reads it.

Each stage takes (spark, docs, data_dir) and, but for the last, returns the
columns of ``docs``.  Documents without an id pass every filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import byte_bpe, decontamination, line_runs, near_duplicates, toxicity
from riskframe.llm.queries import TOXIC
from riskframe.llm.storage import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the toxicity chain, trained on the folder's labels, rejects."""
    labels = read_table(spark, data_dir, "labels")
    score = toxicity.scorer(toxicity.train(docs, labels, ["quality", "toxic"]))
    return docs.where(score("text")["toxic"] < TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With each line that several documents share kept in one of them only; documents left without text go."""
    kept = line_runs.drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = kept.where(~emptied)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without near duplicates; the smallest id of each group stays."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold an item of the folder's benchmark."""
    leaks = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, ``token_ids``, and whether these decode to the text."""
    tokens = byte_bpe.round_trips(byte_bpe.read_vocabulary())("text")
    return docs.withColumn("_tokens", tokens).withColumns(
        {"token_ids": F.col("_tokens.ids"), "round_trip": F.col("_tokens.same")}).drop("_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
