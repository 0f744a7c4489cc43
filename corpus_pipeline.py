"""Turn raw documents into token sequences for training a language model.

The stages run in order, each on what the one before kept: toxic documents go, one document of
each group of near copies stays, passages that stand elsewhere are cut out, documents that
hold passages of the benchmark go, and what is left is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import decode_documents, encode_documents, read_vocabulary
from quarry.llm.decontaminate import drop_contaminated
from quarry.llm.passages import cut_repeated_passages
from quarry.llm.simhash import drop_near_copies
from quarry.llm.toxicity import drop_toxic
from quarry.session import run_dir
from quarry.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model learned from the labels table doesn't find toxic."""
    return drop_toxic(docs, read_table(spark, root, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near copies."""
    return drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds; n_chars follows the text."""
    cut = F.col("cut passages")["text"]
    n_chars = F.when(F.col("cut passages")["n_removed"] > 0, F.length(cut)).otherwise(F.col("n_chars"))
    return (
        cut_repeated_passages(docs, into="cut passages")
        .withColumns({"text": cut, "n_chars": n_chars.cast("long")})
        .select(*docs.columns)
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document: doc_id, lang, source, n_tokens, token_ids, exact (they decode to the same text)."""
    vocabulary = read_vocabulary()
    coded = encode_documents(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    decoded = decode_documents(coded, vocabulary, into="decoded")
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select(
        "doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", exact.alias("exact")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``; each result is a table in the shared folder."""
    docs = read_table(spark, root, "documents")
    out = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
