"""Whole documents of ``corpus_lines``: clusters of similar wording, and keywords."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens
from quarry.operators import cluster
from quarry.operators.classify import dense_from_entries
from quarry.operators.joins import look_up
from quarry.plans.text import hashed_term_counts
from quarry.session import checkpointed, run_dir
from quarry.sources.tables import read_table


def term_vectors(lines: DataFrame, buckets: int = 1000) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``features``: the share of each hash bucket in the document's tokens.

    Lines are counted one by one and summed per (document, bucket), so a document costs at most
    ``buckets`` rows, however long it is.
    """
    counts = hashed_term_counts(lines, whitespace_tokens(F.col("line")), ["doc_id"], buckets)
    sums = (
        counts.select("doc_id", F.explode_outer(F.arrays_zip("bucket_index", "bucket_count")).alias("entry"))
        .groupBy("doc_id", F.col("entry.bucket_index").alias("bucket"))
        .agg(F.sum("entry.bucket_count").alias("count"))
    )
    entry = F.when(F.col("bucket").isNotNull(), F.struct((F.col("bucket") + 1).alias("i"), F.col("count").alias("v")))
    docs = sums.groupBy("doc_id").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_tokens"), F.sort_array(F.collect_list(entry)).alias("counts")
    )
    shares = F.transform("counts", lambda e: F.struct(e["i"].alias("i"), (e["v"] / F.col("n_tokens")).alias("v")))
    docs = docs.withColumn("shares", shares).withColumn("dense", array_to_vector(dense_from_entries(F.col("shares"), buckets)))
    # The assembler stores each vector in its shorter form, mostly the sparse one.
    return VectorAssembler(inputCols=["dense"], outputCol="features").transform(docs).select("doc_id", "n_tokens", "features")


def cluster_documents(lines: DataFrame, model_path: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Each document's k-means cluster (0 is the largest) and distance from its centre; saves the model."""
    docs = checkpointed(term_vectors(lines))
    model = cluster.fit_kmeans(docs, k, 30, seed)
    model.write().save(model_path)
    placed = model.transform(docs)
    sizes = {r["prediction"]: r["count"] for r in placed.groupBy("prediction").count().collect()}
    centres = model.clusterCenters()
    by_size = sorted(range(len(centres)), key=lambda c: -sizes.get(c, 0))
    rows = [(old, new, [float(x) for x in centres[old]]) for new, old in enumerate(by_size)]
    table = docs.sparkSession.createDataFrame(rows, "prediction int, cluster int, centre array<double>")
    squares = F.zip_with(vector_to_array("features"), "centre", lambda x, c: (x - c) * (x - c))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    # The table of centres has k rows.
    return placed.join(F.broadcast(table), "prediction").select("doc_id", "n_tokens", "cluster", distance.alias("distance"))


def keywords(lines: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` tokens of each document that are frequent there and rare elsewhere, by tf-idf.

    Spark keeps only the first ``count`` rows per document in every task before it
    shuffles them to be ranked.
    """
    documents = lines.select("doc_id").distinct().count()
    tokens = lines.select("doc_id", F.explode(whitespace_tokens(F.col("line"))).alias("token")).where(F.col("token") != "")
    inside = tokens.groupBy("doc_id", "token").agg(F.count("*").alias("occurrences"))
    spread = inside.groupBy("token").agg(F.count("*").alias("documents"))
    score = F.round(F.col("occurrences") * F.log((F.lit(documents) + 1) / (F.col("documents") + 1)), 6)
    scored = look_up(inside, spread, "token", "token").withColumn("score", score)
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("score"), "token"))
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= count)
    return ranked.select("doc_id", "rank", "token", "occurrences", "documents", "score")


def document_clusters(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Corpus documents in four clusters of similar wording."""
    path = model_path or f"{run_dir(spark, 'document_clusters')}/model"
    return cluster_documents(read_table(spark, root, "corpus_lines"), path)


def document_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each corpus document apart from the rest."""
    return keywords(read_table(spark, root, "corpus_lines"))


# The same keywords in DuckDB SQL.
DOCUMENT_KEYWORDS_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(lower(line), '[ \t\n\x0B\f\r]')) AS token FROM corpus_lines),
c AS (SELECT doc_id, token, count(*) AS occurrences FROM t WHERE token <> '' GROUP BY ALL),
d AS (SELECT *, count(*) OVER (PARTITION BY token) AS documents FROM c),
s AS (SELECT *, round(occurrences * ln(((SELECT count(DISTINCT doc_id) FROM corpus_lines) + 1) / (documents + 1)), 6) AS score FROM d)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, token) AS INTEGER) AS rank,
       token, occurrences, documents, score
FROM s QUALIFY rank <= 10
"""
