"""Exact top-k search by inner product with a table of distances to pivots.

The triangle inequality turns precomputed pivot distances into an upper bound of every score.
Candidates are scored in the order of their bounds until no remaining bound can reach the
k-th best score. Queries and candidates meet block by block, so tasks stay small and the
driver only sees the pivots.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

TOP = 5
PIVOTS = 16
SCALE = 256
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
FIRST_SCORED = 64
FOUND = "query_id bigint, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) with v = floor(SCALE * x) for every component; unusable vectors are left out."""
    x = F.col("embedding")
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    )
    scaled = F.transform(x, lambda c: F.floor(c.cast("double") * SCALE))
    return vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", scaled.alias("v"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every pivot."""
    return np.stack([np.sqrt(((points - p).astype(float) ** 2).sum(axis=1)) for p in pivots], axis=1)


def pack_block(width: int, pivots: np.ndarray):
    """Group function: the vectors of one block to one row of arrays; repeated ids count once."""

    def pack(table: pa.Table) -> pa.Table:
        ids, first = np.unique(np.asarray(table.column("vec_id")), return_index=True)
        points = matrix(table.column("v").combine_chunks(), width)[first]
        return pa.table(
            {
                "block": table.column("block").slice(0, 1),
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "points": pa.array([points.tobytes()], pa.binary()),
                "table": pa.array([distances(points, pivots).tobytes()], pa.binary()),
            }
        )

    return pack


def best_of_block(query: np.ndarray, far: np.ndarray, ids: np.ndarray, points: np.ndarray, table: np.ndarray, lengths: np.ndarray, top: int):
    """Ids and scores of the ``top`` best rows of ``points``, ties to the smaller id.

    ``far`` and ``table`` hold the pivot distances of the query and of the rows, ``lengths`` the rows' squared norms.
    """
    apart = np.abs(table - far).max(axis=1)
    bound = (float(query @ query) + lengths - apart**2) / 2
    bound += 1 + np.abs(bound) * 1e-9  # rounding of the distances
    order = np.argsort(-bound)
    best_ids, best = ids[:0], np.zeros(0, dtype=np.int64)
    at, size = 0, FIRST_SCORED
    while at < len(order) and (len(best) < top or bound[order[at]] >= best[-1]):
        part = order[at : at + size]
        best_ids, best = np.append(best_ids, ids[part]), np.append(best, (points[part] @ query).astype(np.int64))
        keep = np.lexsort((best_ids, -best))[:top]
        best_ids, best = best_ids[keep], best[keep]
        at, size = at + size, size * 4
    return best_ids, best


def search_blocks(width: int, top: int):
    """Task function: pairs of a query block and a candidate block to the best candidates of every query."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "query ids"))
                points, queries = (np.frombuffer(row[c], dtype=np.int64).reshape(-1, width) for c in ("points", "query points"))
                table = np.frombuffer(row["table"]).reshape(len(ids), -1)
                far = np.frombuffer(row["query table"]).reshape(len(query_ids), -1)
                if width * float(np.abs(points).max()) * float(np.abs(queries).max()) < 2**53:
                    points, queries = points.astype(float), queries.astype(float)  # still exact, and faster
                lengths = (points.astype(float) ** 2).sum(axis=1)
                found = []
                for n, query in enumerate(queries):
                    # one more than asked for, as the query itself may be among them
                    near, scores = best_of_block(query, far[n], ids, points, table, lengths, top + 1)
                    found += [(query_ids[n], i, s) for i, s in zip(near, scores) if i != query_ids[n]][:top]
                columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows of ``vectors(vec_id, embedding)`` of highest score for each row of ``queries``, itself left out.

    Columns query_id, rank (from 1), vec_id, score: the inner product of the vectors after each
    component x became floor(SCALE * x). Ties go to the smaller vec_id. Vectors that are null,
    empty or hold null or non-finite components take no part, nor do rows without an id; ids that
    repeat count once; shorter vectors are read as ending in zeros. Without queries or other
    vectors there are no rows.
    """
    points, asked = integer_vectors(vectors), integer_vectors(queries)
    width, count = points.agg(F.max(F.size("v")), F.count("*")).first()
    longest, questions = asked.agg(F.max(F.size("v")), F.count("*")).first()
    if not count or not questions:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width = max(width, longest)
    chosen = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["v"] + [0] * (width - len(r["v"])) for r in chosen], dtype=np.int64)

    def blocks(of: DataFrame, rows: int, size: int) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id"), F.lit(-(-rows // size))).alias("block")
        return of.select(number, "vec_id", "v").groupBy("block").applyInArrow(
            pack_block(width, pivots), "block bigint, ids binary, points binary, table binary"
        )

    query_blocks = blocks(asked, questions, QUERY_BLOCK).select(
        F.col("block").alias("asks"), *(F.col(c).alias(f"query {c}") for c in ("ids", "points", "table"))
    )
    every = F.sequence(F.lit(0), F.lit(-(-questions // QUERY_BLOCK) - 1)).cast("array<bigint>")
    pairs = blocks(points, count, CANDIDATE_BLOCK).withColumn("asks", F.explode(every)).join(query_blocks, "asks")
    # the pairs of one query block are many; deal them out by both blocks
    dealt = pairs.repartition("asks", "block").drop("asks", "block")
    found = dealt.mapInArrow(search_blocks(width, top), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar vectors of every fiftieth embedding: query_id, rank, vec_id, score."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
