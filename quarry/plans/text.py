"""Text-corpus jobs over ``corpus_lines`` (``doc_id``, ``line_no``, ``line``).

Tokenisation is a column expression (``split`` after ``rtrim``), so exploding and
counting stay in whole-stage code generation, and every count is pre-aggregated per map
task before the shuffle; a skewed vocabulary (a few very common words) is absorbed there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import BLANK_LINE, is_blank, space_tokens, whitespace_tokens
from quarry.operators.joins import look_up
from quarry.operators.ordering import top_k
from quarry.operators.sketches import heavy_hitters
from quarry.session import checkpointed
from quarry.sources.tables import read_table


def words(df: DataFrame, line: str = "line") -> DataFrame:
    """One row per space-separated token (column ``word``) of every line, empty tokens included."""
    return df.select(F.explode(space_tokens(F.col(line))).alias("word"))


def word_count(df: DataFrame, line: str = "line", weight: int = 1) -> DataFrame:
    """``total`` = ``weight`` × occurrences of each distinct token."""
    return words(df, line).groupBy("word").agg((F.count(F.lit(1)) * F.lit(weight)).cast("bigint").alias("total"))


def tokenize(df: DataFrame, keys: list[str], text: str = "line") -> DataFrame:
    """Lower-cased white-space tokens of each row, keyed by ``keys``."""
    return df.select(*keys, whitespace_tokens(F.col(text)).alias("tokens"))


def hashed_term_counts(df: DataFrame, tokens: Column, keys: list[str], buckets: int = 1000) -> DataFrame:
    """``n_tokens`` and the non-zero hashed buckets of each row's tokens, as ascending
    ``bucket_index`` with matching ``bucket_count``, beside the ``keys`` columns.

    Tokens hash with 64-bit xxHash into ``buckets`` buckets.  Counting is done per row with
    array functions: the bucket numbers are sorted, and each run of equal numbers becomes
    one (bucket, run length) pair, so a line of n tokens costs O(n log n) in the JVM.  The
    sorted numbers and the run starts are materialised as columns of their own, so the
    lambdas that read them do not recompute them per element.
    """
    ids = F.sort_array(F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(buckets)).cast("int")))
    staged = df.select(*keys, ids.alias("_ids")).withColumn("_n", F.size("_ids"))
    ids_c, n = F.col("_ids"), F.col("_n")
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (n > 0) & ((i == 1) | (F.element_at(ids_c, i) != F.element_at(ids_c, F.greatest(i - 1, F.lit(1))))),
    )
    staged = staged.withColumn("_starts", starts).withColumn("_m", F.size("_starts"))
    st, m = F.col("_starts"), F.col("_m")
    index = F.transform(st, lambda p: F.element_at(ids_c, p))
    count = F.transform(st, lambda p, j: (F.when(j + 1 < m, F.element_at(st, j + 2)).otherwise(n + 1) - p).cast("double"))
    return staged.select(*keys, n.cast("bigint").alias("n_tokens"), index.alias("bucket_index"), count.alias("bucket_count"))


def phrases(df: DataFrame, least_occurrences: int = 5, least_lift: int = 10, line: str = "line") -> DataFrame:
    """Pairs of neighbouring words that stand together at least ``least_lift`` times as often as chance would have it.

    One row per pair with ``least_occurrences`` or more: first_word, second_word, occurrences and lift, the
    occurrences over those expected from how often each word is first and second in a pair.
    """
    tokens = df.select(F.filter(whitespace_tokens(F.col(line)), lambda t: t != "").alias("tokens")).where(F.size("tokens") > 1)
    before = F.slice("tokens", F.lit(1), F.size("tokens") - 1).alias("first_word")
    after = F.slice("tokens", F.lit(2), F.size("tokens") - 1).alias("second_word")
    neighbours = tokens.select(F.inline(F.arrays_zip(before, after)))
    pairs = checkpointed(neighbours.groupBy("first_word", "second_word").agg(F.count("*").alias("occurrences")))
    total = pairs.agg(F.sum("occurrences")).first()[0] or 0
    often = pairs.where(F.col("occurrences") >= least_occurrences)
    for word in ("first_word", "second_word"):
        often = look_up(often, pairs.groupBy(F.col(word).alias("_word")).agg(F.sum("occurrences").alias(f"_{word}")), word, "_word")
    seen, chance = F.lit(total).cast("decimal(19)") * F.col("occurrences"), F.col("_first_word").cast("decimal(17)") * F.col("_second_word")
    return often.where(seen >= chance * least_lift).select(
        "first_word", "second_word", "occurrences", (seen.cast("double") / chance.cast("double")).alias("lift")
    )


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The fixed phrases of the corpus, as pairs of neighbouring words."""
    return phrases(read_table(spark, root, "corpus_lines"))


def repeated_lines(df: DataFrame, min_docs: int = 2) -> DataFrame:
    """Non-blank lines found verbatim in at least ``min_docs`` documents, with spread and occurrences."""
    kept = df.where(~is_blank(F.col("line")))
    return (
        kept.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("docs"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("docs") >= min_docs)
    )


def side_of(keys: list[str], weight: float = 0.6, seed: int = 42) -> Column:
    """``first`` (share ``weight``) or ``second``, drawn from a seeded hash of the ``keys`` columns.

    The draw is a uniform 53-bit number from ``xxhash64(seed, keys...)``, so it is
    repeatable for a seed, independent of partitioning, and unrelated to the row's content.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return F.when(u < F.lit(weight), "first").otherwise("second")


def split_sides(df: DataFrame, keys: list[str], weight: float = 0.6, seed: int = 42) -> DataFrame:
    """Each row's keys with its side, ``first`` (share ``weight``) or ``second``."""
    return df.select(*keys, side_of(keys, weight, seed).alias("side"))


# ---------------------------------------------------------------------------------------
# Jobs over (spark, root).
# ---------------------------------------------------------------------------------------


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines")


def weighted_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over all corpus lines, every occurrence adding a weight of 2."""
    return word_count(_corpus(spark, root), "line", weight=2)


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased white-space tokens of every corpus line."""
    return tokenize(_corpus(spark, root), ["doc_id", "line_no"])


def hashing_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Term counts of every corpus line over 1000 hashed buckets."""
    df = _corpus(spark, root)
    return hashed_term_counts(df, whitespace_tokens(F.col("line")), ["doc_id", "line_no"], 1000)


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by word, ranked 1..k."""
    counts = words(_corpus(spark, root)).where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, k, [F.col("occurrences").desc(), F.col("word").asc()]).select("rank", "word", "occurrences")


def word_frequency_approx(spark: SparkSession, root: str) -> DataFrame:
    """Tokens holding at least 0.1% of all non-empty tokens, counted by a bounded-memory summary."""
    toks = words(_corpus(spark, root)).where(F.col("word") != "")
    return heavy_hitters(toks, "word", support=0.001, error=0.0001).withColumnRenamed("count", "occurrences")


def distinct_words_approx(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (empty token included)."""
    return words(_corpus(spark, root)).agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def split_lines_60_40(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each corpus line on side ``first`` (60%) or ``second`` (40%), repeatable for a seed."""
    return split_sides(_corpus(spark, root), ["doc_id", "line_no"], 0.6, seed)


def repeated_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Corpus lines occurring verbatim in two or more documents."""
    return repeated_lines(_corpus(spark, root))


# ---------------------------------------------------------------------------------------
# SQL restatements (DuckDB) over a view named ``corpus_lines``; the tests compare each job
# with its statement.
# ---------------------------------------------------------------------------------------

# Space tokens of every line: trailing spaces removed, all-space lines give none.
_SPACE_TOKENS_SQL = """
SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
FROM corpus_lines WHERE line = '' OR rtrim(line, ' ') <> ''
"""

WEIGHTED_WORD_COUNT_SQL = f"""
SELECT word, CAST(2 * count(*) AS BIGINT) AS total FROM ({_SPACE_TOKENS_SQL}) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, count(*) AS occurrences FROM ({_SPACE_TOKENS_SQL}) WHERE word <> '' GROUP BY word)
ORDER BY occurrences DESC, word LIMIT 20
"""

REPEATED_LINES_SQL = f"""
SELECT line, count(DISTINCT doc_id) AS docs, count(*) AS occurrences
FROM corpus_lines WHERE NOT regexp_matches(line, '{BLANK_LINE}')
GROUP BY line HAVING count(DISTINCT doc_id) >= 2
"""

CORPUS_PHRASES_SQL = r"""
WITH t AS (SELECT list_filter(regexp_split_to_array(lower(line), '[ \t\n\x0B\f\r]'), lambda x: x <> '') AS w FROM corpus_lines),
n AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM t WHERE len(w) > 1),
c AS (SELECT first_word, second_word, count(*) AS occurrences FROM n GROUP BY ALL),
s AS (SELECT *, sum(occurrences) OVER () AS total, sum(occurrences) OVER (PARTITION BY first_word) AS f,
             sum(occurrences) OVER (PARTITION BY second_word) AS s FROM c)
SELECT first_word, second_word, occurrences, (occurrences * total)::DOUBLE / (f * s) AS lift
FROM s WHERE occurrences >= 5 AND occurrences * total >= 10 * f * s
"""
