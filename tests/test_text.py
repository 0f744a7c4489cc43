import math

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from quarry.functions.text import space_tokens, whitespace_tokens
from quarry.plans import text
from quarry.plans.text_classifier import token_label_counts
from quarry.sources.tables import read_table


def _tokens(spark, fn, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("line"))).collect()]


def test_space_tokens_edge_cases(spark):
    got = _tokens(spark, space_tokens, ["x  y ", " x", "", "  ", "a\tb  c"])
    assert got == [["x", "", "y"], ["", "x"], [""], [], ["a\tb", "", "c"]]


def test_whitespace_tokens_edge_cases(spark):
    got = _tokens(spark, whitespace_tokens, ["", "  ", " A  b ", "X\tY\nZ", None, "Éé"])
    assert got == [[""], [], ["", "a", "", "b"], ["x", "y", "z"], [""], ["éé"]]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_tokenize_matches_ml_tokenizer(spark, data_root, dataset):
    corpus = read_table(spark, f"{data_root}/{dataset}", "corpus_lines")
    ours = text.tokenize(corpus, ["doc_id", "line_no"])
    theirs = Tokenizer(inputCol="line", outputCol="ml").transform(corpus).select("doc_id", "line_no", "ml")
    diff = ours.join(theirs, ["doc_id", "line_no"]).where(F.col("tokens") != F.col("ml"))
    assert diff.count() == 0


def test_weighted_word_count_sample_lines(spark):
    lines = spark.createDataFrame([("red green",), ("green ",)], "line string")
    got = {r["word"]: r["total"] for r in text.word_count(lines, weight=2).collect()}
    assert got == {"red": 2, "green": 4}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hashing_term_frequency_laws(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    out = text.hashing_term_frequency(spark, root)
    toks = text.tokenize_lines(spark, root)
    both = out.join(toks, ["doc_id", "line_no"])
    bad = both.where(
        (F.aggregate("bucket_count", F.lit(0.0), lambda a, x: a + x) != F.col("n_tokens"))
        | (F.size("bucket_index") > F.size(F.array_distinct("tokens")))
        | (F.sort_array(F.array_distinct("bucket_index")) != F.col("bucket_index"))
        | (F.size("tokens") != F.col("n_tokens"))
    )
    assert bad.count() == 0
    assert out.count() == read_table(spark, root, "corpus_lines").count()
    # The same token lands in the same bucket everywhere.
    tiny = spark.createDataFrame([("a b a",), ("b c",)], "line string")
    rows = text.hashed_term_counts(tiny, whitespace_tokens(F.col("line")), ["line"], 1000).collect()
    a_row = {r["line"]: dict(zip(r["bucket_index"], r["bucket_count"])) for r in rows}
    assert sorted(a_row["a b a"].values()) in ([1.0, 2.0], [3.0])


def test_split_lines_disjoint_complete_and_repeatable(spark, small_tables):
    a = text.split_lines_60_40(spark, small_tables, seed=42)
    b = text.split_lines_60_40(spark, small_tables, seed=42)
    n = a.count()
    assert a.select("doc_id", "line_no").distinct().count() == n
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("side") == "first").count() / n
    assert abs(share - 0.6) <= max(0.01, 4 * math.sqrt(0.24 / n))
    c = text.split_lines_60_40(spark, small_tables, seed=7)
    assert c.exceptAll(a).count() > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_word_frequency_within_bounds(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    exact = text.words(read_table(spark, root, "corpus_lines")).where(F.col("word") != "").groupBy("word").count()
    n = exact.agg(F.sum("count")).first()[0]
    got = {r["word"]: r["occurrences"] for r in text.word_frequency_approx(spark, root).collect()}
    truth = {r["word"]: r["count"] for r in exact.where(F.col("count") >= 0.0005 * n).collect()}
    for w, c in truth.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert truth.get(w, 0) >= 0.0005 * n
        assert abs(est - truth[w]) <= 0.0001 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_words_within_two_percent(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    exact = text.weighted_word_count(spark, root).count()
    est = text.distinct_words_approx(spark, root).first()["distinct_words"]
    assert abs(est - exact) <= 0.02 * exact


def test_token_label_counts(spark):
    rows = [(1, 1.0, "Good good\tday"), (2, 0.0, "good  night "), (3, 0.0, None), (4, 1.0, ""), (5, 1.0, "DAY")]
    counts = token_label_counts(spark.createDataFrame(rows, "id bigint, label double, text string"))
    assert sorted(map(tuple, counts.collect())) == [("day", 2, 0), ("good", 1, 1), ("night", 0, 1)]
