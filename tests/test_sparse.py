import math
import re

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quarry.functions.vectors import libsvm_columns
from quarry.operators import classify
from quarry.plans import sparse
from quarry.sources.tables import read_table

_NUM = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def brute_parse(line):
    text = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", line)
    if not re.fullmatch(rf"{_NUM}(?: \d+:{_NUM})*", text):
        return None
    tokens = text.split(" ")
    idx = [int(t.split(":")[0]) for t in tokens[1:]]
    val = [float(t.split(":")[1]) for t in tokens[1:]]
    if any(i <= 0 or i > 2**31 - 1 for i in idx) or any(b <= a for a, b in zip(idx, idx[1:])):
        return None
    return float(tokens[0]), idx, val


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_libsvm_parse_matches_brute_force(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    got = {(r["source"], r["line_id"]): r for r in sparse.libsvm_parse(spark, root).collect()}
    for source, table in (("train", "sparse_train"), ("score", "sparse_score")):
        for r in read_table(spark, root, table).collect():
            want = brute_parse(r["line"])
            row = got[(source, r["line_id"])]
            assert row["valid"] == (want is not None), r["line"]
            if want:
                assert (row["label"], list(row["indices"]), list(row["values"])) == want


def test_libsvm_edge_lines(spark):
    # Made-up LibSVM lines for the test.
    lines = ["1 1:2 3:4.5  ", "0", "1.0 3:1 2:1", "x 1:1", "1 0:1", "1 2:1e3", "1 2:abc", " 1 2:1", "1 2:1 2:1"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = [r["valid"] for r in sparse.parse(df).orderBy("line_id").collect()]
    assert got == [True, True, False, False, False, True, False, False, False]


def _brute_nb(rows, width):
    labels = sorted({r[0] for r in rows})
    n = len(rows)
    model = {}
    for c in labels:
        mine = [r for r in rows if r[0] == c]
        s = np.zeros(width)
        for _, idx, val in mine:
            for i, v in zip(idx, val):
                if i <= width:
                    s[i - 1] += v
        model[c] = (math.log((len(mine) + 1) / (n + len(labels))), np.log((s + 1) / (s.sum() + width)))
    return model


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_naive_bayes_matches_brute_force(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    train = [(r["label"], list(r["indices"]), list(r["values"])) for r in sparse.valid_lines(read_table(spark, root, "sparse_train")).collect()]
    width = max(max(i) for _, i, _ in train if i)
    brute = _brute_nb(train, width)
    for r in sparse.sparse_naive_bayes_model(spark, root).collect():
        prior, like = brute[r["label"]]
        assert math.isclose(r["log_prior"], prior, rel_tol=1e-9)
        assert np.allclose(r["log_likelihood"], like, rtol=1e-9)
    preds = {r["line_id"]: r["prediction"] for r in sparse.sparse_naive_bayes_predict(spark, root).collect()}
    for r in sparse.valid_lines(read_table(spark, root, "sparse_score")).collect():
        x = np.zeros(width)
        for i, v in zip(r["indices"], r["values"]):
            if i <= width:
                x[i - 1] += v
        scores = {c: p + float(l @ x) for c, (p, l) in brute.items()}
        best = max(scores.values())
        assert preds[r["line_id"]] == min(c for c, s in scores.items() if math.isclose(s, best, rel_tol=1e-12, abs_tol=1e-9))


def test_naive_bayes_confusion_consistent(spark, small_tables):
    conf = sparse.sparse_naive_bayes_confusion(spark, small_tables).collect()
    preds = sparse.sparse_naive_bayes_predict(spark, small_tables)
    assert sum(r["lines"] for r in conf) == preds.count()
    acc = preds.where(F.col("label") == F.col("prediction")).count() / preds.count()
    assert all(math.isclose(r["accuracy"], acc) for r in conf)


def test_naive_bayes_holdout_laws(spark, small_tables, workdir):
    out = sparse.naive_bayes_holdout(read_table(spark, small_tables, "sparse_train"), f"{workdir}/model").first()
    valid = sparse.valid_lines(read_table(spark, small_tables, "sparse_train"))
    assert out["train_rows"] + out["test_rows"] == valid.count()
    majority = valid.groupBy("label").count().agg(F.max("count")).first()[0] / valid.count()
    assert out["accuracy"] > majority
    again = sparse.naive_bayes_holdout(read_table(spark, small_tables, "sparse_train"), f"{workdir}/model2").first()
    assert again == out


def test_forest_beats_majority(spark, small_tables):
    out = sparse.sparse_forest_train_score(spark, small_tables)
    n = out.count()
    acc = out.where(F.col("label") == F.col("prediction")).count() / n
    train = sparse.valid_lines(read_table(spark, small_tables, "sparse_train"))
    majority = train.groupBy("label").count().agg(F.max("count")).first()[0] / train.count()
    assert acc > majority + 0.05
    assert n == sparse.valid_lines(read_table(spark, small_tables, "sparse_score")).count()


def test_saved_model_scores_equal_fitted_model(spark, odd, workdir):
    saved = sparse.sparse_naive_bayes_saved_model_scores(spark, odd, model_path=f"{workdir}/nb")
    direct = sparse.sparse_naive_bayes_predict(spark, odd)
    assert saved.count() == direct.count()
    assert saved.exceptAll(direct).count() == 0


def test_vote_comparison_hard_matches_forest(spark, small_tables):
    cmp = sparse.forest_vote_comparison(spark, small_tables)
    hard = sparse.sparse_forest_train_score(spark, small_tables)
    joined = cmp.join(hard, "line_id")
    assert joined.count() == hard.count() == cmp.count()
    assert joined.where(F.col("hard_prediction") != F.col("prediction")).count() == 0
    assert cmp.where(F.col("agree") != (F.col("hard_prediction") == F.col("soft_prediction"))).count() == 0
    assert cmp.where(F.col("agree")).count() >= 0.8 * cmp.count()


def test_very_long_lines_parse(spark):
    good = "1 " + " ".join(f"{i}:2.5" for i in range(1, 20_001))
    lines = spark.createDataFrame([(1, good), (2, good + " 20001:x"), (3, good + " 7:1")], "line_id bigint, line string")
    columns = libsvm_columns(F.col("line"))
    got = {r["line_id"]: r for r in lines.select("line_id", *(c.alias(n) for n, c in columns.items())).collect()}
    assert [got[i]["valid"] for i in (1, 2, 3)] == [True, False, False]
    assert len(got[1]["indices"]) == 20_000 and got[1]["values"][-1] == 2.5


def test_sparse_vectors_hold_only_their_entries(spark):
    rows = [([1, 3, 9], [2.0, 0.1, 5.0]), ([], []), (None, None)]
    df = spark.createDataFrame(rows, "indices array<int>, values array<double>")
    got = [r[0] for r in df.select(classify.sparse_vector(4, F.col("indices"), F.col("values"))).collect()]
    assert got == [Vectors.sparse(4, [0, 2], [2.0, 0.1]), Vectors.sparse(4, []), Vectors.sparse(4, [])]


def test_forest_tasks_read_a_bounded_number_of_bins(spark, monkeypatch):
    fit, sizes = classify.fit_forest, []

    def seen(rows, *settings):
        sizes.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        return fit(rows, *settings)

    monkeypatch.setattr(classify, "fit_forest", seen)
    monkeypatch.setattr(classify, "BINS_PER_TASK", 1000, raising=False)
    lines = [(i, f"{i % 2} {1 + i % 10}:1 11:{i}") for i in range(900)]
    sparse.fit_forest(spark.createDataFrame(lines, "line_id bigint, line string").coalesce(1))
    assert sum(sizes) == 900 and max(sizes) * 11 <= 1000


@pytest.mark.parametrize("job", [sparse.forest_vote_comparison, sparse.sparse_classifier_comparison])
def test_jobs_with_forests_deal_long_tables_out(spark, monkeypatch, workdir, job):
    fit, sizes = classify.RandomForestClassifier.fit, []

    def seen(trees, rows):
        sizes.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        return fit(trees, rows)

    monkeypatch.setattr(classify.RandomForestClassifier, "fit", seen)
    monkeypatch.setattr(classify, "BINS_PER_TASK", 3000, raising=False)
    lines = spark.createDataFrame([(i, f"{i % 2} {1 + i % 10}:1 11:{i}") for i in range(900)], "line_id bigint, line string")
    for table in ("sparse_train", "sparse_score"):
        lines.coalesce(1).write.parquet(f"{workdir}/{table}.parquet")
    assert job(spark, workdir).count() > 0
    assert sum(sizes) == 900 and max(sizes) * 11 <= 3000


def test_forest_takes_a_very_wide_line(spark):
    # Made-up lines: feature 2 gives the label away, and one line uses an index far beyond the others.
    lines = [(i, f"{i % 2} 1:{i % 7} {2 + i % 2}:1") for i in range(10000)] + [(10000, "1 3:1 1000000:5")]
    train = spark.createDataFrame(lines, "line_id bigint, line string")
    forest = sparse.fit_forest(train)
    assert forest.features == [0, 1, 2, 999_999] and forest.model.numFeatures == 4
    scored = sparse.forest_scores(forest, train).collect()
    assert sum(r["label"] == r["prediction"] for r in scored) > 9900


def test_naive_bayes_shares_a_feature_of_every_line_out(spark):
    # Feature 1 is on every line, and nothing is small enough to be broadcast.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        lines = spark.range(0, 60000, numPartitions=12).select(
            F.col("id").alias("line_id"), (F.col("id") % 2).cast("double").alias("label"), F.array(F.lit(1), (2 + F.col("id") % 50).cast("int")).alias("indices"),
            F.array(F.lit(1.0), F.lit(2.0)).alias("values"),
        )
        model = classify.naive_bayes_fit(lines, 51)
        scored = classify.naive_bayes_predict(lines, model)
        assert scored.where("label = prediction").count() == 60000
        scored.collect()
        assert "SortMergeJoin(skew=true)" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_feature_totals_equal_a_loop_over_the_lines(spark, odd):
    want = {}
    for r in read_table(spark, odd, "sparse_train").collect():
        label, indices, values = brute_parse(r["line"]) or (0, [], [])
        for i, v in zip(indices, values):
            if v:
                n, total, ones, own = want.get(i, (0, 0.0, 0, 0.0))
                want[i] = n + 1, total + v, ones + (label == 1), own + v * (label == 1)
    assert {r[0]: tuple(r)[1:] for r in sparse.sparse_feature_totals(spark, odd).collect()} == want  # whole numbers add up exactly


def test_saved_classifiers_beat_the_majority(spark, small_tables):
    rows = {r["classifier"]: r for r in sparse.sparse_classifier_comparison(spark, small_tables).collect()}
    assert set(rows) == {"majority", "naive_bayes", "forest"} and sum(r["best"] for r in rows.values()) == 1
    assert min(rows["naive_bayes"]["accuracy"], rows["forest"]["accuracy"]) > rows["majority"]["accuracy"]
