import csv
import glob

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.operators.evaluate import areas_under_roc
from quarry.plans import passengers as ps
from quarry.plans import text_classifier as tc
from quarry.plans.text import side_of
from quarry.sources.tables import PASSENGER_TEST_SCHEMA, PASSENGER_TRAIN_SCHEMA, read_table


def _people(spark, train_rows, test_rows):
    return spark.createDataFrame(train_rows, PASSENGER_TRAIN_SCHEMA), spark.createDataFrame(test_rows, PASSENGER_TEST_SCHEMA)


def _row(pid, name, sex, age=None, fare=None, embarked="S", survived=None, test=False):
    base = [pid, 1, name, sex, age, 0, 0, "T", fare, None, embarked]
    return tuple(base) if test else tuple([pid, survived] + base[1:])


def test_titles_and_imputation_small_inputs(spark):
    # Made-up passengers for the test.
    train = [
        _row(1, "Doe, Mlle. Ann", "female", 10.0, 5.0, "", 1),
        _row(2, "Doe, Dona. Ann", "female", None, float("nan"), None, 0),
        _row(3, "Doe, Mr. Ann", "female", None, 7.0, "C", 0),
        _row(4, "Ann Doe", "female", None, None, "Q", 1),
        _row(5, None, "male", None, None, "S", 0),
        _row(6, "Doe, Dr. Jo, Rev. X", "male", None, None, "S", 1),
        _row(6, "Doe, Dr. Jo, Rev. X", "male", None, None, "S", 1),
    ]
    test = [_row(7, "Roe, Col. B", None, 30.0, None, "S", test=True)]
    feats = {r["PassengerId"]: r for r in ps.feature_table(*_people(spark, train, test)).collect()}
    assert [feats[i]["Title"] for i in range(1, 8)] == ["Miss", "Mrs", "Mrs", "Mr", "Mr", "Rev", "Col"]
    assert feats[2]["Age"] == 20.0 and feats[1]["Age"] == 10.0 and feats[7]["Age"] == 30.0
    assert feats[2]["Fare"] == 6.0
    assert feats[1]["Embarked"] == "S" and feats[2]["Embarked"] == "S" and feats[3]["Embarked"] == "C"
    assert len(feats) == 7 and feats[7]["dataset"] == "test" and feats[7]["Survived"] is None
    nothing = [_row(1, "A, Mr. B", "male", None, None, "S", 1)]
    v = ps.impute_values(ps.distinct_passengers(*_people(spark, nothing, [])))
    assert v["age_mean"] == 0.0 and v["age_filled"] == 1


def test_category_index_small_input(spark):
    df = spark.createDataFrame([("train", v, 1) for v in ["z", "b", "a", "z", None]], "dataset string, Sex string, Survived int")
    for c in ["Pclass", "Embarked", "Title"]:
        df = df.withColumn(c, F.lit("x"))
    got = {r["value"]: r["idx"] for r in ps.category_index(df).where(F.col("feature") == "Sex").collect()}
    assert got == {"z": 0, "a": 1, "b": 2, None: 3}


def test_feature_vectors_follow_index(spark, odd):
    feats = ps.feature_table(*ps.load(spark, odd))
    index = ps.category_index(feats)
    vectors, categories = ps.feature_vectors(feats, index)
    maps = {c: {} for c in (*ps.CATEGORICAL_FEATURES, "Survived")}
    for r in index.collect():
        maps[r["feature"]][r["value"]] = r["idx"]
    assert categories.labels == maps["Survived"]
    rows = {r["PassengerId"]: r for r in feats.collect()}
    for v in vectors.collect():
        f = rows[v["PassengerId"]]
        nums = [f[c] if f[c] is not None else 0.0 for c in ps.NUMERIC_FEATURES]
        cats = [maps[c].get(None if f[c] is None else str(f[c])) for c in ps.CATEGORICAL_FEATURES]
        assert list(v["features"]) == [float(x) for x in nums + cats]
        if v["dataset"] == "train":
            assert v["label"] == maps["Survived"][str(f["Survived"])]
        else:
            assert v["label"] is None


def test_forest_probabilities_and_holdout_accuracy(spark, small_tables):
    out = ps.passenger_forest_fit_score(spark, small_tables).collect()
    assert len(out) == read_table(spark, small_tables, "passenger_test").select("PassengerId").distinct().count()
    for r in out:
        p = r["probability"]
        assert abs(sum(p) - 1) < 1e-9 and all(0 <= x <= 1 for x in p) and r["prediction"] == int(p[1] > 0.5)
    feats = ps.feature_table(*ps.load(spark, small_tables))
    vectors, categories = ps.feature_vectors(feats, ps.category_index(feats))
    data = ps.with_nominal_metadata(vectors.where("dataset = 'train'"), categories).withColumn("side", side_of(["PassengerId"], 0.8, 1))
    from pyspark.ml.classification import RandomForestClassifier

    model = RandomForestClassifier(numTrees=20, maxDepth=5, seed=42, featuresCol="vec", labelCol="label").fit(data.where("side = 'first'"))
    held = model.transform(data.where("side = 'second'"))
    acc = held.where(F.col("prediction") == F.col("label")).count() / held.count()
    majority = held.groupBy("label").count().agg(F.max("count")).first()[0] / held.count()
    assert acc > majority


def test_survival_cv_writes_one_csv(spark, small_tables, workdir):
    train, test = ps.load(spark, small_tables)
    out = ps.survival_cv(train, test, output=f"{workdir}/pred", folds=3, max_bins=(25,), max_depth=(4,), impurity=("gini",))
    files = glob.glob(f"{workdir}/pred/*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["PassengerId", "Survived"]
    assert len(rows) - 1 == test.select("PassengerId").distinct().count() == out.count()
    assert {r[1] for r in rows[1:]} <= {"0", "1"}


def test_text_classifier_scores(spark, data_root, small_tables):
    # 1000 buckets need more than the few hundred texts of the smallest tables to generalise.
    train = read_table(spark, f"{data_root}/sf0.1", "text_train").withColumn("side", side_of(["id"], 0.7, 3))
    pipe, _, _ = tc.pipeline(1000, 0.1)
    model = pipe.fit(train.where("side = 'first'"))
    held = tc.score(model, train.where("side = 'second'")).join(train.select("id", "label"), "id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p1", labelCol="label").evaluate(
        held.withColumn("p1", F.col("probability")[1])
    )
    assert auc > 0.8
    scored = tc.text_logistic_fit_score(spark, small_tables).collect()
    for r in scored:
        assert abs(sum(r["probability"]) - 1) < 1e-9 and r["prediction"] == float(r["probability"][1] > 0.5)


def test_text_cv_grid(spark, small_tables):
    rows = tc.text_cv_grid_metrics(spark, small_tables).collect()
    assert sorted((r["num_buckets"], r["reg_param"]) for r in rows) == sorted((b, r) for b in (10, 100, 1000) for r in (0.1, 0.01))
    assert sum(r["best"] for r in rows) == 1
    best = max(rows, key=lambda r: r["mean_auc"])
    assert [r for r in rows if r["best"]][0]["mean_auc"] == best["mean_auc"]
    assert all(0 <= r["mean_auc"] <= 1 for r in rows)


def test_large_category_stays_a_category(spark):
    rows = [(i, "train", i % 2, 1.0, 1.0, 1.0, 1.0, 1.0, i % 3, "x", "S", f"title {i % 40}") for i in range(80)]
    names = ["PassengerId", "dataset", "Survived", *ps.NUMERIC_FEATURES, *ps.CATEGORICAL_FEATURES]
    feats = spark.createDataFrame(rows, names)
    vectors, categories = ps.feature_vectors(feats, ps.category_index(feats))
    assert categories.sizes["Title"] == 40
    attributes = ps.with_nominal_metadata(vectors, categories).schema["vec"].metadata["ml_attr"]["attrs"]
    assert {"idx": 8, "name": "Title", "num_vals": 40} in attributes["nominal"]


def test_tuned_text_classifier_on_held_out_texts(spark, data_root):
    texts = read_table(spark, f"{data_root}/sf0.1", "text_train").withColumn("side", side_of(["id"], 0.7, 5))
    model, settings = tc.tune(texts.where("side = 'first'").drop("side"))
    assert len(settings) == len(model.avgMetrics) == 6
    scored = tc.score(model.bestModel, texts.where("side = 'second'").select("id", "text"), keep_text=True)
    assert scored.where(F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9).count() == 0
    judged = scored.join(texts.select("id", "label"), "id").select(F.col("probability")[1].alias("score"), "label")
    assert areas_under_roc(judged, ["score"], "label").first()["auc"] > 0.8


def test_tuned_passenger_forest_beats_the_majority_on_held_out_passengers(spark, data_root):
    people = read_table(spark, f"{data_root}/sf0.1", "passenger_train").distinct().withColumn("side", side_of(["PassengerId"], 0.7, 5))
    known, hidden = (people.where(F.col("side") == side).drop("side") for side in ("first", "second"))
    predicted = ps.survival_cv(known, hidden.drop("Survived"), folds=2, max_bins=(28,), max_depth=(4, 6), impurity=("gini",))
    truth = hidden.select("PassengerId", F.col("Survived").alias("truth"))
    hits = predicted.join(truth, "PassengerId").agg(F.avg((F.col("Survived") == F.col("truth").cast("string")).cast("int")), F.avg("truth")).first()
    assert hits[0] > max(hits[1], 1 - hits[1]) + 0.03


def test_label_review_finds_swapped_labels(spark, data_root):
    texts = read_table(spark, f"{data_root}/sf0.1", "text_train")
    swapped = F.pmod(F.xxhash64("id"), F.lit(20)) == 0  # made up for the test: one label in twenty is wrong
    reviewed = tc.label_review(texts.withColumn("label", F.when(swapped, 1 - F.col("label")).otherwise(F.col("label")))).toPandas()
    own = reviewed.probability.where(reviewed.label == 1, 1 - reviewed.probability)
    order = reviewed.assign(own=own).sort_values(["own", "id"])
    assert order.review_rank.tolist() == list(range(1, texts.count() + 1))
    wrong = {r["id"] for r in texts.where(swapped).collect()}
    first = order.id.head(len(wrong)).isin(wrong).mean()
    assert first > 4 * len(wrong) / len(reviewed)
    assert 0.4 < reviewed.part.mean() < 0.6


def test_label_review_of_few_texts(spark):
    rows = [(1, 1.0, "Good  day"), (2, 0.0, "good  DAY"), (3, 1.0, "good  day")]
    texts = spark.createDataFrame(rows, "id bigint, label double, text string")
    assert [(r["id"], r["probability"], r["review_rank"]) for r in tc.label_review(texts).collect()] == [(1, 0.5, 1), (2, 0.5, 2), (3, 0.5, 3)]
    assert tc.label_review(texts.limit(0)).count() == 0
