"""LibSVM jobs: parsing and validation, Naive Bayes, hard-voting forests, feature totals.

Lines are parsed by column expressions (``quarry.functions.vectors``) into ``label``,
one-based ``indices`` and ``values``; malformed lines are flagged and can be written to a
quarantine table.  The model width D is the largest index among valid training lines.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.vectors import libsvm_columns
from quarry.operators import classify
from quarry.operators.evaluate import accuracy, confusion
from quarry.session import checkpointed, run_dir
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table
from quarry.plans.text import side_of


def parse(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``valid``, ``label``, ``indices`` and ``values`` of every LibSVM line, beside the ``keep`` columns.

    The validity flag is computed in its own projection, so the regex and array checks run
    once per line rather than once per output column.
    """
    keep = keep if keep is not None else ["line_id"]
    cols = libsvm_columns(F.col(line))
    staged = df.select(*keep, F.col(line).alias("_line"), cols["valid"].alias("valid"))
    raw = libsvm_columns(F.col("_line"), checked=F.col("valid"))
    return staged.select(*keep, "valid", *[raw[k].alias(k) for k in ("label", "indices", "values")])


def valid_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """``line_id``, ``label``, ``indices`` and ``values`` of the valid lines only.

    The rows come out of a generator over an array that is null for invalid lines, so the
    validity checks run once per line (a plain filter on the flag would be pushed below the
    parsing projection and evaluate them a second time).
    """
    parsed = parse(df, line)
    row = F.struct(F.col("label"), F.col("indices"), F.col("values"))
    return parsed.select("line_id", F.inline(F.when(F.col("valid"), F.array(row))))


def quarantine(df: DataFrame, path: str, line: str = "line") -> None:
    """Write the lines that do not parse, unchanged, to ``path``."""
    p = df.withColumn("_ok", libsvm_columns(F.col(line))["valid"])
    write_table(p.where(~F.col("_ok")).drop("_ok"), path)


def model_width(lines: DataFrame) -> int:
    """Largest feature index among ``lines`` (0 when there are none)."""
    row = lines.agg(F.max(F.array_max("indices"))).first()
    return int(row[0] or 0)


def forest_train_score(
    train: DataFrame, score: DataFrame, num_trees: int = 3, max_depth: int = 10, seed: int = 42, quarantine_path: str | None = None,
    soft: bool = False,
) -> DataFrame:
    """Train a hard-voting forest on valid training lines and label valid scoring lines.

    Gini impurity, 32 bins, square-root feature subsets; each tree votes one class and the
    majority wins, ties to the lower class.  Scoring features beyond the training width are
    ignored.  Rejected lines of both inputs go to ``quarantine_path`` when given.  With
    ``soft``, the same model also scores by averaged class probabilities (``soft_prediction``).
    """
    if quarantine_path:
        quarantine(train, f"{quarantine_path}/train")
        quarantine(score, f"{quarantine_path}/score")
    return forest_scores(fit_forest(train, num_trees, max_depth, seed), score, soft)


class Forest(NamedTuple):
    """A fitted forest, the label that each of its classes stands for, and the zero-based features that it knows."""

    model: RandomForestClassificationModel
    labels: list[float]
    features: list[int]

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().save(f"{path}/trees")
        write_table(spark.createDataFrame([self[1:]], "labels array<double>, features array<int>"), f"{path}/meaning")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Forest:
        return Forest(RandomForestClassificationModel.load(f"{path}/trees"), *spark.read.parquet(f"{path}/meaning").first())


def sliced_vectors(lines: DataFrame, features: list[int], *keep: str | Column) -> DataFrame:
    """``keep`` columns and ``features``: sparse vectors of the given zero-based features, in their order."""
    vector = classify.sparse_vector(max(features) + 1, F.col("indices"), F.col("values"))
    slicer = VectorSlicer(inputCol="_all", outputCol="features", indices=features)
    return slicer.transform(lines.select(*keep, vector.alias("_all"))).drop("_all")


# Spark's forests learn no more classes.
MOST_CLASSES = 100


def fit_forest(train: DataFrame, num_trees: int = 3, max_depth: int = 10, seed: int = 42) -> Forest:
    """A forest fitted to the valid training lines.

    Trees bin every feature of every row, so features that no line uses are left out: one line with an index
    of a million costs as much as any other.
    """
    tr = valid_lines(train).persist(StorageLevel.MEMORY_AND_DISK)
    labels = sorted(r[0] for r in tr.select("label").distinct().limit(MOST_CLASSES + 1).collect())
    if len(labels) > MOST_CLASSES:
        raise ValueError(f"forests tell at most {MOST_CLASSES} labels apart")
    features = classify.used_features(tr) or [0]
    to_index = F.create_map(*[F.lit(x) for i, v in enumerate(labels) for x in (float(v), float(i))])
    spread = classify.spread_for_trees(tr, len(features))
    vectors = sliced_vectors(spread, features, to_index[F.col("label")].alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    model = classify.fit_forest(vectors, num_trees, max_depth, 32, "gini", "sqrt", seed)
    vectors.unpersist()
    tr.unpersist()
    return Forest(model, labels, features)


def forest_scores(forest: Forest, score: DataFrame, soft: bool = False) -> DataFrame:
    """``line_id``, ``label`` and the forest's ``prediction`` for the valid lines of ``score``."""
    to_label = F.array(*[F.lit(float(v)) for v in forest.labels])
    model, vectors = forest.model, sliced_vectors(valid_lines(score), forest.features, "line_id", "label")
    voted = classify.hard_vote(model, vectors, "_idx", num_classes=max(len(forest.labels), 2))
    cols = ["line_id", "label", F.element_at(to_label, (F.col("_idx") + 1).cast("int")).alias("prediction")]
    if soft:
        voted = model.setPredictionCol("_soft").setRawPredictionCol("_raw").setProbabilityCol("_prob").transform(voted)
        cols.append(F.element_at(to_label, (F.col("_soft") + 1).cast("int")).alias("soft_prediction"))
    return voted.select(*cols)


def naive_bayes_model(train: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Log priors and log likelihoods of multinomial Naive Bayes over valid training lines.

    The parsed lines are persisted for the fit's passes (width, class counts, feature sums);
    the model itself (one row of ``width`` numbers per class) is written to the shared folder so
    the cached lines can be released.
    """
    lines = valid_lines(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return checkpointed(classify.naive_bayes_fit(lines, model_width(lines), smoothing))
    finally:
        lines.unpersist()


def naive_bayes_scores(train: DataFrame, score: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Predicted class (original label value) of every valid scoring line."""
    return classify.naive_bayes_predict(valid_lines(score), naive_bayes_model(train, smoothing))


def compare_classifiers(train: DataFrame, score: DataFrame, model_path: str, quarantine_path: str) -> DataFrame:
    """Lines labelled rightly by the most frequent training label, by Naive Bayes and by a forest.

    Both models are saved under ``model_path`` and loaded again before they label the valid scoring
    lines; lines that don't parse go to ``quarantine_path``. ``best`` marks the classifier of highest
    accuracy, ties to the simpler one. There must be a valid training line.
    """
    spark = train.sparkSession
    quarantine(train, f"{quarantine_path}/train")
    quarantine(score, f"{quarantine_path}/score")
    write_table(naive_bayes_model(train), f"{model_path}/naive_bayes")
    fit_forest(train).save(spark, f"{model_path}/forest")

    forest = Forest.load(spark, f"{model_path}/forest")
    common = valid_lines(train).groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    lines = valid_lines(score)
    predictions = {
        "majority": lines.select("label", F.lit(common).alias("prediction")),
        "naive_bayes": classify.naive_bayes_predict(lines, spark.read.parquet(f"{model_path}/naive_bayes")),
        "forest": forest_scores(forest, score),
    }
    results = [
        predicted.agg(F.count("*").alias("lines"), F.count_if(F.col("label") == F.col("prediction")).alias("correct")).select(
            F.lit(place).alias("place"), F.lit(name).alias("classifier"), "lines", "correct"
        )
        for place, (name, predicted) in enumerate(predictions.items())
    ]
    ranked = reduce(DataFrame.unionByName, results).withColumn("accuracy", F.try_divide("correct", "lines"))
    first = F.row_number().over(Window.orderBy(F.desc("accuracy"), "place")) == 1  # three rows
    return ranked.select("classifier", "lines", "correct", "accuracy", first.alias("best"))


def naive_bayes_holdout(data: DataFrame, model_path: str, seed: int = 42, weight: float = 0.6) -> DataFrame:
    """Split valid lines 60/40 by a seeded hash of ``line_id``, fit on the first part, save and
    reload the model, and measure accuracy of the reloaded model on the second part."""
    lines = valid_lines(data)
    tagged = lines.withColumn("side", side_of(["line_id"], weight, seed)).persist()
    train = tagged.where(F.col("side") == "first")
    test = tagged.where(F.col("side") == "second")
    model = classify.naive_bayes_fit(train, model_width(train))
    write_table(model, model_path)
    reloaded = model.sparkSession.read.parquet(model_path)
    scored = classify.naive_bayes_predict(test, reloaded)
    acc = accuracy(scored).first()
    n_train = train.count()
    tagged.unpersist()
    return model.sparkSession.createDataFrame(
        [(n_train, int(acc["rows"]), int(acc["correct"]), acc["accuracy"])],
        "train_rows bigint, test_rows bigint, correct bigint, accuracy double",
    )


def feature_totals(train: DataFrame) -> DataFrame:
    """Per feature index: lines with a non-zero value and its total, overall and for label 1."""
    lines = valid_lines(train)
    entries = lines.select(
        "label", F.explode(F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v"))).alias("e")
    ).where(F.col("e.v") != 0)
    pos = F.col("label") == 1.0
    return entries.groupBy(F.col("e.i").alias("feature_index")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("e.v").alias("total"),
        F.count_if(pos).alias("positive_lines"),
        F.coalesce(F.sum(F.when(pos, F.col("e.v"))), F.lit(0.0)).alias("positive_total"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over (spark, root).
# ---------------------------------------------------------------------------------------


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def libsvm_parse(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Parsed and validated lines of both LibSVM tables; invalid lines are also quarantined."""
    tr, sc = _table(spark, root, "sparse_train"), _table(spark, root, "sparse_score")
    quarantine_path = quarantine_path or f"{run_dir(spark, 'libsvm_parse')}/quarantine"
    quarantine(tr, f"{quarantine_path}/train")
    quarantine(sc, f"{quarantine_path}/score")
    a = parse(tr).select(F.lit("train").alias("source"), "*")
    b = parse(sc).select(F.lit("score").alias("source"), "*")
    return a.unionByName(b)


def sparse_forest_train_score(spark: SparkSession, root: str) -> DataFrame:
    """Three-tree hard-voting forest trained on one LibSVM table and applied to the other."""
    q = f"{run_dir(spark, 'forest_train_score')}/quarantine"
    return forest_train_score(_table(spark, root, "sparse_train"), _table(spark, root, "sparse_score"), quarantine_path=q)


def forest_vote_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Hard (majority of trees) and soft (averaged probabilities) votes of one three-tree forest.

    One row per valid scoring line: ``line_id``, ``label``, ``hard_prediction``,
    ``soft_prediction`` and ``agree``; the hard vote equals ``forest_train_score``.
    """
    both = forest_train_score(_table(spark, root, "sparse_train"), _table(spark, root, "sparse_score"), soft=True)
    return both.select(
        "line_id", "label", F.col("prediction").alias("hard_prediction"), "soft_prediction",
        (F.col("prediction") == F.col("soft_prediction")).alias("agree"),
    )


def sparse_naive_bayes_holdout(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """60/40 holdout accuracy of Naive Bayes, with a saved and reloaded model."""
    model_path = model_path or f"{run_dir(spark, 'naive_bayes_holdout')}/model"
    return naive_bayes_holdout(_table(spark, root, "sparse_train"), model_path)


def sparse_naive_bayes_model(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes log priors and log likelihoods fitted on all valid training lines."""
    return naive_bayes_model(_table(spark, root, "sparse_train"))


def sparse_naive_bayes_predict(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes predictions for every valid scoring line."""
    return naive_bayes_scores(_table(spark, root, "sparse_train"), _table(spark, root, "sparse_score"))


def sparse_naive_bayes_saved_model_scores(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Naive Bayes predictions for the valid scoring lines from a saved and reloaded model.

    The model fitted on all valid training lines is written as a table (one row per class),
    read back, and applied; predictions equal those of the model before saving.
    """
    model_path = model_path or f"{run_dir(spark, 'naive_bayes_saved_model')}/model"
    write_table(naive_bayes_model(_table(spark, root, "sparse_train")), model_path)
    return classify.naive_bayes_predict(valid_lines(_table(spark, root, "sparse_score")), spark.read.parquet(model_path))


def sparse_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes and the forest, saved and reloaded, against a majority guess on the scoring lines."""
    out = run_dir(spark, "sparse_classifier_comparison")
    return compare_classifiers(
        _table(spark, root, "sparse_train"), _table(spark, root, "sparse_score"), f"{out}/models", f"{out}/quarantine"
    )


def sparse_naive_bayes_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and accuracy of the Naive Bayes predictions on the scoring lines."""
    return confusion(sparse_naive_bayes_predict(spark, root))


def sparse_feature_totals(spark: SparkSession, root: str) -> DataFrame:
    """Usage and totals of each feature index over valid training lines."""
    return feature_totals(_table(spark, root, "sparse_train"))
