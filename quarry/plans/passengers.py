"""Passenger survival jobs: cleaning, imputation, categorical indexing, forests and tuning.

Inputs are the training table (with ``Survived``) and the scoring table, read with the
declared schema.  A passenger appearing twice is a whole-row copy, so every job first keeps
one row per ``PassengerId``.  Fitted vocabularies and means are model-sized (a few numbers
and the distinct category values) and are applied as literal expressions; nothing
row-sized reaches the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import passengers as pf
from quarry.operators.evaluate import areas_under_roc
from quarry.session import checkpointed, run_dir, table_path
from quarry.sources.sinks import write_single_csv, write_table
from quarry.sources.tables import read_passengers

NUMERIC_FEATURES = ["Age", "SibSp", "Parch", "Fare", "FamilySize"]
CATEGORICAL_FEATURES = ["Pclass", "Sex", "Embarked", "Title"]
LABEL = "Survived"


def load(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both passenger tables under ``root`` with their declared schemas."""
    return read_passengers(spark, table_path(root, "passenger_train"), table_path(root, "passenger_test"))


def distinct_passengers(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per passenger of both tables, with ``dataset`` and a null label for scoring rows."""
    tr = train.distinct().withColumn("dataset", F.lit("train"))
    te = test.distinct().withColumn("dataset", F.lit("test")).withColumn(LABEL, F.lit(None).cast("int"))
    return tr.unionByName(te)


def impute_values(people: DataFrame) -> dict:
    """Pooled means of Age and Fare (NaN as null; 0 when none) and how many values each fill replaces."""
    age, fare = pf.nan_to_null(F.col("Age")), pf.nan_to_null(F.col("Fare"))
    row = people.agg(
        F.avg(age).alias("age_mean"),
        F.avg(fare).alias("fare_mean"),
        F.count_if(age.isNull()).alias("age_filled"),
        F.count_if(fare.isNull()).alias("fare_filled"),
        F.count_if(F.col("Embarked").isNull() | (F.col("Embarked") == "")).alias("embarked_filled"),
    ).first()
    return {
        "age_mean": float(row["age_mean"]) if row["age_mean"] is not None else 0.0,
        "fare_mean": float(row["fare_mean"]) if row["fare_mean"] is not None else 0.0,
        "age_filled": int(row["age_filled"]),
        "fare_filled": int(row["fare_filled"]),
        "embarked_filled": int(row["embarked_filled"]),
    }


def feature_table(train: DataFrame, test: DataFrame, *extra: Column) -> DataFrame:
    """Cleaned, imputed and derived features of every distinct passenger, beside ``extra`` columns of the raw tables."""
    people = distinct_passengers(train, test)
    means = impute_values(people)
    return people.select(
        "PassengerId",
        "dataset",
        F.col(LABEL).cast("int").alias(LABEL),
        "Pclass",
        "Sex",
        F.coalesce(pf.nan_to_null(F.col("Age")), F.lit(means["age_mean"])).alias("Age"),
        "SibSp",
        "Parch",
        F.coalesce(pf.nan_to_null(F.col("Fare")), F.lit(means["fare_mean"])).alias("Fare"),
        pf.blank_to_default(F.col("Embarked")).alias("Embarked"),
        pf.family_size(F.col("SibSp"), F.col("Parch")).cast("int").alias("FamilySize"),
        pf.title(F.col("Name"), F.col("Sex")).alias("Title"),
        *extra,
    )


def modelled_ages(train: DataFrame, test: DataFrame, model_path: str) -> DataFrame:
    """Every passenger's age: the known one, or one predicted from the other features.

    A ridge regression on hashed features learns from all known ages and is saved at ``model_path``.
    Predictions stay between the least and the greatest known age; with no known age at all, no
    model is fitted and every age is 0.
    """
    people = feature_table(train, test, pf.nan_to_null(F.col("Age")).cast("double").alias("known"))
    known = people.where(F.col("known").isNotNull())
    span = known.agg(F.min("known").alias("least"), F.max("known").alias("greatest")).first()
    guess = F.lit(0.0)
    if span["least"] is not None:
        inputs = ["Pclass", "Sex", "SibSp", "Parch", "Fare", "Embarked", "FamilySize", "Title"]
        hasher = FeatureHasher(inputCols=inputs, categoricalCols=["Pclass"], outputCol="hashed", numFeatures=1024)
        ridge = LinearRegression(featuresCol="hashed", labelCol="known", predictionCol="guess", regParam=0.1, solver="l-bfgs")
        Pipeline(stages=[hasher, ridge]).fit(known).write().save(model_path)
        people = PipelineModel.load(model_path).transform(people)
        guess = F.least(F.greatest("guess", F.lit(span["least"])), F.lit(span["greatest"]))
    return people.select("PassengerId", F.coalesce("known", guess).alias("age"), F.col("known").isNull().alias("imputed"))


def category_index(features: DataFrame) -> DataFrame:
    """Index of each categorical value by descending frequency, ties by value; null comes last.

    Features are indexed over all passengers; the label over training passengers only.
    The per-feature ranking runs over the aggregated (feature, value) counts, which hold
    one row per distinct category value.
    """
    cats = features.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in CATEGORICAL_FEATURES])
        )
    )
    labels = features.where(F.col("dataset") == "train").select(F.lit(LABEL).alias("feature"), F.col(LABEL).cast("string").alias("value"))
    counts = cats.unionByName(labels).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("feature").orderBy(F.col("value").isNull(), F.col("frequency").desc(), F.col("value").asc())
    return counts.select("feature", "value", "frequency", (F.row_number().over(w) - 1).cast("int").alias("idx"))


class Categories(NamedTuple):
    """Number of values of each categorical feature, and the index of each label value."""

    sizes: dict[str, int]
    labels: dict[str | None, int]


def feature_vectors(features: DataFrame, index: DataFrame) -> tuple[DataFrame, Categories]:
    """Nine-number feature arrays (five numeric, four category indices) and the label index.

    Category values are looked up by joins with ``index``, so their number is not limited; only
    their counts and the label's values reach the driver.
    """
    index = checkpointed(index)
    sizes = {r["feature"]: r["n"] for r in index.groupBy("feature").agg(F.count("*").alias("n")).collect()}
    labels = {r["value"]: r["idx"] for r in index.where(F.col("feature") == LABEL).collect()}
    for c in CATEGORICAL_FEATURES:
        places = index.where(F.col("feature") == c).select(F.col("value").alias(f"{c} value"), F.col("idx").alias(f"{c} index"))
        features = features.join(places, F.col(c).cast("string").eqNullSafe(F.col(f"{c} value")), "left")
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES]
    cats = [F.col(f"{c} index").cast("double") for c in CATEGORICAL_FEATURES]
    value = F.col(LABEL).cast("string")
    label = F.coalesce(*(F.when(value.eqNullSafe(F.lit(v)), float(i)) for v, i in labels.items()), F.lit(None).cast("double"))
    label = F.when(F.col("dataset") == "train", label)
    return features.select("PassengerId", "dataset", label.alias("label"), F.array(*nums, *cats).alias("features")), Categories(sizes, labels)


def training_table(vectors: DataFrame) -> DataFrame:
    """``vectors`` written to the shared folder in files that Spark sizes by volume.

    Model fits scan the rows many times; read back, they come in as few partitions as their volume asks for.
    """
    path = run_dir(vectors.sparkSession, "passenger_vectors")
    vectors.hint("rebalance").write.parquet(path)
    return vectors.sparkSession.read.schema(vectors.schema).parquet(path)


def with_nominal_metadata(df: DataFrame, categories: Categories, array_col: str = "features", out: str = "vec") -> DataFrame:
    """Add ``out`` as a vector whose categorical positions carry nominal ML attributes.

    Tree learners then split those positions by category instead of by threshold, and refuse a
    category with more values than their ``maxBins``.
    """
    numeric = [{"idx": i, "name": c} for i, c in enumerate(NUMERIC_FEATURES)]
    nominal = []
    for j, c in enumerate(CATEGORICAL_FEATURES):
        idx = len(NUMERIC_FEATURES) + j
        size = categories.sizes.get(c, 0)
        if size >= 2:
            nominal.append({"idx": idx, "name": c, "num_vals": size})
        else:
            numeric.append({"idx": idx, "name": c})
    attrs = {"numeric": sorted(numeric, key=lambda a: a["idx"])}
    if nominal:
        attrs["nominal"] = nominal
    meta = {"ml_attr": {"attrs": attrs, "num_attrs": len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES)}}
    col = F.col(array_col)
    return df.withColumn(out, F.when(col.isNotNull(), array_to_vector(col)).alias(out, metadata=meta))


def _probability_pair(categories: Categories, prob: str = "probability") -> Column:
    i0, i1 = categories.labels.get("0"), categories.labels.get("1")
    p = vector_to_array(F.col(prob))
    p0 = p[i0] if i0 is not None else F.lit(0.0)
    p1 = p[i1] if i1 is not None else F.lit(0.0)
    return F.array(p0, p1)


def _fold(key: Column, folds: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)).cast("int")


# ---------------------------------------------------------------------------------------
# Jobs over (spark, root).
# ---------------------------------------------------------------------------------------


def passenger_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned and imputed model features of every passenger in both files."""
    return feature_table(*load(spark, root))


def passenger_age_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every passenger's age, missing ones predicted by a saved model of the known ages."""
    return modelled_ages(*load(spark, root), model_path or f"{run_dir(spark, 'passenger_age_model')}/model")


def passenger_title(spark: SparkSession, root: str) -> DataFrame:
    """Raw and normalised honorific of every distinct passenger."""
    people = distinct_passengers(*load(spark, root))
    return people.select("PassengerId", pf.raw_title(F.col("Name")).alias("raw_title"), pf.title(F.col("Name"), F.col("Sex")).alias("Title"))


def passenger_impute_values(spark: SparkSession, root: str) -> DataFrame:
    """Pooled mean age and fare, and how many values each fill replaces."""
    v = impute_values(distinct_passengers(*load(spark, root)))
    schema = "age_mean double, fare_mean double, age_filled bigint, fare_filled bigint, embarked_filled bigint"
    return spark.createDataFrame([(v["age_mean"], v["fare_mean"], v["age_filled"], v["fare_filled"], v["embarked_filled"])], schema)


def passenger_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency index of every categorical feature value and of the training label."""
    return category_index(feature_table(*load(spark, root)))


def passenger_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Nine-number feature vector and label index of every passenger."""
    feats = feature_table(*load(spark, root))
    vectors, _ = feature_vectors(feats, category_index(feats))
    return vectors


def passenger_forest_fit_score(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Survival probabilities of test passengers from one seeded 20-tree forest (depth 5, Gini)."""
    feats = feature_table(*load(spark, root))
    vectors, categories = feature_vectors(feats, category_index(feats))
    data = with_nominal_metadata(training_table(vectors), categories)
    train = data.where(F.col("dataset") == "train").persist()
    model = RandomForestClassifier(
        numTrees=20, maxDepth=5, maxBins=32, impurity="gini", seed=seed, featuresCol="vec", labelCol="label",
        cacheNodeIds=True, checkpointInterval=10,
    ).fit(train)
    train.unpersist()
    scored = model.transform(data.where(F.col("dataset") == "test"))
    pair = _probability_pair(categories)
    return scored.select("PassengerId", pair.alias("probability")).select(
        "PassengerId", "probability", F.when(F.col("probability")[1] > 0.5, 1).otherwise(0).alias("prediction")
    )


def survival_cv(
    train: DataFrame,
    test: DataFrame,
    output: str | None = None,
    folds: int = 10,
    max_bins: tuple[int, ...] = (25, 28, 31),
    max_depth: tuple[int, ...] = (4, 6, 8),
    impurity: tuple[str, ...] = ("entropy", "gini"),
    seed: int = 42,
    parallelism: int = 8,
) -> DataFrame:
    """Tune a 20-tree forest by ``folds``-fold cross-validated ROC AUC and predict test survival.

    Features come from ``feature_table``; categories are indexed over both tables before
    the folds are drawn.  Folds are a seeded hash of ``PassengerId``, so they do not depend
    on partitioning.  The best setting is refitted on all training rows by
    ``CrossValidator``.  Returns ``PassengerId`` and ``Survived`` ("0" or "1"), written as
    one headered CSV file when ``output`` is given.
    """
    feats = feature_table(train, test)
    vectors, categories = feature_vectors(feats, category_index(feats))
    data = with_nominal_metadata(training_table(vectors), categories).withColumn("fold", _fold(F.col("PassengerId"), folds, seed))
    cached = data.where(F.col("dataset") == "train").persist()
    forest = RandomForestClassifier(numTrees=20, seed=seed, featuresCol="vec", labelCol="label", cacheNodeIds=True, checkpointInterval=10)
    grid = (
        ParamGridBuilder()
        .addGrid(forest.maxBins, list(max_bins))
        .addGrid(forest.maxDepth, list(max_depth))
        .addGrid(forest.impurity, list(impurity))
        .build()
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=forest, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold", numFolds=folds, parallelism=parallelism, seed=seed)
    model = cv.fit(cached)
    cached.unpersist()
    labels = {v: k for k, v in categories.labels.items()}
    to_label = F.create_map(*[F.lit(x) for kv in ((float(i), s) for i, s in labels.items() if s is not None) for x in kv])
    preds = model.transform(data.where(F.col("dataset") == "test")).select(
        "PassengerId", F.coalesce(F.try_element_at(to_label, F.col("prediction")), F.lit("0")).alias(LABEL)
    )
    if output is None:
        return preds
    write_single_csv(preds, output)
    return preds.sparkSession.read.schema("PassengerId bigint, Survived string").option("header", True).csv(output)


def passenger_survival_cv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Cross-validated forest predictions for test passengers, written as one CSV file."""
    output = output or f"{run_dir(spark, 'passenger_survival_cv')}/predictions"
    return survival_cv(*load(spark, root), output=output)


def load_files(spark: SparkSession, train_csv: str, test_csv: str, quarantine: str | None = None) -> DataFrame:
    """Every well-formed row of the two CSV files as delivered, with its ``dataset``; Survived is null for test rows.

    Repeated rows stay.  Malformed rows go to the tables ``train`` and ``test`` under ``quarantine``.
    """
    train, test = read_passengers(spark, train_csv, test_csv, "csv", quarantine)
    return train.select(F.lit("train").alias("dataset"), "*").unionByName(
        test.select(F.lit("test").alias("dataset"), "*"), allowMissingColumns=True
    )


def passenger_survival_cv_files(
    spark: SparkSession, train_csv: str, test_csv: str, output: str, quarantine: str | None = None
) -> DataFrame:
    """The same job over the two CSV files as delivered, without their malformed rows."""
    train, test = read_passengers(spark, train_csv, test_csv, "csv", quarantine)
    return survival_cv(train, test, output=output)


def feature_auc_screen(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of each numeric feature used alone as a survival score, over training passengers."""
    feats = feature_table(*load(spark, root)).where(F.col("dataset") == "train")
    return areas_under_roc(feats, ["Pclass", "Age", "SibSp", "Parch", "Fare", "FamilySize"], LABEL)


def passenger_survival_rates(spark: SparkSession, root: str) -> DataFrame:
    """Survival rate per class and sex among distinct training passengers."""
    train, _ = load(spark, root)
    people = train.distinct()
    return people.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("passengers"), F.count_if(F.col(LABEL) == 1).alias("survivors")
    ).withColumn("rate", F.col("survivors") / F.col("passengers"))


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """Nulls and empties (empty strings, or NaN for floating columns) of every column, in one pass."""
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        exprs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            exprs.append(F.count_if(c == "").alias(f"e_{f.name}"))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            exprs.append(F.count_if(F.isnan(c)).alias(f"e_{f.name}"))
        else:
            exprs.append(F.lit(0).cast("bigint").alias(f"e_{f.name}"))
    wide = df.agg(*exprs)
    rows = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"), F.col(f"e_{f.name}").cast("bigint").alias("empty")) for f in df.schema.fields]
    )
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(rows)).select(
        "table_name", "column_name", "rows", "nulls", "empty"
    )


def passenger_null_profile(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Validation report of missing, empty and NaN values per column of both passenger files."""
    train, test = load(spark, root)
    report = null_profile(train, "passenger_train").unionByName(null_profile(test, "passenger_test"))
    output = output or f"{run_dir(spark, 'passenger_null_profile')}/report"
    write_table(report, output)
    return spark.read.parquet(output)


# ---------------------------------------------------------------------------------------
# SQL restatements (DuckDB) over views ``passenger_train`` and ``passenger_test``; the
# tests compare each job with its statement.
# ---------------------------------------------------------------------------------------

_TP = pf.TITLE_PATTERN.replace("'", "''")

_PEOPLE_SQL = """
SELECT PassengerId, 'train' AS dataset, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Fare, Embarked
FROM passenger_train QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
UNION ALL
SELECT PassengerId, 'test' AS dataset, CAST(NULL AS INTEGER), Pclass, Name, Sex, Age, SibSp, Parch, Fare, Embarked
FROM passenger_test QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
"""

_TITLE_CASES = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pf.TITLE_MAP.items())

RAW_TITLE_SQL = f"CASE WHEN regexp_matches(Name, '{_TP}') THEN regexp_extract(Name, '{_TP}', 1) END"

TITLE_SQL = (
    f"CASE WHEN Name IS NULL OR NOT regexp_matches(Name, '{_TP}') THEN 'Mr' "
    f"ELSE coalesce(CASE regexp_extract(Name, '{_TP}', 1) {_TITLE_CASES} END, "
    "CASE WHEN Sex = 'male' THEN 'Mr' ELSE 'Mrs' END) END"
)

_CLEAN_SQL = f"""
SELECT *, CASE WHEN isnan(CAST(Age AS DOUBLE)) THEN NULL ELSE CAST(Age AS DOUBLE) END AS age_d,
          CASE WHEN isnan(CAST(Fare AS DOUBLE)) THEN NULL ELSE CAST(Fare AS DOUBLE) END AS fare_d
FROM ({_PEOPLE_SQL})
"""

PASSENGER_FEATURE_TABLE_SQL = f"""
SELECT PassengerId, dataset, Survived, Pclass, Sex, coalesce(age_d, am) AS Age, SibSp, Parch,
       coalesce(fare_d, fm) AS Fare,
       CASE WHEN Embarked IS NULL OR Embarked = '' THEN 'S' ELSE Embarked END AS Embarked,
       SibSp + Parch + 1 AS FamilySize, {TITLE_SQL} AS Title
FROM ({_CLEAN_SQL}) c, (SELECT coalesce(avg(age_d), 0) AS am, coalesce(avg(fare_d), 0) AS fm FROM ({_CLEAN_SQL}))
"""

PASSENGER_TITLE_SQL = f"""
SELECT PassengerId, {RAW_TITLE_SQL} AS raw_title, {TITLE_SQL} AS Title FROM ({_PEOPLE_SQL})
"""

PASSENGER_IMPUTE_VALUES_SQL = f"""
SELECT coalesce(avg(age_d), 0) AS age_mean, coalesce(avg(fare_d), 0) AS fare_mean,
       count(*) FILTER (WHERE age_d IS NULL) AS age_filled, count(*) FILTER (WHERE fare_d IS NULL) AS fare_filled,
       count(*) FILTER (WHERE Embarked IS NULL OR Embarked = '') AS embarked_filled
FROM ({_CLEAN_SQL})
"""

PASSENGER_CATEGORY_INDEX_SQL = f"""
WITH f AS ({PASSENGER_FEATURE_TABLE_SQL}),
vals AS (
  SELECT 'Pclass' AS feature, CAST(Pclass AS VARCHAR) AS value FROM f
  UNION ALL SELECT 'Sex', Sex FROM f
  UNION ALL SELECT 'Embarked', Embarked FROM f
  UNION ALL SELECT 'Title', Title FROM f
  UNION ALL SELECT 'Survived', CAST(Survived AS VARCHAR) FROM f WHERE dataset = 'train'
)
SELECT feature, value, count(*) AS frequency,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value IS NULL, count(*) DESC, value) - 1 AS INTEGER) AS idx
FROM vals GROUP BY feature, value
"""

PASSENGER_SURVIVAL_RATES_SQL = """
SELECT Pclass, Sex, count(*) AS passengers, count(*) FILTER (WHERE Survived = 1) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM (SELECT * FROM passenger_train QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1)
GROUP BY Pclass, Sex
"""


def _null_profile_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            empty = f"count(*) FILTER (WHERE \"{f.name}\" = '')"
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            empty = f"count(*) FILTER (WHERE isnan(\"{f.name}\"))"
        else:
            empty = "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS \"rows\", "
            f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls, CAST({empty} AS BIGINT) AS empty FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _schemas():
    from quarry.sources.tables import PASSENGER_TEST_SCHEMA, PASSENGER_TRAIN_SCHEMA

    return PASSENGER_TRAIN_SCHEMA, PASSENGER_TEST_SCHEMA


PASSENGER_NULL_PROFILE_SQL = (
    _null_profile_sql("passenger_train", _schemas()[0]) + "\nUNION ALL\n" + _null_profile_sql("passenger_test", _schemas()[1])
)


def _auc_sql(feature: str) -> str:
    return f"""
SELECT '{feature}' AS feature, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN (pos_rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM (
  SELECT count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y <> 1) AS negatives,
         sum(CASE WHEN y = 1 THEN r END) AS pos_rank_sum
  FROM (SELECT y, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS r
        FROM (SELECT CAST("{feature}" AS DOUBLE) AS v, Survived AS y FROM f
              WHERE dataset = 'train' AND "{feature}" IS NOT NULL AND Survived IS NOT NULL))
)"""


FEATURE_AUC_SCREEN_SQL = f"WITH f AS ({PASSENGER_FEATURE_TABLE_SQL})\n" + "\nUNION ALL\n".join(
    _auc_sql(c) for c in ["Pclass", "Age", "SibSp", "Parch", "Fare", "FamilySize"]
)
