"""Classifiers on ``pyspark.ml``: hard-voting forests, Naive Bayes, and sparse-vector assembly."""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import look_up


def dense_from_entries(entries: Column, size: int) -> Column:
    """A dense array of ``size`` doubles from an array of (``i``, ``v``) structs with one-based,
    strictly ascending ``i`` no greater than ``size``.

    Built as runs of zeros between the entries (``array_repeat`` + ``flatten``): one lambda
    call per entry plus a native copy.  ``entries`` should be a column reference, not a
    computed expression, so the lambda does not recompute it per element.
    """
    pieces = F.transform(
        entries,
        lambda e, p: F.concat(
            F.array_repeat(F.lit(0.0), e["i"] - F.when(p == 0, F.lit(0)).otherwise(F.element_at(entries, p)["i"]) - 1),
            F.array(e["v"].cast("double")),
        ),
    )
    last = F.coalesce(F.try_element_at(entries, F.lit(-1))["i"], F.lit(0))
    return F.concat(F.flatten(pieces), F.array_repeat(F.lit(0.0), F.lit(size) - last))


VECTOR = T.StructType([T.StructField("vector", VectorUDT())])


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A sparse ML vector of ``size`` from one-based ascending ``indices`` and their ``values``, as one expression.

    Entries with an index above ``size`` are dropped, and null arrays give the zero vector.  Spark has no
    function that makes sparse vectors, but its JSON reader fills them from their fields.
    """
    entries = F.filter(F.arrays_zip(indices.alias("i"), values.alias("v")), lambda e: e["i"] <= size)
    # Never null: Spark may compute the vector of rows that are filtered out later, and models reject nulls.
    entries = F.coalesce(entries, F.array().cast("array<struct<i:int,v:double>>"))
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.transform(entries, lambda e: e["i"] - 1).alias("indices"),
        F.transform(entries, lambda e: e["v"].cast("double")).alias("values"),
    )
    return F.from_json(F.to_json(F.struct(fields.alias("vector"))), VECTOR)["vector"]


def used_features(lines: DataFrame, most: int = 1 << 20) -> list[int]:
    """The zero-based places of all features that occur in ``lines``, in order.

    Trees keep a few numbers of each feature on the driver and bin every feature of every row, so more than
    ``most`` features are an error.
    """
    found = lines.select(F.explode("indices").alias("i")).distinct().limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"forests take at most {most} different features")
    return sorted(r["i"] - 1 for r in found)


# Trees hold a bin number for each feature of each row; a task reads no more of them than this at once.
BINS_PER_TASK = 1 << 23


def spread_for_trees(rows: DataFrame, features: int) -> DataFrame:
    """``rows`` in partitions that are small enough for trees over so many features; as they are if they already fit.

    Sparse rows take little room, so a file split can hold a lot of them; their bins take far more.
    ``rows`` should be persisted, since they are counted first.
    """
    sizes = rows.groupBy(F.spark_partition_id()).count()
    most, total = sizes.agg(F.max("count"), F.sum("count")).first()
    if (most or 0) * features <= BINS_PER_TASK:
        return rows
    return rows.repartition(math.ceil(total * features / BINS_PER_TASK))


def fit_forest(
    train: DataFrame,
    num_trees: int,
    max_depth: int,
    max_bins: int = 32,
    impurity: str = "gini",
    subset: str = "auto",
    seed: int = 42,
    features: str = "features",
    label: str = "label",
) -> RandomForestClassificationModel:
    """Fit a random forest classifier.

    Node ids are cached with the training rows and checkpointed every ten levels (into the
    session's checkpoint folder), so deep trees neither ship the growing trees to every
    task nor build an ever longer lineage that a lost executor would have to replay.
    """
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        featureSubsetStrategy=subset,
        seed=seed,
        featuresCol=features,
        labelCol=label,
        cacheNodeIds=True,
        checkpointInterval=10,
    ).fit(train)


def hard_vote(model: RandomForestClassificationModel, df: DataFrame, out: str = "prediction", num_classes: int | None = None) -> DataFrame:
    """Each tree votes one class and the majority wins, ties to the lower class.

    ``pyspark.ml`` forests average class probabilities (soft voting).  Here each tree of
    ``model.trees`` writes its own prediction column (with raw and probability outputs
    switched off), and the votes are counted in one column expression, so scoring stays
    a chain of narrow JVM transforms.
    """
    k = num_classes or model.numClasses
    scored = df
    vote_cols = []
    for i, tree in enumerate(model.trees):
        col = f"_vote{i}"
        tree = tree.copy()
        tree.setPredictionCol(col).setRawPredictionCol("").setProbabilityCol("").setFeaturesCol(model.getFeaturesCol())
        scored = tree.transform(scored)
        vote_cols.append(col)
    counts = [sum((F.col(c) == float(cls)).cast("int") for c in vote_cols) for cls in range(k)]
    best = F.lit(0.0)
    best_count = counts[0]
    for cls in range(1, k):
        better = counts[cls] > best_count
        best = F.when(better, F.lit(float(cls))).otherwise(best)
        best_count = F.greatest(best_count, counts[cls])
    return scored.withColumn(out, best).drop(*vote_cols)


def naive_bayes_fit(lines: DataFrame, width: int, smoothing: float = 1.0) -> DataFrame:
    """Multinomial Naive Bayes with additive smoothing, fitted by Spark aggregation.

    ``lines`` has ``label``, ``indices`` (one-based) and ``values``.  With ``n_c`` lines of
    class ``c`` among ``N`` lines and ``K`` classes, ``s_cj`` the sum of feature ``j`` over
    class ``c`` and ``S_c`` its total over ``j <= width``, the model row of class ``c`` holds
    ``log_prior = ln((n_c + λ) / (N + K λ))`` and ``log_likelihood[j-1] = ln((s_cj + λ) / (S_c + width λ))``.

    The sparse entries are summed per (class, index) with partial aggregation, so only
    non-zero entries are shuffled; each class row then gathers at most ``width`` sums.
    """
    lam = float(smoothing)
    per_class = lines.groupBy("label").agg(F.count(F.lit(1)).alias("lines"))
    entries = (
        lines.select("label", F.explode(F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v"))).alias("e"))
        .where(F.col("e.i") <= width)
        .groupBy("label", F.col("e.i").alias("i"))
        .agg(F.sum("e.v").alias("v"))
        .groupBy("label")
        .agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("_entries"))
    )
    totals = per_class.agg(F.sum("lines").alias("N"), F.count(F.lit(1)).alias("K")).first()
    n_all, k = int(totals["N"] or 0), int(totals["K"] or 0)
    model = per_class.join(entries, "label", "left").withColumn(
        "_entries", F.coalesce(F.col("_entries"), F.array().cast("array<struct<i:int,v:double>>"))
    )
    model = model.withColumn("_sums", dense_from_entries(F.col("_entries"), width))
    model = model.withColumn("_total", F.aggregate("_sums", F.lit(0.0), lambda acc, x: acc + x))
    likelihood = F.transform("_sums", lambda x: F.log((x + lam) / (F.col("_total") + width * lam)))
    return model.select(
        F.col("label").cast("double").alias("label"),
        F.col("lines").cast("bigint").alias("lines"),
        F.log((F.col("lines") + lam) / F.lit(n_all + k * lam)).alias("log_prior"),
        likelihood.alias("log_likelihood"),
    )


def naive_bayes_predict(lines: DataFrame, model: DataFrame, out: str = "prediction") -> DataFrame:
    """``line_id``, ``label`` and the class of highest posterior of each line, ties to the smaller label.

    ``model`` is the table of ``naive_bayes_fit``. The lines' sparse entries are joined with it by
    feature index, in a join that Spark can split where most lines use one feature, and summed per line, so only the class priors reach the driver, and the plan doesn't
    grow with the number of features. Indices beyond the model's width are ignored.
    """
    classes = model.select("label", "log_prior").orderBy("label").collect()
    if not classes:
        return lines.select("line_id", "label", F.lit(None).cast("double").alias(out))
    weights = (
        model.select("label", F.posexplode("log_likelihood").alias("place", "weight"))
        .groupBy((F.col("place") + 1).alias("index"))
        .agg(F.sort_array(F.collect_list(F.struct("label", "weight"))).alias("by_class"))
    )
    entries = lines.select("line_id", "label", F.explode_outer(F.arrays_zip("indices", "values")).alias("entry"))
    joined = look_up(entries, weights, F.col("entry.indices"), "index")
    scores = [
        F.coalesce(F.sum(F.col("entry.values") * F.col("by_class")[place]["weight"]), F.lit(0.0)) + row["log_prior"]
        for place, row in enumerate(classes)
    ]
    scored = joined.groupBy("line_id", "label").agg(F.array(*scores).alias("scores"))
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    labels = F.array(*[F.lit(row["label"]) for row in classes])
    return scored.select("line_id", "label", F.element_at(labels, best).alias(out))
