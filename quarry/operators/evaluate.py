"""Model evaluation: accuracy, exact ROC AUC, confusion counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import running_totals


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows``, ``correct`` and ``accuracy`` (null on empty input), in one pass."""
    hit = (F.col(prediction) == F.col(label)).cast("long")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")).withColumn(
        "accuracy", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows"))
    )


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs, with the overall accuracy on every row.

    The accuracy is a window total over the aggregated pairs (at most classes² rows), so the
    predictions are computed once.
    """
    pairs = df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("lines"))
    everything = Window.partitionBy()
    hits = F.sum(F.when(F.col(label) == F.col(prediction), F.col("lines")).otherwise(0)).over(everything)
    return pairs.withColumn("accuracy", (hits / F.sum("lines").over(everything)).cast("double"))


def areas_under_roc(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Exact area under the ROC curve of each ``scores`` column for ``label`` = 1, ties counting one half.

    One row per column: feature, positives, negatives (of the rows where neither is null) and auc, which is
    null without positives or negatives.  It is the share of pairs of a positive and a negative in which the
    positive has the higher score, so rows are counted per distinct score, and each score gets the negatives below it.
    """
    hit = F.col(label).cast("double") == 1.0
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("score")) for c in scores]))
    rows = df.where(F.col(label).isNotNull()).select(hit.alias("hit"), entries.alias("entry")).select("hit", "entry.*").where("score IS NOT NULL")
    counts = rows.groupBy("feature", "score").agg(F.count_if("hit").alias("positives"), F.count_if(~F.col("hit")).alias("negatives"))
    below = F.col("negatives_upto") - F.col("negatives") / 2
    sums = (
        running_totals(counts, "feature", "score", ["negatives"])
        .withColumn("won", F.col("positives") * below)
        .groupBy("feature")
        .agg(F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"), F.sum("won").alias("won"))
    )
    names = df.sparkSession.createDataFrame([(c,) for c in scores], "feature string")
    return names.join(sums, "feature", "left").select(
        "feature",
        F.coalesce("positives", F.lit(0)).alias("positives"),
        F.coalesce("negatives", F.lit(0)).alias("negatives"),
        F.try_divide("won", F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
    )
