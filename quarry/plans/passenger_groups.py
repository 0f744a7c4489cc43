"""Passengers beside others: companions on one ticket or in one cabin, and the test file beside the training file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.passengers import nan_to_null
from quarry.operators.joins import look_up
from quarry.operators.ordering import running_totals
from quarry.plans.passengers import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, PASSENGER_FEATURE_TABLE_SQL, distinct_passengers, feature_table, load


def companions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Each passenger's companions, by equal Ticket and by equal Cabin, and the share of them known to have survived.

    Groups are counted once and looked up; what a passenger adds to the own group is taken off again.  A null or
    blank Ticket or Cabin gives no companions.
    """
    people = distinct_passengers(train, test).select("PassengerId", "dataset", LABEL, "Ticket", "Cabin")
    columns = {}
    for key, name in (("Ticket", "ticket"), ("Cabin", "cabin")):
        groups = people.where(F.trim(key) != "").groupBy(F.col(key).alias("_group")).agg(
            F.count("*").alias(f"_{name}_n"), F.count(LABEL).alias(f"_{name}_known"), F.count_if(F.col(LABEL) == 1).alias(f"_{name}_saved")
        )
        people = look_up(people, groups, key, "_group")
        known = F.col(f"_{name}_known") - F.col(LABEL).isNotNull().cast("int")
        saved = F.col(f"_{name}_saved") - F.coalesce((F.col(LABEL) == 1).cast("int"), F.lit(0))
        columns[f"{name}_companions"] = F.coalesce(F.col(f"_{name}_n") - 1, F.lit(0))
        columns[f"{name}_survival"] = F.try_divide(saved, known).cast("double")
    return people.select("PassengerId", "dataset", *[c.alias(n) for n, c in columns.items()])


def drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """How differently each model feature is distributed in the two tables, from 0 (alike) to 1.

    Numbers: the greatest difference between the shares of values up to any bound.  Categories: half the sum of
    the differences between the shares of each value.  Ages and fares that the source lacks count as missing.
    """
    known = [nan_to_null(F.col(c)).cast("double").alias(f"known {c}") for c in ("Age", "Fare")]
    people = feature_table(train, test, *known).withColumns({c: F.col(f"known {c}") for c in ("Age", "Fare")})
    results = []
    for features, kind in ((NUMERIC_FEATURES, "double"), (CATEGORICAL_FEATURES, "string")):
        entry = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in features]))
        counts = (
            people.select("dataset", entry.alias("entry"))
            .groupBy("entry.feature", "entry.value")
            .agg(F.count_if(F.col("dataset") == "train").alias("train"), F.count_if(F.col("dataset") == "test").alias("test"))
        )
        here = F.col("value").isNotNull()
        sides = ("train", "test")
        sizes = counts.groupBy("feature").agg(
            *[F.coalesce(F.sum(F.when(here, F.col(s))), F.lit(0)).alias(f"{s}_values") for s in sides],
            *[F.coalesce(F.sum(F.when(~here, F.col(s))), F.lit(0)).alias(f"{s}_missing") for s in sides],
        )
        valued = counts.where(here)
        if kind == "double":
            valued = running_totals(valued, "feature", "value", sides, suffix="")
        shares = [F.try_divide(F.col(s), F.col(f"{s}_values")) for s in sides]
        gap = F.abs(shares[0] - shares[1])
        distance = F.max(gap) if kind == "double" else F.sum(gap) / 2
        distances = valued.join(F.broadcast(sizes), "feature").groupBy("feature").agg(distance.alias("distance"))  # at most five rows
        results.append(sizes.join(distances, "feature", "left"))
    return reduce(DataFrame.unionByName, results)


def passenger_companion_survival(spark: SparkSession, root: str) -> DataFrame:
    """Companions of every passenger and how many of them survived, as features for a survival model."""
    return companions(*load(spark, root))


def passenger_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the test passengers differ from the training passengers, per model feature."""
    return drift(*load(spark, root))


# The same results in DuckDB SQL.

_PEOPLE_SQL = """SELECT DISTINCT PassengerId, 'train' AS dataset, Survived, Ticket, Cabin, Age, Fare FROM passenger_train
UNION ALL SELECT DISTINCT PassengerId, 'test', NULL, Ticket, Cabin, Age, Fare FROM passenger_test"""


def _others_sql(key: str, figure: str) -> str:
    return f"(SELECT {figure} FROM p o WHERE o.{key} = p.{key} AND o.PassengerId <> p.PassengerId AND trim(o.{key}) <> '')"


COMPANION_SURVIVAL_SQL = f"""
WITH p AS ({_PEOPLE_SQL})
SELECT PassengerId, dataset,
       {_others_sql("Ticket", "count(*)")} AS ticket_companions, {_others_sql("Ticket", "avg(Survived)")} AS ticket_survival,
       {_others_sql("Cabin", "count(*)")} AS cabin_companions, {_others_sql("Cabin", "avg(Survived)")} AS cabin_survival
FROM p
"""


def _drift_sql(feature: str) -> str:
    value = f"CASE WHEN NOT isnan(s.{feature}) THEN s.{feature} END" if feature in ("Age", "Fare") else f"f.{feature}"
    if feature in NUMERIC_FEATURES:
        gap = "(SELECT max(abs((SELECT avg((b.v <= a.v)::INT) FROM x b WHERE train) - (SELECT avg((b.v <= a.v)::INT) FROM x b WHERE NOT train))) FROM (SELECT DISTINCT v FROM x WHERE v IS NOT NULL) a)"
    else:
        gap = "(SELECT sum(abs(n / (SELECT count(v) FROM x WHERE train) - m / (SELECT count(v) FROM x WHERE NOT train))) / 2 FROM (SELECT count(*) FILTER (train) AS n, count(*) FILTER (NOT train) AS m FROM x WHERE v IS NOT NULL GROUP BY v))"
    return f"""SELECT * FROM (WITH x AS (SELECT f.dataset = 'train' AS train, {value} AS v FROM f JOIN s USING (PassengerId))
SELECT '{feature}' AS feature, count(v) FILTER (train) AS train_values, count(v) FILTER (NOT train) AS test_values,
       count(*) FILTER (train AND v IS NULL) AS train_missing, count(*) FILTER (NOT train AND v IS NULL) AS test_missing, {gap} AS distance FROM x)"""


FEATURE_DRIFT_SQL = f"WITH f AS ({PASSENGER_FEATURE_TABLE_SQL}), s AS ({_PEOPLE_SQL})\n" + "\nUNION ALL\n".join(
    map(_drift_sql, NUMERIC_FEATURES + CATEGORICAL_FEATURES)
)
