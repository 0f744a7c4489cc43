"""Document clusters, principal components and modelled ages: laws that hold for any fit."""

import numpy as np
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.plans import documents, passengers
from quarry.sources.tables import read_table


def test_documents_lie_nearest_to_their_centre(spark, odd, workdir):
    lines = read_table(spark, odd, "corpus_lines")
    placed = {r["doc_id"]: r for r in documents.cluster_documents(lines, f"{workdir}/model").collect()}
    centres = np.array(KMeansModel.load(f"{workdir}/model").clusterCenters())
    vectors = documents.term_vectors(lines).select("doc_id", "n_tokens", vector_to_array("features").alias("v")).collect()
    assert len(placed) == len(vectors) == lines.select("doc_id").distinct().count()
    for r in vectors:
        nearest = np.linalg.norm(centres - np.array(r["v"]), axis=1).min()
        assert abs(placed[r["doc_id"]]["distance"] - nearest) < 1e-9
        assert abs(sum(r["v"]) - (r["n_tokens"] > 0)) < 1e-9
    sizes = np.bincount([r["cluster"] for r in placed.values()], minlength=4)
    assert list(sizes) == sorted(sizes, reverse=True)


def test_term_vectors_ignore_case_order_and_lines(spark):
    rows = [(1, 1, "Red red fox"), (1, 2, "den"), (2, 1, "den fox RED red"), (3, 1, "   ")]
    got = {r["doc_id"]: r for r in documents.term_vectors(spark.createDataFrame(rows, "doc_id int, line_no int, line string")).collect()}
    assert got[1]["features"] == got[2]["features"] and got[1]["n_tokens"] == 4
    assert got[3]["n_tokens"] == 0 and got[3]["features"].numNonzeros() == 0


def test_modelled_ages_are_no_worse_than_the_mean(spark, data_root, workdir):
    train, test = passengers.load(spark, f"{data_root}/sf0.1")
    hidden = F.pmod(F.xxhash64("PassengerId"), F.lit(5)) == 0
    masked = train.withColumn("Age", F.when(~hidden, F.col("Age")))
    ages = passengers.modelled_ages(masked, test, f"{workdir}/ages").where("imputed")
    truth = train.distinct().where(hidden & F.col("Age").isNotNull() & ~F.isnan("Age")).select("PassengerId", F.col("Age").alias("true"))
    mean = passengers.impute_values(passengers.distinct_passengers(masked, test))["age_mean"]
    errors = ages.join(truth, "PassengerId").agg(F.avg((F.col("age") - F.col("true")) ** 2), F.avg((F.col("true") - mean) ** 2)).first()
    assert errors[0] <= 1.1**2 * errors[1]


def test_no_known_age_gives_zero(spark, odd, workdir):
    train, test = (t.withColumn("Age", F.lit(None).cast("float")) for t in passengers.load(spark, odd))
    assert [tuple(r) for r in passengers.modelled_ages(train, test, workdir).select("age", "imputed").distinct().collect()] == [(0.0, True)]
