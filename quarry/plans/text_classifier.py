"""Hashed-term logistic text classifiers over ``text_train`` / ``text_score``.

The model is a ``pyspark.ml`` Pipeline: a SQL step turning null text into the empty
string, ``Tokenizer`` (lower-case, split at each white-space character), ``HashingTF`` and
``LogisticRegression``.  Tuning uses ``CrossValidator`` with folds drawn from a seeded
hash of the id, so fold membership does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens
from quarry.operators.ordering import sort_by_key
from quarry.sources.tables import read_table

BUCKETS = (10, 100, 1000)
REG_PARAMS = (0.1, 0.01)


def pipeline(num_buckets: int = 1000, reg_param: float = 0.1, max_iter: int = 10) -> tuple[Pipeline, HashingTF, LogisticRegression]:
    """The text pipeline and its tunable stages."""
    clean = SQLTransformer(statement="SELECT *, coalesce(text, '') AS text_clean FROM __THIS__")
    tokens = Tokenizer(inputCol="text_clean", outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_buckets)
    lr = LogisticRegression(featuresCol="tf", labelCol="label", maxIter=max_iter, regParam=reg_param)
    return Pipeline(stages=[clean, tokens, tf, lr]), tf, lr


def grid(tf: HashingTF, lr: LogisticRegression, buckets=BUCKETS, reg_params=REG_PARAMS) -> list:
    """Settings in the order buckets × regParam (later settings lose ties)."""
    return ParamGridBuilder().addGrid(tf.numFeatures, list(buckets)).addGrid(lr.regParam, list(reg_params)).build()


def tune(train: DataFrame, folds: int = 2, seed: int = 42, parallelism: int = 6) -> tuple[CrossValidatorModel, list]:
    """Cross-validate the grid by mean ROC AUC over ``folds`` folds and refit the best setting."""
    pipe, tf, lr = pipeline()
    settings = grid(tf, lr)
    data = train.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(folds)).cast("int"))
    cv = CrossValidator(
        estimator=pipe,
        estimatorParamMaps=settings,
        evaluator=BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0),
        numFolds=folds,
        foldCol="fold",
        parallelism=parallelism,
        seed=seed,
    )
    return cv.fit(data), [(s[tf.numFeatures], s[lr.regParam]) for s in settings]


def score(model, texts: DataFrame, keep_text: bool = False) -> DataFrame:
    """``id`` (and ``text``), ``probability`` = [P(0), P(1)] and ``prediction`` for each text."""
    out = model.transform(texts)
    cols = ["id"] + (["text"] if keep_text else [])
    return out.select(*cols, vector_to_array("probability").alias("probability"), F.col("prediction").cast("double").alias("prediction"))


def text_classifier_cv(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Tune the text classifier over six settings by 2-fold CV, refit the best, and score texts.

    When ``model_path`` is given the refitted pipeline is saved there for streaming use.
    """
    model, _ = tune(read_table(spark, root, "text_train"))
    if model_path:
        model.bestModel.write().save(model_path)
    return score(model.bestModel, read_table(spark, root, "text_score"), keep_text=True)


def text_cv_grid_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-validated ROC AUC of every setting of the tuning grid, with the winner marked."""
    model, settings = tune(read_table(spark, root, "text_train"))
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(int(b), float(r), float(m), i == best) for i, ((b, r), m) in enumerate(zip(settings, metrics))]
    return spark.createDataFrame(rows, "num_buckets int, reg_param double, mean_auc double, best boolean")


def text_logistic_fit_score(spark: SparkSession, root: str) -> DataFrame:
    """One fixed classifier (1000 buckets, regParam 0.1, 10 iterations) fitted and applied to the texts."""
    pipe, _, _ = pipeline(1000, 0.1)
    model = pipe.fit(read_table(spark, root, "text_train"))
    return score(model, read_table(spark, root, "text_score"))


def label_review(train: DataFrame, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Labelled texts, the most doubtful label first, each judged by a classifier that never saw the text.

    Texts are dealt to parts 0 and 1 by a hash of their tokens, so that equal ones share a part, and each part is scored by
    a model of the other.  Columns: id, label, part, probability (of label 1) and review_rank, which ascends
    with the probability of the text's own label, then with id.  Null texts count as empty.  Where the other part is
    empty, the probability is 0.5.
    """
    tokens = whitespace_tokens(F.coalesce("text", F.lit("")))
    dealt = train.select("id", "label", "text", F.pmod(F.xxhash64(F.lit(seed), tokens), F.lit(2)).cast("int").alias("part"))
    filled = {r["part"] for r in dealt.select("part").distinct().collect()}

    def judged(part: int) -> DataFrame:
        texts = dealt.where(F.col("part") == part)
        if 1 - part not in filled:
            return texts.select("id", "label", "part", F.lit(0.5).alias("probability"))
        model = pipeline()[0].fit(dealt.where(F.col("part") == 1 - part))
        return model.transform(texts).select("id", "label", "part", vector_to_array("probability")[1].alias("probability"))

    own = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    keyed = judged(0).unionByName(judged(1)).withColumn("doubt", F.struct(own.alias("own"), "id"))
    partitions = partitions or int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = sort_by_key(keyed, "doubt", partitions, "review_rank")
    return ranked.select("id", "label", "part", "probability", "review_rank")


def text_label_review(spark: SparkSession, root: str) -> DataFrame:
    """Training texts by how doubtful their label is."""
    return label_review(read_table(spark, root, "text_train"))


def token_label_counts(train: DataFrame) -> DataFrame:
    """Per non-empty token: positive and negative training texts containing it (once per text)."""
    toks = train.select("label", F.explode(F.array_distinct(whitespace_tokens(F.col("text")))).alias("token")).where(F.col("token") != "")
    return toks.groupBy("token").agg(
        F.count_if(F.col("label") == 1.0).alias("positive_texts"), F.count_if(F.col("label") == 0.0).alias("negative_texts")
    )


def text_token_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per token, how many positive and negative training texts contain it."""
    return token_label_counts(read_table(spark, root, "text_train"))


def saved_classifier(spark: SparkSession, root: str, model_path: str) -> PipelineModel:
    """The tuned pipeline saved at ``model_path``, fitting and saving it first when absent."""
    try:
        spark.read.text(f"{model_path}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        model, _ = tune(read_table(spark, root, "text_train"))
        model.bestModel.write().save(model_path)
    return PipelineModel.load(model_path)
