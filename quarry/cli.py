"""Command-line entry points: ``python -m quarry <command> ...`` (or through ``spark-submit``).

Commands that take files read either Parquet tables or plain text (one record per line);
results are written as Parquet (``--out``) or shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import (
    access_logs,
    dense,
    documents,
    keyed,
    merges,
    passenger_groups,
    passengers,
    regression,
    sparse,
    text,
    text_classifier,
    traffic_forecast,
)
from quarry.sources.sinks import write_table
from quarry.streaming import jobs as streams

# Jobs runnable over a folder of Parquet tables (``run <job> --root``).
MODULES = (
    access_logs,
    dense,
    documents,
    keyed,
    merges,
    passenger_groups,
    passengers,
    regression,
    sparse,
    text,
    text_classifier,
    traffic_forecast,
    streams,
)


def _is_job(name: str, member: object) -> bool:
    """True for public functions that make a DataFrame from (spark, root), perhaps with further options."""
    if name.startswith(("_", "read_")) or not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return list(signature.parameters)[:2] == ["spark", "root"] and signature.return_annotation == "DataFrame"


TABLE_JOBS = {name: member for module in MODULES for name, member in vars(module).items() if _is_job(name, member)}


def _lines(spark: SparkSession, path: str, id_col: str = "line_id") -> DataFrame:
    """Lines of a Parquet table (with ``line``) or of text files, with an id column."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.text(path).select(F.monotonically_increasing_id().alias(id_col), F.col("value").alias("line"))


def _emit(df: DataFrame, out: str | None) -> None:
    if out:
        write_table(df, out)
    else:
        df.show(50, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("log-rollup", help="request count and bytes per (ip, user, request)")
    p.add_argument("--log", help="access-log text file(s); built-in sample lines when omitted")
    p.add_argument("--out")

    p = sub.add_parser("word-count", help="weighted count of space-separated tokens")
    p.add_argument("--input", required=True)
    p.add_argument("--weight", type=int, default=2)
    p.add_argument("--out")

    p = sub.add_parser("forest", help="train a hard-voting forest on LibSVM lines and label others")
    p.add_argument("--train", required=True)
    p.add_argument("--score", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--out")

    p = sub.add_parser("naive-bayes-holdout", help="60/40 holdout accuracy of Naive Bayes on LibSVM lines")
    p.add_argument("--input", required=True)
    p.add_argument("--model", required=True)

    p = sub.add_parser("kmeans-sweep", help="k-means cost for several k on dense vector lines")
    p.add_argument("--input", required=True)
    p.add_argument("--k", type=int, nargs="+", default=[3, 4])

    p = sub.add_parser("gaussian-mixture", help="two-component Gaussian mixture of dense vector lines")
    p.add_argument("--input", required=True)

    p = sub.add_parser("survival-cv", help="tune a forest on passenger CSV files and write predictions")
    p.add_argument("--train", required=True)
    p.add_argument("--test", required=True)
    p.add_argument("--out", required=True)

    p.add_argument("--quarantine", help="new folder for malformed rows")

    p = sub.add_parser("load-passengers", help="load passenger CSV files and set malformed rows aside")
    p.add_argument("--train", required=True)
    p.add_argument("--test", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("run", help="run a job over a folder of Parquet tables")
    p.add_argument("job", choices=sorted(TABLE_JOBS))
    p.add_argument("--root", required=True)
    p.add_argument("--out")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry-{args.command}").getOrCreate()

    if args.command == "log-rollup":
        _emit(access_logs.rollup_from_path(spark, args.log), args.out)
    elif args.command == "word-count":
        _emit(text.word_count(_lines(spark, args.input), "line", args.weight), args.out)
    elif args.command == "forest":
        out = sparse.forest_train_score(_lines(spark, args.train), _lines(spark, args.score), quarantine_path=args.quarantine)
        _emit(out, args.out)
    elif args.command == "naive-bayes-holdout":
        _emit(sparse.naive_bayes_holdout(_lines(spark, args.input), args.model), None)
    elif args.command == "kmeans-sweep":
        rows = dense.cluster.kmeans_sweep(dense.valid_points(_lines(spark, args.input, "point_id")), "vector", args.k)
        _emit(spark.createDataFrame(rows, "k int, points bigint, cost double"), None)
    elif args.command == "gaussian-mixture":
        _emit(dense.mixture_table(spark, _lines(spark, args.input, "point_id")), None)
    elif args.command == "survival-cv":
        passengers.passenger_survival_cv_files(spark, args.train, args.test, args.out, args.quarantine)
    elif args.command == "load-passengers":
        _emit(passengers.load_files(spark, args.train, args.test, args.quarantine), args.out)
    elif args.command == "run":
        _emit(TABLE_JOBS[args.job](spark, args.root), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
