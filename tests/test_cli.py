from quarry import cli


def test_run_job_writes_table(spark, small_tables, workdir):
    out = f"{workdir}/tree_sum"
    assert cli.main(["run", "tree_sum", "--root", small_tables, "--out", out]) == 0
    total = spark.read.parquet(out).first()["total"]
    assert total == spark.read.parquet(f"{small_tables}/keyed_pairs.parquet").agg({"value": "sum"}).first()[0]


def test_word_count_over_text_file(spark, workdir):
    path = f"{workdir}/words.txt"
    with open(path, "w") as fh:
        fh.write("red green\ngreen \n")
    out = f"{workdir}/counts"
    assert cli.main(["word-count", "--input", path, "--out", out]) == 0
    assert {r["word"]: r["total"] for r in spark.read.parquet(out).collect()} == {"red": 2, "green": 4}


def test_log_rollup_sample_lines(spark, workdir):
    out = f"{workdir}/rollup"
    assert cli.main(["log-rollup", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["requests"] == 2
