"""Streaming jobs fed in several files and restarted from their checkpoints."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import merges, text, text_classifier
from quarry.plans import access_logs as al
from quarry.streaming import jobs
from quarry.streaming.common import changes_writer, read_current, run_to_end
from quarry.sources.tables import read_table
from tests.sqlcheck import assert_same, connect


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` part files, in row order, under ``folder/part=<i>``."""
    tagged = df.withColumn("_n", F.monotonically_increasing_id())
    n = tagged.count()
    ordered = tagged.withColumn("_part", (F.row_number().over(Window.orderBy("_n")) - 1) * parts / n)
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        ordered.where(F.col("_part").cast("int") == i).drop("_n", "_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, src_paths, dest, upto):
    for p in src_paths[:upto]:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(dest)


def test_stream_rollup_restart_matches_batch(spark, odd, workdir):
    raw = read_table(spark, odd, "access_lines")
    parts = _split(raw, f"{workdir}/parts", 4)
    src = f"{workdir}/src"
    _feed(spark, parts, src, 2)
    args = (spark, src, f"{workdir}/out", f"{workdir}/ck")
    run_to_end(jobs.start_rollup(*args, files_per_batch=1))
    _feed(spark, parts[2:], src, 2)
    run_to_end(jobs.start_rollup(*args, files_per_batch=1))
    run_to_end(jobs.start_rollup(*args, files_per_batch=1))
    assert_same(read_current(spark, f"{workdir}/out", jobs.ROLLUP_KEYS, jobs.ROLLUP_SCHEMA), connect(odd), al.DISTINCT_ROLLUP_SQL)


def test_word_count_stream_restart_matches_batch(spark, odd, workdir):
    parts = _split(read_table(spark, odd, "corpus_lines"), f"{workdir}/parts", 3)
    src = f"{workdir}/src"
    _feed(spark, parts, src, 1)
    args = (spark, src, f"{workdir}/out", f"{workdir}/ck")
    run_to_end(jobs.start_word_count(*args))
    _feed(spark, parts[1:], src, 2)
    run_to_end(jobs.start_word_count(*args, files_per_batch=1))
    assert_same(read_current(spark, f"{workdir}/out", ["word"], jobs.WORDS_SCHEMA), connect(odd), text.WEIGHTED_WORD_COUNT_SQL)


def test_stream_hourly_restart_matches_batch(spark, small_tables, workdir):
    # In file order no line of this table trails the latest event time by 49 hours, so the
    # stream drops only redeliveries and must equal the batch answer.
    parts = _split(read_table(spark, small_tables, "access_lines"), f"{workdir}/parts", 3)
    src, control = f"{workdir}/src", f"{workdir}/control"
    spark.createDataFrame([], jobs.MARKER_SCHEMA).write.mode("append").json(control)
    _feed(spark, parts, src, 2)
    args = (spark, src, control, f"{workdir}/out", f"{workdir}/ck")
    run_to_end(jobs.start_hourly(*args, files_per_batch=1))
    _feed(spark, parts[2:], src, 1)
    run_to_end(jobs.start_hourly(*args, files_per_batch=1))
    run_to_end(jobs.finish_hourly(*args))
    with pytest.raises(ValueError, match="closed"):
        jobs.start_hourly(*args)
    out = spark.read.schema(jobs.HOURLY_SCHEMA).parquet(f"{workdir}/out")
    assert_same(out, connect(small_tables), al.STREAM_HOURLY_SQL)


def test_text_stream_scoring_matches_batch(spark, small_tables, workdir):
    pipe, _, _ = text_classifier.pipeline(1000, 0.1)
    model = pipe.fit(read_table(spark, small_tables, "text_train"))
    model_path = f"{workdir}/model"
    model.write().save(model_path)
    texts = read_table(spark, small_tables, "text_score")
    batch = text_classifier.score(model, texts)
    parts = _split(texts, f"{workdir}/parts", 2)
    src = f"{workdir}/src"
    _feed(spark, parts, src, 1)
    args = (spark, src, model_path, f"{workdir}/out", f"{workdir}/ck")
    run_to_end(jobs.start_text_scoring(*args))
    _feed(spark, parts[1:], src, 1)
    run_to_end(jobs.start_text_scoring(*args))
    got = spark.read.parquet(f"{workdir}/out")
    assert got.count() == texts.count() == got.select("id").distinct().count()
    joined = got.alias("a").join(batch.alias("b"), "id")
    assert joined.where(F.abs(F.col("a.probability")[1] - F.col("b.probability")[1]) > 1e-12).count() == 0


def test_merges_rerun_and_restart(spark, odd, workdir):
    lines = read_table(spark, odd, "access_lines")
    days = merges.batch_days(lines)
    con = connect(odd)
    target = f"{workdir}/dedup"
    merges.dedup_merge(spark, lines, target, days[:3])
    merges.dedup_merge(spark, lines, target, days[1:2])
    final = merges.dedup_merge(spark, lines, target)
    assert_same(final, con, al.DEDUP_MERGE_SQL)
    assert_same(merges.dedup_merge(spark, lines, target), con, al.DEDUP_MERGE_SQL)
    target = f"{workdir}/rollup"
    merges.rollup_merge(spark, lines, target, days[:4])
    merges.rollup_merge(spark, lines, target, days[2:3])
    assert_same(merges.rollup_merge(spark, lines, target), con, al.DISTINCT_ROLLUP_SQL)
    assert_same(merges.rollup_merge(spark, lines, target), con, al.DISTINCT_ROLLUP_SQL)


def test_current_rows_after_merging_and_replay(spark, workdir):
    write = changes_writer(workdir, ["k"], merge_every=2)
    assert read_current(spark, workdir, ["k"], "k string, n int").count() == 0
    batches = [[("a", 1), (None, 1)], [("a", 2)], [("b", 5), (None, 3)], [("a", 4)], []]
    for epoch, rows in enumerate(batches):
        for _ in range(2):  # each micro-batch is replayed once
            write(spark.createDataFrame(rows, "k string, n int"), epoch)
    got = read_current(spark, workdir, ["k"], "k string, n int").collect()
    assert sorted(map(tuple, got), key=str) == [("a", 4), ("b", 5), (None, 3)]


def test_merge_leaves_the_history_where_it_lies(spark, workdir):
    table = merges.bucketed_table(spark, f"{workdir}/ids", "line_id BIGINT", "line_id", 8)
    for day in ("2026-03-01", "2026-03-02"):
        merges.replace_day(spark.range(1000).toDF("line_id"), table, day, "line_id", 8)
        merges.replace_day(spark.range(500).toDF("line_id"), table, day, "line_id", 8)  # an interrupted day is replaced
    new = merges.unseen(spark.range(400, 700).toDF("line_id").distinct(), table, "2026-03-03")
    assert sorted(r[0] for r in new.collect()) == list(range(500, 700))
    plan = new._jdf.queryExecution().executedPlan().toString()
    history = plan[plan.index("Scan parquet") - 400 : plan.index("Scan parquet")]
    assert "Bucketed: true" in plan and "Exchange" not in history.splitlines()[-1] + history.splitlines()[-2]
    # the same files in another catalogue entry, as after a restart
    spark.sql(f"DROP TABLE {table}")
    again = merges.bucketed_table(spark, f"{workdir}/ids", "line_id BIGINT", "line_id", 8, ["2026-03-01", "2026-03-02"])
    assert spark.table(again).count() == 1000
