"""The stored log is cut into more ranges as it grows, so that no task sorts more rows than before."""

import math

from clickwise.operators.ordering import number_clicks
from clickwise.plans import context
from clickwise.sources.tables import RANGE


def test_ranges_grow_with_the_log(spark, data_dir, tmp_path, monkeypatch):
    rows = 0
    for name in context.INPUT_TABLES:
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
        rows += table.count() if name in context.LOG_TABLES else 0
    monkeypatch.setattr(context, "ROWS_PER_RANGE", rows // 40)
    log = context.JobContext(spark, str(tmp_path)).parsed
    assert log.count() == rows
    sizes = [r["count"] for r in log.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) >= 40 and max(sizes) < 4 * math.ceil(rows / 40)


def test_stored_tables_are_packed_tightly(spark, data_dir):
    files = context.JobContext(spark, data_dir).parsed.inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_clicks_are_dealt_once_and_numbered_across_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(context, "ROWS_PER_RANGE", 20)
    # Made-up clicks: user 2 has most of them, three in each second.
    clicks = spark.range(300).selectExpr(
        "if(id < 260, 2, id % 4) AS usrid", "'7-1-2' AS evt_lbl", "1 AS tch_typ",
        "date_format(timestamp_seconds(1520000000 + id div 3), 'yyyy-MM-dd HH:mm:ss') AS occ_tim")
    for name in context.INPUT_TABLES:
        clicks.limit(300 if name == "log_train" else 0).write.parquet(f"{tmp_path}/{name}.parquet")
    log = context.JobContext(spark, str(tmp_path)).valid
    assert log.filter("usrid = 2").select(RANGE).distinct().count() > 5
    numbered = number_clicks(log)
    assert numbered._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2
    rows = numbered.toPandas()
    for _, own in rows.groupby("usrid"):
        own = own.sort_values("seq")
        assert list(own.seq) == list(range(1, len(own) + 1)) and own.epoch.is_monotonic_increasing and set(own.n_user) == {len(own)}
    assert len(rows) == 300
