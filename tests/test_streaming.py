"""Streams give the batch answer, also across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimflow.plans import catalog as C
from claimflow.plans.feeds import layouts_from_tables
from claimflow.session import read_table
from claimflow.sources.layout import STATUS, check_mixed_records
from claimflow.streaming import catalog as S
from claimflow.streaming.claims import current_monthly_paid, start_monthly_paid
from claimflow.streaming.ingest import FeedIngest, file_stream, read_ingested, start_feed_ingest
from tests.conftest import assert_same_rows


def _batch_outcomes(spark, sf_dir):
    checked = check_mixed_records(read_table(spark, sf_dir, "feed_records"),
                                  layouts_from_tables(spark, sf_dir))
    return [tuple(r) for r in checked.where(F.col(STATUS) != "skipped").select(
        "record_id", "feed", "file_name", (F.col(STATUS) == "accepted")).collect()]


def test_feed_stream_equals_batch(spark, sf_small):
    got = S.ingest_feed_stream(spark, sf_small)
    assert_same_rows([tuple(r) for r in got.collect()], _batch_outcomes(spark, sf_small),
                     "feed_stream_ingest")


def test_feed_stream_resumes_without_loss_or_duplicates(spark, sf_small, tmp_path):
    records = read_table(spark, sf_small, "feed_records")
    layouts = layouts_from_tables(spark, sf_small)
    files = [r.file_name for r in records.select("file_name").distinct().collect()]
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = records.schema
    # First delivery: half of the files; the stream stops; the rest arrive later.
    for i, name in enumerate(files):
        records.where(F.col("file_name") == name).coalesce(1).write.mode("overwrite") \
            .parquet(f"{src}/part{i}")
        if i == len(files) // 2:
            start_feed_ingest(file_stream(spark, f"{src}/*", schema, max_files_per_trigger=1),
                              layouts, out, ckpt).awaitTermination()
    start_feed_ingest(file_stream(spark, f"{src}/*", schema, max_files_per_trigger=1),
                      layouts, out, ckpt).awaitTermination()
    got = read_ingested(spark, out, "status")
    assert_same_rows([tuple(r) for r in got.collect()], _batch_outcomes(spark, sf_small), "resume")


def test_replayed_batch_is_idempotent(spark, sf_small, tmp_path):
    records = read_table(spark, sf_small, "feed_records")
    handler = FeedIngest(layouts_from_tables(spark, sf_small), str(tmp_path / "out"))
    handler(records, 0)
    handler(records, 0)
    got = read_ingested(spark, str(tmp_path / "out"), "status")
    assert got.count() == records.where(~F.col("value").rlike(r"\A[ \t\r\n]*\z")).count()


def test_monthly_paid_stream_equals_batch(spark, sf_small, tmp_path):
    lines = read_table(spark, sf_small, "medical_lines")
    halves = lines.randomSplit([0.5, 0.5], seed=7)
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, part in enumerate(halves):
        part.write.mode("overwrite").parquet(f"{src}/p{i}")
        start_monthly_paid(file_stream(spark, f"{src}/*", lines.schema), out, ckpt
                           ).awaitTermination()
    got = current_monthly_paid(spark, out)
    expected = (lines.where(F.col("rev_paid_date").isNotNull())
                .groupBy(F.trunc("rev_paid_date", "month").alias("m"), "ins_emp_group_id")
                .agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("rev_paid_amt").cast("double")),
                                                    F.lit(0.0))))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()],
                     "monthly")


def test_incremental_load_restarts_cleanly(spark, sf_small, tmp_path):
    from claimflow.plans.incremental import incremental_feed_load
    files = read_table(spark, sf_small, "feed_files")
    records = read_table(spark, sf_small, "feed_records")
    layouts = layouts_from_tables(spark, sf_small)
    state = str(tmp_path / "state")
    incremental_feed_load(files, records, layouts, state, max_files=2)
    log = incremental_feed_load(files, records, layouts, state)
    full = C.run_incremental_feed_load(spark, sf_small)
    assert_same_rows([tuple(r) for r in log.collect()], [tuple(r) for r in full.collect()], "log")
    for r in log.collect():
        assert r.records == r.accepted + r.rejected + r.skipped
    medical = spark.read.parquet(f"{state}/medical")
    assert medical.count() == medical.select("record_id").distinct().count()
    assert medical.count() == C.typed_medical_records(spark, sf_small).count()
