"""Streaming jobs end in the same table as their batch counterparts, also across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tessera.operators.dedup import latest_per_key
from tessera.plans import corpus, models, passengers, training
from tessera.streaming import jobs
from tessera.streaming.common import change_log_writer, compact_change_log, file_stream, read_change_log
from tests.compare import assert_same_rows
from tests.conftest import data_root

SF = "sf0.01"


def folder(name=SF):
    return os.path.join(data_root(), name)


def same(a, b):
    assert_same_rows(a.toPandas(), b.select(*a.columns).toPandas())


def test_passengers_upsert_equals_current(spark):
    same(jobs.passengers_stream_upsert(spark, folder()), passengers.passengers_current(spark, folder()))


def test_batch_log_monitor_equals_epoch_metrics(spark):
    same(jobs.batch_log_stream_monitor(spark, folder("odd")), training.epoch_metrics(spark, folder("odd")))


def test_corpus_stream_encode_equals_batch(spark):
    same(jobs.corpus_stream_encode(spark, folder()), corpus.corpus_encode_sequences(spark, folder()))


def test_upsert_survives_restart_and_late_old_versions(spark):
    """Correction files arrive before the original load; the stream is stopped and restarted."""
    table = pq.read_table(os.path.join(folder("odd"), "passengers.parquet"))
    files = sorted(set(table.column("source_file").to_pylist()), reverse=True)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="upsert-")
    schema = spark.read.parquet(os.path.join(folder("odd"), "passengers.parquet")).schema

    def arrive(i, name):
        part = table.filter(pc.equal(table.column("source_file"), name))
        pq.write_table(part, os.path.join(landing, f"part-{i:03d}.parquet"))

    half = len(files) // 2 or 1
    for i, name in enumerate(files[:half]):
        arrive(i, name)
    stream = file_stream(spark, landing, "*.parquet", schema, max_files_per_trigger=1)
    jobs.passengers_upsert_stream(stream, f"{work}/changes", f"{work}/checkpoint")
    for i, name in enumerate(files[half:], start=half):
        arrive(i, name)
    stream = file_stream(spark, landing, "*.parquet", schema, max_files_per_trigger=1)
    jobs.passengers_upsert_stream(stream, f"{work}/changes", f"{work}/checkpoint")
    got = compact_change_log(spark, f"{work}/changes", schema, ["PassengerId"])
    raw = spark.read.parquet(os.path.join(folder("odd"), "passengers.parquet"))
    same(got, latest_per_key(raw, "PassengerId", "loaded_at"))


def test_stream_reads_tables_stored_as_folders(spark, tmp_path):
    """A table of part files, with records far later than the newest ones (made up for the test)."""
    scores = spark.read.parquet(f"{folder()}/model_scores.parquet")
    late = scores.limit(50).selectExpr("score_id + 1000000000 AS score_id", "* EXCEPT (score_id, scored_at)",
                                       "scored_at - INTERVAL 5 DAYS AS scored_at").select(*scores.columns)
    scores.union(late).repartition(3).write.parquet(str(tmp_path / "model_scores.parquet"))
    got = jobs.scores_stream_ingest(spark, str(tmp_path))
    assert got.count() == scores.select("score_id").distinct().count() + late.select("score_id").distinct().count()


def test_half_written_batches_do_not_count(spark, tmp_path):
    write = change_log_writer(str(tmp_path / "log"))
    write(spark.range(100), 0)
    spark.range(10).write.parquet(str(tmp_path / "log/batch_id=0/sink_attempt=a0"))  # stopped before the end
    assert read_change_log(spark, str(tmp_path / "log"), spark.range(1).schema).count() == 100


def test_survival_scores_follow_corrections_and_restarts(spark, tmp_path):
    """Files arrive in two goes, the newest first, and predictions equal those of the batch job."""
    run, test = models.fit_survival_split(spark, folder(), str(tmp_path / "run"))
    rows = spark.read.parquet(os.path.join(folder(), "passengers.parquet"))
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "changes", "checkpoint"))
    middle = rows.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    for late in (False, True):
        rows.where((F.col("loaded_at") < middle) == late).coalesce(1).write.mode("append").parquet(landing)
        stream = file_stream(spark, landing, "*.parquet", rows.schema, 1)
        jobs.survival_scores_stream(stream, models.load_survival(spark, str(tmp_path / "run")), out, checkpoint)
    got = compact_change_log(spark, out, jobs.SURVIVAL_SCHEMA, ["PassengerId"])
    same(got, run.predict(passengers.load_current(spark, folder()), ("loaded_at",)))
    same(got.join(test.select("PassengerId"), "PassengerId").drop("loaded_at"), run.predict(test, ()))
