"""Jobs write no more columns and copies of the feed than they need."""

import os

import pytest

from syncwright.plans import feed_jobs, repair_jobs, stream_jobs


@pytest.fixture
def folder(monkeypatch, scratch):
    for jobs in (feed_jobs, repair_jobs, stream_jobs):
        monkeypatch.setattr(jobs, "run_dir", lambda spark, job: f"{scratch}/{job}")
    return scratch


def test_a_retry_writes_one_verdict_and_keeps_quarantined_values(spark, data_dir, folder):
    repair_jobs.retry_failed_batches(spark, f"{data_dir}/sf0.001")
    written = [d for d, _, _ in os.walk(folder)]
    assert sum(d.endswith("/normalized") for d in written) == sum(d.endswith("/validated") for d in written) == 1
    assert "value" in spark.read.parquet(f"{folder}/retry_failed_batches/quarantined").columns


def test_a_revert_writes_only_what_updates_take(spark, data_dir, folder):
    repair_jobs.revert_feed_batch(spark, f"{data_dir}/sf0.001")
    assert not {"id_text", "value"} & {*spark.read.parquet(f"{folder}/revert_feed_batch/normalized").columns}


def test_a_new_change_log_is_written_once(spark, data_dir, folder):
    feed_jobs.id_update_history(spark, f"{data_dir}/sf0.001")
    assert os.path.isdir(f"{folder}/id_update_history/changes")
    assert not os.path.exists(f"{folder}/id_update_history/new_changes")
