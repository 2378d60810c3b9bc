"""The command-line runner exposes every job and writes results where asked."""

from __future__ import annotations

import inspect

import pytest

from plantwatch import jobs
from plantwatch.__main__ import available_jobs, main


def test_every_job_is_runnable_by_name():
    names = available_jobs()
    public = [n for n, f in vars(jobs).items()
              if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
              and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]]
    assert set(names) == set(public) and len(names) >= 99


def test_runner_writes_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    main(["criticality_report", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == jobs.criticality_report(spark, small_dir).count()


def test_runner_leaves_an_existing_folder_alone(spark, small_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(Exception, match="already exists"):
        main(["row_count", small_dir, "--out", str(tmp_path)])
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize("job", ["incremental_silver_stream", "stream_dedup_observations"])
def test_stream_continues_from_its_store(spark, small_dir, tmp_path, job):
    store = str(tmp_path / "store")
    run = getattr(jobs, job)
    first = run(spark, small_dir, store).count()
    main([job, small_dir, "--store", store, "--rows", "1"])
    assert first == run(spark, small_dir, store).count() == run(spark, small_dir).count()
