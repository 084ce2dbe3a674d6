"""The session helper and the shared output folder."""

from __future__ import annotations

from farebox.plans.workspace import job_dir, shared_dir
from farebox.session import get_session


def test_active_session_is_kept_as_it_is(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert get_session("another name", {"spark.sql.shuffle.partitions": "3"}) is spark
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_job_folders_are_new_per_run(spark):
    first, second = job_dir(spark, "daily"), job_dir(spark, "daily")
    assert first != second and first.startswith(shared_dir(spark) + "/farebox/daily/")
