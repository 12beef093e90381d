"""Tests for running jobs concurrently."""

from threading import Barrier, Event

import pytest

from skyledger.concurrency import meanwhile


def test_background_job_runs_concurrently_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)
    observed = []

    def job():
        barrier.wait()
        observed.append(sc.getLocalProperty("trial"))

    sc.setLocalProperty("trial", "inherited")
    with meanwhile(spark, job):
        barrier.wait()
    assert observed == ["inherited"]


def test_background_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, divmod, 1, 0):
        pass


def test_waits_for_background_job_when_block_raises(spark):
    completed = []
    with pytest.raises(KeyError), meanwhile(
        spark, lambda: completed.append(Event().wait(0.2))
    ):
        raise KeyError
    assert len(completed) == 1
