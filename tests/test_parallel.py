"""Tests that concurrent jobs are isolated from each other."""

from functools import partial
from threading import Barrier

from blotter.parallel import run_concurrently


def test_each_job_inherits_an_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=30)

    def run_job(name):
        inherited_owner = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited_owner, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(spark, *(partial(run_job, name) for name in "abc"))
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [("caller", name) for name in "abc"]
