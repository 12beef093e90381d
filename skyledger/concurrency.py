"""Run independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def meanwhile(
    spark: SparkSession, job: Callable[..., object], *arguments: object
) -> Iterator[None]:
    """Run `job(*arguments)` on a background thread, in the caller's job group, while the `with` block executes.

    The job and the block must not write to the same table. The context exits only when both have finished, so no write
    is still in progress after an error. If both fail, the block's exception is raised.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job), *arguments)
        yield
        future.result()
