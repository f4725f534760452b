"""Run a job's independent writes concurrently to keep the cluster busy during query planning and commits."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Submit = Callable[..., Future]


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Submit]:
    """Yield ``submit(func, *args, **kwargs)``, which runs ``func`` in a thread that inherits the caller's job group.

    On exit, wait for all submitted calls and re-raise the first failure.
    """
    futures: list[Future] = []

    def submit(func: Callable, /, *args, **kwargs) -> Future:
        futures.append(
            pool.submit(inheritable_thread_target(spark)(func), *args, **kwargs)
        )
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()
