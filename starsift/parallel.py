"""Concurrent execution of independent Spark actions."""

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

logger = logging.getLogger(__name__)


class StepsFailed(RuntimeError):
    """Raised after all steps finish if any failed; ``failures`` maps each to its exception."""

    def __init__(self, failures: Mapping[object, Exception]):
        super().__init__(f"failed: {', '.join(map(str, failures))}")
        self.failures = dict(failures)


def run_in_parallel(
    spark: SparkSession, names: Collection[Name], step: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Call ``step`` for all names concurrently, so small steps use cores large ones leave idle.

    A failure does not cancel other steps. All failures, including those of nested steps, are raised
    together at the end.
    """
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {name: pool.submit(wrap_thread_target(step), name) for name in names}
    results, failures = {}, {}
    for name, future in futures.items():
        try:
            results[name] = future.result()
        except StepsFailed as nested_error:
            failures |= nested_error.failures
        except Exception as error:
            logger.exception("%s failed", name)
            failures[name] = error
    if failures:
        raise StepsFailed(failures) from next(iter(failures.values()))
    return results
