"""Limit the memory usage of Python workers, including when they are reused across many jobs."""

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_GROUP_BYTES = 32 * 2**20


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Limit an Arrow function's batch size and release its memory to the OS when it finishes.

    Spark keeps idle workers of each type, and each would otherwise retain its peak memory. The
    batch size is a session-level config and is not overridden if the user has already set it.
    """
    conf = SparkSession.active().conf
    conf.set(
        _ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, str(_BATCH_BYTES))
    )

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        has_output = False
        for result in task(batches):
            has_output = True
            yield result
        if has_output:
            _release_memory()

    return wrapper


def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield size-bounded groups of batches, for operations that benefit from larger inputs."""
    group = []
    for batch in batches:
        group.append(batch)
        if sum(member.nbytes for member in group) >= _GROUP_BYTES:
            yield group
            group = []
    if group:
        yield group


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
