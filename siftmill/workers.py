"""Run the library's Python functions on executors over Arrow batches."""

from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame

from siftmill.workspace import ship_library

Batches = Iterator[pa.RecordBatch]

_STUCK_SECONDS = 0.25
_RELIEF_BYTES = 2**22


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: map_without_deadlock(func, batches), schema)


def map_without_deadlock(
    func: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Yield from ``func(batches)``, prefetching input whenever writing a result blocks.

    The JVM sends input as fast as the worker's socket accepts it. When that buffer is full, some
    Linux kernels also drop the ACKs for the worker's output, and the two sides deadlock. Reading
    more input unblocks them. The timeout before each prefetch grows with the amount buffered, so
    a consumer that is merely slow cannot exhaust memory.
    """
    buffer: deque[pa.RecordBatch] = deque()

    def prefetch(num_bytes: int) -> bool:
        for batch in batches:
            buffer.append(batch)
            if (num_bytes := num_bytes - batch.get_total_buffer_size()) <= 0:
                return True
        return False

    def iter_input() -> Batches:
        while buffer or prefetch(0):
            yield buffer.popleft()

    def get_timeout() -> float:
        buffered_bytes = sum(batch.get_total_buffer_size() for batch in buffer)
        return _STUCK_SECONDS * (1 + buffered_bytes / _RELIEF_BYTES)

    def prefetch_while_blocked(result_sent: Event) -> None:
        while not result_sent.wait(get_timeout()) and prefetch(_RELIEF_BYTES):
            pass

    with ThreadPoolExecutor(max_workers=1) as pool:
        for result in func(iter_input()):
            prefetch_future = pool.submit(
                prefetch_while_blocked, result_sent := Event()
            )
            try:
                yield result
            finally:
                result_sent.set()
                prefetch_future.result()
