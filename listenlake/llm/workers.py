"""Session setup and Arrow helpers for operators that run Python code on executors."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from listenlake.workers import ship_package

BATCH_BYTES = 2 << 20

Tables = TypeVar("Tables")


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and limit the session's Arrow batch size in bytes.

    Text lengths vary by orders of magnitude, so a row limit does not bound memory use. With a byte
    limit, a task's arrays take a small multiple of `BATCH_BYTES` plus its longest text.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    ship_package(spark)


def udf_with_tables(
    build_tables: Callable[[], Tables],
    process_batch: Callable[[Tables, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF whose large lookup tables are built per task and released afterwards.

    Spark reuses Python workers, so tables cached in a worker would accumulate across stages.
    """

    @arrow_udf(return_type)
    def run_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = None
        for batch in batches:
            tables = build_tables() if tables is None else tables
            yield process_batch(tables, batch)
        pa.default_memory_pool().release_unused()

    return run_task


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's concatenated bytes and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
