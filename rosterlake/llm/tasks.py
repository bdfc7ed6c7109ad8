"""Helpers for running Python in Spark tasks on size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size to a few slices, unless the session already configures it.

    A default batch of texts is tens of megabytes. The executor and the Python worker each hold
    several off-heap copies of it, and neither releases that memory.
    """
    if _ARROW_BATCH_BYTES_KEY not in spark.conf.getAll:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 3 * SLICE_BYTES)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``values``, each a single row or at most ``SLICE_BYTES``."""
    if len(values) <= 1 or values.nbytes <= SLICE_BYTES:
        yield values
    else:
        yield from iter_slices(values[: len(values) // 2])
        yield from iter_slices(values[len(values) // 2 :])


def map_slices(
    column: Column,
    return_type: str,
    make_mapper: Callable[[], Callable[[pa.Array], Sequence]],
) -> Column:
    """Apply an Arrow UDF to ``column`` slice by slice, producing a column of ``return_type``.

    ``make_mapper`` runs once per task and returns a function mapping a slice to one value per row.
    """
    use_small_batches(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.array(mapper(batch_slice), arrow_type)

    return F.arrow_udf(apply, return_type)(column)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    text: Column | str, return_type: str, func: Callable[[bytes], object]
) -> Column:
    """Apply ``func`` to each text after encoding it with :func:`to_utf8_bytes`."""
    return map_slices(
        to_utf8_bytes(text),
        return_type,
        lambda: lambda texts: list(map(func, texts.to_pylist())),
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with equal integer ``keys`` columns."""
    buffered: list[pa.RecordBatch] = []
    buffered_key = None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1,
        ]
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            key = key_values[start].tolist()
            if buffered and key != buffered_key:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, stop - start))
            buffered_key = key
    if buffered:
        yield pa.Table.from_batches(buffered)
