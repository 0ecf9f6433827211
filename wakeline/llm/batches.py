"""Helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wakeline.llm.documents import text_or_empty
from wakeline.workspace import set_default_conf

PORTION_BYTES = 2**20

# Spark's default batch size suits short values. With documents, the JVM and Python sides of every worker
# would each buffer several 64 MB batches.
BATCH_BYTES = "4m"


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        slice(*bounds)
        for bounds in pairwise([0, *starts.tolist(), len(values)])
        if len(values)
    )


def split_by_size(sizes: Sequence[int] | np.ndarray) -> Iterator[slice]:
    """Yield slices that each cover about ``PORTION_BYTES`` of text, plus at most one oversized text."""
    return iter_equal_runs(np.cumsum(sizes, dtype=np.int64) // PORTION_BYTES)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each key value with its batch slices. The input must be sorted by the integer column ``key``."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch.column(key).to_numpy()
            for run in iter_equal_runs(keys):
                yield int(keys[run.start]), batch[run]

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def prepare_for_python_workers(rows: DataFrame) -> DataFrame:
    """Sanitize ``text`` for Python workers, replacing nulls with empty strings and invalid UTF-8 with U+FFFD.

    Also lowers the session's Arrow batch size, unless it is already configured.
    """
    set_default_conf(
        rows.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    return rows.withColumn("text", F.make_valid_utf8(text_or_empty()))


def map_texts(rows: DataFrame, func: Callable[[str], tuple], columns: str) -> DataFrame:
    """Apply ``func`` to each text and replace the ``text`` column with the resulting ``columns``."""
    return map_text_batches(rows, partial(map, func), columns)


def map_text_batches(
    rows: DataFrame, func: Callable[[list[str]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Like ``map_texts``, but ``func`` takes a batch of texts and returns one tuple per text."""
    added_schema = StructType.fromDDL(columns)
    schema = StructType([*rows.drop("text").schema, *added_schema])
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_by_size(
                pc.binary_length(batch.column("text")).to_numpy()
            ):
                chunk = batch[row_slice]
                values = zip(*func(chunk.column("text").to_pylist()), strict=True)
                yield pa.record_batch(
                    [
                        *chunk.drop_columns("text").columns,
                        *map(pa.array, values, arrow_types),
                    ],
                    schema.names,
                )

    return prepare_for_python_workers(rows).mapInArrow(process_batches, schema)
