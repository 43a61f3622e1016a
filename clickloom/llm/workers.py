"""Utilities for running NumPy code on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import groupby, pairwise
from operator import itemgetter
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm import arrays
from clickloom.llm.rows import with_struct_fields
from clickloom.scratch import create_scratch_folder
from clickloom.session import filter_unset_settings

MEGABYTE = 1 << 20
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * MEGABYTE)}
_prepared_contexts: WeakSet[SparkContext] = WeakSet()

Columns = Sequence[np.ndarray | pa.Array | list]


def add_columns(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[..., Columns],
    input_cols: Sequence[Column],
    batch_size: int = MEGABYTE,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `func` to `input_cols` as Arrow arrays.

    Only the input columns are serialized to Python. Each call receives a batch of whole rows whose
    first input column totals about `batch_size` bytes or elements.
    """
    prepare_executors(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(*chunk), schema)
            for chunk in _iter_batches(columns, batch_size)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return with_struct_fields(
        df, F.arrow_udf(compute_batch, StructType.fromDDL(schema_ddl))(*input_cols)
    )


def map_batches(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[..., Iterable[Columns]],
    batch_size: int = MEGABYTE,
) -> DataFrame:
    """Apply `func` to all columns of each batch and return the rows it yields."""
    prepare_executors(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_batches(batch.columns, batch_size):
                yield from (
                    _to_record_batch(columns, schema) for columns in func(*chunk)
                )

    return df.mapInArrow(compute_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema_ddl: str,
    func: Callable[[pa.Table], Iterable[Columns]],
) -> DataFrame:
    """Apply `func` to each group and return the rows it yields. Each group must fit in memory."""
    return map_prepartitioned_groups(df.repartition(*keys), keys, schema_ddl, func)


def map_prepartitioned_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema_ddl: str,
    func: Callable[[pa.Table], Iterable[Columns]],
) -> DataFrame:
    """Like `map_groups`, for a DataFrame that is already partitioned by `keys`.

    In Spark 4.1, every `applyInArrow` task leaks about 40 KB of off-heap memory per input column
    until its executor exits, so memory would grow with the corpus. `mapInArrow` frees its buffers.
    """
    prepare_executors(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in _iter_key_runs(batch, keys))
        for _, group_runs in groupby(runs, itemgetter(0)):
            group = pa.Table.from_batches([chunk for _, chunk in group_runs])
            yield from (_to_record_batch(columns, schema) for columns in func(group))

    return df.sortWithinPartitions(*keys).mapInArrow(compute_partition, schema_ddl)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    for key, value in filter_unset_settings(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)
    if spark.sparkContext in _prepared_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_to_archive(archive, files("clickloom"), "clickloom")
    folder = create_scratch_folder(spark, "code")
    spark.sparkContext.addPyFile(
        folder.add_file(f"{folder.name}.zip", buffer.getvalue())
    )
    _prepared_contexts.add(spark.sparkContext)


def _add_to_archive(archive: zipfile.ZipFile, entry: Traversable, path: str) -> None:
    if entry.is_dir():
        for child in entry.iterdir():
            _add_to_archive(archive, child, f"{path}/{child.name}")
    elif path.endswith(".py"):
        archive.writestr(path, entry.read_bytes())


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def _iter_key_runs(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    codes = (batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys)
    for start, end in pairwise(arrays.find_run_offsets(*codes).tolist()):
        yield [batch[key][start].as_py() for key in keys], batch[start:end]


def _iter_batches(
    columns: Sequence[pa.Array], batch_size: int
) -> Iterator[list[pa.Array]]:
    for batch_slice in arrays.batch_slices(arrays.get_lengths(columns[0]), batch_size):
        yield [column[batch_slice] for column in columns]
