"""Running NumPy code inside Spark tasks, on portions of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from toolcrib.llm.ragged import slice_by_size, run_bounds
from toolcrib.session import apply_defaults, set_conf_if_missing
from toolcrib.sources.files import HadoopFileSystem
from toolcrib.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 8 << 20
SUB_BATCH_BYTES = 1 << 20


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Once per session: bound the batches, and hand the library to the executors through the shared folder."""
    apply_defaults(spark)
    set_conf_if_missing(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files("toolcrib"), "toolcrib"):
            archive.writestr(name, source)
    files = HadoopFileSystem(spark)
    path = f"{new_scratch_path(spark, 'toolcrib')}.zip"
    files.write_bytes(path, content.getvalue())
    spark.sparkContext.addPyFile(files.uri(path))


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields lists of columns, each anything that Arrow makes an array of."""
    _prepare_session(rows.sparkSession)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = _get_function_name(work)
    return rows.mapInArrow(run, struct)


def _get_function_name(function: Callable) -> str:
    """What a step is called in query plans."""
    return getattr(function, "func", function).__name__


def split_batches(
    batches: Batches, column: str, budget: int = SUB_BATCH_BYTES
) -> Batches:
    """The same rows in batches that hold about ``budget`` bytes or elements of ``column``, or one longer value."""
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for portion in slice_by_size(
            length(batch[column]).fill_null(0).to_numpy() + 1, budget
        ):
            yield batch[portion]


def with_computed_columns(
    rows: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence],
    added: str,
    keep_input: bool = False,
    budget: int | None = SUB_BATCH_BYTES,
) -> DataFrame:
    """``rows`` with the ``added`` columns that ``compute`` derives from ``column``; they replace any namesakes.

    ``compute`` sees portions of about ``budget`` bytes or elements. Values of a fixed size need no budget.
    """
    new = StructType.fromDDL(added)
    rows = rows.drop(*set(new.names) - {column})
    kept = [at for at, name in enumerate(rows.columns) if keep_input or name != column]

    def work(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, column, budget) if budget else batches:
            yield [*batch.select(kept).columns, *compute(batch[column])]

    work.__name__ = _get_function_name(compute)
    return map_batches(
        rows, work, StructType([*(rows.schema[at] for at in kept), *new])
    )


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """The bounds of the groups in a batch that is sorted by the integer columns ``keys``."""
    return run_bounds(*[batch[key].to_numpy() for key in keys])


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Sorted rows in batches that split no group. Many small groups share a batch; none may be unbounded."""
    unfinished: list[pa.RecordBatch] = []
    for batch in batches:
        joined = pa.concat_batches([*unfinished, batch])
        last = int(group_bounds(joined, keys)[-2])
        if last:
            yield joined[:last]
        unfinished = [joined[last:]]
    yield from unfinished
