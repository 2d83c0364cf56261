"""Working space in the folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive a lost executor,
later steps read only the columns they need, and Spark knows their true size when it picks a join.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from toolcrib.errors import InvalidOptionError
from toolcrib.session import is_local_mode
from toolcrib.sources.files import HadoopFileSystem

_lock = threading.RLock()
_local_folders: dict[str, str] = {}
_scratch_folders: dict[str, str] = {}


def unique_name(label: str) -> str:
    """Return a unique folder name prefixed with ``label``."""
    return f"{label}-{uuid.uuid4().hex[:16]}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise InvalidOptionError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _lock:
        if sc.applicationId not in _local_folders:
            _local_folders[sc.applicationId] = tempfile.mkdtemp(prefix="toolcrib-")
        return _local_folders[sc.applicationId]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on application exit."""
    shared_folder = get_shared_folder(spark)
    with _lock:
        if shared_folder not in _scratch_folders:
            folder = f"{shared_folder}/{unique_name('scratch')}"
            HadoopFileSystem(spark).make_temporary_folder(folder)
            _scratch_folders[shared_folder] = folder
        return f"{_scratch_folders[shared_folder]}/{unique_name(label)}"


def _written(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, truncating the lineage."""
    return _written(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_table(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the block exits. Reads with the ``reader`` session, if given."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _written(rows, path, reader)
    finally:
        HadoopFileSystem(rows.sparkSession).remove_folder(path)


class IterationCheckpointer:
    """Checkpoints loop state to scratch tables. Saving an iteration deletes this instance's previous checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._latest: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        previous_path, self._latest = self._latest, new_scratch_path(
            rows.sparkSession, self._label
        )
        checkpointed = _written(rows, self._latest)
        if previous_path:
            HadoopFileSystem(rows.sparkSession).remove_folder(previous_path)
        return checkpointed
