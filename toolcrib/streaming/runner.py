"""Read a table as a stream and apply each micro-batch exactly once."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from toolcrib.model.schemas import get_schema_ddl
from toolcrib.session import set_conf_if_missing
from toolcrib.sources.files import HadoopFileSystem
from toolcrib.sources.formats import read_files, stream_files, write_files
from toolcrib.sources.publication import Draft, Publication
from toolcrib.sources.scratch import scratch_table, unique_name
from toolcrib.sources.tables import Source, Tables

# Split a backlog into this many batches, or more if they would exceed MAX_FILES_PER_BATCH.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

# Without a watermark, state outgrows the heap, so keep it on disk in RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamSource:
    """Exposes selected table columns as the streaming DataFrame ``rows``, for a job that publishes to ``target``.

    A plain directory is streamed in place. Spark cannot stream a single file, or a published table whose directories
    are added and removed, so their new rows are copied to a staging directory next to the job's output and streamed
    from there.
    """

    def __init__(
        self,
        source: Source,
        table: str,
        columns: Sequence[str],
        target: Publication,
        files_per_batch: int | None,
    ):
        self._source = source
        self._table = table
        self._columns = columns
        self._target = target
        self._files = HadoopFileSystem(target.spark)
        set_conf_if_missing(target.spark, STATE_SETTINGS)
        (input_path, *_), file_format, publication = Tables(
            target.spark, source
        ).locate(table)
        self._inbox = None
        if publication or not self._files.is_folder(input_path):
            self._inbox = f"{target.location}/{table}_deliveries"
            input_path = f"{self._inbox}/after-*"
            file_format = "parquet"
            self._deliver()
        if files_per_batch is None:
            backlog_size = self._files.count(f"{input_path}/[^_.]*")
            files_per_batch = min(
                math.ceil(backlog_size / BACKLOG_BATCHES) or MAX_FILES_PER_BATCH,
                MAX_FILES_PER_BATCH,
            )
        input_stream = stream_files(
            target.spark,
            input_path,
            file_format,
            get_schema_ddl(table),
            files_per_batch,
        )
        self.rows = input_stream.select(*columns)

    def _deliver(self) -> None:
        """Stage the rows added since the last copy, in a directory named after the table's current state.

        Appended directories are copied directly. If the table was rewritten, it is diffed against the staged rows.
        """
        spark, fs = self._target.spark, self._files
        paths, file_format, publication = Tables(spark, self._source).locate(
            self._table
        )
        fingerprints = [
            path.removeprefix(publication.location) if publication else fs.stamp(path)
            for path in paths
        ]
        staging_paths = [
            f"{self._inbox}/after-{uuid.uuid5(uuid.NAMESPACE_URL, fp).hex}"
            for fp in fingerprints
        ]
        num_staged = next(
            (
                count
                for count in range(len(paths), 0, -1)
                if fs.exists(staging_paths[count - 1])
            ),
            0,
        )
        if num_staged == len(paths):
            return
        new_rows = read_files(
            spark, paths[num_staged:], file_format, get_schema_ddl(self._table)
        ).select(*self._columns)
        if not num_staged and fs.matches(f"{self._inbox}/after-*"):
            new_rows = new_rows.exceptAll(
                read_files(
                    spark, [f"{self._inbox}/after-*"], "parquet", new_rows.schema
                )
            )
        temp_path = f"{self._inbox}/{unique_name('pending')}"
        write_files(
            new_rows.repartition(
                BACKLOG_BATCHES * spark.sparkContext.defaultParallelism
            ),
            temp_path,
        )
        fs.rename_if_free(temp_path, staging_paths[-1])

    def run(
        self,
        stream: DataFrame,
        name: str,
        apply_batch: Callable[[Draft, DataFrame], None],
        poll_seconds: int | None,
    ) -> None:
        """Process available data in a ``stream`` derived from ``rows``, then stop unless ``poll_seconds`` is set.

        The output of ``apply_batch`` is published with the batch ID. If the job stops after publishing but before
        Spark commits the batch, the batch is replayed, which only rebuilds the streaming state.

        Spark disables adaptive query execution in a stateful stream's session. Each batch is therefore passed as a
        scratch table in the job's own session, where its size is known and skewed joins are split.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_table(batch, name, self._target.spark) as materialized_batch:
                if batch_id > self._target.manifest.progress.get(name, -1):
                    with self._target.draft(**{name: batch_id}) as draft:
                        apply_batch(draft, materialized_batch)

        trigger = (
            {"availableNow": True}
            if poll_seconds is None
            else {"processingTime": f"{poll_seconds} seconds"}
        )
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option(
                "checkpointLocation", f"{self._target.location}/_checkpoints/{name}"
            )
            .trigger(**trigger)
            .start()
        )
        try:
            while (
                poll_seconds
                and self._inbox
                and not query.awaitTermination(poll_seconds)
            ):
                self._deliver()
            query.awaitTermination()
        finally:
            query.stop()
