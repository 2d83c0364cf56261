"""Streaming upserts into a published table, rewriting only the partitions affected by each batch."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from toolcrib.sources.constants import create_local_dataframe
from toolcrib.sources.publication import Draft, Publication


def to_day_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to the number of days since the Unix epoch."""
    return F.unix_date(F.to_date(timestamp))


def collect_partition_values(df: DataFrame, partition: Column) -> set[int]:
    """Collect the distinct partition values of ``df``. The result size is bounded by the table's partition count."""
    return {value for (value,) in df.select(partition).distinct().collect()}


@dataclass(frozen=True)
class KeyedTable:
    """The table ``name``, with one row per ``key``, partitioned by the integer expression ``partition``.

    It is a regular table in its publication and is up to date after every batch.
    """

    target: Publication
    name: str
    key: Sequence[str]
    schema: StructType | str
    partition: Column

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table as of the last published batch. If ``partitions`` is given, scan only their files."""
        if self.name not in self.target or not self.target.paths(self.name, partitions):
            return create_local_dataframe(self.target.spark, [], self.schema)
        return self.target.read(self.name, partitions)

    def upsert(
        self, draft: Draft, updates: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``updates`` and remove ``deleted``. To change a key's partition, pass its old row in ``deleted``."""
        changes = updates if deleted is None else updates.unionByName(deleted)
        if affected_partitions := collect_partition_values(changes, self.partition):
            unchanged = self.read(affected_partitions).join(
                changes.select(*self.key), list(self.key), "left_anti"
            )
            draft.replace_partitions(
                self.name,
                updates.unionByName(unchanged),
                self.partition,
                affected_partitions,
            )

    def published(self) -> DataFrame:
        """Return the published table, publishing an empty one if no batch has written to it."""
        return (
            self.read()
            if self.name in self.target
            else self.target.publish(self.name, self.read())
        )
