"""Result tables: Parquet directories with a completion marker.

A table is an ordinary Parquet directory that any tool can read. A small marker file next to the data stores
the schema and a *stamp*, a version string identifying the inputs or the update that the data reflects. The marker
is written last, so partial output from an interrupted job is never mistaken for a complete result. A directory that
the library did not create is never overwritten.
"""

import uuid
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loantide.errors import LoantideError
from loantide.sources.filesystem import Location


class PartitionProfile(Enum):
    """The number and size of a table's partitions, which determine how rows are repartitioned before a write.

    Attributes:
        LARGE: Many partitions that grow with the loan book. Spark sizes tasks by data volume and splits large ones.
        SMALL: Many partitions that don't grow with the loan book. They are written using half of the cores.
        FEW: Few enough partitions that every task can write its own files to each, without a shuffle.
    """

    LARGE = auto()
    SMALL = auto()
    FEW = auto()


@dataclass(frozen=True)
class Table:
    """A result table stored as Parquet.

    Attributes:
        location: The table directory.
        partition_by: The partition column, if any.
        partitions: The expected number and size of the partitions.
    """

    location: Location
    partition_by: str | None = None
    partitions: PartitionProfile = PartitionProfile.LARGE

    def stamp(self) -> str | None:
        """Return the version stamp of the last completed write, or ``None`` if there is none."""
        return self._marker.read_json().get("stamp")

    def exists(self) -> bool:
        return self.stamp() is not None

    def read(self) -> DataFrame:
        """Read the table, preserving the column order it was written with."""
        schema = self._schema()
        df = self.location.spark.read.schema(schema).parquet(self.location.path)
        return df.select(schema.names) if self.partition_by else df

    def replace(self, df: DataFrame, stamp: str = "") -> None:
        """Overwrite the whole table with ``df``."""
        self.location.claim()
        if self._marker.exists():
            self._marker.write_json({})
        self._write(df, stamp, "static")

    def replace_partitions(self, df: DataFrame, stamp: str = "") -> None:
        """Overwrite the partitions present in ``df``, leaving the files of all others untouched.

        Retrying the call repairs an interrupted write, provided that ``df`` can be recomputed.
        Use :meth:`revise` if it is derived from the table itself.
        """
        self.location.claim()
        self._write(df, stamp, "dynamic")

    def revise(self, df: DataFrame, stamp: str | None = None) -> None:
        """Overwrite partitions, or all of an unpartitioned table, with rows derived from their current contents.

        The rows are first written to a sibling staging table. If the job stops during the overwrite,
        :meth:`recover` completes it from the staged copy, so existing rows are never lost. A table updated
        with this method must not be modified in any other way.
        """
        stamp = stamp or uuid.uuid4().hex
        if self.exists():
            self._revision.replace(df, stamp)
            df = self._revision.read()
        self.replace_partitions(df, stamp)

    def recover(self) -> None:
        """Complete an interrupted :meth:`revise`. Call this before reading rows to revise."""
        staged_stamp = self._revision.stamp()
        if staged_stamp is not None and staged_stamp != self.stamp():
            self.replace_partitions(self._revision.read(), staged_stamp)

    @property
    def _revision(self) -> "Table":
        return Table(self.location.sibling(".revision"))

    @property
    def _marker(self) -> Location:
        return self.location / "_COMPLETE.json"

    def _schema(self) -> StructType:
        marker = self._marker.read_json()
        if not marker:
            raise LoantideError(f"{self.location.path} holds no finished table")
        return StructType.fromJson(marker["schema"])

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        if self.partitions is PartitionProfile.LARGE:
            return df.hint("rebalance", self.partition_by)
        if self.partitions is PartitionProfile.SMALL:
            # A single task would spend seconds just opening files; using every core would starve concurrent jobs.
            return df.repartition(
                (df.sparkSession.sparkContext.defaultParallelism + 1) // 2,
                self.partition_by,
            )
        return df

    def _write(self, df: DataFrame, stamp: str, overwrite_mode: str) -> None:
        writer = (
            self._dealt_out(df).write.partitionBy(self.partition_by)
            if self.partition_by
            else df.write
        )
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.location.path)
        marker = {"stamp": stamp, "schema": df.schema.toNullable().jsonValue()}
        # Skip unchanged markers: an interrupted rewrite could make a table with years of history appear missing.
        if self._marker.read_json() != marker:
            self._marker.write_json(marker)
