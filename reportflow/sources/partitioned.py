"""Partitioned tables that let each batch read and write only the affected partitions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reportflow.runtime.location import Location
from reportflow.runtime.session import temporary_settings
from reportflow.sources.stored import VersionedTableFolder

_PARTITION_COLUMN = "part"
# File-open overhead dominates for small partitions, so write even small batches on all cores.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


class PartitionedTable(VersionedTableFolder):
    """A table partitioned by ``partition_expr``: a non-null, low-cardinality date or number, such as the month.

    Each write creates a subfolder for every partition in its data and leaves other partitions unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column,
    ):
        super().__init__(spark, path, schema)
        self._partition = partition_expr.alias(_PARTITION_COLUMN)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df`` as strings."""
        partitions_df = df.select(self._partition).distinct()
        return {
            row[0]
            for row in partitions_df.select(
                partitions_df[_PARTITION_COLUMN].cast("string")
            ).collect()
        }

    def read(
        self, partitions: Collection[str] | None = None, *, since: str = ""
    ) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all) from ``since`` onward, pruning all others."""
        folders, overwritten = [], set()
        for version_folder in self._complete_writes():
            names = Location(self.spark, version_folder).children()
            available = {
                name.removeprefix(f"{_PARTITION_COLUMN}=")
                for name in names
                if name.startswith(f"{_PARTITION_COLUMN}=")
            } - overwritten
            selected = (
                available if partitions is None else available.intersection(partitions)
            )
            folders += [
                f"{version_folder}/{_PARTITION_COLUMN}={part}"
                for part in sorted(selected)
                if part >= since
            ]
            if version_folder.endswith("full"):
                overwritten |= available
        return self._scan(*folders)

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write_parted(df, "full")

    def append(self, df: DataFrame) -> None:
        """Append the rows of ``df`` to their partitions."""
        self._write_parted(df, "changes")

    def _write_parted(self, df: DataFrame, write_type: str) -> None:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        rebalanced_df = df.select(*self.schema.names, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        with temporary_settings(df.sparkSession, _MAX_PARALLELISM_CONF):
            self._write(rebalanced_df, write_type, _PARTITION_COLUMN)
