"""An output directory and the catalog namespace in which its tables are registered."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import get_file_system, unique_folder_path
from tillhouse.storage.markers import Markers

log = logging.getLogger(__name__)


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[\w-]+(\.\w+)?", name):
        raise ValueError(
            f"{name!r} is no plain name of letters, digits, dashes and underscores"
        )
    return name


@dataclass
class Warehouse:
    """Stores catalog tables, which are read by name, and intermediate datasets passed between stages."""

    spark: SparkSession
    folder: str
    namespace: str = "shop"
    _published: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        # Qualify the path, since the catalog and the writers resolve relative paths differently.
        fs, path = get_file_system(self.spark, self.folder)
        self.folder = fs.makeQualified(path).toString()

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the shared directory for a job that was not given one."""
        path = unique_folder_path(spark, label)
        log.info("no warehouse was given, so a new one is started in %s", path)
        return cls(spark, path, path.rpartition("/")[2])

    def annex(self, name: str) -> Warehouse:
        """Return a nested warehouse with its own directory and namespace, so names do not collide with this one's."""
        return Warehouse(self.spark, self.path(name), f"{self.namespace}_{name}")

    def path(self, name: str) -> str:
        """Return the full path of ``name``, such as 'raw/users'. Names are validated to prevent path traversal."""
        return "/".join(
            [self.folder.rstrip("/"), *map(_validate_name, name.split("/"))]
        )

    def dataset(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet dataset."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def replace_dataset(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a dataset with ``df`` and return the stored data."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return self.dataset(name, df.schema).select(*df.columns)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the dataset partitions present in ``df``.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        """
        writer = df.hint("rebalance", partition_by).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_by
        ).parquet(self.path(name))

    def replace_partition(
        self, name: str, df: DataFrame, partition_by: str, value: str
    ) -> None:
        """Overwrite one dataset partition with the matching rows of ``df``, even if there are none."""
        partition_df = df.filter(df[partition_by] == value).drop(partition_by)
        partition_df.write.mode("overwrite").parquet(
            f"{self.path(name)}/{_validate_name(partition_by)}={_validate_name(value)}"
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table has at least one committed load."""
        return bool(self._loads(name).names())

    def table(self, name: str) -> DataFrame:
        """Read a table by name, repairing its catalog entry if it is missing or stale."""
        load_numbers = self._loads(name).numbers()
        if not load_numbers:
            raise LookupError(f"table {name} has not been loaded into {self.folder}")
        if self._published.get(name) != load_numbers[-1]:
            self._publish(
                name,
                load_numbers[-1],
                self.spark.read.parquet(self._location(name, load_numbers[-1])).schema,
            )
        return self.spark.table(f"{self.namespace}.{name}")

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored data.

        Loads alternate between two directories and the catalog is updated only after the write, so
        readers never see a partially written table and ``df`` may be derived from the table itself.
        """
        load_markers = self._loads(name)
        load_no = max(load_markers.numbers(), default=0) + 1
        df.write.mode("overwrite").parquet(self._location(name, load_no))
        load_markers.add(load_no)
        self._publish(name, load_no, df.schema)
        return self.table(name)

    def _loads(self, name: str) -> Markers:
        return Markers(self.spark, self.path(f"tables/{name}/_loads"))

    def _location(self, name: str, load_no: int) -> str:
        return self.path(f"tables/{name}/{'odd' if load_no % 2 else 'even'}_load")

    def _publish(self, name: str, load_no: int, schema: StructType) -> None:
        """Point the table's catalog entry at the location of load ``load_no``."""
        spark = self.spark
        table = f"{_validate_name(self.namespace)}.{name}"
        location = self._location(name, load_no)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION :folder",
            {"folder": self.path("tables")},
        )
        exists = spark.catalog.tableExists(table)
        if exists and spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and was not made by this warehouse")
        if exists and spark.table(table).schema.simpleString() == schema.simpleString():
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION :location", {"location": location}
            )
        else:
            if exists:
                spark.sql(f"DROP TABLE {table}")
            spark.catalog.createTable(
                table, path=location, source="parquet", schema=schema
            )
        self._published[name] = load_no
