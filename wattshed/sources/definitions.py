"""Definitions of stored tables: schema, key, constraints and partition layout."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from wattshed.functions.times import DAY, HOUR, bucket_index, utc_day

DAY_PARTITION = "utc_date"
HOUR_PARTITION = "utc_hour"
BUCKET_PARTITION = "key_bucket"
ORIGIN_PARTITION = "origin"
PARTITION_TYPES = {
    DAY_PARTITION: "date",
    HOUR_PARTITION: "int",
    BUCKET_PARTITION: "int",
}
# Sentinel for a column that defaults to the load timestamp.
LOAD_TIME = object()


@dataclass(frozen=True)
class TableDefinition:
    """The definition of a stored table.

    Rows are partitioned by the ``divide_by`` columns, then by the UTC day of ``time_column``, by its hour if
    ``hourly``, and into ``buckets`` by a hash of the ``key``. The day, hour and bucket identify a "part", the unit that
    an update reads and rewrites. Rows with the same key must be in the same part. When several kinds of load write to
    one table, each uses its own ``origin`` partition, so it can only overwrite its own rows.

    Within a file, rows are sorted by ``cluster_by`` and then by time descending. Parquet enforces no constraints, so
    ``required``, ``max_lengths`` and ``defaults`` are applied at load time.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    divide_by: tuple[str, ...] = ()
    time_column: str | None = None
    hourly: bool = False
    buckets: int | None = None
    origin: str | None = None
    cluster_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def partition_names(self) -> list[str]:
        optional_partitions = {
            DAY_PARTITION: self.time_column,
            HOUR_PARTITION: self.hourly,
            BUCKET_PARTITION: self.buckets,
            ORIGIN_PARTITION: self.origin,
        }
        return [
            *(f"{column}_part" for column in self.divide_by),
            *filter(optional_partitions.get, optional_partitions),
        ]

    @property
    def stored_columns(self) -> str:
        partitions = [
            f"{name} {PARTITION_TYPES.get(name, 'string')}"
            for name in self.partition_names
        ]
        return ", ".join([self.columns, *partitions])

    def part(self) -> Column:
        """Return the partition path of a row's part, such as ``utc_date=2024-03-14``. Empty for a single-part table."""
        names = [name for name in self.partition_names if name in PARTITION_TYPES]
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), self._partition(name).cast("string"))
                for name in names
            ),
        )

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema and append partition columns whose values are safe on any file system."""
        typed_df = df.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        return typed_df.select(
            "*", *(self._partition(name).alias(name) for name in self.partition_names)
        )

    def _partition(self, name: str) -> Column:
        if name == DAY_PARTITION:
            is_date = self.schema[self.time_column].dataType == DateType()
            return F.col(self.time_column) if is_date else utc_day(self.time_column)
        if name == HOUR_PARTITION:
            return F.pmod(
                bucket_index(self.time_column, HOUR), F.lit(DAY // HOUR)
            ).cast("int")
        if name == BUCKET_PARTITION:
            return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        if name == ORIGIN_PARTITION:
            return F.lit(self.origin)
        return F.url_encode(F.col(name.removesuffix("_part")).cast("string"))
