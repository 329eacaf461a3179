"""Historical and market feeds delivered as CSV or JSON Lines files."""

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.sources import tables
from wattshed.sources.definitions import TableDefinition
from wattshed.sources.frames import ensure_parallelism
from wattshed.sources.records import get_table_fields, parse_csv, parse_json

LINE_END_PATTERN = r"\r?\n|\r\z"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Feed:
    """A file feed definition. Its fields are the columns of ``table``, in order, excluding the ``derived`` columns."""

    name: str
    format: Literal["csv", "json"]
    table: TableDefinition
    derived: tuple[str, ...] = ()

    @property
    def rejects(self) -> TableDefinition:
        """The table of rejected lines. Each feed has its own so that feeds can load concurrently."""
        return replace(tables.REJECTED_LINES, name=f"{self.table.name}_rejects")


PRICES_FEED = Feed("prices", "csv", tables.MARKET_PRICES, derived=("source",))
INTERCHANGE_FEED = Feed("interchange", "csv", tables.INTERCHANGE_SCHEDULES)
ANCILLARY_FEED = Feed("ancillary", "csv", tables.ANCILLARY_AWARDS)
MAINTENANCE_FEED = Feed("maintenance", "json", tables.MAINTENANCE_LOG)


def explode_feed_lines(files: DataFrame, feed: Feed) -> DataFrame:
    """Explode a feed's files into (file_name, line) rows, given a table with each file's full content."""
    feed_files = ensure_parallelism(
        files.where(F.col("feed") == feed.name).select("file_name", "content")
    )
    return feed_files.select(
        "file_name", F.explode(F.split("content", LINE_END_PATTERN)).alias("line")
    )


def read_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a folder as (file_name, line) rows. Large files are split across tasks."""
    return spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line")
    )


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines into typed columns and a rejection ``reason``, skipping headers and blank lines."""
    fields = get_table_fields(feed.table, without=feed.derived)
    non_blank_lines = lines.where(F.col("line").rlike(r"\S"))
    if feed.format == "json":
        return parse_json(non_blank_lines, "line", fields)
    header = ",".join(field.source for field in fields)
    return parse_csv(
        non_blank_lines.where(~F.col("line").isin(header, BYTE_ORDER_MARK + header)),
        "line",
        fields,
    )
