"""A merge-on-read Parquet table with exactly-once upserts.

Each update writes its changed rows to a new numbered subfolder and is committed once Spark writes
the ``_SUCCESS`` marker. Reads return the latest row for each key. Partial writes are therefore
invisible, files are never rewritten in place, and an update whose name is already committed is
skipped. Concurrent writers are not supported.

If the key includes ``date``, the table is partitioned by it, so an update reads and compacts only
the affected months.
"""

import datetime as dt
import secrets
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from cargomix.functions.months import date_literal
from cargomix.small_tables import create_small_df
from cargomix.sources.folders import Folder

# Compact a month once it has more updates than this, to bound read amplification.
UPDATES_PER_SNAPSHOT = 16

_UPDATE, _MONTH = "update=", "date="


class _Update(NamedTuple):
    """A table update: a full ``snapshot``, compacted ``months``, or row-level ``changes``."""

    number: int
    attempt: str
    kind: str
    name: str

    @property
    def folder_name(self) -> str:
        return f"{_UPDATE}{self.number:010d}-{self.attempt}-{self.kind}-{self.name}"


# The updates to read for each month partition. Unpartitioned tables use the single key ``None``.
_Parts = Mapping[dt.date | None, Sequence[_Update]]


def _escape_path_segment(name: str) -> str:
    return quote(name, safe="").replace("%", "+")


class KeyedTable:
    """A table with one row per ``key``. Updates are named, e.g. after a delivery or a batch."""

    def __init__(self, folder: Folder, schema: str, key: Sequence[str]):
        self.folder = folder
        self.key = list(key)
        self._schema = StructType.fromDDL(
            f"{schema}, is_deleted boolean, update_no bigint"
        )
        self.columns = self._schema.names[:-2]
        self._partitioning = ["date"] if "date" in key else []
        self._months_of_complete: dict[_Update, set] = {}

    def has(self, name: str) -> bool:
        """Return whether the named update has been committed."""
        return self._find(name) is not None

    def is_new(self) -> bool:
        """Return whether the table has no committed updates."""
        return next(self._complete_updates(), None) is None

    def months(self, name: str | None = None) -> set[dt.date]:
        """Return the months in the named update, or in the whole table, without scanning rows."""
        return set(
            self._live()
            if name is None
            else self._months_of_complete[self._require(name)]
        )

    def read(
        self,
        keys_df: DataFrame | None = None,
        months: Collection[dt.date] | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as of just before the update named ``before``.

        ``months`` limits the partitions scanned. ``keys_df`` holds values for some or all key
        columns; non-matching rows are filtered out before the merge.
        """
        active = self._live(before)
        partitions = (
            active
            if months is None
            else {month: active[month] for month in active.keys() & months}
        )
        rows = self._scan(partitions)
        if keys_df is not None:
            rows = rows.join(keys_df, keys_df.columns, "left_semi")
        if any(len(updates) > 1 for updates in partitions.values()):
            latest_first = Window.partitionBy(*self.key).orderBy(desc("update_no"))
            rows = rows.withColumn("age", row_number().over(latest_first)).filter(
                "age = 1"
            )
        return rows.filter("NOT is_deleted").select(*self.columns)

    def changed_by(self, name: str) -> DataFrame:
        """Return the rows written by an update. Tombstones (``is_deleted``) hold only their key."""
        partitions = dict.fromkeys(self.months(name), [self._require(name)])
        return self._scan(partitions).select(*self.columns, "is_deleted")

    def upsert(self, name: str, rows: DataFrame) -> None:
        """Insert or update ``rows`` by key. The input must not contain duplicate keys."""
        self._write(name, "changes", rows.withColumn("is_deleted", lit(False)))

    def replace(self, name: str, rows: DataFrame, old: DataFrame | None = None) -> None:
        """Replace the whole table, or only the ``old`` rows read from it, with ``rows``."""
        if old is None or self.is_new():
            self._write(name, "snapshot", rows.withColumn("is_deleted", lit(False)))
            return
        values = struct(*(column for column in self.columns if column not in self.key))
        before_df = old.select(*self.key, values.alias("old"))
        after_df = rows.select(*self.key, values.alias("new"))
        diff_df = after_df.join(before_df, self.key, "full").filter("NOT new <=> old")
        self._write(
            name,
            "changes",
            diff_df.selectExpr(*self.key, "new.*", "new IS NULL AS is_deleted"),
        )

    def _write(self, name: str, kind: str, rows: DataFrame) -> None:
        if self.has(name):
            return
        update_no = next((update.number for update in self._complete_updates()), 0) + 1
        update = _Update(
            update_no, secrets.token_hex(4), kind, _escape_path_segment(name)
        )
        (
            rows.withColumn("update_no", lit(update.number))
            .to(self._schema)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(
                (self.folder / update.folder_name).path, partitionBy=self._partitioning
            )
        )
        active = self._live()
        months_to_compact = {
            month
            for month in self.months(name)
            if len(active[month]) > UPDATES_PER_SNAPSHOT
        }
        if months_to_compact:
            compacted_df = self.read(months=months_to_compact).withColumn(
                "is_deleted", lit(False)
            )
            self._write(
                f"after-{update.number}-{update.attempt}", "months", compacted_df
            )

    def _complete_updates(self) -> Iterator[_Update]:
        """Yield committed updates, newest first. They are immutable, so listings are cached."""
        for name in (
            entry for entry in reversed(self.folder.names()) if entry[0] not in "._"
        ):
            if not name.startswith(_UPDATE):
                raise ValueError(
                    f"{self.folder.path} holds {name!r}, which is no update"
                )
            update_no, *rest = name.removeprefix(_UPDATE).split("-", 3)
            update = _Update(int(update_no), *rest)
            if update not in self._months_of_complete:
                if "_SUCCESS" not in (children := (self.folder / name).names()):
                    continue
                dates = (
                    child.removeprefix(_MONTH)
                    for child in children
                    if child.startswith(_MONTH)
                )
                months = (
                    set(map(dt.date.fromisoformat, dates))
                    if self._partitioning
                    else {None}
                )
                self._months_of_complete[update] = months
            yield update

    def _find(self, name: str) -> _Update | None:
        escaped_name = _escape_path_segment(name)
        return next(
            (
                update
                for update in self._complete_updates()
                if update.name == escaped_name
            ),
            None,
        )

    def _require(self, name: str) -> _Update:
        update = self._find(name)
        if update is None:
            raise KeyError(f"{self.folder.path} has no update named {name!r}")
        return update

    def _live(self, before: str | None = None) -> _Parts:
        """Return each month's updates, back to and including its last snapshot or compaction."""
        upper_bound = (
            self._require(before).number if before is not None else float("inf")
        )
        active = defaultdict(list)
        compacted_months = set()
        for update in (
            commit for commit in self._complete_updates() if commit.number < upper_bound
        ):
            for month in self._months_of_complete[update] - compacted_months:
                active[month].append(update)
            if update.kind == "months":
                compacted_months |= self._months_of_complete[update]
            if update.kind == "snapshot":
                break
        return active

    def _scan(self, partitions: _Parts) -> DataFrame:
        spark = self.folder.spark
        if not partitions:
            return create_small_df(spark, [], self._schema)
        paths = (
            (
                self.folder / update.folder_name / (f"{_MONTH}{month}" if month else "")
            ).path
            for month, updates in partitions.items()
            for update in updates
        )
        rows = (
            spark.read.schema(self._schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return (
            rows.filter(col("date").isin(*map(date_literal, partitions)))
            if self._partitioning
            else rows
        )
