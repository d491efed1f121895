"""Parquet tables published by jobs and stored in versioned folders."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, to_date
from pyspark.sql.types import StructType

from cabclock.operators.latest import latest_per_key
from cabclock.sources.inputs import create_empty_df
from cabclock.sources.scratch import materialize, scratch_scope
from cabclock.sources.versions import (
    Manifest,
    Part,
    VersionedFolder,
    list_versioned_folders,
)

# Maximum number of parts per table, or per partition if the table is partitioned.
MOST_PARTS = 8


class Table:
    """A table that supports overwrite and append, and automatically compacts small parts.

    If ``day_of`` names a timestamp column, the table is partitioned by that column's date, so
    individual days can be read without a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        day_of: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.day_of = day_of
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self.folder.manifest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame."""
        return self._combine(self._published().parts)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with the declared schema if it's missing."""
        return self.read() if self.exists() else self._scan([])

    def read_days(self, df: DataFrame, *time_columns: Column | str) -> DataFrame:
        """Read only the day partitions matching a date in any of the ``time_columns`` of ``df``."""
        days_df = df.select(
            explode(array(*map(_day_partition_value, time_columns)))
        ).distinct()
        days = {day for (day,) in days_df.collect()}
        return self._combine(
            [part for part in self._published().parts if part.partition in days]
        )

    def read_since(self, df: DataFrame, time: Column | str) -> DataFrame:
        """Read only the day partitions on or after the date of the earliest ``time`` in ``df``."""
        min_day = df.agg(F.min(_day_partition_value(time))).first()[0]
        parts = self._published().parts
        return self._combine(
            [part for part in parts if min_day and part.partition >= min_day]
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self.schema = df.schema
        parts = self._write(df) if df.columns else []
        self._publish(Manifest(parts))
        return self._scan(parts)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` and return the written rows. A replayed batch returns its original rows."""
        self.schema = df.schema
        manifest = self.folder.manifest() or Manifest()
        if batch_id is not None and batch_id == manifest.batch_id:
            return self._scan(manifest.batch_parts)
        new_parts = self._write(df)
        if batch_id is not None:
            manifest = manifest._replace(batch_id=batch_id, batch_parts=new_parts)
        self._publish(
            manifest._replace(
                parts=self._merged(
                    [*manifest.parts, *new_parts], _select_parts_to_compact
                )
            )
        )
        return self._scan(new_parts)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last committed micro-batch, indicating a replay."""
        return (self.folder.manifest() or Manifest()).batch_id == batch_id

    def compact(self) -> None:
        """Compact the table, or each day partition, into a single part."""
        manifest = self._published()
        parts = self._merged(manifest.parts, list)
        if parts != manifest.parts:
            self._publish(manifest._replace(parts=parts))

    def _published(self) -> Manifest:
        manifest = self.folder.manifest()
        if manifest is None or manifest.layout is None:
            raise FileNotFoundError(
                f"No table has been published at {self.folder.path}"
            )
        self.schema = StructType.fromJson(manifest.layout["schema"])
        self.day_of = manifest.layout["day_of"]
        return manifest

    def _publish(self, manifest: Manifest) -> None:
        self.folder.publish(manifest._replace(layout=self._layout()))

    def _layout(self) -> dict:
        return {"schema": self.schema.jsonValue(), "day_of": self.day_of}

    def _merged(
        self, parts: Sequence[Part], select_parts: Callable[[list[Part]], list[Part]]
    ) -> list[Part]:
        """Compact each day's newest parts, as chosen by ``select_parts``; return the new list."""
        groups = (
            group
            for group in map(select_parts, _group_by_partition(parts))
            if len(group) > 1
        )
        to_compact = [part for group in groups for part in group]
        if not to_compact:
            return list(parts)
        return sorted(set(parts) - set(to_compact)) + self._write(
            self._combine(to_compact)
        )

    def _write(self, df: DataFrame) -> list[Part]:
        if not self.day_of:
            return self.folder.stage(df.write.parquet)
        rebalanced_df = df.withColumn("day", _day_partition_value(self.day_of)).hint(
            "rebalance", "day"
        )
        return self.folder.stage(
            rebalanced_df.write.partitionBy("day").parquet, partitioned=True
        )

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(self.folder.paths(parts), "parquet", self.schema)

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(parts)


class KeyedTable(Table):
    """A merge-on-read table that keeps the row with the highest ``order`` for each key.

    Ties go to the latest write. An upsert writes only the incoming rows and occasionally compacts
    recent parts. Reads deduplicate only the keys found outside the base (oldest) part and return
    other rows unchanged. With ``day_of``, all rows for a key must be in the same day partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        schema: StructType | str | None = None,
        day_of: str | None = None,
    ):
        super().__init__(spark, path, schema, day_of)
        self.keys = list(keys)
        self.order = list(order)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df`` without reading existing rows. Its keys must be non-null and unique."""
        self.append(df, batch_id)

    def upsert_news(self, df: DataFrame) -> None:
        """Upsert only rows with a new key or higher ``order``. Skip the write if there are none."""
        if not self.exists():
            self.upsert(df)
            return
        with scratch_scope(self.spark):
            df, sort_key = materialize(df), struct(lit(0), *self.order)
            existing_df = self.read().join(df, self.keys, "left_semi")
            joined_df = df.join(
                existing_df.select(*self.keys, sort_key.alias("_stored")),
                self.keys,
                "left",
            )
            is_new_or_updated = coalesce(sort_key > col("_stored"), lit(True))
            changes_df = materialize(
                joined_df.filter(is_new_or_updated).select(df.columns)
            )
            if not changes_df.isEmpty():
                self.upsert(changes_df)

    def _layout(self) -> dict:
        return super()._layout() | {"keys": self.keys, "order": self.order}

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        groups = _group_by_partition(parts)
        base_parts = [group[0] for group in groups]
        delta_parts = [part for group in groups for part in group[1:]]
        if not delta_parts:
            return self._scan(base_parts)

        def scan_with_write_order(selected_parts: Sequence[Part]) -> DataFrame:
            return self._scan(selected_parts).withColumn(
                "_written", col("_metadata.file_path")
            )

        candidates_df = scan_with_write_order(delta_parts)
        changed_keys_df = candidates_df.select(self.keys)
        if self.order:
            matched_base_df = scan_with_write_order(base_parts).join(
                changed_keys_df, self.keys, "left_semi"
            )
            candidates_df = candidates_df.unionByName(matched_base_df)
        latest_df = latest_per_key(
            candidates_df, self.keys, [*self.order, "_written"]
        ).drop("_written")
        return latest_df.unionByName(
            self._scan(base_parts).join(changed_keys_df, self.keys, "left_anti")
        )


def _day_partition_value(time: Column | str) -> Column:
    return coalesce(to_date(time).cast("string"), lit("none"))


def _group_by_partition(parts: Sequence[Part]) -> list[list[Part]]:
    grouped: dict[str, list[Part]] = {}
    for part in parts:
        grouped.setdefault(part.partition, []).append(part)
    return list(grouped.values())


def _select_parts_to_compact(parts: list[Part]) -> list[Part]:
    """Select the newest parts for compaction when there are more than ``MOST_PARTS``.

    The selection extends backwards until the preceding part is larger than all newer parts
    combined, so a large part is rewritten only after an equal amount of new data has arrived.
    """
    if len(parts) <= MOST_PARTS:
        return []
    start = MOST_PARTS - 1
    while start and parts[start - 1].size <= sum(part.size for part in parts[start:]):
        start -= 1
    return parts[start:]


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at ``path``, restoring any keys and day partitioning from its manifest."""
    layout = (VersionedFolder(spark, path).manifest() or Manifest()).layout or {}
    if "keys" in layout:
        return KeyedTable(
            spark, path, layout["keys"], layout["order"], day_of=layout["day_of"]
        )
    return Table(spark, path, day_of=layout.get("day_of"))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table published at ``path``, falling back to plain Parquet files."""
    table = open_table(spark, path)
    if table.exists():
        return table.read().to(schema)
    if nested_tables := list_versioned_folders(spark, f"{path}/*"):
        raise ValueError(
            f"{path} holds the tables {', '.join(nested_tables)}; name one of them"
        )
    return spark.read.schema(schema).parquet(path)
