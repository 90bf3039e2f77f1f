"""Parquet store for the video catalogue and snapshot history, written in incremental loads.

Each load writes to new directories and then publishes a versioned manifest listing every directory
in the store. Readers use the latest manifest, so loads are atomic across tables and a failed load
needs no recovery. Files are never modified or deleted. The manifest also records each directory's
row count and poll ID range, so later loads can use these statistics without scanning the data.
"""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StructType

from viewtide import schemas
from viewtide.operators.probe import rows_with_keys
from viewtide.operators.skew import find_hot_keys
from viewtide.sources import files
from viewtide.sources.layouts import SMALL_PAGE_OPTIONS, read_bucketed, write_bucketed
from viewtide.sources.manifests import (
    Manifest,
    Part,
    read_latest_manifest,
    publish_manifest,
)
from viewtide.sources.observed import compute_metrics, write_with_metrics
from viewtide.sources.scratch import stage
from viewtide.sources.tables import Tables, conform_to_schema, empty_table

CATALOGUE, HISTORY = "videos", "video_statistics"
POLL_LOG = "poll_log"
FEED_REJECTS = "feed_rejects"
LEGACY_REJECTS = "legacy_rejects"
ARCHIVED_CATALOGUE = "archived_videos"
ARCHIVED_HISTORY = "archived_statistics"

# Row origins: initial data, poll ingestion, or legacy backfill.
STORED = "stored"
POLLED = "poll"
LEGACY = "legacy"

_SCHEMAS = {
    CATALOGUE: schemas.VIDEOS,
    HISTORY: schemas.SNAPSHOTS,
    POLL_LOG: schemas.POLL_LOG,
    FEED_REJECTS: schemas.FEED_REJECTS,
    LEGACY_REJECTS: schemas.LEGACY_REJECTS,
    ARCHIVED_CATALOGUE: schemas.VIDEOS,
    ARCHIVED_HISTORY: schemas.SNAPSHOTS,
}
_VIDEOS_PER_FILE = 250_000
_ROWS_PER_FILE = 5_000_000


class CatalogueKeyError(ValueError):
    """Raised when a catalogue append contains a null, duplicate or existing video ID."""


class ConcurrentLoadError(RuntimeError):
    """Raised when another load was published after this one started."""


class Store:
    """The tables under ``root``. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualified(spark, root)

    def create_tables(self, starting_from: Tables | None = None) -> "Store":
        """Initialize the store if it does not already exist.

        The catalogue and history start empty unless ``starting_from`` provides them, in which case the
        source files are referenced in place and never modified.
        """
        if starting_from and not files.exists(self.spark, starting_from.folder):
            raise FileNotFoundError(f"there is no input folder {starting_from.folder}")
        if self.manifest().version == 0:
            transaction = LoadTransaction(self, STORED)
            for table in (CATALOGUE, HISTORY):
                if starting_from and starting_from.has(table):
                    transaction.include(table, *starting_from.sources(table))
                else:
                    transaction.append(table, empty_table(self.spark, _SCHEMAS[table]))
            transaction.publish()
        return self

    def scan_table(
        self, table: str, origin: str | None = None, with_poll_id: bool = False
    ) -> DataFrame:
        """Read the current version of a table, optionally filtered by origin. Later loads do not affect the result.

        An uninitialized store reads as empty; a missing directory raises an error.
        """
        return self.scan_parts(
            table, self.manifest().parts_of(table, origin), with_poll_id
        )

    def scan_parts(
        self, table: str, parts: Sequence[Part], with_poll_id: bool = False
    ) -> DataFrame:
        """Read the given parts of a table."""
        schema = _get_table_schema(table, with_poll_id)
        paths = [part.path for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def history_by_layout(self) -> tuple[DataFrame, list[DataFrame]]:
        """Return the unbucketed history rows, and one DataFrame per history part bucketed by ``video_id``."""
        parts = self.manifest().parts_of(HISTORY)
        bucketed = [part for part in parts if part.buckets]
        if missing := [
            part.path for part in bucketed if not files.exists(self.spark, part.path)
        ]:
            raise FileNotFoundError(
                f"{missing[0]} is a part of the history and has gone"
            )
        scans = [
            read_bucketed(
                self.spark, part.path, schemas.SNAPSHOTS, "video_id", part.buckets
            )
            for part in bucketed
        ]
        return (
            self.scan_parts(HISTORY, [part for part in parts if not part.buckets]),
            scans,
        )

    def known_video_ids(self, among: DataFrame | None = None) -> DataFrame:
        """Return the catalogue's video IDs. Pass ``among`` to look up a small set of IDs without a full scan."""
        ids = self.scan_table(CATALOGUE).select("video_id")
        if among is None:
            return ids
        with rows_with_keys(ids, among.select("video_id")) as matched_ids:
            return stage(matched_ids)

    def manifest(self) -> Manifest:
        """Return the latest manifest."""
        return read_latest_manifest(self.spark, self.root)


class LoadTransaction:
    """Pending store changes that become visible on ``publish``. Each append returns a scan of the rows it wrote.

    ``parts`` and ``receipts`` make up the next manifest, and ``appended`` counts the new rows per table.
    Appends to different tables may run concurrently.
    """

    def __init__(self, store: Store, origin: str):
        self._store = store
        self._origin = origin
        self._version, self.parts, receipts = store.manifest()
        self.receipts = list(receipts)
        self.appended = Counter()

    @property
    def video_ids(self) -> DataFrame:
        """The catalogue's video IDs, including those appended in this transaction."""
        return self._store.scan_parts(CATALOGUE, self._parts_of(CATALOGUE)).select(
            "video_id"
        )

    def row_count(self, table: str) -> int:
        """Return a table's row count from the manifest. External parts are counted once and the count is cached."""
        return sum(self._counted(part).rows for part in self._parts_of(table))

    def append_videos(self, videos: DataFrame) -> DataFrame:
        """Append to the catalogue, sorted by ID. On a primary key violation, raise without writing anything."""
        id_counts = videos.groupBy("video_id").count()
        is_invalid = col("video_id").isNull() | (col("count") > 1)
        example = F.min(when(is_invalid, col("video_id")))
        metrics = compute_metrics(
            id_counts, n_rows=count("*"), n_bad=count_if(is_invalid), example=example
        )
        _raise_on_invalid_ids(metrics["n_bad"], metrics["example"])
        self.require_unstored(videos)
        return self.append_new_videos(videos, metrics["n_rows"])

    def require_unstored(self, videos: DataFrame) -> None:
        """Raise ``CatalogueKeyError`` if any ID already exists. Skips the lookup when the catalogue is empty."""
        if any(part.rows != 0 for part in self._parts_of(CATALOGUE)):
            with rows_with_keys(self.video_ids, videos.select("video_id")) as conflicts:
                _raise_on_invalid_ids(
                    **compute_metrics(
                        conflicts, n_bad=count("*"), example=F.min("video_id")
                    )
                )

    def append_new_videos(self, videos: DataFrame, estimated_rows: int) -> DataFrame:
        """Append videos whose IDs are known to be unique and new. ``estimated_rows`` is only used for file sizing."""
        return self.append(
            CATALOGUE,
            _repartition_by_id_range(videos, estimated_rows),
            is_arranged=True,
        )

    def append_statistics(self, snapshots: DataFrame) -> DataFrame:
        """Append to the history, which has no key constraints: duplicates and orphan rows are accepted."""
        return self.append(HISTORY, snapshots)

    def append(self, table: str, df: DataFrame, is_arranged: bool = False) -> DataFrame:
        """Append the table's columns from ``df``, plus ``poll_id`` if present. Keys are not validated."""
        part = self._write(Part(table, self._origin, "", is_arranged=is_arranged), df)
        self.appended[table] += part.rows
        return self._store.scan_parts(
            table, [part], with_poll_id="poll_id" in df.columns
        )

    def include(self, table: str, *paths: str) -> None:
        """Register existing Parquet data as part of a table without copying or validating it."""
        self.parts += [
            Part(table, self._origin, files.qualified(self._store.spark, path))
            for path in paths
        ]

    def rewrite(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite a table with ``transform``, preserving row origins and any sorted or bucketed layout."""
        parts = self._parts_of(table)
        n_buckets = max((part.buckets or 0 for part in parts), default=0) or None
        for origin in sorted({part.origin for part in parts}):
            origin_parts = [part for part in parts if part.origin == origin]
            self.replace(
                origin_parts,
                transform,
                arrange=table == CATALOGUE or bool(n_buckets),
                n_buckets=n_buckets,
            )

    def replace(
        self,
        parts: Sequence[Part],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        arrange: bool = False,
        n_buckets: int | None = None,
    ) -> None:
        """Compact parts of the same table and origin into one part, or up to two with ``n_buckets``.

        Each bucket is read by a single task, so hot keys go to a separate unbucketed part that can be read in parallel.
        """
        parts = [self._counted(part) for part in parts]
        (table, origin, *_), n_rows = parts[0], sum(part.rows for part in parts)
        source_df = self._store.scan_parts(table, parts, with_poll_id=True)
        df = transform(source_df)
        layout = Part(table, origin, "", is_arranged=arrange)
        self.parts = [part for part in self.parts if part not in parts]
        if n_buckets:
            hot_keys = find_hot_keys(source_df, ["video_id"])
            if hot_keys:
                self._write(layout, df.filter(hot_keys.is_hot))
            self._write(
                layout._replace(buckets=n_buckets),
                df.filter(~hot_keys.is_hot).repartition(n_buckets, "video_id"),
            )
        elif table == CATALOGUE:
            self._write(layout, _repartition_by_id_range(df, n_rows))
        else:
            self._write(layout, df.coalesce(n_rows // _ROWS_PER_FILE + 1))

    def publish(self) -> None:
        """Commit all of the transaction's changes atomically."""
        manifest = Manifest(self._version + 1, self.parts, tuple(self.receipts))
        try:
            publish_manifest(self._store.spark, self._store.root, manifest)
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self._store.root} changed during the load; run it again"
            ) from error

    def _parts_of(self, table: str) -> list[Part]:
        return [part for part in self.parts if part.table == table]

    def _counted(self, part: Part) -> Part:
        if part.rows is not None:
            return part
        # With no data columns selected, the scan gets row counts from the Parquet footers.
        literal_df = self._store.scan_parts(part.table, [part]).select(lit(1))
        self.parts[self.parts.index(part)] = counted = part._replace(
            **compute_metrics(literal_df, rows=count("*"))
        )
        return counted

    def _write(self, layout: Part, df: DataFrame) -> Part:
        """Write and register a new part. An empty part is registered only if the table has no other parts."""
        path = f"{self._store.root}/{layout.table}/{self._version + 1:010d}-{uuid.uuid4().hex}"
        df = conform_to_schema(
            df, _get_table_schema(layout.table, "poll_id" in df.columns)
        )
        metrics = {"rows": count("*")}
        if "poll_id" in df.columns:
            metrics |= {"first_poll": F.min("poll_id"), "last_poll": F.max("poll_id")}

        def write(observed_df: DataFrame) -> None:
            if layout.buckets:
                write_bucketed(observed_df, path, "video_id", layout.buckets)
            elif layout.table == CATALOGUE:
                observed_df.sortWithinPartitions("video_id").write.options(
                    **SMALL_PAGE_OPTIONS
                ).parquet(path)
            else:
                observed_df.write.parquet(path)

        part = layout._replace(path=path, **write_with_metrics(df, write, **metrics)[1])
        if part.rows or not self._parts_of(part.table):
            self.parts.append(part)
        return part


def _raise_on_invalid_ids(n_bad: int, example: str | None) -> None:
    if n_bad:
        raise CatalogueKeyError(
            f"{n_bad} video ids are null, repeated or already stored, such as {example!r}"
        )


def _repartition_by_id_range(videos: DataFrame, n_rows: int) -> DataFrame:
    return videos.repartitionByRange(
        max(math.ceil(n_rows / _VIDEOS_PER_FILE), 1), "video_id"
    )


def _get_table_schema(table: str, with_poll_id: bool) -> StructType:
    columns = {field.name: field.dataType for field in _SCHEMAS[table]}
    return schemas.make_struct(
        **columns | ({"poll_id": schemas.LONG} if with_poll_id else {})
    )
