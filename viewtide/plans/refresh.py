"""The full refresh pipeline: the sequence of jobs that builds the two training sets from an input directory."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from viewtide import schemas
from viewtide.feeds.responses import read_feeds
from viewtide.operators.rows import union_all
from viewtide.plans.backfill import merge_legacy, read_exports
from viewtide.plans.exports import write_corpus, write_store_features
from viewtide.plans.ingest import ingest_polls
from viewtide.plans.landing import ingest_landing
from viewtide.sources import files
from viewtide.sources.overlap import run_concurrently
from viewtide.sources.scratch import stage
from viewtide.sources.store import CATALOGUE, HISTORY, LEGACY, POLLED, STORED, Store
from viewtide.sources.tables import Tables
from viewtide.sources.text_files import read_landing_lines

JOBS = ("create", "ingest", "backfill", "features", "corpus")

log = logging.getLogger(__name__)


class JobFailedError(RuntimeError):
    """Raised when a refresh job fails. Downstream jobs are not started."""


@dataclass(frozen=True)
class RawFiles:
    """Paths of raw files that a refresh reads instead of input tables.

    ``landing`` is a directory with JSON Lines files under ``<feed>/``, or a ``.parquet`` table of such lines.
    ``lexicon`` is a Parquet table; ``videos_csv`` and ``daily_csv`` are the legacy CSV exports.
    """

    landing: str | None = None
    lexicon: str | None = None
    videos_csv: str | None = None
    daily_csv: str | None = None


class RefreshPipeline:
    """Runs ``JOBS`` on a directory of input tables, ``raw`` files or both. The store is under the output directory."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str | None,
        output_dir: str,
        raw: RawFiles = RawFiles(),
    ):
        if not (input_dir or raw.landing and raw.lexicon):
            raise ValueError(
                "without an input folder, name the landed lines and the lexicon"
            )
        if bool(raw.videos_csv) != bool(raw.daily_csv):
            raise ValueError("name both CSV exports or neither")
        self._spark, self._raw = spark, raw
        self._inputs = Tables(spark, input_dir) if input_dir else None
        self._output_dir = output_dir
        self.store = Store(spark, f"{output_dir}/store")

    def run(self, jobs: Sequence[str] = JOBS) -> dict[str, DataFrame | None]:
        """Run the named jobs in the order of ``JOBS`` and return each one's result."""
        if unknown := set(jobs) - set(JOBS):
            raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {JOBS}")
        results = {}
        for job in sorted(set(jobs), key=JOBS.index):
            log.info("starting %s", job)
            try:
                results[job] = getattr(self, job)()
            except Exception as error:
                raise JobFailedError(
                    f"job {job!r} failed; finished before it: {list(results)}"
                ) from error
        return results

    def create(self) -> None:
        """Create the store if it does not exist, seeding it from the input catalogue and history if present."""
        self.store.create_tables(starting_from=self._inputs)

    def ingest(self) -> DataFrame:
        """Ingest the completed polls that are not yet in the store."""
        spark = self._spark
        inputs = self._inputs
        raw = self._raw
        lexicon = (
            self._table("sentiment_lexicon", raw.lexicon)
            if raw.lexicon
            else inputs.lexicon
        )
        if not raw.landing:
            return ingest_polls(
                self.store, inputs.read("poll_markers"), read_feeds(inputs), lexicon
            )
        is_table = raw.landing.endswith(".parquet")
        lines = (
            self._table("landing_lines", raw.landing)
            if is_table
            else read_landing_lines(spark, raw.landing)
        )
        return ingest_landing(
            self.store, lines, Tables(spark, f"{self._output_dir}/responses"), lexicon
        )

    def backfill(self) -> DataFrame | None:
        """Insert legacy export rows missing from the store. Skip with a warning if neither export exists."""
        spark = self._spark
        inputs = self._inputs
        raw = self._raw
        if raw.videos_csv and (
            files.exists(spark, raw.videos_csv) or files.exists(spark, raw.daily_csv)
        ):
            master, daily = read_exports(spark, raw.videos_csv, raw.daily_csv)
            # Stage first: the merge scans each export repeatedly, and filters reparse a record per column reference.
            return merge_legacy(
                self.store,
                *run_concurrently(spark, lambda: stage(master), lambda: stage(daily)),
            )
        if (
            inputs
            and not raw.videos_csv
            and (inputs.has("legacy_master") or inputs.has("legacy_daily"))
        ):
            return merge_legacy(
                self.store, inputs.read("legacy_master"), inputs.read("legacy_daily")
            )
        log.warning("skipping the backfill: there are no old exports")
        return None

    def features(self) -> DataFrame:
        """Rebuild ``<output>/features``."""
        return write_store_features(self.store, f"{self._output_dir}/features")

    def corpus(self) -> DataFrame:
        """Rebuild ``<output>/corpus``."""
        return write_corpus(
            *map(self.store.scan_table, (CATALOGUE, HISTORY)),
            f"{self._output_dir}/corpus",
        )

    def _table(self, name: str, path: str) -> DataFrame:
        return self._spark.read.schema(schemas.TABLES[name]).parquet(path)


def summarize_exported_videos(
    store: Store, features: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Return one row per video in the exported feature table, with its origin, labels and corpus record."""
    origins = union_all(
        store.scan_table(CATALOGUE, origin).select(
            "video_id", lit(origin).alias("origin")
        )
        for origin in (STORED, POLLED, LEGACY)
    )
    labels = ["peak_view_count", "days_to_peak", "will_trend", "performance_bucket"]
    videos = features.groupBy("video_id", *labels).agg(
        count("*").alias("snapshot_count")
    )
    return origins.join(
        videos.select("video_id", "snapshot_count", *labels), "video_id"
    ).join(corpus, "video_id")
