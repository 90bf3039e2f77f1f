"""Export the training sets. Labels depend on the whole dataset, so each run is a full rebuild and overwrite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from viewtide import schemas
from viewtide.features.table import build_corpus, build_features
from viewtide.sources.outputs import replace_table, replace_text
from viewtide.sources.scratch import stage
from viewtide.sources.store import CATALOGUE, Store

# A video's text columns repeat across its adjacent rows. Compressing these runs with Zstandard is much cheaper than
# dictionary-encoding every value and updating the page's min/max statistics.
_FEATURE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.size.statistics.enabled": "false",
} | {
    f"{setting}#{field.name}": "false"
    for setting in ("parquet.enable.dictionary", "parquet.column.statistics.enabled")
    for field in schemas.VIDEOS
    if field.dataType == schemas.TEXT
    and field.name not in ("video_id", "published_at", "channel_published_at")
}


def write_features(
    videos: DataFrame,
    snapshots: DataFrame,
    path: str,
    bucketed: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write the feature table as Parquet and return a DataFrame over the written files."""
    return replace_table(
        build_features(videos, snapshots, bucketed), path, **_FEATURE_WRITE_OPTIONS
    )


def write_store_features(store: Store, path: str) -> DataFrame:
    """Run ``write_features`` on a store. The bucketed parts of its history are not shuffled."""
    unbucketed, bucketed = store.history_by_layout()
    return write_features(store.scan_table(CATALOGUE), unbucketed, path, bucketed)


def write_corpus(videos: DataFrame, snapshots: DataFrame, path: str) -> DataFrame:
    """Write the corpus as text and return its records with their video ids, which the text output omits."""
    corpus = stage(build_corpus(videos, snapshots))
    replace_text(corpus.select("record"), path)
    return corpus
