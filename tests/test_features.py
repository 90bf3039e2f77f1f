"""Tests for the feature table and text corpus against hand-computed results."""

from pathlib import Path

import pytest

from tests.rows import snapshot, values, video
from viewtide.features import labels
from viewtide.features.table import FEATURE_COLUMNS
from viewtide.plans.exports import write_corpus, write_features
from viewtide.sources.outputs import published

VIDEO_COLUMNS = (
    "video_id",
    "published_at",
    "channel_published_at",
    "title",
    "tags",
    "duration",
)
VIDEOS = [
    (
        "a",
        "2024-01-01T23:00:00Z",
        "2023-12-01T00:00:00Z",
        "Hello, World!",
        "hip hop|K-Pop",
        "PT1H2M3S",
    ),
    ("b", "2024-01-02T12:00:00Z", None, "Café 東京", None, "253.9"),
    ("c", "2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z", "A|B", "x", "P1DT2H"),
    ("d", "2024-01-01T00:00:00Z", "2023-01-01T00:00:00Z", "Top 10", "top|10", "PT45S"),
    ("e", "2024-01-01T00:00:00Z", "2023-01-01T00:00:00Z", None, "", None),
    ("f", "2024-01-01T00:00:00Z", "2023-01-01T00:00:00Z", "Live", "live", "P0D"),
    ("g", "junk", None, "bad publish time", "", "PT1S"),
    ("h", "2024-01-01T00:00:00Z", None, "never observed", "", "PT1S"),
]
SNAPSHOTS = [
    ("a", "2024-01-02T01:00:00", 40),
    ("a", "2024-01-03T01:00:00", 100),
    ("a", "2024-01-05T01:00:00", 100),
    ("b", "2024-01-02T00:00:00", 200),
    ("b", "2024-01-04T00:00:00", 150),
    ("c", "2024-01-02T00:00:00", None),
    ("c", "2024-01-04T00:00:00", 400),
    ("d", "2024-01-02T00:00:00", 800),
    ("e", "2024-01-04T00:00:00", 1600),
    ("f", "2024-01-01T06:00:00", 3200),
    ("f", "junk", 9999),
    ("g", "2024-01-02T00:00:00", 5),
    ("z", "2024-01-02T00:00:00", 7),
]


@pytest.fixture
def tables(make_tables):
    return make_tables(
        videos=[dict(zip(VIDEO_COLUMNS, row)) for row in VIDEOS],
        video_statistics=[
            dict(zip(("video_id", "fetch_timestamp", "view_count"), row))
            for row in SNAPSHOTS
        ],
    )


def test_feature_table(tables, tmp_path):
    features_df = write_features(tables.videos, tables.snapshots, str(tmp_path))
    assert len(features_df.columns) == 45
    assert values(features_df, "video_id", *FEATURE_COLUMNS[-10:]) == [
        ("a", 3723, 0, 31, 40.0, 11, 3, 100, 0, 1, "Standard"),
        ("a", 3723, 1, 31, 50.0, 11, 3, 100, 0, 1, "Standard"),
        ("a", 3723, 3, 31, 25.0, 11, 3, 100, 0, 1, "Standard"),
        ("b", 253, 0, None, 200.0, 4, 0, 200, 0, 0, "Standard"),
        ("b", 253, 1, None, 75.0, 4, 0, 200, 0, 0, "Standard"),
        ("c", 0, 1, -1, None, 3, 1, 400, 0, 3, "Popular"),
        ("c", 0, 3, -1, 100.0, 3, 1, 400, 0, 3, "Popular"),
        ("d", 45, 1, 365, 400.0, 6, 2, 800, 1, 1, "High-Performing"),
        ("e", 0, 3, 365, 400.0, 0, 0, 1600, 1, 3, "High-Performing"),
        ("f", 0, 0, 365, 3200.0, 4, 1, 3200, 1, 0, "Viral"),
    ]


def test_bucket_edges_are_weighted_by_snapshot_count(tables):
    edges_df = labels.compute_bucket_edges(
        labels.compute_video_peaks(tables.videos, tables.snapshots)
    )
    assert values(edges_df, "edge") == [100, 300, 700, 1760, 3200]


def test_labels_with_tied_bucket_edges_and_null_view_counts(make_tables):
    history = [snapshot("a", 1, 5), snapshot("b", 30, 5), snapshot("c", 1, None)]
    tables = make_tables(
        videos=[video(video_id) for video_id in "abc"], video_statistics=history
    )
    assert values(labels.video_labels(tables.videos, tables.snapshots)) == [
        ("a", 1, 5, 0, 1, "Standard"),
        ("b", 1, 5, 1, 1, "Standard"),
        ("c", 1, None, None, 0, None),
    ]


def read_corpus_lines(spark, path: Path) -> list[str]:
    corpus_dir = Path(published(spark, str(path)))
    return sorted(
        "".join(
            part.read_text(encoding="utf-8") for part in corpus_dir.glob("part-*")
        ).splitlines(keepends=True)
    )


def test_corpus_text(tables, tmp_path):
    write_corpus(tables.videos, tables.snapshots, str(tmp_path))
    expected = [
        " \n",
        "a b x\n",
        "caf  \n",
        "hello world hip hop kpop\n",
        "live live\n",
        "top 10 top 10\n",
    ]
    assert read_corpus_lines(tables.spark, tmp_path) == expected


def test_export_replaces_previous_export(tables, tmp_path):
    for videos_df in (tables.videos, tables.videos.filter("video_id = 'd'")):
        features_df = write_features(
            videos_df, tables.snapshots, str(tmp_path / "features")
        )
        write_corpus(videos_df, tables.snapshots, str(tmp_path / "corpus"))
    assert values(features_df, "video_id") == ["d"]
    assert read_corpus_lines(tables.spark, tmp_path / "corpus") == ["top 10 top 10\n"]


def test_export_does_not_overwrite_unrelated_files(tables, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_corpus(tables.videos, tables.snapshots, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
