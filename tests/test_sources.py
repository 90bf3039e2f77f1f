"""Tests for the store, batch tables and scratch space."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error, spark_partition_id

from tests.rows import snapshot, values, video
from viewtide import schemas
from viewtide.sources import files
from viewtide.sources.outputs import published, replace_table, roll_back
from viewtide.sources.scratch import (
    release_staged,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_folder,
    stage,
    stage_with_metrics,
)
from viewtide.sources.store import (
    CATALOGUE,
    HISTORY,
    STORED,
    CatalogueKeyError,
    ConcurrentLoadError,
    LoadTransaction,
    Store,
)
from viewtide.sources.tables import Tables
from viewtide.sources.text_files import read_legacy_csv


@pytest.fixture
def store(spark, tmp_path, make_tables):
    seed_tables = make_tables(
        videos=[video("a")], video_statistics=[snapshot("a", 1, 10)]
    )
    return Store(spark, str(tmp_path / "store")).create_tables(
        starting_from=seed_tables
    )


def test_new_store_is_empty_with_expected_schema(spark, tmp_path):
    missing_store = Store(spark, str(tmp_path / "absent"))
    created_store = Store(spark, str(tmp_path / "new")).create_tables()
    for store in (missing_store, created_store):
        for table in (CATALOGUE, HISTORY):
            assert store.scan_table(table).isEmpty()
            assert store.scan_table(table).schema == schemas.TABLES[table]


def test_create_tables_is_idempotent(store):
    assert values(store.create_tables().known_video_ids()) == ["a"]


@pytest.mark.parametrize("ids", [["b", "a"], ["b", "b"], ["b", None]])
def test_duplicate_or_null_key_rejects_entire_append(store, tmp_path, make_tables, ids):
    with pytest.raises(CatalogueKeyError):
        LoadTransaction(store, STORED).append_videos(
            make_tables(videos=[video(video_id) for video_id in ids]).videos
        )
    assert not (tmp_path / "store" / CATALOGUE).exists()


def test_load_publishes_both_tables_atomically(store, make_tables):
    batch = make_tables(
        videos=[video("b")],
        video_statistics=[snapshot("a", 1, 10), snapshot(None, 1, None)],
    )
    transaction = LoadTransaction(store, STORED)
    transaction.append_videos(batch.videos)
    transaction.append_statistics(batch.snapshots)
    assert (store.scan_table(CATALOGUE).count(), store.scan_table(HISTORY).count()) == (
        1,
        1,
    )
    transaction.publish()
    assert (store.scan_table(CATALOGUE).count(), store.scan_table(HISTORY).count()) == (
        2,
        3,
    )


def test_second_concurrent_load_is_rejected(store, make_tables):
    transactions = [LoadTransaction(store, STORED), LoadTransaction(store, STORED)]
    for transaction in transactions:
        transaction.append_videos(make_tables(videos=[video("b")]).videos)
    transactions[0].publish()
    with pytest.raises(ConcurrentLoadError):
        transactions[1].publish()
    assert values(store.known_video_ids()) == ["a", "b"]


def test_missing_data_raises_instead_of_returning_empty_table(
    spark, tmp_path, make_tables
):
    seed_tables = make_tables(videos=[video("a")])
    with scratch_scope(spark):
        temp_tables = Tables(spark, new_scratch_path(spark, "tables"))
        for table in (CATALOGUE, HISTORY):
            seed_tables.read(table).write.parquet(temp_tables.path(table))
        store = Store(spark, str(tmp_path)).create_tables(starting_from=temp_tables)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.known_video_ids()


def test_failed_replace_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    with pytest.raises(Exception, match="lost"):
        replace_table(
            spark.range(1).select(raise_error("lost").cast("long").alias("id")), path
        )
    assert values(spark.read.parquet(published(spark, path))) == [0, 1]
    assert values(replace_table(spark.range(5, 6), path)) == [5]


def test_interrupted_publish_preserves_output_and_data_files_are_never_moved(
    spark, tmp_path, monkeypatch
):
    def failing_move(*_):
        raise ConnectionError("the cluster went away")

    first_version = replace_table(spark.range(2), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", failing_move)
        replace_table(spark.range(3), str(tmp_path))
    assert values(spark.read.parquet(published(spark, str(tmp_path)))) == [0, 1]
    replace_table(spark.range(4), str(tmp_path))
    assert values(spark.read.parquet(published(spark, str(tmp_path)))) == [0, 1, 2, 3]
    assert values(first_version) == [0, 1]

    assert values(spark.read.parquet(roll_back(spark, str(tmp_path)))) == [0, 1]
    with pytest.raises(FileNotFoundError, match="no earlier output"):
        roll_back(spark, str(tmp_path))


def test_multiline_csv_file_is_split_across_partitions(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = ["plain", 'a "b"\n\nc,"d', "e\r\n", "long\n" * 300, "key,text\nkey,text\n"]
    records = [(str(n), texts[n % 5], texts[n % 3]) for n in range(100)]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows([("key", "text", "more"), *records])
    schema = schemas.make_struct(key=schemas.TEXT, text=schemas.TEXT, more=schemas.TEXT)
    df = read_legacy_csv(spark, str(tmp_path / "export.csv"), schema)
    rows = values(df.withColumn("task", spark_partition_id()))
    assert [row[1:4] for row in rows] == records
    assert len({row[4] for row in rows}) >= 8


def test_unescaped_quote_is_literal_and_header_mismatch_raises(spark, tmp_path):
    schema = schemas.make_struct(text=schemas.TEXT)
    (tmp_path / "1.csv").write_text('key,text\n1,a 5" disk\n2,b\n')
    for multiline in (True, False):
        assert values(read_legacy_csv(spark, str(tmp_path), schema, multiline)) == [
            (1, 'a 5" disk'),
            (2, "b"),
        ]
    (tmp_path / "2.csv").write_text("text,key\nc,3\n")
    with pytest.raises(ValueError, match="header"):
        read_legacy_csv(spark, str(tmp_path), schema)


def test_stage_writes_to_checkpoint_folder(spark):
    assert all(
        get_checkpoint_folder(spark) in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_staging_collects_metrics_and_only_staged_tables_can_be_released(spark):
    staged, metrics = stage_with_metrics(spark.range(5), n=count("*"), last=F.max("id"))
    assert metrics == {"n": 5, "last": 4}
    with pytest.raises(KeyError):
        release_staged(spark.read.parquet(*staged.inputFiles()))
    release_staged(staged)
    assert not any(files.exists(spark, path) for path in staged.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_folder(
            SimpleNamespace(conf={"spark.checkpoint.dir": "/shared"}, sparkContext=sc)
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=sc))
