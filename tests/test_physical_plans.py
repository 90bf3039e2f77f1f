"""Physical plan checks for the main jobs: no Python UDFs or cross joins, with column pruning and filter pushdown."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from viewtide.cli import get_named_queries


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, awkward_dir, configure, monkeypatch):
    """Run a query and return the physical plans of its result and of every intermediate Parquet write."""
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def run_query(name: str) -> str:
        result = get_named_queries()[name](spark, awkward_dir)
        return "\n".join([*plans, get_physical_plan(result)])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return run_query


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name", ["run_all_jobs", "related_videos", "channel_track_record", "tag_centrality"]
)
def test_no_python_udfs_cross_joins_or_forced_broadcasts(plans_of, name):
    assert not re.findall(
        r"EvalPython|InPandas|CartesianProduct|NestedLoopJoin|BroadcastExchange",
        plans_of(name),
    )


def test_labelling_scans_each_table_once_with_column_pruning(plans_of):
    scans = re.findall(
        r"/(\w+)\.parquet\].*ReadSchema: struct<(.*)>", plans_of("video_labels")
    )
    assert sorted(scans) == [
        (
            "video_statistics",
            "video_id:string,fetch_timestamp:string,view_count:bigint",
        ),
        ("videos", "video_id:string,published_at:string"),
    ]


def test_timestamp_string_is_parsed_once_per_row(plans_of):
    assert plans_of("snapshot_velocity").count("try_cast(fetch_timestamp") == 1


def test_view_count_filter_is_pushed_down(plans_of):
    assert "GreaterThanOrEqual(view_count,10000)" in plans_of("view_milestones")


def test_chart_region_and_error_filters_are_pushed_down(plans_of):
    assert re.search(
        r"PushedFilters: \[In\(region.*IsNull\(error\)", plans_of("chart_entries")
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_feature_build_scans_history_twice_and_sorts_once(plans_of):
    plans = plans_of("build_features")
    assert plans.count("/video_statistics.parquet]") == 2
    assert "Sort [CASE WHEN" not in plans


def test_ingest_scans_catalogue_once(plans_of):
    plans = plans_of("ingest_polls")
    assert plans.count("/videos.parquet]") == 1
