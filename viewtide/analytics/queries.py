"""Named analytics queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.analytics import (
    charts,
    drift,
    engagement,
    estimates,
    growth,
    performance,
    quality,
    tags,
    titles,
)
from viewtide.features.labels import get_labelled_videos, compute_video_peaks
from viewtide.feeds.flatten import extract_counter_snapshots
from viewtide.feeds.polls import preview_new_videos
from viewtide.feeds.queries import chart_entries, flatten_video_details
from viewtide.plans.backfill import conform_legacy_statistics, normalize_nulls
from viewtide.sources.scratch import new_scratch_path
from viewtide.sources.tables import Tables


def snapshot_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view gains and hourly rates between each video's consecutive readings."""
    return growth.compute_view_deltas(Tables(spark, data_dir).snapshots)


def daily_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view count as a forward-filled daily time series."""
    return growth.build_daily_view_series(Tables(spark, data_dir).snapshots)


def daily_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 videos by view gain for each category and day."""
    tables = Tables(spark, data_dir)
    return growth.get_daily_top_gainers(tables.videos, tables.snapshots)


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view count decreases, classified as defaulted zeros, brief dips or lasting corrections."""
    return growth.detect_counter_anomalies(Tables(spark, data_dir).snapshots)


def view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time until each video was first observed at 10K, 100K, 1M and 10M views."""
    tables = Tables(spark, data_dir)
    return growth.view_milestones(tables.videos, tables.snapshots)


def early_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's last known view count one, two and seven days after publication."""
    tables = Tables(spark, data_dir)
    return growth.compute_early_views(tables.videos, tables.snapshots)


def growth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of peak views reached by video age for each performance bucket."""
    tables = Tables(spark, data_dir)
    return growth.compute_growth_curves(tables.videos, tables.snapshots)


def performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak views, trend rate and engagement by category, country and length, with all subtotals."""
    tables = Tables(spark, data_dir)
    return performance.build_performance_cube(tables.videos, tables.snapshots)


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by total peak views, with median peak views, trend rate and viral count."""
    tables = Tables(spark, data_dir)
    return performance.build_channel_scorecard(tables.videos, tables.snapshots)


def channel_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel's prior performance as of each video's publication, without look-ahead bias."""
    tables = Tables(spark, data_dir)
    return performance.channel_track_record(tables.videos, tables.snapshots)


def publish_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcomes by weekday and hour of publication for each channel country."""
    tables = Tables(spark, data_dir)
    return performance.aggregate_by_publish_time(tables.videos, tables.snapshots)


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment sentiment by topic and performance bucket."""
    tables = Tables(spark, data_dir)
    return performance.aggregate_topic_sentiment(tables.videos, tables.snapshots)


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's median peak views, trend rate and lift over the overall trend rate."""
    tables = Tables(spark, data_dir)
    return tags.compute_tag_performance(tables.videos, tables.snapshots)


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with their Jaccard index and lift."""
    return tags.compute_tag_cooccurrence(Tables(spark, data_dir).videos)


def related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's five nearest neighbours by tag similarity."""
    return tags.related_videos(Tables(spark, data_dir).videos)


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's PageRank in the tag co-occurrence graph."""
    return tags.tag_centrality(Tables(spark, data_dir).videos)


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into content niches: the connected components of strongly co-occurring tags."""
    return tags.find_tag_communities(Tables(spark, data_dir).videos)


def rising_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 title terms by week-over-week growth."""
    return titles.find_rising_terms(Tables(spark, data_dir).videos)


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long videos stay on each regional chart and when they re-enter it."""
    return charts.compute_chart_runs(chart_entries(spark, data_dir))


def chart_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rank changes, new entries, re-entries and exits for each regional chart."""
    return charts.compute_rank_changes(chart_entries(spark, data_dir))


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily overlap between regional charts."""
    return charts.compute_region_overlap(chart_entries(spark, data_dir))


def region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which regions chart videos first and how far the others lag."""
    return charts.compute_region_lead_lag(chart_entries(spark, data_dir))


def views_at_chart_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's views just before it entered a regional chart with its views a day later."""
    tables = Tables(spark, data_dir)
    counter_snapshots = extract_counter_snapshots(tables.read("counter_responses"))
    return charts.compute_views_at_entry(
        chart_entries(spark, data_dir), counter_snapshots, tables.snapshots
    )


def chart_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's rank-weighted weekly share of each regional chart."""
    entries = chart_entries(spark, data_dir)
    details = flatten_video_details(spark, data_dir)
    return charts.compute_category_share(
        entries, Tables(spark, data_dir).videos, details
    )


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours from publication to chart entry by category and region."""
    entries = chart_entries(spark, data_dir)
    details = flatten_video_details(spark, data_dir)
    return charts.compute_time_to_trend(
        entries, Tables(spark, data_dir).videos, details
    )


def label_chart_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often the videos in each performance bucket appear on a chart."""
    tables = Tables(spark, data_dir)
    return charts.compute_label_agreement(
        chart_entries(spark, data_dir),
        get_labelled_videos(tables.videos, tables.snapshots),
    )


def engagement_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each video's likes and comments per view against its category and flag outliers."""
    tables = Tables(spark, data_dir)
    return engagement.compute_engagement_benchmarks(tables.videos, tables.snapshots)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-feature drift between stored videos and the new videos from the polls."""
    tables = Tables(spark, data_dir)
    return drift.compute_feature_drift(tables.videos, preview_new_videos(tables))


def metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored titles, tags and other metadata that differ from the latest landed details."""
    return quality.detect_metadata_drift(
        Tables(spark, data_dir).videos, flatten_video_details(spark, data_dir)
    )


def legacy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy daily export with the stored history, for videos present in both."""
    tables = Tables(spark, data_dir)
    legacy = conform_legacy_statistics(normalize_nulls(tables.read("legacy_daily")))
    return quality.reconcile_views(legacy, tables.snapshots)


def tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many stored videos were observed each day, to help detect outages."""
    tables = Tables(spark, data_dir)
    return quality.compute_tracking_coverage(tables.videos, tables.snapshots)


def approx_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the label thresholds within a rank error of 0.001. The feature table always uses exact ones."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_bucket_edges(
        compute_video_peaks(tables.videos, tables.snapshots)
    )


def approx_velocity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of views per day by category and video age, within a rank error of 0.005."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_velocity_percentiles(tables.videos, tables.snapshots)


def approx_distinct_charting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of charting videos per region and period by merging daily sketches."""
    sketches = estimates.write_chart_sketches(
        chart_entries(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return estimates.estimate_distinct_chart_videos(sketches)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tags in bounded memory, with a count error below 0.1% of all tag occurrences."""
    return estimates.estimate_frequent_tags(Tables(spark, data_dir).videos)
