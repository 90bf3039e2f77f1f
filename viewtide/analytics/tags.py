"""Tag performance, tag co-occurrence and tag-based video similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from viewtide.analytics.performance import aggregate_outcomes
from viewtide.features.labels import get_labelled_videos
from viewtide.functions.text import tag_set
from viewtide.operators.graph import connected_components, pagerank
from viewtide.operators.similarity import find_nearest_sets
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage


def explode_tags(videos: DataFrame) -> DataFrame:
    """Return one row per video and distinct ``tag``, keeping the video's other columns."""
    return videos.withColumn("tag", explode(tag_set("tags"))).drop("tags")


def compute_tag_performance(
    videos: DataFrame, snapshots: DataFrame, min_videos: int = 5
) -> DataFrame:
    """Compute each tag's median peak views, trend rate and ``lift`` over the overall trend rate."""
    labelled_videos = get_labelled_videos(videos, snapshots, "tags", "channel_id")
    video_tags = stage(
        explode_tags(labelled_videos).select(
            "tag", "channel_id", "peak_view_count", "will_trend"
        )
    )
    lift = try_divide("trend_rate", labelled_videos.agg(avg("will_trend")).scalar())
    return (
        aggregate_outcomes(
            video_tags, ["tag"], count_distinct("channel_id").alias("channel_count")
        )
        .filter(col("video_count") >= min_videos)
        .select(
            "tag",
            "video_count",
            "channel_count",
            "median_peak_views",
            "trend_rate",
            lift.alias("lift"),
        )
    )


def compute_tag_cooccurrence(videos: DataFrame, min_videos: int = 3) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_videos`` videos, with their Jaccard index and lift.

    Pairs are generated within each video's tag array, after pruning tags that are too rare to
    qualify. This avoids a self-join of videos, so common tags add no extra cost.
    """
    video_tags = stage(
        videos.select("video_id", posexplode(tag_set("tags")).alias("index", "tag"))
    )
    tagged_video_count = video_tags.agg(count_if(col("index") == 0)).scalar()
    frequent_tags = video_tags.groupBy("tag").count().filter(col("count") >= min_videos)
    both_count, a_count, b_count = (
        col(name).cast("double") for name in ("both_count", "a_count", "b_count")
    )
    return (
        join_dimension(video_tags.drop("index"), frequent_tags, ["tag"])
        .groupBy("video_id")
        .agg(sort_array(collect_list(struct("tag", "count"))).alias("tags"))
        .select("tags", posexplode("tags").alias("index", "a"))
        .select(
            "a", explode(F.slice("tags", col("index") + 2, size("tags"))).alias("b")
        )
        .select("a.*", "b.*")
        .toDF("tag_a", "a_count", "tag_b", "b_count")
        .groupBy("tag_a", "tag_b")
        .agg(
            count("*").alias("both_count"),
            F.max("a_count").alias("a_count"),
            F.max("b_count").alias("b_count"),
        )
        .filter(col("both_count") >= min_videos)
        .withColumns(
            {
                "jaccard": both_count / (a_count + b_count - both_count),
                "lift": both_count * tagged_video_count / (a_count * b_count),
            }
        )
    )


def related_videos(
    videos: DataFrame, k: int = 5, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find each video's exact ``k`` nearest neighbours by the Jaccard similarity of their tags."""
    tag_sets = videos.select(
        col("video_id").alias("id"), tag_set("tags").alias("items")
    )
    neighbours = find_nearest_sets(tag_sets, k, min_shared, min_similarity)
    return neighbours.toDF(
        "video_id", "peer_rank", "related_id", "shared_tags", "similarity"
    )


def tag_centrality(videos: DataFrame) -> DataFrame:
    """Compute each tag's PageRank in the co-occurrence graph, with edges weighted by shared video count."""
    edges = (
        compute_tag_cooccurrence(videos)
        .select("tag_a", "tag_b", "both_count")
        .toDF("a", "b", "weight")
    )
    return pagerank(edges).withColumnRenamed("node", "tag")


def find_tag_communities(videos: DataFrame, min_jaccard: float = 0.4) -> DataFrame:
    """Find the connected components of tag pairs that meet ``min_jaccard``, each identified by its smallest tag."""
    edges = (
        compute_tag_cooccurrence(videos)
        .filter(col("jaccard") >= min_jaccard)
        .select("tag_a", "tag_b")
        .toDF("a", "b")
    )
    memberships = connected_components(edges).toDF("tag", "community")
    community_sizes = (
        join_dimension(
            explode_tags(videos.select("video_id", "tags")), memberships, ["tag"]
        )
        .groupBy("community")
        .agg(
            count_distinct("tag").alias("tag_count"),
            count_distinct("video_id").alias("video_count"),
        )
    )
    return join_dimension(memberships, stage(community_sizes), ["community"]).select(
        "tag", "community", "tag_count", "video_count"
    )
