"""Term frequency trends in video titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    unix_date,
)

from viewtide.features.catalogue import filter_published_videos
from viewtide.functions.text import clean_text, words
from viewtide.functions.times import utc_day, week_start
from viewtide.operators.rows import top_k


def find_rising_terms(videos: DataFrame, k: int = 20, min_videos: int = 3) -> DataFrame:
    """Return the top ``k`` title terms per publication week by week-over-week growth in video count."""
    previous_week_window = (
        Window.partitionBy("term").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    rising_terms = (
        filter_published_videos(videos)
        .select(
            week_start(utc_day("published_at")).alias("week_start"),
            explode(array_distinct(words(clean_text("title")))).alias("term"),
        )
        .groupBy("week_start", "term")
        .agg(count("*").alias("video_count"))
        .withColumn(
            "previous_count",
            coalesce(F.max("video_count").over(previous_week_window), lit(0)),
        )
        .filter(
            (col("video_count") >= min_videos)
            & (col("video_count") > col("previous_count"))
        )
        .withColumn("growth", (col("video_count") + 1) / (col("previous_count") + 1))
    )
    ranked_terms = top_k(
        rising_terms,
        ["week_start"],
        [desc("growth"), desc("video_count"), "term"],
        k,
        "term_rank",
    )
    return ranked_terms.select(
        "week_start", "term_rank", "term", "video_count", "previous_count", "growth"
    )
