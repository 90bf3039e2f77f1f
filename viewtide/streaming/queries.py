"""Queries that replay a directory of input tables through each streaming job, with restarts during the replay."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.feeds.responses import FEEDS
from viewtide.plans.landing import partition_feeds
from viewtide.plans.queries import create_scratch_store
from viewtide.sources.scratch import new_scratch_path
from viewtide.sources.tables import Tables
from viewtide.streaming import charts, polls
