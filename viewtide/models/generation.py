"""A generative model of titles and tags: a word-level Markov chain per category, stored as a table.

Each transition is weighted by its bigram count (``tickets``) and covers a range of that size in a global
cumulative sum. Sampling the next word is then a join on a random offset, for all texts at once and for
any vocabulary size. The offsets are bucketed into fixed-size slots, so even a hot state is spread over
many tasks. The slot table stays partitioned by slot, and only the texts are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from viewtide.functions.text import clean_text, words
from viewtide.operators.ordered import RunningAggregate, with_preceding_aggregates
from viewtide.operators.rows import union_all
from viewtide.operators.skew import find_hot_keys, held_by_key, join_dimension
from viewtide.sources.outputs import write_table
from viewtide.sources.scratch import stage, stage_with_metrics

FIELDS = ("title", "tags")

# Cleaning never produces an empty word, so the empty string can mark the start and end of a text.
_BOUNDARY_TOKEN = ""
_WEIGHT_PER_SLOT = 256
_WORDS_PER_STAGE = 8
_STATE_COLUMNS = ["style", "field", "word"]
_TRANSITION_COLUMNS = ("next", "next_base", "next_total")


def write_markov_chain(videos: DataFrame, path: str) -> DataFrame:
    """Fit the chain on the cleaned titles and tags of ``videos``, write it to ``path``, and return the stored table."""
    words_by_field = map_from_arrays(
        lit(list(FIELDS)), array(*(words(clean_text(field)) for field in FIELDS))
    )
    bigrams = arrays_zip(
        array_prepend("words", _BOUNDARY_TOKEN).alias("word"),
        array_append("words", _BOUNDARY_TOKEN).alias("next"),
    )
    bigram_counts = stage(
        videos.select(_style(), explode(words_by_field).alias("field", "words"))
        .filter(size("words") > 0)
        .select("style", "field", inline(bigrams))
        .groupBy(*_STATE_COLUMNS, "next")
        .agg(count("*").alias("tickets"))
    )
    transitions = with_preceding_aggregates(
        bigram_counts,
        by=_STATE_COLUMNS,
        order=[F.hash("next"), "next"],
        block=shiftright(F.hash("next"), 22),
        aggregates={"first_ticket": RunningAggregate(F.sum, "tickets")},
        split=find_hot_keys(bigram_counts, _STATE_COLUMNS),
    ).fillna(0)
    state_ranges = stage(_compute_sampling_ranges(bigram_counts))
    next_state_ranges = state_ranges.withColumnsRenamed(
        {"word": "next", "base": "next_base", "total": "next_total"}
    )
    chain = join_dimension(
        transitions, state_ranges.drop("total"), _STATE_COLUMNS, census=bigram_counts
    )
    return write_table(
        join_dimension(
            chain, next_state_ranges, ["style", "field", "next"], census=bigram_counts
        ),
        path,
    )


def suggest_texts(chain: DataFrame, videos: DataFrame, seed: int = 1) -> DataFrame:
    """Sample a complete ``suggested_title`` and ``suggested_tags`` for each video from its category's chain.

    Generation continues until the boundary token is sampled, which is reachable from every state.
    Unseen categories fall back to the largest category. The output is deterministic for a given
    video, chain and seed.
    """
    initial_states = _get_initial_states(chain, videos).withColumns(
        {"text": lit(""), "step": lit(0)}
    )
    sequences = stage(initial_states)
    finished = []
    is_active = col("base") >= 0
    with held_by_key(
        _assign_transitions_to_slots(chain), ["slot"], _group_by_slot
    ) as slots:
        append_next_word, metrics = _make_word_sampler(slots, seed), {}
        while not finished or metrics["n_open"]:
            for _ in range(_WORDS_PER_STAGE):
                sequences = append_next_word(sequences)
            sequences, metrics = stage_with_metrics(
                sequences, n_open=count_if(is_active)
            )
            finished.append(sequences.filter(~is_active))
            sequences = sequences.filter(is_active)
    text_columns = (
        F.max(when(col("field") == name, trim("text"))).alias(f"suggested_{name}")
        for name in FIELDS
    )
    suggestions = union_all(finished).groupBy("video_id").agg(*text_columns)
    return videos.select("video_id", "category_id").join(
        suggestions, "video_id", "left"
    )


def _compute_sampling_ranges(bigram_counts: DataFrame) -> DataFrame:
    """Compute each state's ``total`` weight and its start offset, ``base``, in the global cumulative sum."""
    totals = stage(
        bigram_counts.groupBy(*_STATE_COLUMNS).agg(F.sum("tickets").alias("total"))
    )
    state_hash = F.hash(*_STATE_COLUMNS)
    aggregates = {"base": RunningAggregate(F.sum, "total")}
    return with_preceding_aggregates(
        totals,
        [],
        [state_hash, *_STATE_COLUMNS],
        shiftright(state_hash, 22),
        aggregates,
    ).fillna(0)


def _assign_transitions_to_slots(chain: DataFrame) -> DataFrame:
    """Explode each transition into one row per ``slot`` its range overlaps, with its start ``offset`` in that slot."""
    range_start = col("base") + col("first_ticket")
    slotted = chain.withColumn(
        "slot",
        explode(
            sequence(
                _slot_for_offset(range_start),
                _slot_for_offset(range_start + col("tickets") - 1),
            )
        ),
    )
    offset = greatest(range_start - col("slot") * _WEIGHT_PER_SLOT, lit(0)).cast(
        "short"
    )
    return slotted.select("slot", offset.alias("offset"), *_TRANSITION_COLUMNS)


def _group_by_slot(filed: DataFrame) -> DataFrame:
    """Collect transitions into one row per slot with offset-ordered arrays, sorted by slot within partitions."""
    grouped = filed.groupBy("slot").agg(
        sort_array(collect_list(struct("offset", *_TRANSITION_COLUMNS))).alias("pairs")
    )
    return grouped.select(
        "slot", *(f"pairs.{name}" for name in ("offset", *_TRANSITION_COLUMNS))
    ).sortWithinPartitions("slot")


def _make_word_sampler(slots: DataFrame, seed: int) -> Callable[[DataFrame], DataFrame]:
    """Return a function that appends a sampled word to each sequence, and makes ``base`` negative once it ends."""
    sampled_offset = col("base") + pmod(
        xxhash64("video_id", "field", "step", lit(seed)), col("total")
    )
    lookup_columns = [
        col("*"),
        _slot_for_offset(sampled_offset).alias("slot"),
        (sampled_offset % _WEIGHT_PER_SLOT).alias("drawn"),
    ]
    sampled_index = (
        array_size(F.filter("offset", lambda offset: offset <= col("drawn"))) - 1
    )
    next_word, next_base, next_total = (
        get(name, col("winner")) for name in _TRANSITION_COLUMNS
    )
    output_columns = [
        col("video_id"),
        col("field"),
        # Finished texts get a wide negative range, which matches no slot and salts the join key to avoid skew.
        when(next_word != _BOUNDARY_TOKEN, next_base)
        .otherwise(-(1 << 40))
        .alias("base"),
        when(next_word != _BOUNDARY_TOKEN, next_total)
        .otherwise(1 << 40)
        .alias("total"),
        concat_ws(" ", "text", next_word).alias("text"),
        (col("step") + 1).alias("step"),
    ]
    slots = slots.hint("merge")

    def append_next_word(sequences: DataFrame) -> DataFrame:
        return (
            sequences.select(*lookup_columns)
            .join(slots, "slot", "left")
            .withColumn("winner", sampled_index)
            .select(*output_columns)
        )

    return append_next_word


def _get_initial_states(chain: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the start state's ``base`` and ``total`` per video and field, falling back to the largest category."""
    start_states = stage(
        chain.filter(col("word") == _BOUNDARY_TOKEN)
        .groupBy("style", "field", "base")
        .agg(F.max(col("first_ticket") + col("tickets")).alias("total"))
    )
    sampling_range = struct("total", "style", "base")
    fallback_ranges = start_states.groupBy("field").agg(
        F.max(sampling_range).alias("largest")
    )
    video_fields = videos.select(
        "video_id", _style(), explode(lit(list(FIELDS))).alias("field")
    )
    resolved_range = when(col("total").isNull(), col("largest")).otherwise(
        sampling_range
    )
    return (
        join_dimension(
            join_dimension(video_fields, start_states, ["style", "field"], "left"),
            fallback_ranges,
            ["field"],
        )
        .withColumn("chosen", resolved_range)
        .select("video_id", "field", "chosen.base", "chosen.total")
    )


def _style() -> Column:
    return coalesce("category_id", lit("")).alias("style")


def _slot_for_offset(offset: Column) -> Column:
    return floor(offset / _WEIGHT_PER_SLOT)
