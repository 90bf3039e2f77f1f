"""Main text extraction from web pages using per-host wrapper induction.

A host's most common tree is its seed. Every page is aligned with the seed, which assigns each text block
to a slot. Text that is constant in its slot across the host's pages is template text. Slots whose text
varies are content, and the smallest subtree containing most of that content is the article.
Hosts are only used in aggregations and lookups, so the page distribution across hosts can be arbitrarily skewed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    map_from_entries,
    max_by,
    nullif,
    regexp_count,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtide.llm.articles import (
    Wrapper,
    compute_content_fingerprint,
    select_article_blocks,
)
from viewtide.llm.dom import Block, align, parse_page
from viewtide.llm.workers import sanitize_text, with_derived_columns
from viewtide.operators.rows import dedupe_first, with_column_evaluated_once
from viewtide.operators.skew import join_dimension
from viewtide.session import overridden
from viewtide.sources.scratch import release_staged, stage

_PARSED_SCHEMA = "shape string, blocks array<struct<node: int, text: string, prose: int, heading: int>>, edition long"
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?([^/?#:\s]+)"


def extract_main_text(pages: DataFrame, constant_share: float = 0.9) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` from its full ``html``, one line per block.

    Text is template text if it appears in the same slot on at least ``constant_share`` of a host's pages, and on at
    least two. Duplicates count once, as do pages that differ only in ads, timestamps or counters. Constant text inside
    an article, such as subheadings, is kept. Ties for the seed go to the largest tree, then the highest hash. Menus,
    ads, comments and other boilerplate are removed even if they vary, unless they contain the main varying slot.

    A page with no host, or the only page of its host, is extracted using its own text alone. Null or empty HTML gives
    empty text. The output has one row per input row, including duplicates, and other columns are ignored. Each page is
    parsed by a single task, so task memory grows with the largest page.
    """
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    with_host = pages.select("page_id", "url", host.alias("host"), "html")
    parsed = with_derived_columns(
        with_host,
        sanitize_text("html"),
        lambda html: zip(*map(_parse_html, html.to_pylist())),
        _PARSED_SCHEMA,
    )
    with overridden(
        pages.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        parsed = stage(parsed.drop("html"))

    with_wrappers = join_dimension(
        parsed, induce_wrappers(parsed, constant_share), ["host"], "left"
    )
    select_udf = arrow_udf(_select_articles, "array<int>")
    with_wrappers = with_column_evaluated_once(
        with_wrappers,
        "places",
        select_udf("shape", _hash_block_texts(), "seed", "varying", "constants"),
    )
    lines = transform("places", lambda index: col("blocks")[index]["text"])
    return with_wrappers.select("page_id", "url", array_join(lines, "\n").alias("text"))


def induce_wrappers(parsed: DataFrame, constant_share: float) -> DataFrame:
    """Return a staged table of ``host``, ``seed``, ``constants`` and ``varying`` (mean non-link length per slot).

    Text shared by several pages, such as a rotating ad, is counted only once. A wrapper is no larger
    than a page, because a host cannot have more constants than its pages have blocks.
    """
    pages = parsed.filter("host IS NOT NULL AND size(blocks) > 0").select(
        "host", "edition", "shape", _hash_block_texts()
    )
    deduped_pages = stage(
        dedupe_first(pages, ["host", "edition"], [xxhash64("shape", "blocks")])
    )
    # Break frequency ties by tree size, since a stub page has no slots for the other pages' template.
    seed_priority = struct("count", regexp_count("shape", lit("\n")), xxhash64("shape"))
    shape_counts = deduped_pages.groupBy("host", "shape").count()
    seeds = shape_counts.groupBy("host").agg(
        max_by("shape", seed_priority).alias("seed"), F.sum("count").alias("n_pages")
    )
    seeds = stage(seeds.filter("n_pages > 1"))

    slots = arrow_udf(_align_to_seeds, "array<int>")("shape", "seed")
    aligned = with_column_evaluated_once(
        join_dimension(deduped_pages, seeds, ["host"]), "slots", slots
    )
    blocks_with_slots = transform(
        "blocks",
        lambda block: struct(col("slots")[block.node], block.text, block.prose),
    )
    text_counts = (
        aligned.select(
            "host",
            "n_pages",
            "edition",
            inline(blocks_with_slots).alias("slot", "text", "prose"),
        )
        .filter("slot IS NOT NULL")
        .groupBy("host", "n_pages", "slot", "text")
        .agg(count_distinct("edition").alias("n"), F.max("prose").alias("prose"))
    )
    is_constant = col("n") >= greatest(lit(2), constant_share * col("n_pages"))
    by_slot = text_counts.groupBy("host", "slot").agg(
        collect_list(when(is_constant, struct("slot", "text"))).alias("constants"),
        (F.sum(when(is_constant, 0).otherwise(col("prose"))) / F.max("n_pages")).alias(
            "prose"
        ),
    )
    by_host = by_slot.groupBy("host").agg(
        flatten(collect_list("constants")).alias("constants"),
        map_from_entries(collect_list(struct("slot", "prose"))).alias("varying"),
    )
    wrappers = stage(seeds.join(by_host, "host"))
    release_staged(deduped_pages, seeds)
    return wrappers


def _parse_html(html: str) -> tuple[str, list[Block], int]:
    shape, blocks = parse_page(html)
    return shape, blocks, compute_content_fingerprint(shape, blocks)


def _hash_block_texts() -> Column:
    """Return the ``blocks`` column with each text replaced by its hash."""
    return transform(
        "blocks", lambda block: block.withField("text", xxhash64(block.text))
    ).alias("blocks")


def _align_to_seeds(shapes: pa.Array, seeds: pa.Array) -> pa.Array:
    return pa.array(
        list(map(align, shapes.to_pylist(), seeds.to_pylist())), pa.list_(pa.int32())
    )


def _select_articles(
    shapes: pa.Array,
    blocks: pa.Array,
    seeds: pa.Array,
    varying: pa.Array,
    constants: pa.Array,
) -> pa.Array:
    def select_blocks(
        shape: str,
        blocks: list,
        seed: str | None,
        varying: list | None,
        constants: list | None,
    ) -> list[int]:
        wrapper = Wrapper(
            seed,
            dict(varying or ()),
            {tuple(constant.values()) for constant in constants or ()},
        )
        return select_article_blocks(
            shape, [Block(**block) for block in blocks], wrapper
        )

    columns = (
        column.to_pylist() for column in (shapes, blocks, seeds, varying, constants)
    )
    return pa.array(list(map(select_blocks, *columns)), pa.list_(pa.int32()))
