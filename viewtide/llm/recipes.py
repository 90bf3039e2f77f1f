"""Load JSON mixing recipes and define the default recipe used when none is configured."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from viewtide.llm.mixing import Level, Recipe
from viewtide.sources import files

RECIPE_SETTING = "spark.viewtide.recipe"

# Sources for each curated domain. Any other source is treated as web text.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "news": 0.3, "books": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02


def default_recipe() -> Recipe:
    """Return a recipe that weights by domain, then by language, then evenly by source.

    The token budget equals the corpus size, and data is repeated for at most two epochs.
    """
    domain_level = _build_level(
        "source", groups=CURATED_SOURCES, other="web", weights=DOMAIN_WEIGHTS
    )
    return Recipe(
        [
            domain_level,
            Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
            Level("source"),
        ]
    )


def read_recipe(spark: SparkSession, path: str) -> Recipe:
    """Read a ``Recipe`` from a JSON object of its fields. Unknown fields raise an error.

    Each entry in ``levels`` names a ``column`` and may set ``weights`` and a ``default`` weight. The optional ``groups``
    maps group names to lists of column values. If it is set, the weights apply to those groups, and all remaining
    values fall into the group named by ``other``.
    """
    fields = json.loads(files.read_text(spark, path))
    return Recipe(
        **fields | {"levels": [_build_level(**level) for level in fields["levels"]]}
    )


def get_session_recipe(spark: SparkSession) -> Recipe:
    """Load the recipe file configured by ``RECIPE_SETTING``, or return the default recipe if it is unset."""
    path = spark.conf.get(RECIPE_SETTING, None)
    return read_recipe(spark, path) if path else default_recipe()


def _build_level(
    column: str,
    groups: Mapping[str, Sequence[str]] | None = None,
    other: str = "other",
    **level_kwargs
) -> Level:
    if groups is None:
        return Level(column, **level_kwargs)
    group_exprs = (
        when(col(column).isin(*members), name) for name, members in groups.items()
    )
    return Level(coalesce(*group_exprs, lit(other)), **level_kwargs)
