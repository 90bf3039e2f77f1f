"""A bounded-size bitmap filter that prunes most rows of a wide table before a selective join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_MAX_BITMAP_WORDS = 1 << 22


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not.

    The keys are hashed into a broadcast bitmap of at most ``_MAX_BITMAP_WORDS`` 64-bit words. The false positive
    rate is about 1 in 270 at a million keys and rises as the bitmap fills. There are no false negatives.
    """
    bit_index = pmod(xxhash64(key), lit(64 * _MAX_BITMAP_WORDS)).cast("int")
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi"), df.join(
        broadcast(bitmap), is_set, "left_anti"
    )
