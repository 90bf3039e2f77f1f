"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    sha2,
    shiftright,
    substring,
    transform,
    translate,
    unhex,
)

from viewtide.functions import ColumnOrName, as_column

# Spark regexes treat only the space and U+0009 to U+000D as whitespace.
WORD_PATTERN = r"\S+"

_BLOCK_BITS = 14


def fingerprint(*columns: ColumnOrName) -> Column:
    """Hash the columns into a 16-byte join or grouping key. Null hashes differently from any non-null value."""
    digests = (
        coalesce(sha2(as_column(column).cast("string"), 256), lit("-"))
        for column in columns
    )
    return unhex(substring(sha2(concat(*digests), 256), 1, 32))


def get_struct_fields(struct: str, names: Iterable[str]) -> list[Column]:
    """Unpack struct fields into columns. Nesting a caller's columns avoids name collisions with an operator's own."""
    return [col(struct)[name].alias(name) for name in names]


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def hash_block(hash_col: ColumnOrName) -> Column:
    """Bucket a 64-bit hash into order-preserving blocks of roughly equal size, for computing running totals."""
    return shiftright(hash_col, 64 - _BLOCK_BITS)


def held_out(doc_id: ColumnOrName = "doc_id", folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold excluded from training. Null IDs are always held out."""
    return coalesce(crc32(as_column(doc_id).cast("string")) % folds == 0, lit(True))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Higher-order functions would recompute it per element."""
    return transform(array(value), body)[0]
