"""Token count estimates computed in the JVM, so a data mixture can be budgeted in tokens, its output unit."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import decode, lit, regexp_count, zeroifnull

from viewtide.functions import ColumnOrName, as_column

_END_OF_TOKEN = -1


def estimate_token_count(text: ColumnOrName, ranks: Mapping[bytes, int]) -> Column:
    """Estimate the token count of the full text by greedy longest-match against a byte-level vocabulary.

    Byte-pair encoding splits text slightly differently but produces nearly the same count in any language, which
    is not true of word or byte counts. Null text has a count of 0.
    """
    trie = {}
    # Insert tokens in rank order so the regex tries the most common branches first.
    for token in sorted(ranks, key=lambda token: (len(token) == 1, ranks[token])):
        node = trie
        for byte in (*token, _END_OF_TOKEN):
            node = node.setdefault(byte, {})
    byte_string = decode(as_column(text).cast("binary"), "ISO-8859-1")
    return zeroifnull(regexp_count(byte_string, lit(_trie_to_regex(trie))))


def _trie_to_regex(node: dict) -> str:
    branches = [
        _escape_byte(byte) + _trie_to_regex(child)
        for byte, child in node.items()
        if byte != _END_OF_TOKEN
    ]
    if len(node) == 1:
        return "".join(branches)
    return f"(?:{'|'.join(branches)}{'|' * (_END_OF_TOKEN in node)})"


def _escape_byte(byte: int) -> str:
    return chr(byte) if bytes([byte]).isalnum() else f"\\x{byte:02x}"
