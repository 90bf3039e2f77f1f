"""Store maintenance jobs that change the physical layout without changing the data."""

from collections import defaultdict

from viewtide.session import get_shuffle_partitions
from viewtide.sources.manifests import Part
from viewtide.sources.store import HISTORY, POLLED, LoadTransaction, Store

MERGED_AT_ONCE = 16


def consolidate_store(store: Store, n_buckets: int | None = None) -> None:
    """Rewrite the parts loaded since the last run, sorting the catalogue by id and bucketing the history by id.

    An ingest then reads only a few pages of the catalogue, and a feature build does not shuffle the history.
    ``n_buckets`` defaults to the current bucket count, or to the session's shuffle partition count on the first run.
    Consolidated parts are rewritten only if they are not much larger than the new ones, or their bucket count differs.
    """
    txn = LoadTransaction(store, POLLED)
    n_buckets = n_buckets or max((part.buckets or 0 for part in txn.parts), default=0)
    n_buckets = n_buckets or get_shuffle_partitions(store.spark)
    for parts in _group_parts(txn.parts, lambda part: (part.table, part.origin)):
        to_rewrite = [
            part
            for part in parts
            if not part.is_arranged or part.buckets not in (None, n_buckets)
        ]
        if not to_rewrite:
            continue
        for part in sorted(set(parts) - set(to_rewrite), key=lambda part: part.rows):
            if part.rows <= 2 * sum(other.rows or 0 for other in to_rewrite):
                to_rewrite.append(part)
        txn.replace(
            to_rewrite,
            arrange=True,
            n_buckets=n_buckets if parts[0].table == HISTORY else None,
        )
    txn.publish()


def compact_small_loads(store: Store) -> None:
    """Compact a table's polled parts once there are at least ``MERGED_AT_ONCE`` in the same size tier.

    When called after every ingest, this keeps both the directory count and the write amplification logarithmic in
    the number of loads. Most calls are no-ops and start no Spark job.
    """
    txn = LoadTransaction(store, POLLED)
    small_parts = [
        part for part in txn.parts if part.origin == POLLED and not part.is_arranged
    ]
    tiers = _group_parts(
        small_parts, lambda part: (part.table, (part.rows or 0).bit_length() // 4)
    )
    if full_tiers := [parts for parts in tiers if len(parts) >= MERGED_AT_ONCE]:
        for parts in full_tiers:
            txn.replace(parts)
        txn.publish()


def _group_parts(parts: list[Part], key) -> list[list[Part]]:
    groups = defaultdict(list)
    for part in parts:
        groups[key(part)].append(part)
    return list(groups.values())
