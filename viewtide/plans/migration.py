"""Migrate an existing SQLite catalogue and history into a store, as the baseline for polls and feature builds."""

import logging
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from viewtide import schemas
from viewtide.sources.scratch import stage_with_metrics
from viewtide.sources.sqlite_files import read_sqlite
from viewtide.sources.store import CATALOGUE, HISTORY, STORED, LoadTransaction, Store

log = logging.getLogger(__name__)

# Maps store table names to SQLite table names.
DATABASE_TABLES = {CATALOGUE: "videos", HISTORY: "statistics"}


class MigrationCounts(NamedTuple):
    """Row counts for one table: in the source databases, added by this run, and now in the store."""

    source_rows: int
    added_rows: int
    stored_rows: int


def migrate_database(store: Store, location: str) -> dict[str, MigrationCounts]:
    """Load every row of the database files at ``location`` unchanged, and reconcile the row counts.

    Both tables load in one transaction, which records a content fingerprint as its receipt. The same data is never
    loaded twice, regardless of file paths or splits. Any other load with an existing video id is rejected entirely.
    """
    txn = LoadTransaction(store, STORED)
    sources = read_sqlite(
        store.spark,
        location,
        {name: schemas.TABLES[table] for table, name in DATABASE_TABLES.items()},
    )
    source_rows = {
        table: sources[name].n_rows for table, name in DATABASE_TABLES.items()
    }
    staged, fingerprint = {}, "database"
    for table, name in DATABASE_TABLES.items():
        df = sources[name].rows
        row_hash = xxhash64(
            *(expr for column in df.columns for expr in (isnull(column), column))
        )
        staged[table], metrics = stage_with_metrics(
            df, digest=F.sum(row_hash.cast("decimal(38, 0)"))
        )
        fingerprint += f" {source_rows[table]}:{metrics['digest']}"

    if fingerprint not in txn.receipts:
        txn.append_videos(staged[CATALOGUE])
        txn.append_statistics(staged[HISTORY])
        if any(txn.appended[table] != n_rows for table, n_rows in source_rows.items()):
            raise RuntimeError(
                f"the databases hold {source_rows}, but {dict(txn.appended)} rows were written"
            )
        txn.receipts.append(fingerprint)
        txn.publish()
    report = {
        table: MigrationCounts(n, txn.appended[table], txn.row_count(table))
        for table, n in source_rows.items()
    }
    log.info("migrated %s: %s", location, report)
    return report
