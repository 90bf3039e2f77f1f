"""Atomically published, versioned JSON entries, including the manifests that list a store's contents."""

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from viewtide.sources import files


class Part(NamedTuple):
    """Metadata for one folder of a table. ``rows``, ``first_poll`` and ``last_poll`` are None if unknown.

    ``is_arranged`` means the part is clustered by video id. Clustered history parts are bucketed into ``buckets``
    buckets unless their ids are hot keys.
    """

    table: str
    origin: str
    path: str
    rows: int | None = None
    first_poll: int | None = None
    last_poll: int | None = None
    is_arranged: bool = False
    buckets: int | None = None

    def may_hold_polls(self, first_poll: int, last_poll: int) -> bool:
        return (
            self.first_poll is None
            or self.first_poll <= last_poll
            and first_poll <= self.last_poll
        )


class Manifest(NamedTuple):
    """The folders that make up a store after ``version`` loads, and the ``receipts`` of its one-off loads."""

    version: int
    parts: list[Part]
    receipts: tuple[str, ...] = ()

    def parts_of(self, table: str, origin: str | None = None) -> list[Part]:
        return [
            part
            for part in self.parts
            if part.table == table and origin in (None, part.origin)
        ]

    def paths(self, table: str, origin: str | None = None) -> list[str]:
        return [part.path for part in self.parts_of(table, origin)]


def read_latest_manifest(spark: SparkSession, root: str) -> Manifest:
    """Return the latest manifest published under ``root``, or an empty one with version 0 if there is no store."""
    version, content = read_latest_entry(spark, f"{root}/_manifests")
    if not isinstance(content, dict):
        # Legacy manifests are a plain list of parts.
        content = {"parts": content or [], "receipts": []}
    return Manifest(
        version, [Part(**part) for part in content["parts"]], tuple(content["receipts"])
    )


def publish_manifest(spark: SparkSession, root: str, manifest: Manifest) -> None:
    """Publish a manifest atomically. Raises ``FileExistsError`` if its version already exists."""
    content = {
        "parts": [part._asdict() for part in manifest.parts],
        "receipts": manifest.receipts,
    }
    publish_entry(spark, f"{root}/_manifests", manifest.version, content)


def read_latest_entry(spark: SparkSession, folder: str) -> tuple[int, Any]:
    """Return the version and content of the latest entry in ``folder``, or ``(0, None)`` if there is none."""
    name = files.find_max_name(spark, f"{folder}/[0-9]*")
    return (int(name), read_entry(spark, folder, int(name))) if name else (0, None)


def read_entry(spark: SparkSession, folder: str, version: int) -> Any:
    return json.loads(files.read_text(spark, f"{folder}/{version:010d}"))


def publish_entry(spark: SparkSession, folder: str, version: int, content: Any) -> None:
    """Publish an entry atomically. Raises ``FileExistsError`` if its version already exists."""
    temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
    files.write_text(spark, temp_path, json.dumps(content, indent=1))
    files.move(spark, temp_path, f"{folder}/{version:010d}")
