"""Tests for the CSV reader, using Python's csv module as the reference. All file contents are synthetic."""

import csv
import io
import random

import pytest

from tests.executions import recorded
from tests.rows import values
from viewtide import schemas
from viewtide.plans.backfill import inspect_export_records, import_legacy
from viewtide.sources.csv_records import read_csv_records
from viewtide.sources.store import CATALOGUE, HISTORY, Store
from viewtide.sources.text_files import read_legacy_csv


def _make_appended_csv(seed: int, line_end: str) -> str:
    """Generate CSV text with repeated headers and blank lines.

    Fields are only quoted when required, so most quote characters are unescaped.
    """
    rng = random.Random(seed)

    def make_field() -> str:
        text = "".join(
            rng.choices(
                ['"', '"', '""', ",", "\n", "\r\n", "a", "é", " ", "x,y,z"],
                k=rng.randrange(6),
            )
        )
        must_quote = text.startswith('"') or set(text) & set(",\r\n")
        return '"' + text.replace('"', '""') + '"' if must_quote else text

    lines = (
        rng.choice(
            ["x,y,z", "", *[f"{make_field()},{make_field()},{make_field()}"] * 12]
        )
        for _ in range(600)
    )
    return line_end.join(["x,y,z", *lines, '1,"' + "long\n" * 900 + '",3'])


@pytest.mark.parametrize("split_bytes, line_end", [(700, "\n"), (1 << 20, "\r\n")])
def test_records_match_python_csv_reader(
    spark, configure, tmp_path, split_bytes, line_end
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 8)
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    expected = []
    for seed in range(3):
        (tmp_path / f"{seed}.csv").write_bytes(
            (text := _make_appended_csv(seed, line_end)).encode("utf-8-sig")
        )
        expected += list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
    records = read_csv_records(spark, str(tmp_path))
    assert records.header == ["x", "y", "z"]
    assert [
        (n, [field or "" for field in fields]) for n, fields in values(records.rows)
    ] == list(enumerate(expected, 1))


def test_unterminated_quote_raises_only_in_multiline_mode(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('key,text\n1,"cut off\n2,b\n')
    with pytest.raises(ValueError, match="ends inside a quoted cell"):
        read_csv_records(spark, str(tmp_path))
    assert read_csv_records(spark, str(tmp_path), multiline=False).rows.count() == 2


def test_appended_export_imports_all_records_with_one_scan_per_file(spark, tmp_path):
    master_header, daily_header = (
        ",".join(schema.names[1:])
        for schema in (schemas.LEGACY_MASTER, schemas.LEGACY_DAILY)
    )
    (tmp_path / "master.csv").write_text(
        f'{master_header}\na,12" vinyl,,,,,,,\nb,"two\nlines",,,,,,,\n'
    )
    (tmp_path / "daily.csv").write_text(
        f"{daily_header}\n2024-01-01,a,1,,\n{daily_header}\n2024-01-02,a,2,NA,\n"
    )
    store = Store(spark, f"{tmp_path}/store")
    with recorded(spark) as run:
        videos_df = read_legacy_csv(
            spark, f"{tmp_path}/master.csv", schemas.LEGACY_MASTER
        )
        counts = import_legacy(
            store,
            videos_df,
            read_legacy_csv(spark, f"{tmp_path}/daily.csv", schemas.LEGACY_DAILY),
        )
    assert counts == (2, 3)
    assert values(store.scan_table(CATALOGUE), "title") == ['12" vinyl', "two\nlines"]
    assert values(store.scan_table(HISTORY), "video_id", "view_count") == [
        ("a", 1),
        ("a", 2),
        ("video_id", None),
    ]
    assert len(run.scans("master.csv")) == len(run.scans("daily.csv")) == 1
    assert run.n_jobs <= 16

    records_df = inspect_export_records(spark, {"daily": f"{tmp_path}/daily.csv"})
    expected = [(1, False, None), (2, True, "like_count"), (3, False, None)]
    assert values(records_df, "record_no", "repeats_header", "like_count") == expected
