from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from crossfoot import JdbcSplit, JdbcTables
from crossfoot.sources.files import load_files, export_files
from tests.support import read_parquet_rows, rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '""',
    '"',
    "null",
    "\\N",
    "\\",
    '\\"',
    "#1",
    "\t a, b \xa0",
    'say "hi",\nthen\r\nstop\r',
    "\n",
    "黑-GRÜN-\N{GRINNING FACE}",
    "a\0b",
    "x" * 20_000,
]


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_file_round_trip_preserves_all_values(spark, frame, folder, file_format):
    schema = (
        "text string, amount decimal(18,2), day date, at timestamp_ntz, last string"
    )
    timestamp = datetime(2026, 9, 6, 0, 1, 2, 345678)
    typed_values = (Decimal("-9999999999999999.99"), date(2026, 9, 6), timestamp)
    source_df = frame(
        schema, *((text, *typed_values, text) for text in EDGE_CASE_TEXTS), (None,) * 5
    )
    export_files(source_df, f"{folder}/drop", file_format)

    loaded_df = load_files(spark, f"{folder}/drop", file_format, schema, f"{folder}/in")
    assert rows(loaded_df) == rows(source_df)


# The malformed lines are synthetic.
@pytest.mark.parametrize(
    ("file_format", "good", "bad"),
    [
        ("json", '{"id": 1, "n": 2}', ['{"id": 2, "n"', '{"id": 3, "n": "x"}']),
        ("csv", "id,n\n1,2", ["2", "3,x"]),
    ],
)
def test_quarantines_malformed_lines(spark, folder, file_format, good, bad):
    Path(folder, "drop").write_text("\n".join([good, *bad]))
    loaded_df = load_files(
        spark, f"{folder}/drop", file_format, "id int, n int", f"{folder}/in"
    )

    assert rows(loaded_df) == [(1, 2)]
    quarantined = read_parquet_rows(f"{folder}/in/status=quarantined")
    assert [row["unreadable_line"].strip() for row in quarantined] == bad


def test_export_fails_if_directory_exists(frame, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        export_files(frame("id int", (1,)), folder, "csv")


def test_jdbc_reads_use_configured_partitioning(spark):
    tables = JdbcTables(spark, "jdbc:none:", {"sales": JdbcSplit("sid", 1, 900, 16)})
    options = tables.reader_options("sales")

    expected_options = {
        "dbtable": "sales",
        "partitionColumn": "sid",
        "numPartitions": "16",
    }
    assert options.items() >= expected_options.items()
    with pytest.raises(KeyError, match="stock"):
        tables["stock"]
