"""Tests that schema inference preserves numbers, booleans and arrays in record tables."""

import json

import pytest

from crossfoot.jobs import responses as jobs
from crossfoot.operators.typed_records import flatten_structs
from tests.support import call, read_parquet_rows, rows, read_table_rows
from tests.test_responses import record_array


def flatten_record(record, prefix=""):
    for key, value in record.items():
        if isinstance(value, dict):
            yield from flatten_record(value, f"{prefix}{key}.")
        else:
            yield prefix + key, value


def holds(stored, value):
    """Return whether a stored value matches a JSON value, directly or as a JSON string."""
    if isinstance(stored, str) and not isinstance(value, str):
        return json.loads(stored) == value
    if isinstance(stored, list):
        return len(stored) == len(value) and all(map(holds, stored, value))
    if isinstance(stored, dict):
        return stored.keys() >= value.keys() and all(
            holds(stored[k], value.get(k)) for k in stored
        )
    return stored == value


def test_typed_tables_preserve_all_sample_feed_values(spark, data_dir, folder):
    result_rows = {
        row[:2]: row
        for row in jobs.typed_record_tables(spark, data_dir, folder).collect()
    }
    stored_rows = {
        (row.pop("response_id"), row.pop("record_no"), row.pop("feed")): row
        for feed in {row.feed for row in result_rows.values()}
        for row in read_parquet_rows(f"{folder}/records/feed_{feed}")
    }
    expected = {}
    for row in read_table_rows(data_dir, "api_responses"):
        try:
            records = record_array(
                json.loads(row["structured_body"] or row["text_body"] or "")
            )
        except ValueError:
            continue
        for record_no, record in enumerate(records or ()):
            if isinstance(record, dict):
                expected[row["response_id"], record_no, row["feed"]] = dict(
                    flatten_record(record)
                )

    assert stored_rows.keys() == expected.keys() and len(result_rows) == len(expected)
    for key, leaves in expected.items():
        assert holds(stored_rows[key], leaves), key
        assert result_rows[key[:2]].sids == leaves.get("sids")
        assert result_rows[key[:2]].top_percentage == leaves.get(
            "bidding.top.percentage"
        )
    assert any(row.adjustment_percentages for row in result_rows.values())


def test_infers_common_type_for_each_field_path(spark, small_tables, folder):
    # Field path -> (input values in two records, expected type, expected stored values).
    cases = {
        "sid": ([7, None], "bigint", [7, None]),
        "whole": ([7, 7.0], "double", [7, 7]),
        "huge": ([1, 2**63], "double", [1, 2.0**63]),
        "quoted": ([7, "007"], "string", ["7", "007"]),
        "flag": ([True, 1], "string", ["true", "1"]),
        "void": ([None, None], "string", [None, None]),
        "sids": ([[1, None, 1], []], "array<bigint>", [[1, None, 1], []]),
        "ragged": ([[1], "x"], "string", ["[1]", "x"]),
        "grid": (
            [[[1], [2.5]], [None]],
            "array<array<double>>",
            [[[1], [2.5]], [None]],
        ),
        "hollow": ([[{}], []], "array<string>", [["{}"], []]),
        "half": (["x", {"in": 1}], "string", ["x", None]),
        "a \"b\" 'c'": ([False, True], "boolean", [False, True]),
        "asins": (
            [[{"sid": "1"}, None], [{"sid": 2, "SID": True}]],
            "array<struct<SID#2:boolean,sid:string>>",
            [[(None, "1"), None], [(True, "2")]],
        ),
    }
    records = [
        {path: values[index] for path, (values, *_) in cases.items()}
        for index in (0, 1)
    ]
    records[0] |= {"Sid": "other", "feed": "own", "half.in": 2, "empty": {}}
    other_feed_call = call(
        2, [{"sids": ["1"], "category": {"featured": "yes", "label": "l"}}], feed="../x"
    )
    input_dir = small_tables(
        api_responses=[None, call(1, ["skipped", *records]), other_feed_call]
    )
    result_rows = sorted(jobs.typed_record_tables(spark, input_dir, folder).collect())
    stored_df = spark.read.parquet(f"{folder}/records/feed_keyword")
    dtypes, (first, second) = (
        dict(stored_df.dtypes),
        stored_df.orderBy("record_no").collect(),
    )

    for path, (_, expected_type, expected_values) in cases.items():
        assert (dtypes[path], [first[path], second[path]]) == (
            expected_type,
            expected_values,
        ), path
    assert (first["Sid#2"], first["feed#2"], first["half.in"]) == ("other", "own", 2)
    assert second["half.in"] == 1 and "empty" not in dtypes
    assert result_rows == [
        (1, 1, "keyword", "7", [1, None, 1], ["1", None], None, None, None, None),
        (1, 2, "keyword", None, [], ["2"], None, None, None, None),
        (2, 0, "../x", None, None, None, "l", None, None, None),
    ]
    with pytest.raises(ValueError, match="raise max_paths"):
        jobs.typed_record_tables(spark, input_dir, max_paths=3)


def test_flattens_structs_to_dotted_column_names(spark):
    nested_df = spark.sql(
        "SELECT 1 id, struct(struct(2.5D AS bid) AS top, array(1) AS steps) AS ad"
    )
    flat_df = flatten_structs(nested_df)

    assert flat_df.dtypes == [
        ("id", "int"),
        ("ad.top.bid", "double"),
        ("ad.steps", "array<int>"),
    ]
    assert rows(flat_df) == [(1, 2.5, [1])]
