import json

import pytest
from pyspark.sql import functions as F

from crossfoot.functions.envelopes import inspect_envelope
from crossfoot.jobs import responses as jobs
from crossfoot.operators import responses
from crossfoot.sources.call_log import CALL_SCHEMA
from tests.support import call, rows, expected_rows, read_table_rows


@pytest.fixture
def decoded(frame):
    """Return a helper that decodes response bodies, using each index as ``response_id``."""
    return lambda *bodies: responses.decode(
        frame(
            CALL_SCHEMA,
            *(call(response_id, body) for response_id, body in enumerate(bodies)),
        )
    )


def collect_by_id(df, *columns):
    sorted_rows = sorted(df.selectExpr("response_id", *columns).collect())
    return [tuple(row[1:]) for row in sorted_rows]


def nest_value(value, depth):
    return nest_value({"data": value}, depth - 1) if depth else value


def record_array(payload):
    """Return the first array under the record keys, using an iterative depth-first search."""
    stack = [payload]
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            return value
        if isinstance(value, dict):
            stack += map(value.get, ("records", "items", "list", "rows", "data"))
    return None


def test_parses_body_only_if_entirely_valid_json(decoded):
    # The malformed bodies are synthetic.
    expected_by_body = {
        '{"a": 1, "b": 2, "a": 3}': ("json_text", "object", 2),
        " [1, null] ": ("json_text", "array", 2),
        "null": ("json_text", "scalar", None),
        "404 not found": ("plain_text", "text", None),
        '{"a": 1} and more': ("plain_text", "text", None),
        "1, 2": ("plain_text", "text", None),
        "1] x": ("plain_text", "text", None),
        '{"data": [{"a"': ("plain_text", "text", None),
        "": ("plain_text", "text", None),
        None: ("none", None, None),
    }
    payloads = responses.describe_payloads(decoded(*expected_by_body))

    assert collect_by_id(payloads, "origin", "payload_type", "entry_count") == list(
        expected_by_body.values()
    )


def test_reads_json_exceeding_parser_limits(spark, small_tables):
    def make_nested_json(depth, key="n"):
        return '{"data":' * depth + f'[{{"{key}":7}}]' + "}" * depth

    long_text = "x" * 21_000_000
    bodies = [
        {"data": [{"n": 1, "note": long_text}, 2]},
        make_nested_json(300, long_text[:60_000]),
        make_nested_json(1_200),
    ]
    calls = (
        call(response_id, body)
        for response_id, body in enumerate(
            [*bodies, make_nested_json(900) + " and more"]
        )
    )
    calls_df = spark.read.parquet(small_tables(api_responses=[None, *calls]))
    payloads = responses.describe_payloads(responses.decode(calls_df))
    parsed_df = responses.parse_envelopes(responses.classify_responses(payloads))

    assert collect_by_id(parsed_df, "origin", "status", "record_count") == [
        ("json_text", "ok", 2),
        ("json_text", "ok", 1),
        ("json_text", "ok", 1),
        ("plain_text", "ok", None),
    ]
    record_lengths = collect_by_id(
        responses.explode_json_records(parsed_df, ["response_id"]),
        "record_no",
        "length(record)",
    )
    assert record_lengths == [
        (0, len(json.dumps(bodies[0]["data"][0]))),
        (1, 1),
        (0, 60_006),
        (0, 7),
    ]


def test_feed_exceeding_max_columns_requires_explicit_fields(spark, data_dir):
    with pytest.raises(ValueError, match="name the wanted fields"):
        jobs.feed_table(spark, data_dir, max_columns=2)

    assert jobs.feed_table(spark, data_dir, fields=["spends"]).columns[-1] == "spends"


def test_structured_body_takes_precedence_over_text_body(frame):
    calls_df = frame(CALL_SCHEMA, call(1, [1, 2, 3], structured_body="{}"))
    payloads = responses.describe_payloads(responses.decode(calls_df))

    assert rows(payloads, "origin", "entry_count") == [("structured", 0)]


def test_classifies_errors_and_extracts_diagnostics(decoded):
    cases = [
        (
            {"success": False, "data": [], "msg": "服务器繁忙"},
            "transient",
            "msg=服务器繁忙",
        ),
        (
            {"code": 5, "msg": "", "message": "Server BUSY"},
            "transient",
            "code=5, message=Server BUSY",
        ),
        (
            {"code": "1", "error_details": ["a", 2]},
            "permanent",
            "code=1, error_details=a; 2",
        ),
        ({"code": 0, "data": None, "error_details": []}, "permanent", "code=0"),
        ({"code": 0, "data": {}}, "ok", None),
        ({"code": 0, "data": False}, "ok", None),
        ({"success": "false", "code": 1, "error_details": {}}, "ok", None),
        ({"code": None, "msg": "server busy"}, "ok", None),
        ([{"success": False}], "ok", None),
        ("server busy", "ok", None),
    ]
    classified_df = responses.classify_responses(decoded(*(body for body, *_ in cases)))

    assert collect_by_id(classified_df, "status", "diagnostic") == [
        tuple(expected) for _, *expected in cases
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_finds_records_and_totals_depth_first_at_any_depth(decoded, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = [
        ([1], "[1]", None),
        (
            {"total": 0, "data": {"recordsFiltered": 3, "total": 9, "data": [1]}},
            "[1]",
            3,
        ),
        ({"list": [1], "data": {"rows": {"items": [2]}}, "total": "4"}, "[2]", 4),
        ({"data": [], "rows": {"total": 5, "list": [1]}}, "[]", 5),
        ({"data": {"total": 7}, "rows": [1], "total": 2}, "[1]", 7),
        ({"data": [1], "rows": {"total": 5}, "total": 2}, "[1]", 2),
        (
            {"recordsFiltered": -1, "total": True, "recordsTotal": 6, "Data": [1]},
            None,
            6,
        ),
        ({"data": "[1]", "total": 2.5}, None, None),
        (nest_value({"total": 8, "records": [3]}, 60), "[3]", 8),
        ("12", None, None),
    ]
    parsed_df = responses.parse_envelopes(decoded(*(body for body, *_ in cases)))

    actual = collect_by_id(parsed_df, "to_json(records)", "declared_total")
    assert actual == [tuple(expected) for _, *expected in cases]


def test_records_preserve_key_order_and_numeric_types(decoded):
    plain_body = '{"data": {"rows": [{"b": 7.0, "a": 1}, "x", null]}}'
    duplicate_key_body = '{"data": [{}, {}], "data": [{"c": 1}]}'
    parsed_df = responses.parse_envelopes(
        decoded(plain_body, duplicate_key_body, '{"z": 0.0}', "5")
    )

    assert rows(
        responses.explode_json_records(parsed_df, ["response_id"], bare_objects=True)
    ) == [
        (0, 0, "object", 2, '{"b":7.0,"a":1}'),
        (0, 1, "string", None, '"x"'),
        (0, 2, "null", None, "null"),
        (1, 0, "object", 1, '{"c":1}'),
        (2, 0, "object", 1, '{"z": 0.0}'),
    ]


def test_flattens_objects_but_not_arrays(decoded):
    record = {
        "a": "7",
        "b": {"c": 1.5, "d": {}, "e": [1, {}]},
        "f": None,
        "g": nest_value(True, 12),
    }
    parsed_df = responses.parse_envelopes(decoded(["skipped", record]))

    assert rows(responses.flatten(responses.explode_records(parsed_df, []))) == [
        (1, "a", "string", "7", None),
        (1, "b.c", "number", None, 1.5),
        (1, "b.e", "array", None, 2.0),
        (1, "f", "null", None, None),
        (1, "g" + ".data" * 12, "boolean", "true", None),
    ]


def test_records_to_table_creates_one_column_per_path(decoded):
    parsed_df = responses.parse_envelopes(
        decoded([{"a": 1, "record_no": 9}, 5, {"b": {"c.d": "x"}}])
    )
    records = responses.explode_records(parsed_df, [])
    table = responses.records_to_table(records)

    assert table.columns == ["record_no", "a", "b.c.d", "record.record_no"]
    assert rows(table) == [(0, "1", None, "9"), (2, None, "x", None)]
    with pytest.raises(ValueError, match="more than 2"):
        responses.records_to_table(records, max_columns=2)


def test_schema_profile_counts_all_fields_as_missing_in_empty_records(decoded):
    parsed_df = responses.parse_envelopes(
        decoded([{"a": 1}, {"a": "1", "b": None}, {}, "no object"])
    )
    profile = responses.profile_schema(
        responses.explode_records(parsed_df, ["feed"]), "feed"
    )

    assert rows(profile.drop("feed")) == [
        ("a", 1, 1, 0, 0, 0, 1, True),
        ("b", 0, 0, 0, 0, 1, 2, False),
    ]


def test_extracted_records_match_python_reference(spark, data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    expected = {}
    for row in read_table_rows(data_dir, "api_responses"):
        try:
            payload = json.loads(row["structured_body"] or row["text_body"] or "")
        except ValueError:
            continue
        records = record_array(payload)
        if records is None:
            records = [payload] if isinstance(payload, dict) else []
        for record_no, record in enumerate(records):
            field_count = len(record) if isinstance(record, dict) else None
            expected[row["response_id"], record_no] = (
                json_types.get(type(record), "number"),
                field_count,
                record,
            )
    actual = jobs.record_extraction(spark, data_dir).collect()

    assert len(actual) == len(expected)
    assert {row[:2]: (*row[2:4], json.loads(row.record)) for row in actual} == expected


def test_feed_table_matches_flattened_records(spark, duck, data_dir):
    rows_by_key = {row[:2]: row for row in jobs.feed_table(spark, data_dir).collect()}
    calls = read_table_rows(data_dir, "api_responses")
    feed_response_ids = {
        row["response_id"] for row in calls if row["feed"] == "search_term"
    }
    flattened = expected_rows(duck, jobs.record_flattening)
    leaves = [leaf for leaf in flattened if leaf["response_id"] in feed_response_ids]

    assert rows_by_key.keys() == {
        (leaf["response_id"], leaf["record_no"]) for leaf in leaves
    }
    for leaf in leaves:
        actual = rows_by_key[leaf["response_id"], leaf["record_no"]][leaf["field_path"]]
        if leaf["value_type"] == "number":
            assert float(actual) == leaf["number_value"]
        elif leaf["value_type"] != "array":
            assert actual == leaf["text_value"]


def test_inspect_envelope_returns_path_and_total_without_copying_records(decoded):
    bodies = (
        {"total": 9, "data": {"rows": {}, "list": [{"n": 1}]}},
        [[1], 2],
        {"data": 1},
        "7",
    )
    inspected_df = decoded(*bodies).withColumn(
        "found", inspect_envelope(F.col("payload"))
    )

    assert "variant" not in inspected_df.schema["found"].simpleString()
    assert collect_by_id(inspected_df, "found.*") == [
        (["data", "list"], 9),
        ([], None),
        *[(None, None)] * 2,
    ]


@pytest.mark.parametrize(
    "fields",
    [
        ["n", "a b", "c`d"],
        {"lower": "n", "upper": "N"},
        {"one": "n", "two": "n"},
        ["n", "in.n"],
    ],
)
def test_single_pass_field_extraction_matches_per_record_extraction(decoded, fields):
    records = [
        {"n": 7.0, "N": "x", "a b": [1]},
        5,
        None,
        [{"n": 1}],
        {},
        {"n": None, "c`d": True},
    ]
    records.append({"n": {"b": 1e30, "a": ""}, "in": {"n": " 1.50 "}})
    parsed_df = responses.parse_envelopes(
        decoded(records, nest_value(records, 3), {"data": {}}, "text")
    )
    single_pass_df = parsed_df.select(
        "response_id", F.inline(responses.field_array(fields))
    )
    per_record_df = responses.extract_fields(
        responses.explode_records(parsed_df, ["response_id"]), fields
    )

    assert single_pass_df.columns == per_record_df.drop("record_no").columns
    assert len(rows(single_pass_df)) == 8 and rows(single_pass_df) == rows(
        per_record_df.drop("record_no")
    )
