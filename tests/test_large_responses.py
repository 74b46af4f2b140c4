"""Check record extraction from bodies of any depth or size, and that only duplicates shuffle."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import VariantVal

from crossfoot.functions import json_outline, large_json
from crossfoot.jobs import responses as jobs
from crossfoot.operators import responses
from crossfoot.operators.copies import deduplicate_by_key
from crossfoot.plans.pulls import land_records, make_field_extractor
from crossfoot.sources.call_log import FetchPolicy
from tests.support import call, final_plan, plan_text, rows

DEEP_ARRAY = "[" * 1_100 + "]" * 1_100
DEEP_OBJECT = '{"k":' * 1_100 + "7" + "}" * 1_100
DEEP_RECORD = f'{{"n": 2, "tree": {DEEP_OBJECT}, "pile": [0, {DEEP_ARRAY}]}}'
MIXED_BODY = (
    f'{{"data": {{"total": 3, "list": [{{"n": 1}}, {DEEP_RECORD}, {{"n": 3}}]}}}}'
)
JSON_FRAGMENTS = [
    *'[]{}:,"\\ \n-0.e',
    '"a"',
    '"\\u00e9"',
    '"\t"',
    "1",
    "true",
    "nul",
    "null",
    "NaN",
    '"a":',
]


@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join), min_size=40
    )
)
def test_parse_outline_agrees_with_json_parser_on_validity(texts):
    for text in texts:
        try:
            json.loads(text, parse_constant=int)
            is_valid = True
        except ValueError:
            is_valid = False
        assert (
            json_outline.parse_outline(text.encode(), ["a"]) is not None
        ) == is_valid, text


def test_deeply_nested_bodies_report_top_level_type_and_size(spark, small_tables):
    bodies = {
        **{
            "[" * depth + "]" * depth: ("array", 1)
            for depth in (600, 998, 999, 1_100, 200_000)
        },
        DEEP_RECORD: ("object", 3),
        "9" * 5_000: ("scalar", None),
        # These three bodies are intentionally malformed JSON.
        DEEP_ARRAY[:-1]: ("text", None),
        DEEP_ARRAY[:-1] + "}": ("text", None),
        DEEP_ARRAY + ",1": ("text", None),
    }
    tables = small_tables(
        api_responses=[None, *(call(*pair) for pair in enumerate(bodies))]
    )
    decoded = sorted(jobs.response_decoding(spark, tables).collect())

    assert [row[2:] for row in decoded] == [
        (*expected, body) for body, expected in bodies.items()
    ]
    assert sorted(jobs.record_extraction(spark, tables).collect()) == [
        *(
            (index, 0, "array", None, body[1:-1])
            for index, body in enumerate(list(bodies)[:5])
        ),
        (5, 0, "object", 3, DEEP_RECORD),
    ]


def test_deeply_nested_record_and_siblings_are_extracted_intact(
    spark, small_tables, folder
):
    error_body = f'{{"success": false, "msg": "no", "data": {DEEP_OBJECT}}}'
    calls = [call(1, MIXED_BODY, page_size=3), call(2, error_body, request_id=2)]
    tables = small_tables(api_responses=[None, *calls])
    landed = land_records(
        spark.read.parquet(tables), FetchPolicy(), folder, make_field_extractor(["n"])
    )

    assert rows(landed.records, "n") == [("1",), ("2",), ("3",)]
    assert rows(landed.requests, "stop_reason", "complete") == [
        ("failed", False),
        ("total_reached", True),
    ]
    assert rows(
        jobs.record_flattening(spark, tables), "record_no", "field_path", "number_value"
    ) == [
        (0, "n", 1.0),
        (1, "n", 2.0),
        (1, "pile", 2.0),
        (1, "tree" + ".k" * 1_100, 7.0),
        (2, "n", 3.0),
    ]


def test_oversized_body_is_split_and_oversized_record_counts_as_unreadable(monkeypatch):
    monkeypatch.setattr(json_outline, "MAX_BYTES", 3 << 20)
    records = [{"n": 0, "note": "x" * (2 << 20)}, {"n": 1, "note": "x" * (4 << 20)}]
    result = large_json.split_body(json.dumps({"code": 1, "rows": records}).encode())
    decoded = [VariantVal(*variant).toPython() for variant in result["records"]]

    assert (result["entry_count"], result["unreadable"]) == (2, 1)
    assert list(map(json.loads, result["record_texts"])) == records
    assert decoded == [records[0], {"n": 1, "note": "…"}]


def test_sample_bodies_are_not_shuffled_and_only_parse_failures_use_python_udf(
    spark, data_dir
):
    plan = final_plan(jobs.record_extraction(spark, data_dir))
    native_plan, fallback_plan = plan.split("ArrowEvalPython")

    assert "Exchange" not in plan.replace("BroadcastExchange", "").replace(
        "ReusedExchange", ""
    )
    assert "FileScan" in native_plan and "isnull(payload" in fallback_plan


@pytest.mark.parametrize(
    "way", ["by position", "too many to broadcast", "not from files", "joined"]
)
def test_each_deduplication_strategy_removes_duplicates(spark, folder, way):
    key_expr = "IF(id % 3 = 0, 0, nullif(id % 250, 1))"
    input_df = spark.range(0, 300, 1, 4).selectExpr(
        f"{key_expr} AS key", f"'body' || {key_expr} AS body"
    )
    input_df.write.parquet(f"{folder}/rows")
    parquet_df = spark.read.parquet(f"{folder}/rows")
    duplicated_df = parquet_df.selectExpr("*", "explode(array(1, 2)) AS extra").drop(
        "extra"
    )
    source = {"not from files": input_df, "joined": duplicated_df}.get(way, parquet_df)
    deduplicated_df = deduplicate_by_key(
        source, "key", 5 if way == "too many to broadcast" else 1_000
    )

    assert ("hashpartitioning(key" in plan_text(deduplicated_df)) == (
        way != "by position"
    )
    assert rows(deduplicated_df) == rows(input_df.distinct())


def test_deduplicate_responses_is_noop_without_duplicates(spark):
    input_df = spark.range(5).toDF("response_id")

    assert responses.deduplicate_responses(input_df) is input_df
