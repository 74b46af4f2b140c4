"""Parse raw API responses into records.

A response is a row with ``response_id``, ``transport_error``, ``structured_body`` and
``text_body``. Each step adds columns and preserves its input columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import quoted, with_computed_once
from crossfoot.functions import envelopes, large_json, variants
from crossfoot.operators.copies import deduplicate_by_key
from crossfoot.operators.joins import lookup_join
from crossfoot.storage import materialize

MAX_TABLE_COLUMNS = 2_000


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``. Bodies without duplicates are not shuffled."""
    return deduplicate_by_key(responses_df, "response_id")


def decode(responses_df: DataFrame) -> DataFrame:
    """Add ``body`` (preferring structured content to text) and ``payload`` (parsed JSON or null).

    Only large bodies that Spark's parser rejects fall back to Python, which splits them into
    records. Those records are stored in ``cut`` and omitted from ``payload``. Detecting such bodies
    requires a second, lightweight scan of the responses.
    """
    body = F.col("body")
    body_df = responses_df.withColumn(
        "body", F.coalesce("structured_body", "text_body")
    )
    parsed_df = variants.with_parsed_json(body_df, "payload", body)
    needs_split = F.isnull("payload") & large_json.may_exceed_limits(body)
    split_df = large_json.with_split_body(parsed_df.filter(needs_split))
    unsplit_df = parsed_df.filter(~needs_split).withColumn(
        "cut", F.lit(None).cast(large_json.SPLIT_BODY_SCHEMA)
    )
    return unsplit_df.unionByName(split_df.withColumn("payload", F.col("cut.payload")))


def describe_payloads(decoded_df: DataFrame) -> DataFrame:
    """Add each body's source (``origin``), ``payload_type`` and ``entry_count``."""
    payload = F.col("payload")
    return decoded_df.withColumns(
        {
            "origin": F.when(F.isnotnull("structured_body"), "structured")
            .when(payload.isNotNull(), "json_text")
            .when(F.isnotnull("body"), "plain_text")
            .otherwise("none"),
            "payload_type": F.when(variants.is_object(payload), "object")
            .when(variants.is_array(payload), "array")
            .when(payload.isNotNull(), "scalar")
            .when(F.isnotnull("body"), "text"),
            "entry_count": F.coalesce(
                "cut.entry_count",
                variants.entry_count(payload),
                variants.element_count(payload),
            ),
        }
    )


def classify_responses(decoded_df: DataFrame) -> DataFrame:
    """Add ``status`` (ok, transport, transient or permanent) and an error body's ``diagnostic``."""
    payload = F.col("payload")
    status = (
        F.when(F.isnotnull("transport_error"), "transport")
        .when(~envelopes.is_error(payload), "ok")
        .when(envelopes.is_server_busy(payload), "transient")
        .otherwise("permanent")
    )
    is_error_body = F.col("status").isin("transient", "permanent")
    return with_computed_once(decoded_df, "status", status).withColumn(
        "diagnostic", F.when(is_error_body, envelopes.diagnostic(payload))
    )


def parse_envelopes(decoded_df: DataFrame) -> DataFrame:
    """Add ``records`` (the record array, or null), ``record_count`` and ``declared_total``.

    ``records_path`` is the key path to the array. A split body has ``record_texts`` instead, and
    ``unreadable`` counts its records that are too large for field extraction.
    """
    contents = envelopes.inspect_envelope(F.when(F.isnull("cut"), F.col("payload")))
    path = F.col("_contents.records_path")
    get_records = partial(envelopes.records_at, F.col("payload"), path)
    columns = {
        "records": F.coalesce("cut.records", get_records("array<variant>")),
        "records_path": path,
        "record_texts": F.col("cut.record_texts"),
        "declared_total": F.coalesce("cut.declared_total", "_contents.declared_total"),
        "record_count": F.coalesce(
            *map(F.array_size, ("cut.records", get_records(variants.ANY_ARRAY)))
        ),
        "unreadable": F.zeroifnull("cut.unreadable"),
    }
    envelopes_df = with_computed_once(decoded_df, "_contents", contents)
    return envelopes_df.withColumns(columns).drop("_contents", "cut")


def explode_records(
    envelopes_df: DataFrame, keep_cols: Sequence[str], *, bare_objects: bool = False
) -> DataFrame:
    """Return one row per ``record`` (a variant), with a 0-based ``record_no`` and ``keep_cols``.

    With ``bare_objects``, an object without a record array is treated as a single record.
    """
    return envelopes_df.select(
        *keep_cols,
        F.posexplode(_record_array(bare_objects)).alias("record_no", "record"),
    )


def explode_json_records(
    envelopes_df: DataFrame, keep_cols: Sequence[str], *, bare_objects: bool = False
) -> DataFrame:
    """Like ``explode_records``, with ``record_type``, ``field_count`` and ``record`` as JSON."""
    return envelopes_df.select(
        *keep_cols, F.inline(json_record_array(bare_objects=bare_objects))
    )


def json_record_array(*, bare_objects: bool = False) -> Column:
    """Build the array of structs that ``explode_json_records`` expands for a parsed envelope.

    An object's JSON is extracted from the body, because a variant sorts keys and turns 7.0 into 7.
    """

    def get_member(text: Column, key: Column) -> Column:
        members = F.map_entries(F.from_json(text, "map<string,string>"))
        return F.try_element_at(
            F.filter(members, lambda m: m["key"] == key), F.lit(-1)
        )["value"]

    def build_record(value: Column, index: Column, texts: Column) -> Column:
        raw_json = F.when(variants.is_object(value), F.get(texts, index))
        text = F.coalesce(F.get("record_texts", index), raw_json, F.to_json(value))
        return F.struct(
            index.alias("record_no"),
            variants.json_type(value).alias("record_type"),
            variants.entry_count(value).alias("field_count"),
            text.alias("record"),
        )

    raw_records = F.from_json(
        F.aggregate("records_path", "body", get_member), "array<string>"
    )
    return variants.bind(
        F.when(F.isnull("records"), F.array("body")).otherwise(raw_records),
        lambda texts: F.transform(
            _record_array(bare_objects),
            lambda value, index: build_record(value, index, texts),
        ),
    )


def field_array(fields: Sequence[str] | Mapping[str, str]) -> Column:
    """Build an array of a parsed envelope's object records, with fields as in ``extract_fields``.

    Distinct top-level fields are read from the payload in one pass, without a variant per record.
    """
    paths = fields if isinstance(fields, Mapping) else {path: path for path in fields}

    def select_fields(record: Column) -> Column:
        return F.struct(
            *(
                variants.get_text_field(record, paths[name]).alias(name)
                for name in paths
            )
        )

    def build_schema(names: Iterable[str]) -> str:
        return (
            f"array<struct<{', '.join(f'{quoted(name)}: string' for name in names)}>>"
        )

    per_record = F.transform(
        F.filter(_record_array(bare_objects=False), variants.is_object), select_fields
    )
    top_level_keys = {
        path for path in paths.values() if isinstance(path, str) and "." not in path
    }
    if len(top_level_keys) < len(paths):
        return per_record
    single_pass = envelopes.records_at(
        F.col("payload"), F.col("records_path"), build_schema(paths.values())
    )
    # Fall back for split bodies, whose records are stored outside the payload and have no path.
    return F.coalesce(
        F.array_compact(single_pass).cast(build_schema(paths)), per_record
    )


def filter_object_records(records_df: DataFrame) -> DataFrame:
    """Keep only the records that are JSON objects."""
    return records_df.filter(variants.is_object(F.col("record")))


def extract_fields(
    records_df: DataFrame, fields: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Replace each object ``record`` with string columns, using null for missing fields.

    ``fields`` lists dotted paths, or maps column names to them. Values are extracted as strings
    because a field can be a number in one record and a string in another.
    """
    paths = fields if isinstance(fields, Mapping) else {path: path for path in fields}
    columns = {
        name: variants.get_text_field("record", path) for name, path in paths.items()
    }
    return filter_object_records(records_df).withColumns(columns).drop("record")


def flatten(records_df: DataFrame) -> DataFrame:
    """Flatten object records to one row per leaf, with ``field_path``, ``value_type`` and its value.

    Strings and booleans go in ``text_value`` and numbers in ``number_value``. Arrays are not
    exploded; their length goes in ``number_value``.
    """
    keep_cols = records_df.drop("record").columns
    leaf = F.col("_leaf")
    value_type = F.col("value_type")
    typed_df = leaves(records_df, keep_cols).withColumn(
        "value_type", variants.json_type(leaf)
    )
    return typed_df.select(
        *keep_cols,
        F.array_join("_keys", ".").alias("field_path"),
        "value_type",
        F.when(value_type.isin("string", "boolean"), leaf.cast("string")).alias(
            "text_value"
        ),
        F.when(value_type == "number", leaf.cast("double"))
        .when(value_type == "array", variants.element_count(leaf))
        .alias("number_value"),
    )


def records_to_table(
    records_df: DataFrame, max_columns: int = MAX_TABLE_COLUMNS
) -> DataFrame:
    """Convert object records to a table with one string column per distinct field path.

    Raises ``ValueError`` if there are more than ``max_columns`` paths; use ``extract_fields`` or
    ``flatten`` for such data.
    """
    key_paths = leaves(records_df, []).select("_keys").distinct().take(max_columns + 1)
    if len(key_paths) > max_columns:
        raise ValueError(
            f"The records have more than {max_columns} distinct field paths; "
            "name the wanted fields or raise max_columns"
        )
    keep_cols = records_df.drop("record").columns
    fields = defaultdict(list)
    for (keys,) in sorted(key_paths):
        path = ".".join(keys)
        name = f"record.{path}" if path in keep_cols else path
        fields[name].append(variants.get_text_field("record", keys))
    columns = (F.coalesce(*values).alias(name) for name, values in fields.items())
    return filter_object_records(records_df).select(*keep_cols, *columns)


def profile_schema(records_df: DataFrame, group_col: str) -> DataFrame:
    """Count the JSON types of each top-level field across the object records in each group."""
    type_map = {
        "string_count": ["string"],
        "number_count": ["number"],
        "boolean_count": ["boolean"],
        "nested_count": ["array", "object"],
        "null_count": ["null"],
    }
    fields_df = filter_object_records(records_df).select(
        group_col,
        F.posexplode_outer(variants.object_entries(F.col("record"))).alias(
            "at", "field_name", "v"
        ),
    )
    typed_df = fields_df.withColumn("kind", variants.json_type(F.col("v")))
    counts_df = materialize(
        typed_df.groupBy(group_col, "field_name").agg(
            *(
                F.count_if(F.col("kind").isin(types)).alias(name)
                for name, types in type_map.items()
            ),
            F.count("*").alias("present"),
            F.count_if(F.zeroifnull("at") == 0).alias("opens_record"),
        )
    )
    record_counts_df = counts_df.groupBy(group_col).agg(
        F.sum("opens_record").alias("records")
    )
    type_count = sum(
        (F.col(name) > 0).cast("int") for name in type_map if name != "null_count"
    )
    field_counts_df = counts_df.filter(F.isnotnull("field_name"))
    return lookup_join(
        field_counts_df, record_counts_df, [group_col], nulls_match=True
    ).select(
        group_col,
        "field_name",
        *type_map,
        (F.col("records") - F.col("present")).alias("absent_count"),
        (type_count > 1).alias("mixed"),
    )


def leaves(records_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode object records to one row per leaf value (``_leaf``) and key path (``_keys``)."""

    def make_node(keys: Column, value: Column) -> Column:
        return F.struct(keys.alias("_keys"), value.alias("_leaf"))

    def get_children(parent: Column) -> Column:
        return F.transform(
            F.map_entries(variants.object_entries(parent["_leaf"])),
            lambda entry: make_node(
                F.concat(parent["_keys"], F.array(entry["key"])), entry["value"]
            ),
        )

    fields = F.explode(variants.object_entries(F.col("record"))).alias(
        "_name", "_value"
    )
    root = make_node(F.array("_name"), F.col("_value"))
    nested = variants.expand_tree(
        root, lambda entry: variants.is_object(entry["_leaf"]), get_children
    )
    leaf_nodes = F.when(variants.is_object(F.col("_value")), nested).otherwise(
        F.array(root)
    )
    return records_df.select(*keep_cols, fields).select(
        *keep_cols, F.inline(leaf_nodes)
    )


def _record_array(bare_objects: bool) -> Column:
    records = F.col("records")
    payload = F.col("payload")
    if not bare_objects:
        return records
    return F.coalesce(records, F.when(variants.is_object(payload), F.array(payload)))
