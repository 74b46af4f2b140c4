"""Extract the records path, declared total and error status from API response envelopes."""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossfoot.functions.text import first_non_empty, first_non_null, non_empty
from crossfoot.functions.variants import (
    ANY_ARRAY,
    bind,
    expand_tree,
    get_field,
    is_array,
    is_object,
    get_text_field,
)

# Field names used in API envelopes, each list in priority order.
RECORD_KEYS = ("data", "rows", "list", "items", "records")
TOTAL_KEYS = ("recordsFiltered", "total", "recordsTotal")
MESSAGE_KEYS = ("msg", "message")
DIAGNOSTIC_KEYS = ("code", "message", "msg", "traceId", "request_id", "error_details")
SUCCESS_CODE = "1"
BUSY_PATTERN = "(?i)服务器繁忙|server busy"


def inspect_envelope(payload: Column) -> Column:
    """Return a payload's ``records_path`` (the keys leading to its records) and ``declared_total``.

    Objects under the record keys are traversed depth first, to any depth. Each array is emitted with
    its parent object's total, and each object emits its own total after its children. The first
    array emitted is the record array, even if empty, and the first total is the declared total, so
    a nested total takes precedence over an outer one.

    Spark rebuilds any value extracted from a variant as a new variant, so arrays are left in place.
    """
    null_variant = F.lit(None).cast("variant")

    def make_node(pending_object: Column, path: Column, total: Column) -> Column:
        return F.struct(
            pending_object.alias("object"), path.alias("path"), total.alias("total")
        )

    def get_children(parent: Column) -> Column:
        def get_child(key: str, total: Column) -> Column:
            parent_object = parent["object"]
            path = F.concat(parent["path"], F.array(F.lit(key)))
            has_object, has_array = (
                F.isnotnull(get_field(parent_object, key, data_type))
                for data_type in ("struct<>", ANY_ARRAY)
            )
            child_object = F.when(has_object, get_field(parent_object, key))
            return F.when(has_object | has_array, make_node(child_object, path, total))

        def build_child_nodes(total: Column) -> Column:
            total_node = make_node(
                null_variant, F.lit(None).cast("array<string>"), total
            )
            children = (get_child(key, total) for key in RECORD_KEYS)
            return F.filter(
                F.array(*children, total_node), lambda node: F.isnotnull(node)
            )

        return bind(_extract_declared_total(parent["object"]), build_child_nodes)

    root_path = F.when(
        is_object(payload) | is_array(payload), F.array().cast("array<string>")
    )
    root = make_node(
        F.when(is_object(payload), payload), root_path, F.lit(None).cast("long")
    )
    aliases = {"path": "records_path", "total": "declared_total"}
    return bind(
        expand_tree(root, lambda node: F.isnotnull(node["object"]), get_children),
        lambda nodes: F.struct(
            *(
                first_non_null(nodes[field]).alias(name)
                for field, name in aliases.items()
            )
        ),
    )


def records_at(payload: Column, records_path: Column, data_type: str) -> Column:
    """Extract the record array at ``records_path`` directly as the given array type."""
    path = F.array_join(F.concat(F.array(F.lit("$")), records_path), ".")
    return F.try_variant_get(payload, path, data_type)


def search_envelope(payload: object) -> tuple[list | None, int | None]:
    """Find the record array and declared total in parsed Python data, like ``inspect_envelope``."""
    records = None
    total = None
    stack = [(payload, None)]
    while stack and (records is None or total is None):
        value, parent_total = stack.pop()
        if isinstance(value, dict):
            object_total = next(
                filter(
                    None,
                    (_parse_non_negative_int(value.get(key)) for key in TOTAL_KEYS),
                ),
                None,
            )
            children = (value.get(key) for key in reversed(RECORD_KEYS))
            stack.append((None, object_total))
            stack += [
                (child, object_total)
                for child in children
                if isinstance(child, dict | list)
            ]
        else:
            total = total or parent_total
            if records is None and isinstance(value, list):
                records = value
    return records, total


def scalar_text(value: object) -> str:
    """Format a parsed number or string like ``get_text_field``; dicts and lists give ``""``."""
    if isinstance(value, dict | list):
        return ""
    return str(int(value) if isinstance(value, float) and value.is_integer() else value)


def is_error(payload: Column) -> Column:
    """Return whether ``success`` is false, or error details or a failure code come without data."""
    is_success_false = F.to_json(get_field(payload, "success")) == "false"
    has_details = F.to_json(get_field(payload, "error_details")).rlike(
        r'^(?:"[^"]|\[[^\]]|\{[^}])'
    )
    has_failure_code = get_text_field(payload, "code") != SUCCESS_CODE
    data_casts = (
        get_field(payload, "data", data_type)
        for data_type in ("struct<>", "array<struct<>>", "string")
    )
    is_data_missing = reduce(and_, map(F.isnull, data_casts))
    has_failed = is_success_false | ((has_details | has_failure_code) & is_data_missing)
    return F.coalesce(has_failed, F.lit(False))


def is_server_busy(payload: Column) -> Column:
    """Return whether a payload's message indicates that the server is overloaded."""
    message = first_non_empty(*(get_text_field(payload, key) for key in MESSAGE_KEYS))
    return F.coalesce(message.rlike(BUSY_PATTERN), F.lit(False))


def diagnostic(payload: Column) -> Column:
    """Format an error payload's non-empty status fields as ``name=value, ...``."""

    def format_field(key: Column, value: Column) -> Column:
        joined = F.array_join(value.try_cast("array<string>"), "; ")
        text = F.coalesce(joined, F.nullif(value.cast("string"), F.lit("{}")))
        return F.concat(key, F.lit("="), non_empty(text))

    values = F.array(*(get_field(payload, key) for key in DIAGNOSTIC_KEYS))
    return F.array_join(
        F.zip_with(F.lit(list(DIAGNOSTIC_KEYS)), values, format_field), ", "
    )


def _parse_non_negative_int(value: object) -> int | None:
    digits = re.fullmatch("0*([0-9]{1,19})", scalar_text(value))
    return int(digits[1]) if digits and int(digits[1]) < 2**63 else None


def _extract_declared_total(envelope: Column) -> Column:
    """Return the first positive integer total. JSON ``1e3`` is valid; strings must be all digits."""

    def parse_positive_int(value: Column) -> Column:
        text = value.try_cast("string")
        digits = F.regexp_substr(text, F.lit(r"^0*[1-9]\d*\z"))
        number = F.when(
            text.rlike(r"^\d+\.\d+(E\d+)?\z"), F.to_json(value).try_cast("double")
        )
        whole_number = F.when((number > 0) & (number % 1 == 0), number)
        return F.coalesce(digits.try_cast("long"), whole_number.try_cast("long"))

    return first_non_null(
        F.transform(
            F.array(*(get_field(envelope, key) for key in TOTAL_KEYS)),
            parse_positive_int,
        )
    )
