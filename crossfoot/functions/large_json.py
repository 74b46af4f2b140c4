"""Parse valid JSON bodies that exceed the limits of Spark's built-in parser.

That parser fails on very long strings, keys and numbers, on nesting about a thousand levels deep,
and on values too large for a variant. Such a body is split into its envelope and its records. Each
record keeps its original text and becomes a separate variant, so one unparseable record does not
affect the others.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from pyspark.sql.variant_utils import VariantBuilder

from crossfoot.frames import with_computed_once
from crossfoot.functions import json_outline
from crossfoot.functions.envelopes import RECORD_KEYS, search_envelope
from crossfoot.functions.json_outline import Node
from crossfoot.session import ship_package

# Schema of a split body. ``unreadable`` counts the records whose variant is truncated.
SPLIT_BODY_SCHEMA = (
    "struct<payload:variant,entry_count:int,declared_total:bigint,"
    "records:array<variant>,record_texts:array<string>,unreadable:int>"
)
# Text below the first threshold exceeds no parser limit; below the second, no size limit.
_MIN_BYTES, _MIN_OVERSIZED_BYTES = 1_000, 2 << 20
_LONG_TOKEN = re.compile(r"\d{300}")
_MAX_KEY_LENGTH = 50_000
_MAX_VARIANT_BYTES = 128 << 20
_SMALL_MEMBER_BYTES = 4_000


def may_exceed_limits(text: Column) -> Column:
    """Flag text Spark may fail to parse, without building any values. False positives are rare."""
    scan_failed = F.isnull(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))))
    size = F.zeroifnull(F.octet_length(text))
    return (size >= _MIN_BYTES) & ((size >= _MIN_OVERSIZED_BYTES) | scan_failed)


def with_split_body(df: DataFrame) -> DataFrame:
    """Add a ``cut`` column holding the split ``body``, or null if the body is not valid JSON."""
    ship_package(df.sparkSession)
    split_schema = StructType.fromDDL(SPLIT_BODY_SCHEMA)

    def parse_beyond_limits(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [split_body(body.as_py()) for body in bodies], to_arrow_type(split_schema)
        )

    split_result = F.arrow_udf(parse_beyond_limits, split_schema)(
        F.col("body").cast("binary")
    )
    records = F.zip_with(
        "cut.records",
        "cut.record_texts",
        lambda variant, text: F.coalesce(variant, F.try_parse_json(text)),
    )
    parsed_result = F.col("cut").withField("records", records)
    return with_computed_once(df, "cut", split_result).withColumn("cut", parsed_result)


def split_body(body: bytes | None) -> dict | None:
    """Split a body into ``SPLIT_BODY_SCHEMA`` fields. Records that Spark can parse are left null."""
    root = json_outline.parse_outline(body or b"", RECORD_KEYS)
    if root is None:
        return None
    nodes, total = search_envelope(json_outline.outline_to_python(root))
    encoded_records = [
        (None, True) if _is_within_limits(node) else _encode_variant(node)
        for node in nodes or ()
    ]
    has_no_record_array = nodes is None
    return {
        "payload": (
            _encode_variant(root)[0]
            if has_no_record_array
            else _encode_variant(root, (_to_truncated_json,))[0]
        ),
        "entry_count": None if root.members is None else len(root.members),
        "declared_total": total,
        "records": (
            None if has_no_record_array else [variant for variant, _ in encoded_records]
        ),
        "record_texts": [
            node.text for node in ([root] if has_no_record_array else nodes)
        ],
        "unreadable": sum(not is_lossless for _, is_lossless in encoded_records),
    }


class _LargeVariantBuilder(VariantBuilder):
    """A variant builder that supports the four-byte offsets needed for values above 16 MB."""

    def _get_integer_size(self, value: int) -> int:
        return max(1, (value.bit_length() + 7) // 8)


def _is_within_limits(node: Node) -> bool:
    return (
        node.fits
        and node.end - node.start < _MAX_KEY_LENGTH
        and not _LONG_TOKEN.search(node.text)
    )


def _to_depth_limited_json(node: Node) -> str:
    """Serialize to JSON of bounded depth, preserving keys, dotted paths, leaves and array lengths.

    Deeply nested objects below the top level are flattened to dotted keys. Deeply nested array
    elements are encoded as JSON strings.
    """

    def serialize_leaf(value: Node) -> str:
        if value.fits or value.members is None:
            return value.text
        return _format_json_array(
            item.text if item.fits else json.dumps(item.text) for item in value.members
        )

    def flatten_object(value: Node) -> Iterator[tuple[str, str]]:
        stack = list(value.members.items())
        while stack:
            path, child = stack.pop()
            if is_deep_object(child):
                stack += [
                    (f"{path}.{key}", member) for key, member in child.members.items()
                ]
            else:
                yield path, serialize_leaf(child)

    def is_deep_object(value: Node) -> bool:
        return isinstance(value.members, dict) and not value.fits

    if not is_deep_object(node):
        return serialize_leaf(node)
    return _format_json_object(
        (
            key,
            (
                _format_json_object(flatten_object(member))
                if is_deep_object(member)
                else serialize_leaf(member)
            ),
        )
        for key, member in node.members.items()
    )


def _to_truncated_json(node: Node) -> str:
    """Serialize an object, replacing each large member with a placeholder of the same type."""
    if not isinstance(node.members, dict):
        return _placeholder_for_type(node)
    return _format_json_object(
        (
            key,
            (
                member.text
                if member.fits and member.end - member.start < limit
                else _placeholder_for_type(member)
            ),
        )
        for key, member in node.members.items()
        for limit in [
            _SMALL_MEMBER_BYTES if key in RECORD_KEYS else _MIN_OVERSIZED_BYTES
        ]
    )


def _placeholder_for_type(node: Node) -> str:
    first_byte = node.document[node.start : node.start + 1]
    return {b"{": '{"…":null}', b"[": '["…"]', b'"': '"…"'}.get(first_byte, "1e999")


def _encode_variant(
    node: Node,
    serializers: tuple[Callable[[Node], str], ...] = (
        _to_depth_limited_json,
        _to_truncated_json,
    ),
) -> tuple[tuple[bytes, bytes], bool]:
    """Encode the first serialization that fits in a variant, and report whether it is lossless."""
    for serializer in serializers:
        text = serializer(node)
        try:
            if len(text) <= json_outline.MAX_BYTES:
                return (
                    _LargeVariantBuilder(_MAX_VARIANT_BYTES).build(text),
                    serializer is _to_depth_limited_json,
                )
        except ValueError:
            continue
    return VariantBuilder().build(_placeholder_for_type(node)), False


def _format_json_array(elements: Iterator[str]) -> str:
    return f"[{','.join(elements)}]"


def _format_json_object(members: Iterator[tuple[str, str]]) -> str:
    return "{" + ",".join(f"{json.dumps(key)}:{value}" for key, value in members) + "}"
