"""Functions for parsing and querying schemaless JSON with Spark's VARIANT type."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import column, with_computed_once

# Spark's JSON parser rejects documents nested deeper than this.
MAX_JSON_DEPTH = 1000
# Any array can be cast to this type, and the cast does not read the fields of nested objects.
ANY_ARRAY = "array<array<struct<>>>"
_END_SENTINEL = "crossfoot:end-of-document"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if referenced repeatedly."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def with_parsed_json(df: DataFrame, output_col: str, json_text: Column) -> DataFrame:
    """Parse JSON into a variant column that is null unless the entire string is valid JSON.

    Spark stops after the first value and would parse ``404 not found`` as a number, so the input is
    wrapped in an array with a trailing sentinel. Spark also rejects duplicate object keys by
    default; this function allows them in the session config, and the last value is kept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    value = bind(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )
    return with_computed_once(df, output_col, value)


def get_field(
    value: Column | str, path: str | Sequence[str], data_type: str = "variant"
) -> Column:
    """Extract a field by dotted path or key list; null if it is missing or the cast fails."""
    keys = path.split(".") if isinstance(path, str) else path
    if any('"' in key and "'" in key for key in keys):
        # A JSON path cannot express a key containing both quote characters, so use map lookups.
        field = reduce(
            lambda acc, key: F.try_element_at(object_entries(acc), F.lit(key)),
            keys,
            column(value),
        )
        return field.try_cast(data_type)
    json_path = "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)
    return F.try_variant_get(value, f"${json_path}", data_type)


def get_text_field(value: Column | str, path: str | Sequence[str]) -> Column:
    """Extract a field as a string, whether its JSON type is string or number."""
    return get_field(value, path, "string")


def object_entries(value: Column) -> Column:
    """Return a JSON object's entries as a map, or null for non-objects."""
    return value.try_cast("map<string,variant>")


def array_elements(value: Column) -> Column:
    """Return a JSON array's elements, or null for non-arrays."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    """Return whether a value is a JSON object. Casting to an empty struct avoids copying data."""
    return F.isnotnull(value.try_cast("struct<>"))


def entry_count(value: Column) -> Column:
    """Return the number of keys in a JSON object, or null for non-objects."""
    return F.array_size(F.map_keys(value.try_cast("map<string,struct<>>")))


def element_count(value: Column) -> Column:
    """Return the length of a JSON array, or null for non-arrays."""
    return F.array_size(value.try_cast(ANY_ARRAY))


def is_array(value: Column) -> Column:
    """Return whether a value is a JSON array."""
    return F.isnotnull(element_count(value))


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    type_by_first_char = F.expr(
        """map('[', 'array', '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null')"""
    )
    type_name = F.try_element_at(
        type_by_first_char, F.substring(F.to_json(value), 1, 1)
    )
    return F.when(is_object(value), "object").otherwise(
        F.coalesce(type_name, F.lit("number"))
    )


def expand_tree(
    root: Column,
    is_branch: Callable[[Column], Column],
    get_children: Callable[[Column], Column],
) -> Column:
    """Repeatedly replace branch nodes with their children and return the leaves depth-first.

    Emulates recursion in a column expression by expanding one level per iteration. Most documents
    finish within a few iterations, so only deeply nested ones run the full-depth loop.
    """

    def expand_level(nodes: Column) -> Column:
        return F.flatten(
            F.transform(
                nodes,
                lambda node: F.when(is_branch(node), get_children(node)).otherwise(
                    F.array(node)
                ),
            )
        )

    def expand_levels(nodes: Column, depth: Column) -> Column:
        expanded = F.aggregate(
            F.sequence(F.lit(1), depth), nodes, lambda acc, _: expand_level(acc)
        )
        return F.when(
            F.exists(nodes, lambda node: is_branch(node)), expanded
        ).otherwise(nodes)

    depth_increments = F.expr(f"array(1, 1, 1, 1, 4, 32, {MAX_JSON_DEPTH})")
    return F.aggregate(depth_increments, F.array(root), expand_levels)
