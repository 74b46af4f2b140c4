"""Infer the paths and types of schemaless records and convert the records to a typed table.

Each path gets the type shared by all its values: boolean, bigint, double for other numbers, or an
array whose elements follow the same rules, with objects as structs. Anything else falls back to
string, with non-string values serialized as JSON, so casting never turns a value into null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from crossfoot.frames import column, quoted
from crossfoot.functions import variants
from crossfoot.operators import responses
from crossfoot.storage import materialize

# Values nested deeper than this inside an array are kept as JSON strings.
MAX_TYPED_DEPTH = 24
# Path segment for array elements. An object field's segment is a dot followed by its key.
_ELEMENT = "[]"
_SCALAR_TYPES = {
    frozenset({"BOOLEAN"}): BooleanType(),
    frozenset({"BIGINT"}): LongType(),
    frozenset({"DOUBLE"}): DoubleType(),
    frozenset({"BIGINT", "DOUBLE"}): DoubleType(),
}


@dataclass
class InferredSchema:
    """The JSON types observed at a path (``kinds``) and the schemas of its children (``inner``).

    For a column, ``spellings`` also holds the key sequences that map to its dotted path.
    """

    kinds: set[str] = field(default_factory=set)
    inner: dict[str, InferredSchema] = field(
        default_factory=lambda: defaultdict(InferredSchema)
    )
    spellings: set[tuple[str, ...]] = field(default_factory=set)

    def data_type(self, *, storable: bool = True) -> DataType:
        """Return the Spark type. If ``storable``, rename fields that differ only in case."""
        json_types = frozenset(self.kinds - {"VOID"})
        if json_types == {"ARRAY"}:
            return ArrayType(self.inner[_ELEMENT].data_type(storable=storable))
        if json_types == {"OBJECT"} and self.inner:
            segments = sorted(self.inner)
            names = [segment[1:] for segment in segments]
            types = (
                self.inner[segment].data_type(storable=storable) for segment in segments
            )
            fields = map(
                StructField, _disambiguate_names(names) if storable else names, types
            )
            return StructType(list(fields))
        return _SCALAR_TYPES.get(json_types, StringType())


def infer_schemas(
    records: DataFrame, group_column: str, max_paths: int = responses.MAX_TABLE_COLUMNS
) -> Iterator[tuple[object, dict[str, InferredSchema]]]:
    """Yield each group that has object records, with the inferred schema of each dotted path.

    Values are reduced to their JSON types map-side, so only distinct paths are shuffled. Raises
    ``ValueError`` if a group has more than ``max_paths`` paths, including those inside arrays.
    """
    objects = responses.filter_object_records(records)
    leaf_types = responses.leaves(objects, [group_column]).select(
        group_column, "_keys", F.inline(_extract_json_types("_leaf"))
    )
    path_types = materialize(
        leaf_types.unionByName(objects.select(group_column), allowMissingColumns=True)
        .distinct()
        .groupBy(group_column, "_keys", "steps")
        .agg(F.collect_list("kind").alias("kinds"))
    )
    for group, path_count in (
        path_types.groupBy(group_column).agg(F.count("_keys")).toLocalIterator()
    ):
        if path_count > max_paths:
            raise ValueError(
                f"The records of {group!r} have {path_count} paths; raise max_paths"
            )
        schemas = defaultdict(InferredSchema)
        group_paths = path_types.filter(
            column(group_column).eqNullSafe(group) & F.isnotnull("_keys")
        )
        for _, keys, segments, json_types in group_paths.collect():
            schema = schemas[".".join(keys)]
            schema.spellings.add(tuple(keys))
            reduce(
                lambda parent, segment: parent.inner[segment], segments, schema
            ).kinds.update(json_types)
        yield group, dict(sorted(schemas.items()))


def resolve_column_names(
    paths: Iterable[str], reserved_names: Sequence[str]
) -> dict[str, str]:
    """Map paths to column names, adding a suffix such as ``#2`` on case-insensitive collisions."""
    paths = list(paths)
    return dict(zip(paths, _disambiguate_names(paths, reserved_names)))


def build_typed_table(
    records: DataFrame, schemas: Mapping[str, InferredSchema]
) -> DataFrame:
    """Expand each object ``record`` into a typed column per path, with null for missing values."""
    passthrough_columns = records.drop("record").columns

    def extract_column(schema: InferredSchema) -> Column:
        values = (
            variants.get_field("record", keys) for keys in sorted(schema.spellings)
        )
        # Skip objects at this path, since their fields get their own columns.
        leaves = (F.when(~variants.is_object(value), value) for value in values)
        typed = (leaf.try_cast(schema.data_type(storable=False)) for leaf in leaves)
        return F.coalesce(*typed).cast(schema.data_type())

    columns = (
        extract_column(schemas[path]).alias(name)
        for path, name in resolve_column_names(schemas, passthrough_columns).items()
    )
    return responses.filter_object_records(records).select(
        *map(quoted, passthrough_columns), *columns
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns with dotted names, leaving arrays unchanged."""

    def flatten(
        path: str, value: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield path, value
            return
        for child in data_type:
            yield from flatten(
                f"{path}.{child.name}", value[child.name], child.dataType
            )

    leaves = [
        leaf
        for root in df.schema
        for leaf in flatten(root.name, column(root.name), root.dataType)
    ]
    names = _disambiguate_names([path for path, _ in leaves])
    return df.select(*(value.alias(name) for (_, value), name in zip(leaves, names)))


def _extract_json_types(leaf_column: str) -> Column:
    """Return the JSON type (``kind``) and path (``steps``) of a leaf and of its nested values."""

    def get_json_type(value: Column) -> Column:
        scalar_type = F.schema_of_variant(value)
        return (
            F.when(variants.is_object(value), "OBJECT")
            .when(variants.is_array(value), "ARRAY")
            .when(scalar_type.startswith("DECIMAL"), "DOUBLE")
            .otherwise(scalar_type)
        )

    def make_node(segments: Column, value: Column) -> Column:
        return F.struct(
            segments.alias("steps"),
            get_json_type(value).alias("kind"),
            value.alias("unopened"),
        )

    def is_expandable(node: Column) -> Column:
        below_max_depth = F.size(node["steps"]) < MAX_TYPED_DEPTH
        return (
            below_max_depth
            & node["kind"].isin("OBJECT", "ARRAY")
            & node["unopened"].isNotNull()
        )

    def expand_node(parent: Column) -> Column:
        def make_child(segment: Column, value: Column) -> Column:
            return make_node(F.concat(parent["steps"], F.array(segment)), value)

        entries = F.map_entries(variants.object_entries(parent["unopened"]))
        fields = F.transform(
            entries, lambda e: make_child(F.concat(F.lit("."), e["key"]), e["value"])
        )
        elements = variants.array_elements(parent["unopened"])
        children = F.coalesce(
            fields, F.transform(elements, lambda e: make_child(F.lit(_ELEMENT), e))
        )
        return F.concat(
            children, F.array(parent.withField("unopened", F.lit(None).cast("variant")))
        )

    root = make_node(F.array().cast("array<string>"), F.col(leaf_column))
    expanded = variants.expand_tree(root, is_expandable, expand_node)
    nodes = F.when(variants.is_array(F.col(leaf_column)), expanded).otherwise(
        F.array(root)
    )
    return F.transform(nodes, lambda node: node.dropFields("unopened"))


def _disambiguate_names(
    names: Sequence[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Suffix colliding names, ignoring case as Spark does. Lowercase names take precedence."""
    used = {name.lower() for name in reserved_names} | {""}
    resolved = list(names)
    for index in sorted(
        range(len(names)), key=lambda index: names[index] != names[index].lower()
    ):
        candidates = (names[index] + f"#{number}" * (number > 1) for number in count(1))
        resolved[index] = next(
            candidate for candidate in candidates if candidate.lower() not in used
        )
        used.add(resolved[index].lower())
    return resolved
