"""A Merkle manifest: one root for a dataset, and for each row a proof that it belongs to it.

Each group of rows has a tree, and the groups' *subroots* form one more. A tree is cut into aligned
blocks of a bounded number of nodes, and a block keeps each of its levels as one string of hex
digests. A parent is then the hash of a fixed-width substring, and a node's siblings are the
substrings on either side of it. The blocks' roots are the nodes of the next tier of blocks.

So a tree of a billion rows takes four shuffles, each a 256th of the one before, and no text is in
any of them. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import column, with_computed_once
from crossfoot.llm.expressions import indices, let
from crossfoot.llm.scratch import store
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import with_row_number

DIGEST_CHARS = 64
_PROOF_SCHEMA = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class ManifestLayout:
    """What a manifest covers, and the shape of its trees.

    Attributes:
        fields: The columns that a leaf commits to.
        key: Orders the leaves of a group, and finds a row's entry.
        group: The column whose values each get a tree.
        arity: This many consecutive nodes have one parent.
        block_levels: The levels that one block spans. It has no effect on any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    arity: int = 2
    block_levels: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1 or self.block_nodes > 1 << 16:
            raise ValueError(
                "A tree needs an arity of 2 or more and blocks of 2 to 65,536 nodes"
            )

    @property
    def block_nodes(self) -> int:
        """The nodes at the foot of a full block."""
        return self.arity**self.block_levels

    @property
    def leaf(self) -> Column:
        """A row's digest. A field is ``-`` if null, else its UTF-8 length, ``:`` and its text."""
        texts = (column(name).cast("string") for name in self.fields)
        framed = (
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        )
        return _hash(F.concat(*(F.coalesce(part, F.lit("-")) for part in framed)))


def build_manifest(
    rows: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Per row: ``key``, ``group``, ``position`` in it, ``leaf``, ``subroot``, ``root``, ``proof``.

    While a level has several nodes, each run of ``arity`` becomes its hash, and so does a shorter
    last run. ``proof`` has a step per level from the leaf up to the root, with the run's other
    digests on the ``left`` and on the ``right``.

    Keys and groups ascend with null first, and a null group is a group. Rows that share a key
    ascend by leaf, and repeated rows each have a leaf. Null differs from the empty text, and long
    texts are hashed whole. Other columns are ignored, and no rows give no rows.
    """
    named = (column(layout.key).alias("key"), column(layout.group).alias("tree"))
    leaves = store(rows.select(*named, layout.leaf.alias("digest"))).frame

    def alone(roots: DataFrame) -> DataFrame:
        return roots.select(
            "tree",
            F.col("digest").alias("subroot"),
            F.col("digest").alias("root"),
            F.array().cast(_PROOF_SCHEMA).alias("proof"),
        )

    def under_one_root(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(
            F.col("tree").alias("key"), F.lit(0).alias("tree"), "digest"
        )
        proved = _build_proofs(_with_node_positions(nodes), layout, alone)
        return proved.selectExpr("key AS tree", "digest AS subroot", "root", "proof")

    proved = _build_proofs(_with_node_positions(leaves), layout, under_one_root)
    return proved.withColumnsRenamed({"tree": "group", "digest": "leaf"})


def verify_rows(
    rows: DataFrame, manifest: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Check rows against a stored manifest: each one's entry, ``folded_root`` and ``verified``.

    A row's own digest is folded with the proof of its key's entry, and it is verified if that gives
    the root. Of several entries with its key it takes the first with its digest, else the first.
    Null keys match. A row whose key has no entry is not verified. A proof cannot show that a row
    was lost or repeated; ``miscounted_keys`` does.
    """
    place = F.min("place").alias("place")
    entries = manifest.withColumn("place", F.struct("group", "position"))
    by_leaf = entries.groupBy("key", "leaf").agg(place)
    by_key = entries.groupBy("key").agg(place.alias("first_place"))

    claims = rows.select(column(layout.key).alias("key"), layout.leaf.alias("claimed"))
    claims = lookup_join(
        claims, by_leaf, {"key": "key", "leaf": "claimed"}, nulls_match=True
    )
    claims = lookup_join(claims, by_key, ["key"], nulls_match=True)
    proved = lookup_join(
        claims, entries.drop("key"), {"place": F.coalesce("place", "first_place")}
    )
    folded = with_computed_once(
        proved, "folded_root", fold_proof(F.col("claimed"), F.col("proof"))
    )
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return folded.select(*manifest.columns, "folded_root", verified.alias("verified"))


def find_key_count_mismatches(
    rows: DataFrame, manifest: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Each ``key`` whose rows ``received`` are fewer or more than those ``listed`` in a manifest.

    Only the keys are read, and they are counted before they are shuffled. Null is a key like any
    other, other columns are ignored, and against an empty side every key of the other is reported.
    """
    listed = manifest.select("key", F.lit(True).alias("is_entry"))
    received = rows.select(
        column(layout.key).alias("key"), F.lit(False).alias("is_entry")
    )
    is_entry = F.col("is_entry")
    return (
        listed.unionByName(received)
        .groupBy("key")
        .agg(
            F.count_if(is_entry).alias("listed"),
            F.count_if(~is_entry).alias("received"),
        )
        .filter("listed != received")
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(
        proof, leaf, lambda node, step: _hash(F.concat(step.left, node, step.right))
    )


def proof_digest(proof: Column) -> Column:
    """The hash of a proof's siblings, level by level and from left to right."""
    return _hash(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.left, step.right)), ""
        )
    )


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def _with_node_positions(nodes: DataFrame) -> DataFrame:
    """Add each node's ``position`` and its tree's ``width``. A large tree is spread over tasks."""
    placed = with_row_number(nodes, ["tree"], ["key", "digest"])
    return placed.selectExpr(
        "key", "tree", "place - 1 AS position", "group_size AS width", "digest"
    )


def _build_proofs(
    nodes: DataFrame, layout: ManifestLayout, crown: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Numbered nodes with their ``subroot``, ``root`` and ``proof``.

    ``crown`` gives those three for the top ``digest`` of each ``tree``. A block gets the steps
    above it before it is taken apart, so no node's proof is ever shuffled.
    """
    blocks = store(_build_blocks(nodes, layout), widest=F.max("width"))
    if (blocks.figures["widest"] or 0) <= layout.block_nodes:
        above = crown(blocks.frame.select("tree", "digest")).withColumn(
            "block", F.lit(0)
        )
    else:
        width = f"(width - 1) div {layout.block_nodes} + 1 AS width"
        tier = blocks.frame.selectExpr(
            "block AS key", "tree", "block AS position", width, "digest"
        )
        above = _build_proofs(tier, layout, crown).withColumnRenamed("key", "block")
    above = above.select("tree", "block", "subroot", "root", "proof")
    return (
        lookup_join(blocks.frame, above, ["tree", "block"], nulls_match=True)
        .select("tree", "subroot", "root", F.inline(_block_member_proofs(layout)))
        .select("key", "tree", "position", "digest", "subroot", "root", "proof")
    )


def _build_blocks(nodes: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Each block's ``keys``, its ``levels`` below the top as hex strings, and its top ``digest``.

    A block rises for as long as its whole tree has several nodes, even if it has only one itself.
    """
    members = F.sort_array(F.collect_list(F.struct("position", "key", "digest")))
    block = F.expr(f"position div {layout.block_nodes}").alias("block")
    gathered = nodes.groupBy("tree", block, "width").agg(members.alias("members"))

    def with_parents(levels: Column, _: Column) -> Column:
        return F.array_append(levels, let(F.element_at(levels, -1), parents))

    def parents(level: Column) -> Column:
        runs = indices(F.ceil(_node_count(level) / layout.arity))
        hashes = F.transform(
            runs, lambda n: _hash(_slice_level(level, n * layout.arity, layout.arity))
        )
        return _encode_level(hashes)

    rises = F.filter(_leaves_per_node(layout), lambda span: span < F.col("width"))
    levels = F.aggregate(
        rises, F.array(_encode_level(F.col("members.digest"))), with_parents
    )
    return with_computed_once(gathered, "levels", levels).select(
        "tree",
        "block",
        "width",
        F.col("members.key").alias("keys"),
        F.slice("levels", 1, F.size("levels") - 1).alias("levels"),
        F.element_at("levels", -1).cast("string").alias("digest"),
        F.col("levels")[0].alias("foot"),
    )


def _block_member_proofs(layout: ManifestLayout) -> Column:
    """A block's nodes, each with the steps inside the block followed by the block's ``proof``."""

    def flanks(level: Column) -> Column:
        def of_node(node: Column) -> Column:
            before = node % layout.arity
            left = _slice_level(level, node - before, before)
            right = _slice_level(level, node + 1, layout.arity - 1 - before)
            return F.struct(left.alias("left"), right.alias("right"))

        return F.transform(indices(_node_count(level)), of_node)

    def members(foot: Column, steps: Column) -> Column:
        def member(key: Column, node: Column) -> Column:
            ancestor = F.transform(
                _leaves_per_node(layout), lambda span: F.floor(node / span).cast("int")
            )
            own = F.slice(F.zip_with(steps, ancestor, F.get), 1, F.size(steps))
            return F.struct(
                key.alias("key"),
                (F.col("block") * layout.block_nodes + node).alias("position"),
                _slice_level(foot, node, 1).alias("digest"),
                F.concat(own, F.col("proof")).alias("proof"),
            )

        return F.transform("keys", member)

    all_steps = F.transform("levels", flanks)
    return let(
        F.col("foot"), lambda foot: let(all_steps, lambda steps: members(foot, steps))
    )


def _leaves_per_node(layout: ManifestLayout) -> Column:
    """For each level of a block below its top, the nodes of the foot that one node stands for."""
    return F.lit([layout.arity**level for level in range(layout.block_levels)])


def _encode_level(digests: Column) -> Column:
    """Hex digests as one string. It is held as bytes, where a substring is found without a scan."""
    return F.array_join(digests, "").cast("binary")


def _node_count(level: Column) -> Column:
    return (F.length(level) / DIGEST_CHARS).cast("int")


def _slice_level(level: Column, first: Column, count: Column | int) -> Column:
    return F.substring(
        level, first * DIGEST_CHARS + 1, F.lit(count) * DIGEST_CHARS
    ).cast("string")
