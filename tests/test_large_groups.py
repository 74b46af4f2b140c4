"""Check that operators remain exact and distribute work across tasks on skewed data."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crossfoot.frames import repartition_if_few_files
from crossfoot.operators import ordering, similarity
from crossfoot.operators.components import connected_components
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.similarity import find_similar_pairs
from tests.support import final_plan, sort_rows, rows, values


@pytest.fixture(scope="module")
def lopsided(frame):
    """Return a skewed DataFrame with a hot key (about half the rows) and a null-key group."""
    rng = random.Random(1)
    positions = rng.sample(range(-50, 1000), 300)
    return frame(
        "team string, position int, amount int",
        *(
            (
                rng.choice(["hot"] * 3 + ["a", "b", None]),
                pos,
                rng.choice([None, None, pos]),
            )
            for pos in positions
        ),
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_row_numbers_match_window_and_hot_key_spans_partitions(
    lopsided, settings, max_broadcast
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [F.desc_nulls_last("amount"), "position"]
    window = Window.partitionBy("team")
    expected = lopsided.withColumns(
        {
            "place": F.row_number().over(window.orderBy(*order_by)),
            "group_size": F.count("*").over(window),
        }
    )
    ranked_df = ordering.with_row_number(lopsided, ["team"], order_by, max_broadcast)
    actual = ranked_df.select(
        *expected.columns, F.spark_partition_id().alias("task")
    ).collect()

    assert sort_rows(tuple(row[:-1]) for row in actual) == rows(expected)
    hot_rows = [row for row in actual if row.team == "hot"]
    assert [row.place for row in hot_rows] == list(range(1, len(hot_rows) + 1))
    assert len({row.task for row in hot_rows}) > 2


def test_running_values_carry_across_block_boundaries(lopsided):
    running_window = Window.partitionBy("team").orderBy("position")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    args = (lopsided, ["team"], "position")

    assert rows(ordering.running_sum(*args, {"sum": "amount"}, block_rows=7)) == rows(
        lopsided.withColumn("sum", F.sum("amount").over(running_window))
    )
    assert rows(ordering.forward_fill(*args, ["amount"], block_rows=7)) == rows(
        lopsided.withColumn("amount", F.last("amount", True).over(running_window))
    )
    assert rows(ordering.with_previous(*args, {"was": "amount"}, block_rows=7)) == rows(
        lopsided.withColumn("was", F.last("amount", True).over(preceding_window))
    )


def test_top_n_limits_before_shuffle_and_falls_back_to_ranking_for_large_n(
    lopsided, settings
):
    top_n_df = ordering.top_n_per_group(
        lopsided.repartition(4), ["team"], ["position"], 5
    )
    assert ", 5, Partial" in final_plan(top_n_df)

    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert rows(ordering.top_n_per_group(lopsided, ["team"], ["position"], 5)) == rows(
        top_n_df
    )


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_lookup_join_splits_skewed_partition_when_too_large_to_broadcast(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    ids = spark.range(0, 30_000, 1, 6)
    fact_df = ids.selectExpr("if(id % 3 = 0, 0, id) AS key", "sha(string(id))")
    lookup_df = spark.range(500).groupBy(F.col("id").alias("key")).count()

    assert "skew=true" in final_plan(lookup_join(fact_df, lookup_df, ["key"], how))


def test_repartitions_only_when_table_has_fewer_files_than_cores(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    for file_count in (1, cores):
        spark.range(0, 10 * cores, 1, file_count).write.parquet(
            f"{folder}/{file_count}", mode="ignore"
        )
        plan = final_plan(
            repartition_if_few_files(spark.read.parquet(f"{folder}/{file_count}"))
        )

        assert ("Exchange" in plan) == (file_count < cores)


def test_lookup_join_is_null_safe_only_when_requested(frame):
    fact_df = frame("key int", (None,))
    lookup_df = frame("key int, found boolean", (None, True))

    assert values(lookup_join(fact_df, lookup_df, ["key"]), "found") == [None]
    assert values(
        lookup_join(fact_df, lookup_df, ["key"], nulls_match=True), "found"
    ) == [True]


def test_connected_components_match_brute_force_on_chain_star_and_isolated_nodes(frame):
    rng = random.Random(2)
    members = rng.sample(range(1000), 160)
    memberships = [
        (member, n + offset)
        for n, member in enumerate(members[:70])
        for offset in (0, 1)
    ]
    memberships += [(member, -1) for member in members[70:110]] * 2
    memberships += [
        (member, rng.randrange(100, 160)) for member in members[110:150] * 2
    ]
    memberships += [(member, None) for member in members[145:]]
    components = {member: {member} for member in members}
    for (left, left_link), (right, right_link) in product(memberships, repeat=2):
        if left_link is not None and left_link == right_link:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    assert rows(
        connected_components(frame("member int, link int", *memberships))
    ) == sort_rows(
        (member, min(component), len(component))
        for member, component in components.items()
    )


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("pairs_per_text", [similarity.PAIRS_PER_TEXT, 0])
def test_edit_distance_join_finds_all_pairs_across_lengths(
    frame, monkeypatch, pairs_per_text
):
    monkeypatch.setattr(similarity, "PAIRS_PER_TEXT", pairs_per_text)
    rng = random.Random(3)
    alphabet = "ab黑\N{GRINNING FACE}"

    def apply_random_edits(text, edit_count):
        for _ in range(edit_count):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [*range(14), 19, 20, 21, 45]
    left = {(size // 3, "".join(rng.choices(alphabet, k=size))) for size in lengths * 3}
    right = {
        (shop, apply_random_edits(text, rng.randint(0, 3)))
        for shop, text in sorted(left) * 12
    }
    expected = [
        (shop, text, other_text, distance)
        for (shop, text), (other_shop, other_text) in product(left, right)
        if shop == other_shop and (distance := edit_distance(text, other_text)) <= 2
    ]
    sides = (frame("shop int, text string", *side) for side in (left, right))

    assert rows(find_similar_pairs(*sides, ["shop"])) == sort_rows(expected)


def test_candidate_pairs_stay_bounded_with_long_common_prefix(spark, generated_code):
    def generate_codes(start_id):
        suffix_expr = "lower(right(conv(hex(xxhash64(id)), 16, 36), 6))"
        return spark.range(start_id, start_id + 20_000).selectExpr(
            f"'{'p' * 25}' || {suffix_expr} AS text"
        )

    pair_count = similarity.generate_candidate_pairs(
        generate_codes(0), generate_codes(20_000), []
    ).count()

    assert 0 < pair_count < 20_000**2 / 50


def test_top_n_column_types_do_not_depend_on_n(spark):
    df = spark.range(3).withColumn("group", F.lit(1))
    small_n_df, large_n_df = (
        ordering.top_n_per_group(df, ["group"], ["id"], n) for n in (1_000, 1_001)
    )

    assert small_n_df.dtypes == large_n_df.dtypes


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_sorts_by_precomputed_join_keys(frame, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = frame("n int, shop string", (1, " 7 "), (2, "7"), (3, "8"), (4, None))
    shops = frame("sid string", ("7",), (None,))
    joined_df = lookup_join(records, shops, {"sid": F.trim("shop")}, how)
    sort_nodes = [
        line for line in final_plan(joined_df).splitlines() if "Sort [" in line
    ]

    assert len(sort_nodes) == 2 and not any("trim" in line for line in sort_nodes)
    assert joined_df.columns == records.columns
    expected_ids = {"left": [1, 2, 3, 4], "left_anti": [3, 4]}.get(how, [1, 2])
    assert sorted(values(joined_df, "n")) == expected_ids
