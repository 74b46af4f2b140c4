"""Sums that are exact for cells of any size and precision, in one scan and one hash aggregation.

Nearly all cells are *plain* (see ``numbers.plain_value``) and go into a native sum. Any other
number is split into digit groups, and each group becomes a further row whose *part*, its metric and
place, joins the grouping key. The usual partial aggregation then sums those too, so a hot key costs
no more than before. Afterwards ``settle`` gathers the parts of just the keys that have several.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import quoted
from crossfoot.functions import digit_groups as groups
from crossfoot.functions.numbers import (
    AMOUNT,
    OVERSIZED,
    WIDE_COLUMN,
    plain_value_sql,
    wide_text_sql,
)

# The further grouping columns. The plain sums and the true counts are where ``_metric`` is 0.
PART_COLUMNS = ("_metric", "_place")
IS_MAIN_PART = "_metric = 0"
# Holds for every part of a key that has a wide cell on either side.
IS_WIDE = "source_digits IS NOT NULL OR target_digits IS NOT NULL"
_SIDES = ("source", "target")


def prepare_sum_parts(
    frame: DataFrame, keep: Sequence[Column | str], metrics: Sequence[str], side: str
) -> DataFrame:
    """One side's rows, ready to be grouped by some of ``keep`` and ``PART`` with ``aggregates``."""
    plains = [f"_{side}_{index}" for index in range(len(metrics))]
    values = (plain_value_sql(name, frame.schema[name].dataType) for name in metrics)
    cells = (
        F.expr(f"{quoted(name)} AS {plain}_cell")
        for name, plain in zip(metrics, plains)
    )
    parsed = frame.select(
        *keep, *map(F.expr, map("{} AS {}".format, values, plains)), *cells
    )
    kept = [quoted(name) for name in parsed.columns[: len(keep) + len(plains)]]
    if not metrics:
        return parsed.selectExpr(*kept, *_part_columns("0", "0L", "bigint(NULL)", side))

    texts = [wide_text_sql(f"{plain}_cell", plain) for plain in plains]
    # The leading zero keeps the row itself, and marks its main part as belonging to a wide key.
    wide = f"nvl2(coalesce({', '.join(texts)}), array('0', {', '.join(texts)}), NULL)"
    place = f"nvl2(_cell, {groups.lowest_place('_cell')} + _at, 0L)"
    digits = groups.group_value("_cell", "_group")
    return (
        parsed.selectExpr(*kept, f"posexplode_outer({wide}) AS (_index, _cell)")
        .filter("_index IS NULL OR _cell IS NOT NULL")
        .selectExpr(
            "*", f"posexplode_outer({groups.reversed_groups('_cell')}) AS (_at, _group)"
        )
        .selectExpr(*kept, *_part_columns("zeroifnull(_index)", place, digits, side))
    )


def build_sum_aggregates(metric_count: int, side: str) -> list[Column]:
    """A side's ``<side>_rows``, the array ``<side>_sums`` and ``<side>_digits``."""
    sums = ", ".join(
        f"CAST(sum(_{side}_{index}) AS {AMOUNT.simpleString()})"
        for index in range(metric_count)
    )
    return [
        F.count(f"_in_{side}").alias(f"{side}_rows"),
        F.expr(f"CAST(array({sums}) AS array<{AMOUNT.simpleString()}>) AS {side}_sums"),
        F.sum(f"_{side}_digits").alias(f"{side}_digits"),
    ]


def finalize_sums(
    parts: DataFrame,
    keys: Sequence[str],
    threshold: Decimal,
    *,
    all_plain: bool = False,
) -> DataFrame:
    """One row per key from both sides' summed parts, with the whole sums rounded to amounts.

    ``WIDE`` is null unless the key has a wide cell. Then it holds, for each metric, what amounts
    cannot be trusted with: both sums and ``diff`` as doubles, ``exact_diff``, ``diff_rate`` and
    whether that is above the threshold. ``all_plain`` promises that there is no such key.
    """
    helpers = (*PART_COLUMNS, *(f"{side}_digits" for side in _SIDES))
    doubles = ", ".join(
        f"{name} double" for name in ("source_value", "target_value", "diff")
    )
    verdicts = (
        f"exact_diff {AMOUNT.simpleString()}, diff_rate double, is_exception boolean"
    )
    nothing = F.lit(None).cast(f"array<struct<{doubles}, {verdicts}>>")
    if all_plain:
        return parts.drop(*helpers).withColumn(WIDE_COLUMN, nothing)
    figures = (quoted(name) for name in parts.columns if name not in (*keys, *helpers))
    gathered = (
        parts.filter(IS_WIDE)
        .groupBy(F.lit(0).alias(WIDE_COLUMN), *map(quoted, keys))
        .agg(
            *(
                F.expr(f"first(IF({IS_MAIN_PART}, {own}, NULL), true) AS {own}")
                for own in figures
            ),
            F.collect_list(F.struct(*helpers)).alias("_parts"),
        )
    )
    plain = (
        parts.filter(f"NOT ({IS_WIDE})").drop(*helpers).withColumn(WIDE_COLUMN, nothing)
    )
    return plain.unionByName(_evaluate_wide_sums(gathered, threshold))


def _part_columns(metric: str, place: str, digits: str, side: str) -> list[str]:
    names = (*PART_COLUMNS, f"_{side}_digits", f"_in_{side}")
    return [
        f"{value} AS {name}"
        for value, name in zip((metric, place, digits, "true"), names)
    ]


def _evaluate_wide_sums(gathered: DataFrame, threshold: Decimal) -> DataFrame:
    """Work out the sums and verdicts of keys whose digit groups are gathered in ``_parts``."""

    def whole_sum(side: str) -> str:
        own = f"filter(_parts, part -> part._metric = index + 1 AND part.{side}_digits IS NOT NULL)"
        digits = f"transform({own}, part -> {groups.group('part._place', f'part.{side}_digits')})"
        return (
            f"concat({groups.from_amount(f'{side}_sums[index]')}, {digits}) AS {side}"
        )

    def per_metric(frame: DataFrame, *kept: str, **added: str) -> DataFrame:
        fields = {name: f"m.{name}" for name in kept} | added
        listed = ", ".join(f"{value} AS {name}" for name, value in fields.items())
        return frame.withColumn(
            WIDE_COLUMN, F.expr(f"transform({WIDE_COLUMN}, m -> struct({listed}))")
        )

    def heads(*numbers: str) -> str:
        head = f"IF(size(number) > 0, {groups.leading_digits('number')}, NULL)"
        return f"transform(array({', '.join(numbers)}), number -> {head})"

    sums = ", ".join(map(whole_sum, _SIDES))
    both = f"transform(nvl(source_sums, target_sums), (_, index) -> struct({sums}))"
    judged = gathered.withColumn(WIDE_COLUMN, F.expr(both)).drop("_parts")
    difference = f"concat(m.source, {groups.multiply('m.target', -1)})"
    difference = f"IF(size(m.source) > 0 AND size(m.target) > 0, {difference}, array())"
    judged = per_metric(judged, "source", "target", difference=difference)
    all_three = heads("m.source", "m.target", "m.difference")
    judged = per_metric(judged, "target", "difference", heads=all_three)
    amounts = f"transform(m.heads, head -> {groups.as_amount('head')})"
    judged = per_metric(judged, "target", "difference", "heads", amounts=amounts)

    # Rounding the leading digits is one too high if digits beyond them put a tie below its half.
    source, target, signed = (f"m.heads[{index}]" for index in range(3))
    unrounded = groups.multiply("m.difference", groups.sign(signed))
    rounded = "abs(m.amounts[2])"
    rest = f"concat({unrounded}, {groups.from_amount(f'(-{rounded})')}, {groups.AMOUNT_HALF_ULP})"
    lowered = f"{rounded} - IF({groups.leading_digits(rest)}.value < 0, 1e-{AMOUNT.scale}BD, 0)"
    exact = f"CAST({lowered} AS {AMOUNT.simpleString()})"
    judged = per_metric(
        judged, "target", "heads", "amounts", unrounded=unrounded, diff=exact
    )

    # The rate is that of the difference at twelve places. Its verdict needs no division.
    diff, (above, below) = "m.diff", threshold.as_integer_ratio()
    gap = f"IF({diff} = {OVERSIZED}, m.unrounded, {groups.from_amount(diff)})"
    allowed = groups.multiply("m.target", f"-{above} * {groups.sign(target)}")
    rated = heads(gap, f"concat({groups.multiply(gap, below)}, {allowed})")
    judged = per_metric(judged, "heads", "amounts", "diff", rated=rated).withColumns(
        {
            f"{side}_sums": F.expr(f"transform({WIDE_COLUMN}, m -> m.amounts[{index}])")
            for index, side in enumerate(_SIDES)
        }
    )
    has_rate = f"{diff} IS NOT NULL AND {target}.value != 0"
    rate = groups.ratio("m.rated[0]", target)
    any_figure = f"coalesce({source}.value != 0 OR {target}.value != 0, false)"
    return per_metric(
        judged,
        source_value=groups.as_double(source),
        target_value=groups.as_double(target),
        diff=groups.as_double("m.rated[0]"),
        exact_diff=diff,
        diff_rate=f"IF({has_rate}, {rate}, IF({any_figure}, 1, NULL))",
        is_exception=f"IF({has_rate}, m.rated[1].value > 0, {any_figure} AND {threshold < 1})",
    )
