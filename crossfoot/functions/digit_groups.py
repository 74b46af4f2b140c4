"""Exact arithmetic on numbers of any size and precision, in built-in functions.

A *wide number* is an array of digit groups, each a ``value`` that counts a million to the power of
its ``place``. Places may repeat or be missing, and values may be negative or above a million. So
numbers are added by summing their values place by place, with no carry, and ``1e400`` is as cheap
as ``1``. The functions here take and return SQL text.
"""

from __future__ import annotations

from crossfoot.functions.numbers import AMOUNT, OVERSIZED

GROUP_DIGITS = 6
_INTEGER_SQL_TYPE = "decimal(38,0)"
_AMOUNT_SQL_TYPE = AMOUNT.simpleString()
_AMOUNT_PLACE = -AMOUNT.scale // GROUP_DIGITS
_MAX_EXPONENT = 10**16
# Half a unit in an amount's last place, as a wide number.
AMOUNT_HALF_ULP = (
    f"array(named_struct('place', {_AMOUNT_PLACE - 1}L, "
    f"'value', CAST({10**GROUP_DIGITS // 2} AS {_INTEGER_SQL_TYPE})))"
)


def reversed_groups(text: str) -> str:
    """A number text's groups from ``lowest_place`` up, each as its digits written backwards."""
    digits = f"replace(regexp_substr({text}, r'[\\d.]+'), '.')"
    padded = f"{digits} || repeat('0', int(pmod({_scale(text)}, {GROUP_DIGITS})))"
    return f"regexp_extract_all(reverse({padded}), r'\\d{{1,{GROUP_DIGITS}}}', 0)"


def lowest_place(text: str) -> str:
    """The place of the group that holds a number text's last digit."""
    return (
        f"(({_scale(text)} - pmod({_scale(text)}, {GROUP_DIGITS})) div {GROUP_DIGITS})"
    )


def group_value(text: str, reversed_group: str) -> str:
    """One of a number text's ``reversed_groups`` as a value with the number's sign."""
    return f"bigint(reverse({reversed_group})) * IF({text} RLIKE r'^\\s*-', -1, 1)"


def group(place: str | int, value: str | int) -> str:
    """One digit group."""
    return f"named_struct('place', bigint({place}), 'value', CAST({value} AS {_INTEGER_SQL_TYPE}))"


def from_amount(amount: str) -> str:
    """An amount as a wide number; null has no groups."""
    fraction = f"CAST({amount} % 1 AS decimal({AMOUNT.scale + 1},{AMOUNT.scale}))"
    whole = group(0, f"{amount} - {fraction}")
    rest = group(_AMOUNT_PLACE, f"{fraction} * {10**AMOUNT.scale}")
    return f"IF({amount} IS NULL, array(), array({whole}, {rest}))"


def multiply(number: str, factor: str | int) -> str:
    """A wide number multiplied by a small integer."""
    return (
        f"transform({number}, one -> {group('one.place', f'one.value * ({factor})')})"
    )


def leading_digits(number: str) -> str:
    """A wide number as a single group: all its digits, or its first 30 if it has more.

    Groups are taken in from the highest place down, for as long as the result has room. By then it
    outweighs all lower groups together, so its sign is always right, and only zero gives zero.
    """
    shift = f"{GROUP_DIGITS} * (head.place - one.place)"
    shifted = (
        f"CAST(string(head.value) || repeat('0', int({shift})) AS {_INTEGER_SQL_TYPE})"
    )
    return f"""aggregate(sort_array({number}, false), {group(0, 0)}, (head, one) -> CASE
        WHEN head.value = 0 THEN one
        WHEN length(string(abs(head.value))) + {shift} < 38
            THEN {group("one.place", f"{shifted} + one.value")}
        ELSE head
    END)"""


def sign(head: str) -> str:
    """The sign of ``leading_digits``, as an integer."""
    return f"int(signum({head}.value))"


def as_double(head: str) -> str:
    """``leading_digits`` as the nearest double."""
    return f"double({_as_text(head)})"


def as_amount(head: str) -> str:
    """``leading_digits`` rounded to an amount, or ``OVERSIZED`` with their sign."""
    size = f"abs({as_double(head)})"
    oversized = f"IF({head}.value < 0, -{OVERSIZED}, {OVERSIZED})"
    return f"""CASE
        WHEN {size} < 1e-13 THEN CAST(0 AS {_AMOUNT_SQL_TYPE})
        WHEN {size} < 1e21 THEN coalesce(try_cast({_as_text(head)} AS {_AMOUNT_SQL_TYPE}), {oversized})
        WHEN {head} IS NOT NULL THEN {oversized}
    END"""


def ratio(head: str, divisor: str) -> str:
    """The size of one ``leading_digits`` over that of another, even if no double holds them."""
    quotient = f"abs(double({head}.value) / double({divisor}.value))"
    power = f"pow(10, {GROUP_DIGITS} * ({head}.place - {divisor}.place))"
    return f"IF({head}.value = 0, 0D, {quotient} * {power})"


def _as_text(head: str) -> str:
    return f"string({head}.value) || 'E' || string({GROUP_DIGITS} * {head}.place)"


def _scale(text: str) -> str:
    """The power of ten of a number text's last digit.

    An exponent of over 16 digits is placed beyond all others by its hash, apart from other such.
    """
    digits = f"regexp_extract({text}, r'[eE][+-]?0*(\\d*)', 1)"
    beyond = f"{_MAX_EXPONENT} + pmod(xxhash64({digits}), {_MAX_EXPONENT})"
    size = f"IF(length({digits}) > 16, {beyond}, bigint('0' || {digits}))"
    places = f"length(regexp_extract({text}, r'\\.(\\d*)', 1))"
    return f"({size} * IF({text} RLIKE '[eE]-', -1, 1) - {places})"
