"""Spark SQL expression helpers shared by every layer.

The helpers build Spark SQL expression *text* (``"try_cast(... AS DECIMAL(18,2))"``)
that jobs hand to ``selectExpr``, ``expr`` or ``filter``.  A projection of a
hundred columns is then one parsed statement on the JVM rather than
thousands of client calls, and every expression is a built-in, so it stays
inside whole-stage code generation; nothing evaluates Python per row.
"""

from __future__ import annotations

from typing import Iterable, Sequence

MONEY = "DECIMAL(18,2)"
RATE = "DECIMAL(8,4)"
PCT = "DECIMAL(38,2)"


def quote(value: object) -> str:
    """A SQL literal for a string or number."""
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def in_list(values: Iterable[object]) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def money(cents: str) -> str:
    """Integer cents as currency units, DECIMAL(18,2), exact; NULL on overflow.

    Multiplying by 0.01 gives the same exact value as dividing by 100 but
    avoids a decimal division per row.
    """
    return f"try_cast(({cents}) * 0.01BD AS {MONEY})"


def ratio(numerator: str, denominator: str, cast_to: str = RATE) -> str:
    """numerator / denominator in decimal arithmetic, cast to a narrow decimal.

    A zero or NULL divisor and a quotient that overflows the target type both
    give NULL rather than an error.
    """
    return f"try_cast(try_divide({numerator}, {denominator}) AS {cast_to})"


def pct(part: str, whole: str, places: int = 2, cast_to: str | None = PCT) -> str:
    """part × 100 / whole, rounded half up; NULL when whole is 0 or NULL.

    ``part * 100.0BD`` keeps the arithmetic in decimals, so the rounding is exact.
    """
    value = f"round(try_divide(({part}) * 100.0BD, {whole}), {places})"
    return f"try_cast({value} AS {cast_to})" if cast_to else value


def pct_of_amounts(part: str, whole: str, places: int = 2, cast_to: str = PCT) -> str:
    """pct() of two money sums.

    Both are narrowed to DECIMAL(20,2) first, so Spark keeps 14 decimals in
    the quotient before rounding half up to ``places`` (two wide decimal
    operands would leave it only 6, rounding twice).
    """
    return pct(f"try_cast({part} AS DECIMAL(20,2))", f"try_cast({whole} AS DECIMAL(20,2))", places,
               cast_to)


def flag(condition: str) -> str:
    """A boolean that is FALSE, never NULL, when its condition is NULL."""
    return f"coalesce({condition}, false)"


def count_of(condition: str) -> str:
    """Number of rows in the group where the condition holds (NULL counts 0)."""
    return f"CAST(count_if(coalesce({condition}, false)) AS BIGINT)"


def band_below(value: str, bounds: Sequence[tuple[object, str]], otherwise: str) -> str:
    """First band whose upper bound (exclusive) is above the value."""
    whens = " ".join(f"WHEN {value} < {quote(b)} THEN {quote(label)}" for b, label in bounds)
    return f"CASE {whens} ELSE {quote(otherwise)} END"


def band_upto(value: str, bounds: Sequence[tuple[object, str]], otherwise: str) -> str:
    """First band whose upper bound (inclusive) is at or above the value."""
    whens = " ".join(f"WHEN {value} <= {quote(b)} THEN {quote(label)}" for b, label in bounds)
    return f"CASE {whens} ELSE {quote(otherwise)} END"


def band_from(value: str, bounds: Sequence[tuple[object, str]], otherwise: str) -> str:
    """First band whose lower bound (inclusive) is at or below the value."""
    whens = " ".join(f"WHEN {value} >= {quote(b)} THEN {quote(label)}" for b, label in bounds)
    return f"CASE {whens} ELSE {quote(otherwise)} END"


def lookup(value: str, mapping: Iterable[tuple[Iterable[str], object]],
           otherwise: object | None) -> str:
    """Map groups of values to labels: [((v1, v2), label), ...]; NULL or ``otherwise`` else."""
    whens = " ".join(f"WHEN {value} IN {in_list(values)} THEN {quote(label)}"
                     for values, label in mapping)
    tail = f" ELSE {quote(otherwise)}" if otherwise is not None else ""
    return f"CASE {whens}{tail} END"


def file_name(path: str) -> str:
    """The part of a path after its last '/'."""
    return f"substring_index({path}, '/', -1)"


def as_of_date(as_of: str | None) -> str:
    """The as-of date as a DATE expression; today's date when not given."""
    return f"DATE {quote(as_of)}" if as_of else "current_date()"
