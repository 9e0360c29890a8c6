"""Column expressions shared by the cleaning transforms, queries and reports.

Every function takes and returns a ``Column`` built only from Spark's
built-in functions, so Catalyst can fold, push down and code-generate
them; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: ColumnLike) -> Column:
    """First letter of every space-separated word upper case, the rest lower.

    ``SMITH-JONES`` becomes ``Smith-jones``: only spaces start a new word.
    """
    return F.initcap(_c(c))


def street_address(street: ColumnLike, apt: ColumnLike) -> Column:
    """``street,apt`` with no space; null when either part is null."""
    return F.concat(_c(street), F.lit(","), _c(apt))


def zip5(z: ColumnLike) -> Column:
    """Zero-pad a ZIP to five characters; longer text keeps its first five."""
    return F.lpad(_c(z).cast("string"), 5, "0")


def phone_mask(digits: ColumnLike) -> Column:
    """Format ten characters as ``(XXX)XXX-XXXX`` by position, unvalidated."""
    p = _c(digits).cast("string")
    return F.concat(
        F.lit("("), F.substring(p, 1, 3), F.lit(")"),
        F.substring(p, 4, 3), F.lit("-"), F.substring(p, 7, 4),
    )


def phone_with_area_code(local_number: ColumnLike, area_code: str) -> Column:
    """Put a three-digit area code before a local number and format it."""
    return phone_mask(F.concat(F.lit(area_code), _c(local_number).cast("string")))


def time_id(year: ColumnLike, month: ColumnLike, day: ColumnLike) -> Column:
    """``yyyyMMdd`` day key as text; no calendar check, null if a part is null.

    The year's text, then month and day each left-padded with ``0`` to two
    characters. For four-digit years and two-digit parts the key is built
    as one number turned into text, which is cheaper than joining three
    padded strings and gives the same text; other widths take the text
    path.
    """
    y, m, d = _c(year), _c(month), _c(day)
    as_text = F.concat(
        y.cast("string"),
        F.lpad(m.cast("string"), 2, "0"),
        F.lpad(d.cast("string"), 2, "0"),
    )
    usual = y.between(1000, 9999) & m.between(0, 99) & d.between(0, 99)
    as_number = (y.cast("bigint") * 10000 + m.cast("bigint") * 100 + d.cast("bigint")).cast("string")
    return F.when(usual, as_number).otherwise(as_text)


def time_id_year(timeid: ColumnLike) -> Column:
    return F.substring(_c(timeid), 1, 4).try_cast("int")


def time_id_month(timeid: ColumnLike) -> Column:
    return F.substring(_c(timeid), 5, 2).try_cast("int")


def time_id_day(timeid: ColumnLike) -> Column:
    return F.substring(_c(timeid), 7, 2).try_cast("int")


def year_month(timeid: ColumnLike) -> Column:
    """``yyyyMM`` month bucket of a day key."""
    return F.substring(_c(timeid), 1, 6)


def calendar_date(year: ColumnLike, month: ColumnLike, day: ColumnLike) -> Column:
    """The date the three parts name, or null when they name no real date.

    Built from the first of the month plus ``day - 1`` days, then checked
    to still fall in that month, which rejects day 0, 31 April and 29
    February of common years with integer arithmetic only.
    """
    y, m, d = _c(year), _c(month), _c(day)
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    first = F.make_date(y.cast("int"), m.cast("int"), F.lit(1))
    candidate = F.date_add(first, (d - F.lit(1)).cast("int"))
    return F.when(in_range & (F.month(candidate) == m), candidate)


def key_date(timeid: ColumnLike) -> Column:
    """The calendar date a ``yyyyMMdd`` day key names, or null when it names
    none (day 0, 31 April, a key that is not eight digits).

    The key is read once by a strict date parser. This matters when the key
    is itself derived: filters get no common-subexpression elimination, so
    every extra reference would rebuild it.
    """
    return F.try_to_date(_c(timeid), "yyyyMMdd")


_ZONE_SUFFIX = r"[T ]\d{1,2}:\d{2}.*(Z|[+-]\d{2}(:?\d{2})?)$"
_DATE_ONLY = r"^\d{4}-\d{1,2}-\d{1,2}$"


def parse_instant(text: ColumnLike) -> Column:
    """Instant named by ISO-8601 text; text without an offset is read as UTC.

    The result does not depend on the session time zone. Unparseable text
    gives null rather than failing the job.
    """
    s = F.trim(_c(text))
    with_zone = (
        F.when(s.rlike(_ZONE_SUFFIX), s)
        .when(s.rlike(_DATE_ONLY), F.concat(s, F.lit(" 00:00:00Z")))
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return with_zone.try_cast("timestamp")


def is_one_json_value(text: ColumnLike) -> Column:
    """Whether ``text`` is exactly one JSON value, with nothing before or after it.

    Spark's JSON functions stop at the end of the first value. Here the text
    is read once as the only element of an array and once as a field of an
    object: text that ends one of the two early cannot end the other.
    """
    t = _c(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == F.lit(1)
    inside = F.get_json_object(F.concat(F.lit('{"x":'), t, F.lit("}")), "$.x").isNotNull()
    return F.coalesce(alone & inside, F.lit(False))


def to_int(c: ColumnLike) -> Column:
    """Narrow to int; values outside the int range become null."""
    return _c(c).try_cast("int")


def cents(value: ColumnLike) -> Column:
    """An amount rounded half-up to whole cents, as a bigint count of cents.

    Summing cents as 64-bit integers is exact and independent of partition
    order, unlike summing doubles, and stays inside whole-stage codegen.
    NaN is no amount and counts as null. Amounts whose cents exceed 64 bits
    fail the job instead of being dropped silently.
    """
    v = _c(value)
    usual = (v.try_cast("decimal(18,2)") * F.lit(100)).cast("bigint")
    large = (v.try_cast("decimal(38,2)") * F.lit(100)).try_cast("bigint")  # slower, only for amounts from 1e16
    lost = F.when(v.isNotNull() & ~F.isnan(v), F.raise_error(F.lit("amount out of range for cents")).cast("bigint"))
    return F.coalesce(usual, large, lost)


def money_sum(value: ColumnLike) -> Column:
    """Sum of amounts each rounded half-up to cents, as a double; null if none."""
    return (F.sum(cents(value)) / F.lit(100.0))


def money_avg(value: ColumnLike) -> Column:
    """Mean of amounts each rounded half-up to cents; null if none."""
    return F.avg(cents(value)) / F.lit(100.0)


def from_cents(total_cents: ColumnLike) -> Column:
    """Turn a bigint count of cents back into a double amount."""
    return _c(total_cents) / F.lit(100.0)


def percent(part: ColumnLike, whole: ColumnLike) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is zero."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double")) * F.lit(100.0)
