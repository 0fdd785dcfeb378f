"""Parsing and quality rules for raw observation lines.

Two quality rules exist.  The *lenient* rule (used for the by-year files) keeps
a line whose quality flag (field 6) is empty or absent; the *strict* rule (used
for the by-station files) needs the flag present and empty, so lines of 4 or 5
fields fail it.  Otherwise both keep a line when field 3 is exactly ``TMAX``,
field 4 is a decimal number and the first four characters of field 2 are an
integer year.

Every function maps a DataFrame with a ``line`` column to a DataFrame, keeping
the caller's other columns (``line_id``, ``file_name`` ...), so the work stays
a narrow, partition-local map with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolog.functions import fields as fx

LENIENT = "lenient"
STRICT = "strict"

# Reasons a line is dropped, in the order the checks are made.
REASON_YEAR = "year"
REASON_ELEMENT = "element"
REASON_EMPTY_VALUE = "empty_value"
REASON_QUALITY = "quality"
REASON_VALUE = "value"

_FIELDS = "_fields"
# The rules read nothing past the quality flag, so their split stops after
# field 7: field counts stay exact up to 6, and a junk line of thousands of
# run-together records does not become an array of thousands of fields.
RULE_FIELDS = fx.Q_FLAG + 1


def with_fields(lines: DataFrame, line_col: str = "line", max_fields: int = -1) -> DataFrame:
    """Add ``_fields``: the split of the line without its final carriage return.

    The split is bound through a one-element ``explode`` on purpose.  A plain
    projection lets Catalyst push later filters below it, which copies the
    ``split`` into every predicate and re-splits each line several times; the
    generator is an optimisation barrier, so each line is split exactly once.
    """
    arr = F.array(fx.split_fields(fx.strip_final_cr(line_col), max_fields))
    return lines.select("*", F.explode(arr).alias(_FIELDS))


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Replace the line with ``fields``, its list of comma-separated fields."""
    out = with_fields(lines, line_col)
    return out.drop(line_col).withColumnRenamed(_FIELDS, "fields")


def parse_observations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Positional fields as exact text: station, date, element, value, flag.

    An empty field is ``""`` and an absent one NULL; nothing is trimmed.
    """
    f = F.col(_FIELDS)
    return (
        with_fields(lines, line_col, RULE_FIELDS)
        .select(
            *[c for c in lines.columns if c != line_col],
            fx.field(f, fx.STATION).alias("station_id"),
            fx.field(f, fx.DATE).alias("date_str"),
            fx.field(f, fx.ELEMENT).alias("element"),
            fx.field(f, fx.VALUE).alias("data_value"),
            fx.field(f, fx.Q_FLAG).alias("q_flag"),
        )
    )


def is_element(element_field: Column, element: str = "TMAX") -> Column:
    """Exact, case-sensitive, untrimmed match; NULL-safe (absent field is false)."""
    return F.coalesce(element_field == F.lit(element), F.lit(False))


def is_present(value_field: Column) -> Column:
    """The value field exists and is not the empty string (spaces count)."""
    return F.coalesce(value_field != F.lit(""), F.lit(False))


def passes_quality(flag_field: Column, rule: str = LENIENT) -> Column:
    """Lenient: flag empty or absent.  Strict: flag present and empty.

    A single space is a flag and fails both rules.
    """
    if rule == LENIENT:
        return F.coalesce(flag_field == F.lit(""), F.lit(True))
    if rule == STRICT:
        return F.coalesce(flag_field == F.lit(""), F.lit(False))
    raise ValueError(f"unknown quality rule {rule!r}")


def filter_element(obs: DataFrame, element: str = "TMAX") -> DataFrame:
    return obs.where(is_element(F.col("element"), element))


def filter_present(obs: DataFrame) -> DataFrame:
    return obs.where(is_present(F.col("data_value")))


def filter_quality(obs: DataFrame, rule: str = LENIENT) -> DataFrame:
    return obs.where(passes_quality(F.col("q_flag"), rule))


def judged(lines: DataFrame, rule: str, element: str | None = "TMAX",
           line_col: str = "line") -> DataFrame:
    """Every line with ``reason`` (NULL when kept), ``station_id``,
    ``date_str``, ``year``, ``element``, ``value`` (the decimal in field 4, in
    tenths) and ``n_fields`` (the field count, exact up to 6; 7 stands for 7
    or more).

    ``reason`` is the first failing check, in order: year, element,
    empty_value, quality, value.  ``element=None`` accepts any element that is
    present.  The parsed fields are bound by a second one-row generator, so
    the year and value are parsed once per line even though both the filter
    and the output use them.
    """
    f = F.col(_FIELDS)
    parsed = F.struct(
        fx.field(f, fx.STATION).alias("station_id"),
        fx.field(f, fx.DATE).alias("date_str"),
        fx.year_of(fx.field(f, fx.DATE)).alias("year"),
        fx.field(f, fx.ELEMENT).alias("element"),
        fx.field(f, fx.VALUE).alias("_raw_value"),
        fx.field(f, fx.Q_FLAG).alias("_q_flag"),
        fx.parse_decimal(fx.field(f, fx.VALUE)).alias("value"),
        F.size(f).alias("n_fields"),
    )
    keep = [c for c in lines.columns if c != line_col]
    rows = with_fields(lines, line_col, RULE_FIELDS).select(*keep, F.inline(F.array(parsed)))
    elem = F.col("element")
    elem_ok = elem.isNotNull() if element is None else is_element(elem, element)
    reason = (
        F.when(F.col("year").isNull(), F.lit(REASON_YEAR))
        .when(~elem_ok, F.lit(REASON_ELEMENT))
        .when(~is_present(F.col("_raw_value")), F.lit(REASON_EMPTY_VALUE))
        .when(~passes_quality(F.col("_q_flag"), rule), F.lit(REASON_QUALITY))
        .when(F.col("value").isNull(), F.lit(REASON_VALUE))
    )
    return rows.select(*keep, reason.alias("reason"), "station_id", "date_str", "year",
                       "element", "value", "n_fields")


def rejection_reason(lines: DataFrame, rule: str, element: str | None = "TMAX",
                     line_col: str = "line") -> DataFrame:
    """Every line with only ``reason`` (NULL when kept) and ``n_fields``
    (exact up to 6; 7 stands for 7 or more).

    Unlike :func:`judged`, nothing is bound ahead of the checks, so the
    ``CASE`` stops at the first failing check: a line that fails on its
    element (most lines of a feed) never has its value parsed.
    """
    f = F.col(_FIELDS)
    elem = fx.field(f, fx.ELEMENT)
    raw_value = fx.field(f, fx.VALUE)
    elem_ok = elem.isNotNull() if element is None else is_element(elem, element)
    reason = (
        F.when(fx.year_of(fx.field(f, fx.DATE)).isNull(), F.lit(REASON_YEAR))
        .when(~elem_ok, F.lit(REASON_ELEMENT))
        .when(~is_present(raw_value), F.lit(REASON_EMPTY_VALUE))
        .when(~passes_quality(fx.field(f, fx.Q_FLAG), rule), F.lit(REASON_QUALITY))
        .when(fx.parse_decimal(raw_value).isNull(), F.lit(REASON_VALUE))
    )
    keep = [c for c in lines.columns if c != line_col]
    return with_fields(lines, line_col, RULE_FIELDS).select(
        *keep, reason.alias("reason"), F.size(f).alias("n_fields"))


def clean_readings(lines: DataFrame, rule: str = LENIENT, element: str | None = "TMAX",
                   divisor: float = 10.0, line_col: str = "line") -> DataFrame:
    """Kept lines as ``year`` and ``temp_celsius`` (value / divisor), other columns kept.

    Every kept line carries ``,<element>,`` (a field on each side of the
    element), so a cheap substring test discards most other lines before the
    split.  The exact field checks still follow it.
    """
    if element is not None:
        lines = lines.where(F.col(line_col).contains(f",{element},"))
    j = judged(lines, rule, element, line_col).where(F.col("reason").isNull())
    keep = [c for c in lines.columns if c != line_col]
    extra = ["element"] if element is None else []
    return j.select(*keep, "year", *extra, "value",
                    (F.col("value") / F.lit(divisor)).alias("temp_celsius"))


def drop_malformed(lines: DataFrame, divisor: float = 10.0,
                   line_col: str = "line") -> DataFrame:
    """Lines whose year and value both parse, as ``year`` and ``temp_celsius``.

    Element and flags are not looked at; headers, blank, short and garbled
    lines drop out.
    """
    f = F.col(_FIELDS)
    keep = [c for c in lines.columns if c != line_col]
    return (
        with_fields(lines, line_col, RULE_FIELDS)
        .select(*keep,
                fx.year_of(fx.field(f, fx.DATE)).alias("year"),
                fx.to_celsius(fx.field(f, fx.VALUE), divisor).alias("temp_celsius"))
        .where(F.col("year").isNotNull() & F.col("temp_celsius").isNotNull())
    )
