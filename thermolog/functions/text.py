"""Formatting expressions for verdicts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermolog.functions.fields import col_of


def pct_text(match_pct: Column | str) -> Column:
    """The percentage with exactly two decimals, rounding half to even.

    ``format_number`` rounds the exact binary value half to even (90.625 gives
    90.62, 100 gives 100.00), as Python's ``f"{x:.2f}"`` does, whereas
    ``format_string("%.2f")`` rounds half up.
    """
    return F.format_number(col_of(match_pct), 2)


def verdict_message(
    match_pct: Column | str,
    total: Column | str,
    passed: Column | str,
    threshold: float = 90.0,
) -> Column:
    """One-line summary: pass or fail, the percentage, the pairs and the threshold."""
    pct = F.coalesce(pct_text(match_pct), F.lit("n/a"))
    thr = F.format_number(F.lit(float(threshold)), 2)
    return F.when(
        col_of(passed),
        F.concat(
            F.lit("PASSED: "), pct, F.lit("% of "), col_of(total).cast("string"),
            F.lit(" common years agree (threshold "), thr, F.lit("%)."),
        ),
    ).otherwise(
        F.concat(
            F.lit("FAILED: "), pct, F.lit("% of "), col_of(total).cast("string"),
            F.lit(" common years agree, below the required "), thr, F.lit("%."),
        )
    )
