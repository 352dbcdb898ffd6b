"""Column expressions shared by the operators.

All of these build native Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock value is valid only when written exactly as 'YYYY-MM-DD HH:MM:SS' and naming a
# real calendar time.
CLOCK_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"

# Date column headers: 'dYYYY_MM_DD', R's 'XYYYY.MM.DD', or a bare 'YYYY-MM-DD'.
DATE_HEADER_PATTERN = re.compile(r"^[dX]?(\d{4})[-_.](\d{2})[-_.](\d{2})$")


def col(name: str) -> Column:
    """A column reference that is safe for names with dots, spaces or other punctuation."""
    return F.col("`" + name.replace("`", "``") + "`")


def parse_clock_time(value: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text to a timestamp without zone; anything else is null.

    The shape is checked first, then the parts are assembled with ``try_make_timestamp_ntz``,
    which returns null for impossible dates and times (month 00, 25:61, 30 February). No
    session time zone is involved.
    """
    ok = value.isNotNull() & F.regexp_like(value, F.lit(CLOCK_TIME_PATTERN))

    def part(start: int, length: int) -> Column:
        return F.substring(value, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substring(value, 18, 2).cast("decimal(8,6)"))
    return F.when(ok, ts)


def date_of_header(name: str) -> dt.date | None:
    """The calendar date named by a clock-table column header, or None for other columns."""
    m = DATE_HEADER_PATTERN.match(name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def band(value: Column, upper_edges: Sequence[float], labels: Sequence[str],
         lower_bound: float | None = None) -> Column:
    """Label right-closed ranges: the first label covers values up to and including the first
    edge, the last label everything above the last edge. Null stays null. With
    ``lower_bound`` set, values at or below it get null instead of the first label."""
    if len(labels) != len(upper_edges) + 1:
        raise ValueError("band needs one more label than edges")
    expr = None
    for edge, label in zip(upper_edges, labels):
        cond = value <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(value.isNotNull(), F.lit(labels[-1]))
    if lower_bound is not None:
        expr = F.when(value > F.lit(lower_bound), expr)
    return expr


# Right-closed bands of the attrition analysis.
AGE_EDGES = (30, 40, 50)
AGE_LABELS = ("Under_30", "31_40", "41_50", "over_50")
INCOME_EDGES = (50000, 100000, 150000)
INCOME_LABELS = ("0 to 50k", "50k to 100k", "100k to 150k", "more than 150k")


# Upper edges and labels of the career-length bands; the last label has no edge.
SHORT_TENURE = ((2, 5, 8), ("0_2", "3_5", "6_8", "over_8"))
TENURE_BANDS = {
    "NumCompaniesWorked": SHORT_TENURE,
    "YearsWithCurrManager": SHORT_TENURE,
    "YearsSinceLastPromotion": ((3, 5, 9), ("0_2", "3_5", "6_9", "over_9")),
    "YearsAtCompany": ((2, 5, 8, 11), ("0_2", "3_5", "6_8", "8_11", "over_11")),
    "TotalWorkingYears": ((3, 7, 11, 15, 20), ("0_3", "4_7", "8_11", "12_15", "16_20", "over_21")),
}


def age_group(age: Column) -> Column:
    return band(age, AGE_EDGES, AGE_LABELS)


def income_band(income: Column) -> Column:
    return band(income, INCOME_EDGES, INCOME_LABELS)


def threshold_flag(value: Column, limit: float) -> Column:
    """1 when ``value`` is strictly above ``limit``, else 0 (null stays null)."""
    return (value > F.lit(limit)).cast("int")


def encode_label(value: Column, positive: str = "Yes") -> Column:
    """1 when the text equals ``positive`` exactly, else 0 (null counts as 0)."""
    return F.coalesce((value == F.lit(positive)).cast("int"), F.lit(0))


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def binary_search_index(value: Column, bounds: Sequence[float]) -> Column:
    """Number of ``bounds`` (sorted ascending) that are less than or equal to ``value``.

    Built as a balanced tree of comparisons, so each row does about log2(len(bounds))
    comparisons against literals.
    """
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value >= F.lit(float(bounds[mid])), build(mid + 1, hi)).otherwise(
            build(lo, mid))
    return build(0, len(bounds))
