"""Global order without a single-task window.

A window with an ordering but no partitioning moves every row to one task. These helpers
rank or accumulate over a total order at any size instead:

1. range-partition the rows by the ordering key and write them with their partition's number;
2. total each partition (one row per partition), turn the totals into offsets;
3. run the window inside each partition and add the partition's offset.

Order by a full key (for example score and then employee key), so that a run of tied scores is
split across partitions like any other rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attritionlab.functions.columns import col
from attritionlab.session import materialize

RANGE_COL = "_range"


def with_ranges(df: DataFrame, order: Sequence[tuple[str, bool]], ranges: int | None = None) -> DataFrame:
    """Write ``df`` with ``_range``, the number of its range partition in ``order``.

    ``order`` lists (column, ascending). Spark chooses the number of ranges unless it is given.
    """
    split = df.repartitionByRange(*([ranges] if ranges else []), *_order_cols(order))
    return materialize(split.withColumn(RANGE_COL, F.spark_partition_id()))


def _order_cols(order):
    return [F.col(c).asc() if a else F.col(c).desc() for c, a in order]


def global_cumsum(df: DataFrame, order: Sequence[tuple[str, bool]], sum_cols: Sequence[str],
                  out_prefix: str = "cum_", ranges: int | None = None) -> DataFrame:
    """Running totals of ``sum_cols`` over the total order ``order`` (inclusive of the row).

    Also adds ``row_number`` (1-based position in the order).
    """
    ranged = with_ranges(df, order, ranges)
    totals = ranged.groupBy(RANGE_COL).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_t{i}") for i, c in enumerate(sum_cols)])
    offsets_w = Window.orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        RANGE_COL,
        F.coalesce(F.sum("_rows").over(offsets_w), F.lit(0)).alias("_off_rows"),
        *[F.coalesce(F.sum(f"_t{i}").over(offsets_w), F.lit(0)).alias(f"_off{i}")
          for i, _ in enumerate(sum_cols)])
    within = Window.partitionBy(RANGE_COL).orderBy(*_order_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), RANGE_COL)
    out = out.withColumn("row_number", F.row_number().over(
        Window.partitionBy(RANGE_COL).orderBy(*_order_cols(order))) + F.col("_off_rows"))
    for i, c in enumerate(sum_cols):
        out = out.withColumn(out_prefix + c, F.sum(c).over(within) + F.col(f"_off{i}"))
    return out.drop(RANGE_COL, "_off_rows", *[f"_off{i}" for i in range(len(sum_cols))])


def global_row_number(df: DataFrame, order: Sequence[tuple[str, bool]],
                      ranges: int | None = None) -> DataFrame:
    """Adds ``row_number``: the 1-based position of each row in the total order."""
    return global_cumsum(df, order, [], ranges=ranges)


def rank_in_groups(df: DataFrame, group: str, order: Sequence[tuple[str, bool]],
                   ranges: int | None = None) -> DataFrame:
    """Adds ``rank``: the 1-based position of each row in its group, null being a group too.

    Rows are ranked over all groups, each group in one piece, and counted from the group's first row. So
    a group may span any number of tasks, and what is shuffled by group is one row per range and group.
    """
    placed = global_row_number(df, [(group, True), *order], ranges)
    first = placed.groupBy(F.col(group).alias("_group")).agg(F.min("row_number").alias("_first"))
    return (placed.join(first, F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("rank", (F.col("row_number") - F.col("_first") + 1).cast("int"))
            .drop("row_number", "_group", "_first"))


def values_at_ranks(df: DataFrame, by: Sequence[str], value: str,
                    ranks: Callable[[Column], Sequence[Column]]) -> DataFrame:
    """Exact order statistics of ``value`` in each group of ``by``, nulls left out.

    ``ranks`` takes the group's number of values and returns 1-based ranks. Returns ``by``, ``n``
    and ``found``, the values at those ranks. Values are counted first, and running counts over
    (group, value) tell which value holds a rank, so no task sees all values of a group.
    """
    counted = (df.where(F.col(value).isNotNull()).groupBy(*by, value)
               .agg(F.count(F.lit(1)).alias("_rows")))
    placed = global_cumsum(counted, [(c, True) for c in (*by, value)], ["_rows"], out_prefix="_upto")
    before = F.col("_upto_rows") - F.col("_rows")
    groups = placed.groupBy(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)]).agg(
        F.sum("_rows").alias("n"), F.min(before).alias("_start"))
    wanted = groups.select("*", F.posexplode(F.array(*[r.cast("long") for r in ranks(F.col("n"))]))
                           .alias("_place", "_rank"))
    position = F.col("_start") + F.col("_rank")
    holds = (position > before) & (position <= F.col("_upto_rows"))
    for i, c in enumerate(by):
        holds = holds & F.col(c).eqNullSafe(F.col(f"_by{i}"))
    # One row per group and rank: groups are variables and outcomes, so this side stays small.
    return (placed.join(F.broadcast(wanted), holds).groupBy(*by, "n")
            .agg(F.array_sort(F.collect_list(F.struct("_place", value))).alias("_found"))
            .select(*by, "n", F.col("_found")[value].alias("found")))


def values_by_narrowing(df: DataFrame, columns: Sequence[str], ranks: Callable[[Column], Sequence[Column]],
                        parts: int = 1000) -> dict[str, tuple[int, list[float]]]:
    """Exact order statistics of numeric ``columns``, nulls left out, without sorting or shuffling values.

    ``ranks`` is as in :func:`values_at_ranks`. Returns {column: (number of values, the values at the ranks)}
    for the columns with values. Each pass over ``df`` cuts the intervals that hold wanted ranks into ``parts``
    of equal width, counts the values of each part, and goes on with the parts that hold a rank, from their
    least value to their greatest. Whole numbers take two or three passes, others about one for every three
    digits; a pass reads only the columns that are still open. The ends of an interval are parts of their own,
    so it shrinks even if it reaches to infinity or NaN, which sorts last.
    """
    values = {c: col(c).cast("double") for c in columns}
    ends = df.agg(*[F.struct(F.count(x).alias("n"), F.min(x).alias("low"), F.max(x).alias("high")).alias(f"c{i}")
                    for i, x in enumerate(values.values())])
    ends = ends.select(*[F.struct(f"c{i}.*", F.array(*[r.cast("long") for r in ranks(F.col(f"c{i}.n"))]).alias("ranks"))
                         for i in range(len(values))]).first()
    filled = {c: e for c, e in zip(values, ends) if e["n"]}
    found = {c: (e["n"], [None] * len(e["ranks"])) for c, e in filled.items()}
    # An interval: its column, least and greatest value, and per place in the result the rank among its values.
    intervals = [(c, e["low"], e["high"], dict(enumerate(e["ranks"]))) for c, e in filled.items()]
    while intervals:
        wide = []
        for column, low, high, wanted in intervals:
            if low == high or math.isnan(low):
                for place in wanted:
                    found[column][1][place] = low
            else:
                wide.append((column, low, high, wanted))
        if not wide:
            break
        cells = []
        for column in dict.fromkeys(w[0] for w in wide):
            x, cell = values[column], F.lit(None)
            for i, (_, low, high, _) in [(i, w) for i, w in enumerate(wide) if w[0] == column]:
                # Halves, since an interval may be wider than the largest double.
                inside = F.floor((x / 2 - F.lit(low / 2)) / F.lit((high / 2 - low / 2) or 1.0) * parts)
                part = F.when(x <= low, -1).when(x >= high, parts + 1).otherwise(inside)
                cell = F.when((x >= low) & (x <= high), F.struct(
                    F.lit(i).alias("interval"), part.alias("part"), x.alias("value"))).otherwise(cell)
            cells.append(cell)
        counted = (df.select(F.inline(F.array(*cells))).where("interval is not null").groupBy("interval", "part")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect())
        intervals, before = [], [0] * len(wide)
        for row in sorted(counted, key=lambda r: (r["interval"], r["part"])):
            column, _, _, wanted = wide[row["interval"]]
            start = before[row["interval"]]
            before[row["interval"]] += row["n"]
            own = {place: rank - start for place, rank in wanted.items() if start < rank <= start + row["n"]}
            if own:
                intervals.append((column, row["low"], row["high"], own))
    return found


def ntile_from_rank(rank: Column, n: Column | int, groups: int) -> Column:
    """SQL NTILE from a 1-based rank among ``n`` rows: sizes differ by at most one, larger
    buckets first."""
    n = n if isinstance(n, Column) else F.lit(n)
    q = F.floor(n / groups)
    rem = n - q * groups
    big = rem * (q + 1)
    first_part = F.floor((rank - 1) / (q + 1)) + 1
    second_part = rem + F.floor((rank - big - 1) / q) + 1
    return F.when(rank <= big, first_part).otherwise(second_part).cast("int")


def score_ntile(df: DataFrame, score: str, key: str, groups: int = 10,
                ranges: int | None = None) -> DataFrame:
    """Adds ``bucket`` 1..groups: equal-count buckets by ``score`` descending, ties by ``key``."""
    ranked = global_row_number(df, [(score, False), (key, True)], ranges)
    n = df.count()
    return ranked.withColumn("bucket", ntile_from_rank(F.col("row_number"), n, groups))
