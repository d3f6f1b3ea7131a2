"""Group statistics: counts, rounded means and exact medians that survive skewed groups.

Most analyses reduce sales to ``n``, a mean and an exact median of price per m² per segment.
Spark's ``percentile`` is exact, but it merges every distinct value of a group inside one
task. When one segment holds a third of all sales that task holds a third of the data.

``group_stats(method="histogram")`` keeps the answer exact with bounded per-task memory:

1. pre-aggregate to ``(keys, value) -> count`` (map-side combine; the shuffle is hashed on the
   value too, so one hot group spreads over every reducer);
2. roll those counts into coarse buckets (``value >> bits``) and run a window per group over
   the buckets - at most ``2**(31 - bits)`` rows whatever the group size - to find the
   bucket(s) holding the two middle ranks;
3. keep the histogram rows of those target buckets (a broadcast join against at most two
   rows per group), collect them per group (at most ``2 * 2**bits`` values) and walk them in
   value order to read the two middle values.

Means and extra averages come from the same pre-aggregated counts, and both branches share
one histogram shuffle, so the input is scanned once. ``method="percentile"`` is the single-shuffle alternative for groups known to be small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,0)"
DEFAULT_BUCKET_BITS = 12
# Session setting that picks the median method: "histogram" (default) or "percentile".
METHOD_CONF = "parcelytics.median.method"


def median_method(df: DataFrame) -> str:
    """The median method the session asks for."""
    return df.sparkSession.conf.get(METHOD_CONF, "histogram")


def round_half_away(c: Column | str) -> Column:
    """Round to a whole number, halves away from zero, as a long."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 0).cast("long")


def round_half_even(c: Column | str, to: str = "int") -> Column:
    """Round to a whole number, halves to even (how a median is cast to an integer)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, 0).cast(to)


def exact_median(c: Column | str) -> Column:
    """Exact interpolated median as a double, for groups known to be small."""
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile(c, F.lit(0.5))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, NULL equal to NULL; the keys come from ``left``."""
    renamed = right.withColumnsRenamed({k: f"_jk{i}" for i, k in enumerate(keys)})
    conds = [F.col(k).eqNullSafe(F.col(f"_jk{i}")) for i, k in enumerate(keys)]
    return left.join(renamed, reduce(lambda a, b: a & b, conds), how).drop(*[f"_jk{i}" for i in range(len(keys))])


def middle_buckets(buckets: DataFrame, keys: Sequence[str], totals: Mapping[str, Column] | None = None) -> DataFrame:
    """The one or two value buckets of each group that hold its middle ranks.

    ``buckets`` has one row per group and bucket ``_b`` with its count ``_bc``. The result carries
    the rank at which a bucket starts, the group's size ``_n``, both middle ranks and ``totals``.
    """
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = buckets.select(
        *keys, "_b", "_bc", (F.sum("_bc").over(running) - F.col("_bc")).alias("_start"),
        F.sum("_bc").over(Window.partitionBy(*keys)).alias("_n"), *[c.alias(name) for name, c in (totals or {}).items()],
    ).withColumn("_rlo", F.expr("(_n - 1) div 2")).withColumn("_rhi", F.expr("_n div 2"))

    def holds(rank: str) -> Column:
        return (F.col(rank) >= F.col("_start")) & (F.col(rank) < F.col("_start") + F.col("_bc"))

    return located.where(holds("_rlo") | holds("_rhi")).drop("_bc")


def middle_values(values: DataFrame, keys: Sequence[str], totals: Sequence[str] = ()) -> DataFrame:
    """Per group, its size ``_n`` and exact ``median``, from the counted values of its middle buckets.

    ``values`` has the columns of :func:`middle_buckets` beside each value ``_v`` and its count
    ``_c``; a value may come in several rows.
    """
    grouped = values.groupBy(*keys).agg(
        F.collect_list(F.struct("_v", "_c")).alias("_vals"),
        F.min("_start").alias("_from"),
        *[F.max(c).alias(c) for c in ("_n", "_rlo", "_rhi", *totals)],
    )
    walk = F.aggregate(
        F.array_sort("_vals"),
        F.struct(
            F.col("_from").alias("cum"),
            F.lit(None).cast("long").alias("lo"),
            F.lit(None).cast("long").alias("hi"),
        ),
        lambda acc, x: F.struct(
            (acc["cum"] + x["_c"]).alias("cum"),
            F.when(acc["lo"].isNull() & (F.col("_rlo") < acc["cum"] + x["_c"]), x["_v"]).otherwise(acc["lo"]).alias("lo"),
            F.when(acc["hi"].isNull() & (F.col("_rhi") < acc["cum"] + x["_c"]), x["_v"]).otherwise(acc["hi"]).alias("hi"),
        ),
    )
    walked = grouped.withColumn("_walk", walk)
    return walked.withColumn("median", (F.col("_walk.lo").cast("double") + F.col("_walk.hi").cast("double")) / 2.0)


def real_medians(df: DataFrame, keys: Sequence[str], value: str, scale: int = 1 << 16) -> DataFrame:
    """Per group its size ``n`` and the exact interpolated median of a real-valued column.

    Counts of values in buckets of 1 / ``scale`` show where the middle lies. Only values in those
    buckets are put in order, so no task gathers a large group. NULLs are ignored; NULL keys form groups.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.withColumn("_b", F.floor(F.col("_v") * scale))
    middle = middle_buckets(counted.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc")), keys)
    near = null_safe_join(counted, middle, [*keys, "_b"])
    ordered = Window.partitionBy(*keys).orderBy("_v")
    passed = F.min("_start").over(Window.partitionBy(*keys)) + F.sum("_c").over(ordered)
    found = near.withColumn("_passed", passed).groupBy(*keys).agg(
        F.max("_n").cast("long").alias("n"),
        *[F.min(F.when(F.col("_passed") > F.col(rank), F.col("_v"))).alias(rank) for rank in ("_rlo", "_rhi")])
    return found.select(*keys, "n", ((F.col("_rlo") + F.col("_rhi")) / 2).alias("median"))


def range_medians(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Exact interpolated medians of many ranges ``values[start:end]`` of whole numbers from 0; none may be empty.

    The values are split by one binary digit after the other, highest first, and every range follows its
    middle ranks. So the work grows with the values and the ranges, not with the lengths of the ranges.
    """
    n = end - start
    rank, low, high = np.concatenate([(n - 1) // 2, n // 2]), np.tile(start, 2), np.tile(end, 2)
    found = np.zeros(len(rank), np.int64)
    for digit in reversed(range(int(values.max(initial=0)).bit_length())):
        ones = (values >> digit & 1).astype(bool)
        zeros = np.concatenate([[0], np.cumsum(~ones)])
        left, right = zeros[low], zeros[high]
        up = rank >= right - left
        rank = np.where(up, rank - (right - left), rank)
        low, high = np.where(up, zeros[-1] + low - left, left), np.where(up, zeros[-1] + high - right, right)
        found += up.astype(np.int64) << digit
        values = np.concatenate([values[~ones], values[ones]])
    return (found[: len(n)] + found[len(n):]) / 2


# Widths, as powers of two, of the price ranges in which the median of matches is narrowed down.
PRICE_STEPS = (16, 8, 0)


def matched_medians(
    values: DataFrame,
    profiles: DataFrame,
    match: Callable[[DataFrame, DataFrame], Column],
    keys: Sequence[str] = (),
    steps: Sequence[int] = PRICE_STEPS,
) -> DataFrame:
    """For each profile the size ``n`` and exact ``median`` of the values that it matches.

    ``values`` holds the whole number ``_v`` and what ``match`` compares; ``profiles`` is unique by
    ``_profile``. With ``keys``, columns of ``values``, each profile gets a row for each of their
    combinations. Values are counted by their attributes and price range before they meet a profile,
    first in wide ranges, then in narrow ones inside the range that holds the middle. Those counts
    stop growing once every combination occurs, however many values there are.
    """
    place = [c for c in values.columns if c != "_v"]
    found, before = None, None
    for step in steps:
        if found is None:
            counts = values.groupBy(*place, F.shiftright("_v", step).alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
            group = ["_profile", *keys]
            hits = counts.join(profiles, match(counts, profiles)).groupBy(*group, "_b").agg(F.sum("_c").alias("_c"))
            hits = hits.withColumn("_n", F.sum("_c").over(Window.partitionBy(*group)))
            # An even number of values has two in the middle; each is followed on its own.
            ranks = F.array_distinct(F.array(F.expr("(_n - 1) div 2"), F.expr("_n div 2")))
            rest = F.explode(ranks)
        else:
            counts = values.groupBy(*place, F.shiftright("_v", before).alias("_in"), F.shiftright("_v", step).alias("_b")).agg(
                F.count(F.lit(1)).alias("_c"))
            wanted = found.withColumnsRenamed({k: f"_w_{k}" for k in keys} | {"_b": "_w_in"}).join(profiles, "_profile")
            same = match(counts, wanted) & (counts["_in"] == wanted["_w_in"])
            for k in keys:
                same = same & counts[k].eqNullSafe(wanted[f"_w_{k}"])
            group = ["_profile", *keys, "_rank"]
            hits = counts.join(wanted, same).groupBy(*group, "_n", "_rest", "_b").agg(F.sum("_c").alias("_c"))
            rest = F.col("_rest")
        running = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        located = hits.withColumn("_start", F.sum("_c").over(running) - F.col("_c")).withColumn("_rest", rest)
        if found is None:
            located = located.withColumn("_rank", F.col("_rest"))
        inside = (F.col("_rest") >= F.col("_start")) & (F.col("_rest") < F.col("_start") + F.col("_c"))
        found = located.where(inside).select("_profile", *keys, "_n", "_rank", (F.col("_rest") - F.col("_start")).alias("_rest"), "_b")
        before = step
    return found.groupBy("_profile", *keys).agg(F.max("_n").cast("long").alias("n"), F.avg("_b").alias("median"))


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "unit_price",
    *,
    extra_means: Mapping[str, Column | str] | None = None,
    method: str | None = None,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    weight: str | None = None,
) -> DataFrame:
    """Per group of ``keys`` (NULL keys form groups): ``n``, ``mean``, ``median`` of ``value``.

    Rows whose ``value`` is NULL are ignored; ``value`` must be integral. ``extra_means`` maps
    output names to columns whose mean over non-NULL values is also returned (as a double).
    ``mean`` and ``median`` are doubles; round them with the helpers above. ``weight`` names a
    column that says how often a row counts; a negative one takes equal rows back out. It cannot
    be combined with ``extra_means``.
    """
    if weight and extra_means:
        raise ValueError("weight cannot be combined with extra_means")
    keys = list(keys)
    method = method or median_method(df)
    extras = {name: (F.col(c) if isinstance(c, str) else c) for name, c in (extra_means or {}).items()}
    rows = df.where(F.col(value).isNotNull())
    if method == "percentile" and weight:
        counted = rows.groupBy(*keys, F.col(value).alias("_v")).agg(F.sum(weight).alias("_c")).where("_c > 0")
        return counted.groupBy(*keys).agg(
            F.sum("_c").alias("n"),
            (F.sum(F.col("_v").cast(SUM_TYPE) * F.col("_c")).cast("double") / F.sum("_c")).alias("mean"),
            F.percentile("_v", F.lit(0.5), F.col("_c")).alias("median"),
        )
    if method == "percentile":
        aggs = [
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col(value)).alias("mean"),
            exact_median(value).alias("median"),
        ] + [F.avg(c).alias(name) for name, c in extras.items()]
        return rows.groupBy(*keys).agg(*aggs)
    if method != "histogram":
        raise ValueError(f"unknown median method {method!r}")

    dec = SUM_TYPE
    hist_aggs = [(F.sum(weight) if weight else F.count(F.lit(1))).alias("_c")]
    for i, c in enumerate(extras.values()):
        hist_aggs += [F.sum(c.cast(dec)).alias(f"_xs{i}"), F.count(c).alias(f"_xc{i}")]
    hist = rows.groupBy(*keys, F.col(value).cast("long").alias("_v")).agg(*hist_aggs)
    if weight:
        hist = hist.where("_c > 0")
    hist = hist.withColumn("_b", F.shiftright("_v", bucket_bits))
    extra_cols = [f"_x{k}{i}" for i in range(len(extras)) for k in ("s", "c")]

    # Slim branch: bucket totals and, per group, where each bucket starts in rank order.
    bucket_aggs = [F.sum("_c").alias("_bc"), F.sum(F.col("_v").cast(dec) * F.col("_c")).alias("_bs")]
    bucket_aggs += [F.sum(c).alias(f"_b{c[1:]}") for c in extra_cols]
    slim = hist.groupBy(*keys, "_b").agg(*bucket_aggs)
    whole = Window.partitionBy(*keys)
    totals = {"_s": F.sum("_bs").over(whole)} | {f"_t{c[1:]}": F.sum(f"_b{c[1:]}").over(whole) for c in extra_cols}
    targets = middle_buckets(slim, keys, totals)

    # Value branch: the histogram rows of just the target buckets (at most two per group, so at
    # most 2 * 2**bucket_bits values), collected per group and walked in value order. Carrying
    # the extra sums keeps the histogram identical in both branches, so Spark reuses its
    # shuffle instead of scanning the input twice. Null-safe keys stop Spark from inferring an
    # IS NOT NULL filter that would make the two branches differ.
    fine = null_safe_join(hist.select(*keys, "_b", "_v", "_c", *extra_cols), targets, [*keys, "_b"])
    picked = middle_values(fine, keys, list(totals))
    out = [
        *keys,
        F.col("_n").cast("long").alias("n"),
        (F.col("_s").cast("double") / F.col("_n")).alias("mean"),
        "median",
    ]
    for i, name in enumerate(extras):
        out.append(
            F.when(F.col(f"_txc{i}") > 0, F.col(f"_txs{i}").cast("double") / F.col(f"_txc{i}")).alias(name)
        )
    return picked.select(*out)


def whole_median(df: DataFrame, value: str, *, method: str | None = None) -> DataFrame:
    """One row: ``n`` and exact ``median`` of ``value`` over all rows (NULL median when empty)."""
    stats = group_stats(df.withColumn("_all", F.lit(1)), ["_all"], value, method=method)
    one = df.sparkSession.range(1).select(F.lit(1).alias("_all"))
    return one.join(stats, "_all", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean", "median"
    )
