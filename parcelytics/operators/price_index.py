"""A price index that a changing mix of sales does not move."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelytics.functions.stats import group_stats
from parcelytics.operators.filters import apply_quality, valid_price

KEYS = ["prefecture_code", "transaction_year"]


def quality_adjusted_index(sales: DataFrame, flags: DataFrame, min_sales: int = 500) -> DataFrame:
    """Yearly condominium price index of each prefecture, adjusted for size, age and municipality.

    Each prefecture with at least ``min_sales`` sales gets a least-squares fit of the logarithm of
    the price per m² on effects of its municipalities and years, the logarithm of the area, and
    the age and its square. The index follows the year effects, 100 in the earliest year; it is
    NULL where the sales don't determine a year's difference from that. ``median_index`` is the
    plain median price on the same base.

    Spark adds up the products of all variables for each municipality and year. The equations are
    solved from those sums, whose number depends on geography and calendar alone.
    """
    used = apply_quality(
        sales.where(
            (F.col("property_type_id") == 1) & F.col("municipality_code").isNotNull() & F.col("building_year").isNotNull()
            & (F.col("area_m2") > 0) & valid_price()),
        flags)
    # Shifted and scaled, which changes no year effect and keeps the sums' digits.
    age = (F.col("transaction_year") - F.col("building_year") - 20) / 20
    variables = {"area": F.log(F.col("area_m2").cast("double")) - 4, "age": age, "age2": age * age, "price": F.log(F.col("unit_price").cast("double")) - 13}
    names = [*variables]
    products = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = used.select(*KEYS, "municipality_code", *[c.alias(name) for name, c in variables.items()]).groupBy(*KEYS, "municipality_code").agg(
        F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(name).alias(name) for name in names], *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in products])

    def fit(table: pa.Table) -> pa.Table:
        cells = table.to_pandas()
        if cells["n"].sum() < min_sales:
            return pa.table({"prefecture_code": pa.array([], pa.string()), "transaction_year": pa.array([], pa.int32()), "effect": pa.array([], pa.float64())})
        years = np.sort(cells["transaction_year"].unique())
        at = np.searchsorted(years, cells["transaction_year"])
        size = len(years) + len(names)
        # Sums of all products: a variable for each year, then the others, the price last.
        total = np.zeros((size, size))
        np.add.at(total, (at, at), cells["n"])
        for i, a in enumerate(names, len(years)):
            np.add.at(total, (at, i), cells[a])
        for a, b in products:
            total[len(years) + names.index(a), len(years) + names.index(b)] = cells[f"{a}_{b}"].sum()
        total = np.triu(total) + np.triu(total, 1).T
        # Municipality effects drop out when every variable is taken from its mean in the municipality.
        for _, own in cells.groupby("municipality_code"):
            sums_here = np.append(np.zeros(len(years)), own[names].sum())
            np.add.at(sums_here, np.searchsorted(years, own["transaction_year"]), own["n"])
            total -= np.outer(sums_here, sums_here) / own["n"].sum()
        left, right = total[:-1, :-1], total[:-1, -1]
        scale = np.sqrt(np.maximum(np.diag(left), 1e-9))
        values, axes = np.linalg.eigh(left / np.outer(scale, scale))
        determined = values > 1e-10 * values.max(initial=1.0)
        kept = axes[:, determined]
        solution = kept @ ((kept.T @ (right / scale)) / values[determined]) / scale
        effects = []
        for i in range(len(years)):
            difference = np.zeros(size - 1)
            difference[i] += 1
            difference[0] -= 1
            wanted = difference / scale
            known = np.linalg.norm(wanted - kept @ (kept.T @ wanted)) <= 1e-6 * np.linalg.norm(wanted)
            effects.append(float(difference @ solution) if known else None)
        return pa.table({
            "prefecture_code": pa.array([cells["prefecture_code"].iloc[0]] * len(years), pa.string()),
            "transaction_year": pa.array(years.tolist(), pa.int32()), "effect": pa.array(effects, pa.float64())})

    effects = sums.groupBy("prefecture_code").applyInArrow(fit, "prefecture_code string, transaction_year int, effect double")
    medians = group_stats(used, KEYS)
    base = medians.groupBy("prefecture_code").agg(F.min_by("median", "transaction_year").alias("_base"))
    return effects.join(medians, KEYS).join(base, "prefecture_code").select(
        *KEYS, "n", (100 * F.exp("effect")).alias("adjusted_index"), (100 * F.col("median") / F.col("_base")).alias("median_index")).orderBy(*KEYS)
