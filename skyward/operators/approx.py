"""Approximate dominance counts with a deterministic error bound, and approximate axis quantiles.

Every coordinate is replaced by a coarse bucket of its group: ``floor(r * K / n)``, where ``r`` is the
number of data rows of the group with a smaller value on that axis, ``n`` the group's data rows and
``K = ceil(dims / eps)``. Buckets preserve order, so no dominator is lost; a data row lands in the
query's bucket with a smaller value only when fewer than ``n / K`` rows lie between them. Counting on
buckets therefore overcounts by less than ``eps * n`` in total, and groups with fewer than
``K / 2`` rows are exact. With at most ``K`` buckets per axis the cells stay shallow, so the count
expands each point far less than the exact one does on wide domains.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyward.functions.predicates import complete_rows
from skyward.operators.count import dominance_count
from skyward.plans.windows import running_sum
from skyward.session import materialize

DEFAULT_EPS = 0.01


def _bucketed(values: DataFrame, G: list[str], axis: str, K: int) -> DataFrame:
    """``(G, axis, _q<axis>)``: the coarse bucket of every value, from data weights ``_dw``."""
    per_value = values.groupBy(*G, axis).agg(F.sum("_dw").alias("_dw"))
    below = running_sum(per_value, [axis], "_dw", G, out="_below")
    sizes = per_value.groupBy(*G).agg(F.sum("_dw").alias("_n"))
    return below.join(sizes, on=G, how="inner").select(
        *G, axis,
        F.when(F.col("_n") > 0, F.floor(F.col("_below") * F.lit(K) / F.col("_n"))).otherwise(F.lit(0)).cast("long").alias(f"_q{axis}"),
    )


def approx_dominance_count(
    queries: DataFrame,
    coords: Sequence[str],
    data: DataFrame | None = None,
    *,
    group_by: Sequence[str] = (),
    eps: float = DEFAULT_EPS,
    out: str = "est_count",
) -> DataFrame:
    """Estimates, for every complete query row, the number of data rows of its group that dominate
    it (``pareto``), within ``eps`` times the group's number of data rows."""
    coords, G = list(coords), list(group_by)
    K = math.ceil(len(coords) / eps)
    q_rows = complete_rows(queries, coords)
    d_rows = q_rows if data is None else complete_rows(data, coords)
    # Every distinct point once, with the numbers of its data rows and of its query rows.
    one = F.lit(1).cast("long")
    rows = d_rows.select(*G, *coords, one.alias("_dw"), F.lit(int(data is None)).alias("_asked"))
    if data is not None:
        rows = rows.unionByName(q_rows.select(*G, *coords, (one - 1).alias("_dw"), F.lit(1).alias("_asked")))
    points = materialize(rows.groupBy(*G, *coords).agg(F.sum("_dw").alias("_dw"), F.max("_asked").alias("_asked")), "approx-points")
    placed = points
    for a in coords:
        placed = placed.join(_bucketed(points.select(*G, a, "_dw"), G, a, K), on=[*G, a], how="inner")
    placed = materialize(placed, "approx-buckets")
    qcols = [f"_q{a}" for a in coords]
    # Weak count on buckets: data points carry their row counts as weights.
    data_b = placed.where("_dw > 0").select(*G, *qcols, "_dw")
    weak = dominance_count(placed.where("_asked = 1"), qcols, data_b, group_by=G, mode="weak", out="_weak", data_weight="_dw")
    est = weak.select(*G, *coords, (F.col("_weak") - F.col("_dw")).cast("long").alias("_est"))
    cond = [F.col(g).eqNullSafe(F.col(f"__e{g}")) for g in G] + [F.col(c) == F.col(f"__e{c}") for c in coords]
    keyed = est.select(*[F.col(k).alias(f"__e{k}") for k in [*G, *coords]], "_est")
    return q_rows.join(keyed, on=cond, how="inner").select(*queries.columns, F.col("_est").alias(out))


def approx_quantiles(df: DataFrame, group_by: Sequence[str], value: str, probabilities: Sequence[float]) -> DataFrame:
    """``(group..., p, value)``: per group the least value with at least a share ``p`` of the rows at or below
    it. Values are compared in their own type, so 64-bit integers stay exact; nulls are left out."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_sum(counts, [value], "_n", group_by, out="_upto", inclusive=True)
    sizes = upto.groupBy(*group_by).agg(F.max("_upto").alias("_all"))
    ps = F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("p")
    wanted = sizes.select(*group_by, "_all", ps)
    return upto.join(wanted, list(group_by)).filter(F.col("_upto") >= F.col("p") * F.col("_all")).groupBy(*group_by, "p").agg(F.min(value).alias("value"))
