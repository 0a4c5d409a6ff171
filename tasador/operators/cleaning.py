"""Null repair, row filters and outlier removal.

Group statistics (modes, null shares, fences) are computed with ``groupBy`` and joined
back, never with a window over the group: a group can be a large share of the table,
and aggregation with map-side combine keeps that spread over many tasks.  The lookup
tables have one row per group; adaptive execution broadcasts them when they turn out
small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.quantiles import iqr_fences


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; keeps the left key columns."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right
    renamed = {k: f"_rk_{k}" for k in keys}
    r = r.withColumnsRenamed(renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*renamed.values())


def group_mode(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None,
               where: Column | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per group, ties to the smallest value.

    Two aggregations: count per (group, value), then pick per group.  Both combine
    map-side, so a hot group never lands whole in one task.
    """
    keys = list(keys)
    src = df if where is None else df.where(where)
    counts = (src.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))
    pick = F.min_by(F.col(value), F.struct(-F.col("_cnt"), F.col(value)))
    if keys:
        return counts.groupBy(*keys).agg(pick.alias(name or f"{value}_mode"))
    return counts.agg(pick.alias(name or f"{value}_mode"))


def fill_from_group_modes(df: DataFrame, column: str, levels: Sequence[Sequence[str]],
                          default=None, stats_rows: Column | None = None) -> DataFrame:
    """Fill nulls of ``column`` level by level from group modes.

    Each level's modes are computed on the table as filled by the previous levels,
    restricted to ``stats_rows`` (e.g. training rows).  Rows whose keys at a level are
    null skip that level.  Finally the remaining nulls take ``default``.
    """
    out = df
    for i, keys in enumerate(levels):
        keys = list(keys)
        mode_col = f"_mode{i}_{column}"
        modes = group_mode(out, keys, column, mode_col, where=stats_rows)
        key_ok = None
        for k in keys:
            c = F.col(k).isNotNull()
            key_ok = c if key_ok is None else key_ok & c
        out = out.join(modes, keys, "left") if keys else out.crossJoin(modes)
        filled = F.coalesce(F.col(column), F.col(mode_col))
        if key_ok is not None:
            filled = F.when(key_ok, filled).otherwise(F.col(column))
        out = out.withColumn(column, filled).drop(mode_col)
    if default is not None:
        out = out.withColumn(column, F.coalesce(F.col(column), F.lit(default)))
    return out


def fill_global_mode(df: DataFrame, columns: Sequence[str],
                     stats_rows: Column | None = None) -> DataFrame:
    """Fill each column's nulls with its most frequent value (ties to the smallest)."""
    out = df
    for c in columns:
        modes = group_mode(out, [], c, f"_gm_{c}", where=stats_rows)
        out = (out.crossJoin(F.broadcast(modes))
               .withColumn(c, F.coalesce(F.col(c), F.col(f"_gm_{c}"))).drop(f"_gm_{c}"))
    return out


def drop_null_rows(df: DataFrame, columns: Sequence[str],
                   only: Column | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns``; with ``only``, just among those rows."""
    any_null = None
    for c in columns:
        x = F.col(c).isNull()
        any_null = x if any_null is None else any_null | x
    if any_null is None:
        return df
    drop = any_null if only is None else (only & any_null)
    return df.where(~F.coalesce(drop, F.lit(False)))


def drop_invalid_area(df: DataFrame, area: str = "metroscubiertos",
                      type_col: str = "tipodepropiedad",
                      land_types: Sequence[str] = ("Terreno", "Terreno comercial", "Lote")
                      ) -> DataFrame:
    """Drop rows with no covered area unless their type is a land type.

    A null type is not a land type, so such rows are dropped too."""
    is_land = F.coalesce(F.col(type_col).isin(list(land_types)), F.lit(False))
    return df.where(F.col(area).isNotNull() | is_land)


def exclude_categories(df: DataFrame, column: str, values: Sequence[str],
                       only: Column | None = None) -> DataFrame:
    """Remove rows whose ``column`` is one of ``values``; null values stay."""
    hit = F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    if only is not None:
        hit = hit & F.coalesce(only, F.lit(False))
    return df.where(~hit)


def unit_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``, null when the quotient is undefined or infinite."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def group_iqr_filter(df: DataFrame, group: str, value: str | Column, *,
                     whisker: float = 1.5, only: Column | None = None,
                     keep_null_group: bool = True, approximate: bool = False,
                     accuracy: int = 10000, fences: DataFrame | None = None,
                     value_name: str = "_fence_value") -> DataFrame:
    """Keep rows whose ``value`` lies inside their group's interquartile fence.

    Fences come from the rows selected by ``only`` (all rows by default) and apply to
    those rows; other rows pass untouched.  Null, NaN or infinite values are dropped
    (among the fenced rows), except that rows with a null group are kept when
    ``keep_null_group``.  Pass precomputed ``fences`` to score new rows with fitted
    fences.  The value is kept in column ``value_name``.
    """
    v = F.col(value) if isinstance(value, str) else value
    x = df.withColumn(value_name, v.cast("double"))
    scope = F.lit(True) if only is None else F.coalesce(only, F.lit(False))
    if fences is None:
        basis = x.where(scope & F.col(group).isNotNull())
        fences = iqr_fences(basis, [group], value_name, whisker, approximate, accuracy)
    f = fences.select(group, F.col("lower").alias("_lower"), F.col("upper").alias("_upper"))
    joined = x.join(f, group, "left")
    inside = (F.col(value_name) >= F.col("_lower")) & (F.col(value_name) <= F.col("_upper"))
    keep = F.coalesce(inside, F.lit(False))
    if keep_null_group:
        keep = keep | F.col(group).isNull()
    return joined.where(~scope | keep).drop("_lower", "_upper")


def null_share_by_group(df: DataFrame, group: str, column: str,
                        stats_rows: Column | None = None,
                        name: str = "null_share") -> DataFrame:
    """Per group, the share of rows whose ``column`` is null."""
    src = df if stats_rows is None else df.where(stats_rows)
    return (src.where(F.col(group).isNotNull()).groupBy(group)
            .agg((F.count_if(F.col(column).isNull()) / F.count(F.lit(1))).alias(name)))


def fill_by_null_share(df: DataFrame, group: str = "tipodepropiedad",
                       covered: str = "metroscubiertos", total: str = "metrostotales",
                       threshold: float = 0.4, stats_rows: Column | None = None,
                       keep_share: bool = False) -> DataFrame:
    """Repair missing areas per group.

    If at least ``threshold`` of a group's rows lack ``covered``, both area nulls become
    0; otherwise each null takes the other area (both read before either is filled).
    Rows whose group has no statistics (unseen in ``stats_rows``) take the second branch;
    rows with a null group are unchanged.
    """
    shares = null_share_by_group(df, group, covered, stats_rows, "null_share")
    x = df.join(shares, group, "left")
    zero = F.coalesce(F.col("null_share") >= F.lit(threshold), F.lit(False))
    has_group = F.col(group).isNotNull()
    new_cov = F.when(zero, F.coalesce(covered, F.lit(0.0))).otherwise(
        F.coalesce(covered, total))
    new_tot = F.when(zero, F.coalesce(total, F.lit(0.0))).otherwise(
        F.coalesce(total, covered))
    x = x.withColumns({
        covered: F.when(has_group, new_cov).otherwise(F.col(covered)),
        total: F.when(has_group, new_tot).otherwise(F.col(total)),
    })
    return x if keep_share else x.drop("null_share")


def habitable_by_group(df: DataFrame, group: str = "tipodepropiedad",
                       columns: Sequence[str] = ("banos", "habitaciones"),
                       name: str = "habitable", weight: Column | None = None) -> DataFrame:
    """Per group: false when null is the most frequent value of every column in
    ``columns`` (a tie favours the value), else true.

    Counts per (group, value) including null, then compares the null count with the
    largest non-null count.  With ``weight`` a row stands for so many rows.
    """
    number = F.count(F.lit(1)) if weight is None else F.sum(weight)
    result = None
    for c in columns:
        counts = df.where(F.col(group).isNotNull()).groupBy(group, c).agg(number.alias("_cnt"))
        per = counts.groupBy(group).agg(
            F.coalesce(F.max(F.when(F.col(c).isNull(), F.col("_cnt"))), F.lit(0)).alias("_nulls"),
            F.coalesce(F.max(F.when(F.col(c).isNotNull(), F.col("_cnt"))), F.lit(0)).alias("_top"))
        per = per.select(group, (F.col("_nulls") > F.col("_top")).alias(f"_nm_{c}"))
        result = per if result is None else result.join(per, group, "full")
    modal_all = None
    for c in columns:
        x = F.coalesce(F.col(f"_nm_{c}"), F.lit(False))
        modal_all = x if modal_all is None else modal_all & x
    return result.select(group, (~modal_all).alias(name))


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls of several columns with constants in one projection."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def repair_total_area(df: DataFrame, covered: str = "metroscubiertos",
                      total: str = "metrostotales") -> DataFrame:
    """Raise the total area to the covered area where it is smaller."""
    return df.withColumn(total, F.when(F.col(total) < F.col(covered), F.col(covered))
                         .otherwise(F.col(total)))
