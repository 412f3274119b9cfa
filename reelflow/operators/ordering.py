"""Global order on distributed tables: row indexes, running sums and ranks within groups.

A window without a partition key sends a whole table to one task.  These
helpers get the same answers from a distributed sort instead: the sorted
table is checkpointed so every pass sees the same partitions, each partition
is counted (or summed) on its own, and the small table of per-partition
totals gives every partition its starting offset.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_global_index(df: DataFrame, order: list[Column], name: str = "_idx") -> DataFrame:
    """Add a 0-based index following ``order`` over the whole table.

    The sorted table is checkpointed (reliable checkpoint in the shared
    folder) so that both passes see the same partitions; per-partition row
    counts (one row per partition) give each partition's offset.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local)
            .drop("_pid", "_mid", "_off"))


def with_exclusive_prefix_sums(df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """Add ``{c}_before``: the sum of ``c`` over all rows earlier in ``order`` (a global running sum).

    Sorted rows are checkpointed; a window within each partition gives its
    local running sums, and per-partition totals (one row per partition) give
    every partition its starting offsets.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    totals = sorted_df.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    w = Window.orderBy("_pid")
    offsets = totals.select("_pid", *[(F.sum(f"_t_{c}").over(w) - F.col(f"_t_{c}")).alias(f"_o_{c}")
                                      for c in columns])

    earlier = Window.partitionBy("_pid").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    with_local = sorted_df.withColumn("_row", F.monotonically_increasing_id()).withColumns(
        {f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("long") for c in columns}).drop("_row")
    joined = with_local.join(F.broadcast(offsets), "_pid")
    for c in columns:
        joined = joined.withColumn(f"{c}_before", F.col(f"{c}_before") + F.col(f"_o_{c}"))
    return joined.drop("_pid", *[f"_o_{c}" for c in columns])


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank of each row within its ``group`` by ``order`` (ties broken by the order given).

    One global sort by (group, order) gives every row an index; the first
    index of each group (one row per group) turns it into a rank.
    """
    indexed = with_global_index(df, [F.col(group)] + list(order), "_gidx")
    starts = indexed.groupBy(group).agg(F.min("_gidx").alias("_start"))
    return (indexed.join(F.broadcast(starts), group)
            .withColumn(name, (F.col("_gidx") - F.col("_start") + 1).cast("int"))
            .drop("_gidx", "_start"))


# Values of a group are cut into cells this many to a unit of asinh(value), about 1% of a large value each.
_CELLS = 100


def exact_percentiles(df: DataFrame, keys: list[str], value: Column, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics) of ``value`` per ``keys``.

    Returns one row per group with a column per entry of ``probs``.  Null
    and NaN values are skipped, and so are groups with a null key.  Equal values are counted first, then each
    group is cut into cells of neighbouring values.  Cell totals tell which
    cells hold the order statistics wanted, and only those cells are sorted,
    so no task holds a whole group however large it is.
    """
    key_cols = list(keys) if keys else ["_all"]
    base = df if keys else df.withColumn("_all", F.lit(0))
    counts = (base.select(*key_cols, value.cast("double").alias("_v"))
              .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
              .withColumn("_cell", F.floor(F.signum("_v") * F.asinh(F.abs("_v")) * _CELLS))
              .groupBy(*key_cols, "_cell", "_v").agg(F.count("_v").alias("_n")))
    group = Window.partitionBy(*key_cols)
    place = {name: (F.col("_total") - 1) * p for name, p in probs.items()}  # 0-based, may fall between two values

    def holds(index: Column) -> Column:
        return (index >= F.col("_before")) & (index < F.col("_before") + F.col("_n"))

    wanted = [edge(x) for x in place.values() for edge in (F.floor, F.ceil)]
    cells = (counts.groupBy(*key_cols, "_cell").agg(F.sum("_n").alias("_n"))
             .withColumns({"_total": F.sum("_n").over(group),
                           "_before": F.sum("_n").over(group.orderBy("_cell")) - F.col("_n")})
             .where(reduce(or_, map(holds, wanted)))
             .select(*key_cols, "_cell", "_total", F.col("_before").alias("_start")))
    within = Window.partitionBy(*key_cols, "_cell").orderBy("_v")
    placed = counts.join(cells, [*key_cols, "_cell"]).withColumn(
        "_before", F.col("_start") + F.sum("_n").over(within) - F.col("_n"))
    picked = placed.groupBy(*key_cols, "_total").agg(*[
        F.max(F.when(holds(edge(x)), F.col("_v"))).alias(f"_{side}_{name}")
        for name, x in place.items() for side, edge in (("lo", F.floor), ("hi", F.ceil))])
    part = {name: x - F.floor(x) for name, x in place.items()}
    return picked.select(*keys, *[
        (F.col(f"_lo_{name}") * (1 - part[name]) + F.col(f"_hi_{name}") * part[name]).alias(name) for name in probs])
