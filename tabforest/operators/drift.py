"""How far the values of groups of rows are distributed unlike those of reference rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforest.operators.profile import cumulated_counts
from tabforest.session import checkpoint_root


def _value_counts(rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), (F.col(name) + 0.0).alias("value"))
                                for i, name in enumerate(columns)])).alias("cell")
    return rows.select(*by, cells).groupBy(*by, "cell.pos", "cell.value").agg(F.count("*").alias("c"))


def distribution_distances(rows: DataFrame, reference: DataFrame, group: str,
                           columns: Sequence[str]) -> DataFrame:
    """Per group and column the greatest gap between the two cumulative distributions.

    This is the two-sample Kolmogorov-Smirnov distance, from 0 to 1, computed
    exactly; null without reference rows.  Values must be finite.  Returns
    ``group``, ``pos`` (the column's place), ``n_rows`` and ``distance``;
    groups without rows are not returned.

    Between two neighbouring values of a group only the reference grows, so
    the gap is greatest at one of the group's values or just before it.
    Values are counted first and then summed up within ranges of values, so
    neither a large group nor a whole column is sorted in one task.
    """
    checkpoint_root(rows.sparkSession)
    own = _value_counts(rows, columns, [group]).checkpoint()
    known = _value_counts(reference, columns).checkpoint()
    grid = (known.union(own.select("pos", "value", F.lit(0).cast("long")))
            .groupBy("pos", "value").agg(F.sum("c").alias("c")).checkpoint())
    totals = grid.groupBy("pos").agg(F.sum("c").alias("total"))  # one row a column
    grid = (cumulated_counts(grid).join(F.broadcast(totals), "pos")
            .select("pos", "value", "range", (F.col("upto") / F.nullif("total", F.lit(0))).alias("share_upto"),
                    ((F.col("upto") - F.col("c")) / F.nullif("total", F.lit(0))).alias("share_below")))
    placed = own.join(grid, ["pos", "value"])

    every = Window.partitionBy(group, "pos")
    earlier = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy(group, "pos", "range").agg(F.sum("c").alias("held"))
              .select(F.col(group).alias("group_"), F.col("pos").alias("pos_"), F.col("range").alias("range_"),
                      F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
                      F.sum("held").over(every).alias("n_rows")))
    within = Window.partitionBy(group, "pos", "range").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same = (F.col(group).eqNullSafe(F.col("group_")) & (F.col("pos") == F.col("pos_"))
            & (F.col("range") == F.col("range_")))
    upto = F.col("before") + F.col("within")
    gap = F.greatest(F.abs(upto / F.col("n_rows") - F.col("share_upto")),
                     F.abs((upto - F.col("c")) / F.col("n_rows") - F.col("share_below")))
    return (placed.withColumn("within", F.sum("c").over(within)).join(ranges, same)
            .groupBy(group, "pos").agg(F.first("n_rows").alias("n_rows"), F.max(gap).alias("distance")))
