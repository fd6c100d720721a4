"""Coloring and sizing of nodes and edges.

Legends and ranges are computed over the full graph and then applied to any
view, so a node keeps its color and size while the view is filtered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineagekit.operators.graph import DEFAULT_COLOR, DEFAULT_EDGE_WIDTH, DEFAULT_NODE_SIZE

# Kelly's 1965 colors of maximum contrast, in legend order (slot 1 first).
KELLY_PALETTE = (
    "#FFB300", "#803E75", "#FF6800", "#A6BDD7", "#C10020", "#CEA262", "#817066",
    "#007D34", "#F6768E", "#00538A", "#FF7A5C", "#53377A", "#FF8E00", "#B32851",
    "#F4C800", "#7F180D", "#93AA00", "#593315", "#F13A13", "#232C16",
)

# Node sizes run from the default size up by this span; edge widths from 0 up to it.
SIZE_SPAN = 20.0


class LegendTooLarge(ValueError):
    """Raised when a column has more distinct values than the palette has colors."""


def legend(df: DataFrame, value_col: str, order_by: str | None = None,
           palette=KELLY_PALETTE) -> DataFrame:
    """One row per distinct value (null is a value): value, rank, color.

    Values are ranked by the minimum of `order_by` over their rows (their first
    appearance), ties and the no-order case by value in code-point order with
    null last. The distinct values are aggregated map-side; at most
    len(palette) + 1 rows ever reach the driver-side size check and the single
    ordering window, so the legend's cost does not grow with the table.
    """
    value = F.col(f"`{value_col}`").cast("string")
    grouped = df.groupBy(value.alias("value"))
    if order_by:
        slots = grouped.agg(F.min(F.col(f"`{order_by}`")).alias("_first"))
        order = [F.col("_first").asc_nulls_last(), F.col("value").asc_nulls_last()]
    else:
        slots = grouped.agg(F.lit(0).alias("_first"))
        order = [F.col("value").asc_nulls_last()]
    n = slots.limit(len(palette) + 1).count()
    if n > len(palette):
        raise LegendTooLarge(
            f"column {value_col!r} has more than {len(palette)} distinct values; "
            "the palette cannot color it")
    colors = F.array(*[F.lit(c) for c in palette])
    rank = F.row_number().over(Window.orderBy(*order))
    return (slots.withColumn("rank", rank.cast("int"))
            .select("value", "rank", F.element_at(colors, F.col("rank")).alias("color")))


def apply_legend(df: DataFrame, value_col: str, table: DataFrame, out_col: str = "color") -> DataFrame:
    """Give every row the color of its value's slot; the legend is small and broadcast."""
    lg = F.broadcast(table.select(F.col("value").alias("_lv"), F.col("color").alias("_lc")))
    value = F.col(f"`{value_col}`").cast("string")
    return (df.join(lg, value.eqNullSafe(F.col("_lv")), "left")
            .withColumn(out_col, F.col("_lc")).drop("_lv", "_lc"))


def color_by(df: DataFrame, value_col: str | None, order_by: str | None = None,
             full: DataFrame | None = None, palette=KELLY_PALETTE) -> DataFrame:
    """Color `df` by a column, with the legend built over `full` (default: `df`).

    `value_col=None` (the user chose no attribute) resets every row to the default color.
    """
    if value_col is None or value_col == "None":
        return df.withColumn("color", F.lit(DEFAULT_COLOR))
    table = legend(full if full is not None else df, value_col, order_by, palette)
    return apply_legend(df, value_col, table)


def value_range(df: DataFrame, value_col: str) -> DataFrame:
    """One-row table of the minimum and maximum, ignoring null and NaN."""
    v = F.nanvl(F.col(f"`{value_col}`").cast("double"), F.lit(None).cast("double"))
    return df.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))


def _scaled(value_col: str, full: DataFrame) -> Column:
    """(x - lo) / (hi - lo) with lo and hi of `full`, null when x is null or NaN or hi = lo.

    lo and hi are scalar subqueries: Catalyst computes the one-row aggregate once
    (merging the two into one scan) and uses the values as constants, so the
    styled table is neither joined nor shuffled.
    """
    rng = value_range(full, value_col)
    lo, hi = rng.select("_lo").scalar(), rng.select("_hi").scalar()
    v = F.nanvl(F.col(f"`{value_col}`").cast("double"), F.lit(None).cast("double"))
    return F.try_divide(v - lo, hi - lo)


def size_nodes(df: DataFrame, value_col: str | None, full: DataFrame | None = None) -> DataFrame:
    """size = 7 + 20 * (x - lo) / (hi - lo) over the full graph's range.

    Null or NaN values and a constant column give the default size 7. Sizing
    always starts from the default, so applying it twice changes nothing.
    """
    if value_col is None or value_col == "None":
        return df.withColumn("size", F.lit(DEFAULT_NODE_SIZE))
    frac = _scaled(value_col, full if full is not None else df)
    return df.withColumn("size", F.coalesce(F.lit(DEFAULT_NODE_SIZE) + F.lit(SIZE_SPAN) * frac,
                                            F.lit(DEFAULT_NODE_SIZE)))


def size_edges(df: DataFrame, value_col: str | None, full: DataFrame | None = None) -> DataFrame:
    """width = 20 * (x - lo) / (hi - lo), no offset; null or a constant column gives 1."""
    if value_col is None or value_col == "None":
        return df.withColumn("width", F.lit(DEFAULT_EDGE_WIDTH))
    frac = _scaled(value_col, full if full is not None else df)
    return df.withColumn("width", F.coalesce(F.lit(SIZE_SPAN) * frac, F.lit(DEFAULT_EDGE_WIDTH)))


def restrict_to_view(styled: DataFrame, view: DataFrame, keys) -> DataFrame:
    """Rows styled over the full graph, kept only where their keys are in the view."""
    keys = list(keys)
    return styled.join(view.select(*keys).distinct(), keys, "left_semi")
