"""Small stored summaries of each group and period that answer questions about any span of periods.

A summary holds the exact number of rows, a sketch of the different codes and one of the values. Sketches
combine, so a span is answered from the summaries of its periods and never from the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.spec import CARBON_PANEL, Panel

#: 2 ** 13 registers: the number of codes is off by about 1 %, and exact while it is small.
CODE_PRECISION = 13
#: Ranks of values are off by about 0.7 % of the rows.
VALUE_PRECISION = 400


def summaries(rows: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """One summary per group and period; tasks combine their rows before the shuffle."""
    return rows.groupBy(panel.group, panel.period).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(panel.key, CODE_PRECISION).alias("codes"),
        F.kll_sketch_agg_double(panel.intensity, VALUE_PRECISION).alias("intensities"),
    )


def spans(stored: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """For every group and pair of its periods: rows, different codes and median intensity from first to last.

    From each first period on, summaries are added one by one, so a span costs one step more than the one
    before it. The work depends on the number of groups and periods alone.
    """
    starts = stored.select(panel.group, F.col(panel.period).alias("first_year"))
    later = starts.join(stored, panel.group).where(F.col("first_year") <= F.col(panel.period))
    so_far = Window.partitionBy(panel.group, "first_year").orderBy(panel.period)
    return later.select(
        panel.group,
        "first_year",
        F.col(panel.period).alias("last_year"),
        F.sum("rows").over(so_far).alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("codes").over(so_far)).alias("approx_countries"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("intensities").over(so_far), F.lit(0.5)).alias("approx_median_intensity"),
    )
