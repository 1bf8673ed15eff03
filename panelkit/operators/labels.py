"""Group labels: which region each code belongs to, and giving every row of a code that label.

Labels are sparse in delivered data (only some rows carry one), so the label of a code is taken
from any of its labelled rows. A code labelled in two ways belongs to both groups; a code never
labelled belongs to none and drops out of anything built on the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.spec import CARBON_PANEL, Panel


def labelled(df: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Rows whose group is not exactly the panel's unknown-group value."""
    return df.where(F.col(panel.group) != F.lit(panel.unknown_group))


def attribute_lookup(silver: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Distinct ``(key, group)`` pairs among labelled rows; texts compare exactly.

    ``distinct`` is an aggregate, so each task deduplicates its own rows before the shuffle and a
    heavily repeated code costs one row per task, not one per line.
    """
    return labelled(silver, panel).select(panel.key, panel.group).distinct()


def backfill_attribute(
    silver: DataFrame, lookup: DataFrame, panel: Panel = CARBON_PANEL
) -> DataFrame:
    """Each silver row once per lookup entry of its key, carrying that entry's group.

    An inner equi-join on the key: unlabelled codes vanish and a code with two labels doubles
    its rows. The join has no hint; the lookup grows with the number of codes, so the planner
    broadcasts it only while its measured size is under the broadcast threshold and otherwise
    shuffles both sides (adaptive execution splits a skewed key's partition).
    """
    columns = silver.columns
    return silver.drop(panel.group).join(lookup, panel.key, "inner").select(*columns)


def conflicting_labels(silver: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Codes with two or more distinct labels: ``(key, labels, n_labels)``, labels sorted."""
    return (
        attribute_lookup(silver, panel)
        .groupBy(panel.key)
        .agg(
            F.sort_array(F.collect_list(panel.group)).alias("labels"),
            F.count(F.lit(1)).alias("n_labels"),
        )
        .where(F.col("n_labels") >= 2)
    )


def unlabelled_keys(silver: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Codes none of whose rows carries a label: ``(key, silver_rows)``."""
    is_labelled = (F.col(panel.group) != F.lit(panel.unknown_group)).cast("int")
    return (
        silver.groupBy(panel.key)
        .agg(F.count(F.lit(1)).alias("silver_rows"), F.max(is_labelled).alias("_labelled"))
        .where(F.col("_labelled") == 0)
        .drop("_labelled")
    )
