"""panelkit: Spark-native processing of an annual panel of measures per area.

Delivered CSV lines are landed as bronze, cleaned and typed into the silver panel, labelled with
their group and aggregated into gold tables, then reported on: leaders, change between periods,
counter-trend entities, percentiles, base-100 indices and the decoupling of GDP growth from
carbon intensity. Every step is a DataFrame operator planned by Spark.
"""

from panelkit.spec import CARBON_PANEL, CARBON_RULES, CleaningRules, Measure, Panel

__all__ = ["CARBON_PANEL", "CARBON_RULES", "CleaningRules", "Measure", "Panel"]
