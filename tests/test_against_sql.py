"""Each query against its expected-result SQL run by DuckDB on the same landed tables.

Runs on the sf0.01 tables and on the small table set with nulls, repeated rows and repeated
keys. Floats compare within a relative tolerance (summation order differs between engines).
"""

from __future__ import annotations

import pytest

from panelkit import catalog, expected_sql as ref
from tests.conftest import assert_same_rows, duck, spark_rows

CASES = {
    "region_lookup": ref.REGION_LOOKUP,
    "backfilled_panel": ref.BACKFILLED_PANEL,
    "build_country_gold_rows": ref.BUILD_COUNTRY_GOLD,
    "build_region_gold_rows": ref.BUILD_REGION_GOLD,
    "silver_year_range": ref.SILVER_YEAR_RANGE,
    "silver_profile": ref.SILVER_PROFILE,
    "layer_preview": ref.LAYER_PREVIEW,
    "quarantine_rejected_rows": ref.QUARANTINE_REJECTED_ROWS,
    "region_leaders": ref.REGION_LEADERS,
    "region_leaders_all_years": ref.REGION_LEADERS_ALL_YEARS,
    "region_change": ref.REGION_CHANGE,
    "region_coverage": ref.REGION_COVERAGE,
    "counter_trend_countries": ref.COUNTER_TREND_COUNTRIES,
    "counter_trend_in_improving_regions": ref.COUNTER_TREND_IN_IMPROVING_REGIONS,
    "region_decoupling": ref.REGION_DECOUPLING,
    "entity_decoupling": ref.ENTITY_DECOUPLING,
    "region_decoupled_share": ref.REGION_DECOUPLED_SHARE,
    "entity_change": ref.ENTITY_CHANGE,
    "year_kpis": ref.YEAR_KPIS,
    "year_p95_intensity": ref.YEAR_P95_INTENSITY,
    "map_values": ref.MAP_VALUES,
    "top10_intensity_by_year": ref.TOP10_INTENSITY_BY_YEAR,
    "region_trend_lines": ref.REGION_TREND_LINES,
    "region_paired_series": ref.REGION_PAIRED_SERIES,
    "region_base100_index": ref.REGION_BASE100_INDEX,
    "entity_trajectories": ref.ENTITY_TRAJECTORIES,
    "available_years": ref.AVAILABLE_YEARS,
    "available_regions": ref.AVAILABLE_REGIONS,
    "conflicting_region_labels": ref.CONFLICTING_REGION_LABELS,
    "unlabelled_codes": ref.UNLABELLED_CODES,
    "entity_coverage": ref.ENTITY_COVERAGE,
    "panel_repeats": ref.PANEL_REPEATS,
    "decade_means": ref.DECADE_MEANS,
    "invalid_codes": ref.INVALID_CODES,
    "efficiency_ranking": ref.EFFICIENCY_RANKING,
    "year_over_year_change": ref.YEAR_OVER_YEAR_CHANGE,
    "entity_vs_region_gap": ref.ENTITY_VS_REGION_GAP,
    "entity_base100_index": ref.ENTITY_BASE100_INDEX,
    "entity_intensity_trend": ref.ENTITY_INTENSITY_TREND,
    "duplicate_raw_lines": ref.DUPLICATE_RAW_LINES,
    "validate_release_files": ref.VALIDATE_RELEASE_FILES,
    "release_lateness": ref.RELEASE_LATENESS,
    "daily_landing_volume_batch": ref.DAILY_LANDING_VOLUME,
    "current_panel": ref.CURRENT_PANEL,
    "current_country_gold": ref.CURRENT_COUNTRY_GOLD,
    "current_region_gold": ref.CURRENT_REGION_GOLD,
    "revision_summary": ref.REVISION_SUMMARY,
    "release_change_counts": ref.RELEASE_CHANGE_COUNTS,
    "quarantine_reason_counts": ref.QUARANTINE_REASON_COUNTS,
    "year_over_year_decoupling": ref.YEAR_OVER_YEAR_DECOUPLING,
    "region_year_over_year_change": ref.REGION_YEAR_OVER_YEAR_CHANGE,
    "region_decade_change": ref.REGION_DECADE_CHANGE,
    "entity_decade_means": ref.ENTITY_DECADE_MEANS,
    "region_p95_intensity": ref.REGION_P95_INTENSITY,
    "build_emissions_gold": ref.BUILD_EMISSIONS_GOLD,
    "build_region_emissions_gold": ref.BUILD_REGION_EMISSIONS_GOLD,
    "footprint_decoupling": ref.FOOTPRINT_DECOUPLING,
    "emissions_drivers": ref.EMISSIONS_DRIVERS,
    "build_area_dimension": ref.BUILD_AREA_DIMENSION,
    "region_label_history": ref.REGION_LABEL_HISTORY,
    "region_means_by_vintage": ref.REGION_MEANS_BY_VINTAGE,
    "withdraw_release": ref.WITHDRAW_RELEASE,
    "gdp_intensity_elasticity": ref.GDP_INTENSITY_ELASTICITY,
    "gap_filled_panel": ref.GAP_FILLED_PANEL,
    "trend_breaks": ref.TREND_BREAKS,
    "robust_trends": ref.ROBUST_TRENDS,
    "regional_inequality": ref.REGIONAL_INEQUALITY,
    "build_clean_emissions": ref.BUILD_CLEAN_EMISSIONS,
    "reconciled_emissions": ref.RECONCILED_EMISSIONS,
    "income_curve": ref.INCOME_CURVE,
    "codes_for_unnamed_rows": ref.CODES_FOR_UNNAMED_ROWS,
}

ORDERED = {"available_years", "available_regions", "layer_preview"}


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(catalog, name)(spark, root)
    expected_rel = duck(root).execute(CASES[name])
    expected_cols = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    assert df.columns == expected_cols
    tol = 1e-6 if name in ("entity_intensity_trend", "income_curve") else 1e-9
    assert_same_rows(spark_rows(df), expected, rel=tol, abs_tol=tol, ordered=name in ORDERED)
