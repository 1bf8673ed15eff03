"""Answers from stored summaries stay within their bounds of the exact ones."""

from __future__ import annotations

import bisect
from collections import defaultdict

from panelkit import catalog


def test_every_span_is_within_its_bounds(spark, medium):
    rows = defaultdict(lambda: defaultdict(list))
    for r in catalog.backfilled_panel(spark, medium).select("region", "year", "iso_code", "carbon_intensity").toLocalIterator():
        rows[r["region"]][r["year"]].append((r["carbon_intensity"], r["iso_code"]))
    got = {(r["region"], r["first_year"], r["last_year"]): r for r in catalog.stored_sketches(spark, medium).collect()}
    assert len(got) == sum(len(years) * (len(years) + 1) // 2 for years in rows.values())
    for region, years in rows.items():
        for first in sorted(years)[::9]:
            values, codes = [], set()
            for last in sorted(year for year in years if year >= first):
                values = sorted(values + [value for value, _ in years[last]])
                codes |= {code for _, code in years[last]}
                found, n = got[region, first, last], len(values)
                assert found["rows"] == n
                assert abs(found["approx_countries"] - len(codes)) <= (0.1 * len(codes) if len(codes) > 10 else 0)
                value = found["approx_median_intensity"]
                low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
                assert low <= high and low - 0.02 * n - 1 <= n / 2 <= high + 0.02 * n + 1
