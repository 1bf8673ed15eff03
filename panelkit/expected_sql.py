"""Expected-result SQL (DuckDB dialect) stating what the queries in :mod:`panelkit.catalog` return.

Each constant is a complete query over the landed tables registered as views named
``area_reports``, ``release_files`` and ``releases``. It is written directly from the
definitions (join every silver row to its labels, then average; windows over whole groups),
not from the Spark plans, so the tests compare two independent formulations. Rounding goes
through decimal text to round halves away from zero like Spark does.
"""

from __future__ import annotations

# The six CSV headers a delivered file must hold, as a DuckDB list literal.
_REQUIRED = (
    "['Entity', 'Code', 'Year', 'Carbon intensity of GDP (kg CO2e per 2021 PPP $)', "
    "'GDP per capita, PPP (constant 2021 international $)', 'World region according to OWID']"
)

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

FILE_HEADERS = f"""
file_headers AS (
  SELECT f.*,
         list_filter({_REQUIRED}, lambda h: NOT list_contains(
             list_transform(regexp_extract_all(f.header_line, '"[^"]*"|[^,"]+'),
                            lambda x: replace(x, '"', '')), h)) AS missing_headers
  FROM release_files f
)"""

PARSED = f"""
{FILE_HEADERS},
parsed AS (
  SELECT a.*,
         fh.file_id IS NOT NULL AND len(fh.missing_headers) = 0 AS accepted,
         CASE WHEN regexp_full_match(trim(a.year), '[0-9]+') THEN TRY_CAST(trim(a.year) AS INTEGER) END AS year_v,
         CASE WHEN regexp_full_match(trim(a.carbon_intensity), '{_DECIMAL}')
                   AND isfinite(TRY_CAST(trim(a.carbon_intensity) AS DOUBLE))
              THEN TRY_CAST(trim(a.carbon_intensity) AS DOUBLE) END AS ci_v,
         CASE WHEN regexp_full_match(trim(a.gdp_per_capita), '{_DECIMAL}')
                   AND isfinite(TRY_CAST(trim(a.gdp_per_capita) AS DOUBLE))
              THEN TRY_CAST(trim(a.gdp_per_capita) AS DOUBLE) END AS gdp_v
  FROM area_reports a LEFT JOIN file_headers fh USING (file_id)
),
classified AS (
  SELECT *,
         CASE WHEN NOT accepted THEN 'rejected_file'
              WHEN code IS NULL THEN 'null_code'
              WHEN year_v IS NULL THEN 'bad_year'
              WHEN year_v < 1960 OR year_v > year(current_date) THEN 'year_out_of_range'
              WHEN ci_v IS NULL THEN 'bad_carbon_intensity'
              WHEN gdp_v IS NULL THEN 'bad_gdp_per_capita' END AS reason
  FROM parsed
)"""

SILVER = f"""
{PARSED},
silver AS (
  SELECT file_id, line_number, entity AS country, code AS iso_code, ci_v AS carbon_intensity,
         gdp_v AS gdp_per_capita, coalesce(world_region, 'Unknown') AS region, notes, year_v AS year
  FROM classified WHERE reason IS NULL
)"""

GOLD = f"""
{SILVER},
lookup AS (SELECT DISTINCT iso_code, region FROM silver WHERE region <> 'Unknown'),
paired AS (
  SELECT s.file_id, s.line_number, s.country, s.iso_code, s.carbon_intensity, s.gdp_per_capita,
         l.region, s.notes, s.year
  FROM silver s JOIN lookup l USING (iso_code)
),
country_gold AS (
  SELECT country, iso_code, region, avg(carbon_intensity) AS avg_carbon_intensity,
         avg(gdp_per_capita) AS avg_gdp_per_capita, year
  FROM paired GROUP BY year, country, iso_code, region
),
region_gold AS (
  SELECT region, avg(carbon_intensity) AS avg_carbon_intensity,
         avg(gdp_per_capita) AS avg_gdp_per_capita, count(DISTINCT iso_code) AS countries_count, year
  FROM paired GROUP BY year, region
)"""


def _round2(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"


BUILD_SILVER = f"WITH {SILVER} SELECT * FROM silver"

QUARANTINE_REJECTED_ROWS = f"""WITH {PARSED}
SELECT file_id, line_number, entity, code, year, carbon_intensity, gdp_per_capita, world_region,
       notes, reason
FROM classified WHERE reason IS NOT NULL"""

REGION_LOOKUP = f"WITH {GOLD} SELECT iso_code, region FROM lookup"

BACKFILLED_PANEL = f"WITH {GOLD} SELECT * FROM paired"

BUILD_COUNTRY_GOLD = f"WITH {GOLD} SELECT * FROM country_gold"

BUILD_REGION_GOLD = f"WITH {GOLD} SELECT * FROM region_gold"

SILVER_YEAR_RANGE = f"WITH {SILVER} SELECT min(year) AS min_year, max(year) AS max_year FROM silver"

SILVER_PROFILE = f"""WITH {SILVER}
SELECT column_name, data_type, (SELECT count(*) FROM silver) AS row_count
FROM (VALUES ('file_id', 'bigint'), ('line_number', 'bigint'), ('country', 'string'),
             ('iso_code', 'string'), ('carbon_intensity', 'double'), ('gdp_per_capita', 'double'),
             ('region', 'string'), ('notes', 'string'), ('year', 'int')) t(column_name, data_type)"""

LAYER_PREVIEW = f"""WITH {SILVER}
SELECT * FROM silver ORDER BY year, iso_code, file_id, line_number LIMIT 10"""

REGION_LEADERS = f"""WITH {GOLD}
SELECT region, country, iso_code, avg_carbon_intensity, avg_gdp_per_capita FROM (
  SELECT *, row_number() OVER (PARTITION BY region
                               ORDER BY avg_carbon_intensity, iso_code, country) AS rn
  FROM country_gold WHERE year = 2023) WHERE rn = 1"""

REGION_LEADERS_ALL_YEARS = f"""WITH {GOLD}
SELECT year, region, country, iso_code, avg_carbon_intensity, avg_gdp_per_capita FROM (
  SELECT *, row_number() OVER (PARTITION BY year, region
                               ORDER BY avg_carbon_intensity, iso_code, country) AS rn
  FROM country_gold) WHERE rn = 1"""

_REGION_ENDPOINTS = """
region_ends AS (
  SELECT region,
         max(CASE WHEN year = 1990 THEN avg_carbon_intensity END) AS i0,
         max(CASE WHEN year = 2023 THEN avg_carbon_intensity END) AS i1,
         max(CASE WHEN year = 1990 THEN avg_gdp_per_capita END) AS g0,
         max(CASE WHEN year = 2023 THEN avg_gdp_per_capita END) AS g1
  FROM region_gold WHERE year IN (1990, 2023) GROUP BY region
),
region_pct AS (
  SELECT region,
         CASE WHEN i0 <> 0 THEN (i0 - i1) / i0 * 100 END AS intensity_reduction_pct,
         CASE WHEN g0 <> 0 THEN (g1 - g0) / g0 * 100 END AS gdp_growth_pct
  FROM region_ends
)"""

_ENTITY_ENDPOINTS = """
entity_ends AS (
  SELECT country, iso_code, region,
         max(CASE WHEN year = 1990 THEN avg_carbon_intensity END) AS i0,
         max(CASE WHEN year = 2023 THEN avg_carbon_intensity END) AS i1,
         max(CASE WHEN year = 1990 THEN avg_gdp_per_capita END) AS g0,
         max(CASE WHEN year = 2023 THEN avg_gdp_per_capita END) AS g1
  FROM country_gold WHERE year IN (1990, 2023) GROUP BY country, iso_code, region
),
entity_pct AS (
  SELECT country, iso_code, region,
         CASE WHEN i0 <> 0 THEN (i0 - i1) / i0 * 100 END AS intensity_reduction_pct,
         CASE WHEN g0 <> 0 THEN (g1 - g0) / g0 * 100 END AS gdp_growth_pct,
         i0, i1
  FROM entity_ends
)"""

REGION_CHANGE = f"""WITH {GOLD}, {_REGION_ENDPOINTS}
SELECT region, {_round2('intensity_reduction_pct')} AS intensity_reduction_pct,
       {_round2('gdp_growth_pct')} AS gdp_growth_pct
FROM region_pct"""

REGION_COVERAGE = f"WITH {GOLD} SELECT region, countries_count FROM region_gold WHERE year = 2023"


def _counter_trend(require_region_improved: bool) -> str:
    extra = "AND r.intensity_reduction_pct > 0" if require_region_improved else ""
    return f"""WITH {GOLD}, {_REGION_ENDPOINTS}, {_ENTITY_ENDPOINTS}
SELECT country, iso_code, region, {_round2('e.intensity_reduction_pct')} AS entity_improvement_pct,
       {_round2('r.intensity_reduction_pct')} AS group_improvement_pct
FROM entity_pct e LEFT JOIN region_pct r USING (region)
WHERE e.i0 IS NOT NULL AND e.i1 IS NOT NULL AND e.intensity_reduction_pct < 0 {extra}
ORDER BY e.intensity_reduction_pct, iso_code, country, region
LIMIT 10"""


COUNTER_TREND_COUNTRIES = _counter_trend(False)

COUNTER_TREND_IN_IMPROVING_REGIONS = _counter_trend(True)

REGION_DECOUPLING = f"""WITH {GOLD}, {_REGION_ENDPOINTS}
SELECT region, intensity_reduction_pct, gdp_growth_pct,
       CASE WHEN intensity_reduction_pct IS NOT NULL AND gdp_growth_pct IS NOT NULL
            THEN gdp_growth_pct > 0 AND intensity_reduction_pct >= 0 END AS is_decoupled
FROM region_pct"""

ENTITY_DECOUPLING = f"""WITH {GOLD}, {_ENTITY_ENDPOINTS}
SELECT country, iso_code, region, intensity_reduction_pct, gdp_growth_pct,
       CASE WHEN intensity_reduction_pct IS NOT NULL AND gdp_growth_pct IS NOT NULL
            THEN gdp_growth_pct > 0 AND intensity_reduction_pct >= 0 END AS is_decoupled
FROM entity_pct"""

ENTITY_CHANGE = f"""WITH {GOLD}, {_ENTITY_ENDPOINTS}
SELECT country, iso_code, region, intensity_reduction_pct, gdp_growth_pct FROM entity_pct"""

REGION_DECOUPLED_SHARE = f"""WITH {GOLD}, {_ENTITY_ENDPOINTS},
flags AS (
  SELECT region, CASE WHEN intensity_reduction_pct IS NOT NULL AND gdp_growth_pct IS NOT NULL
                      THEN gdp_growth_pct > 0 AND intensity_reduction_pct >= 0 END AS d
  FROM entity_pct)
SELECT region, count(*) AS series, sum(CASE WHEN d THEN 1 ELSE 0 END) AS decoupled,
       sum(CASE WHEN d THEN 1 ELSE 0 END) / count(*) AS share
FROM flags WHERE d IS NOT NULL GROUP BY region"""

YEAR_KPIS = f"""WITH {GOLD}
SELECT year, avg(avg_carbon_intensity) AS mean_carbon_intensity, count(*) AS countries,
       avg(avg_gdp_per_capita) AS mean_gdp_per_capita
FROM country_gold GROUP BY year"""

YEAR_P95_INTENSITY = f"""WITH {GOLD}
SELECT year, quantile_cont(avg_carbon_intensity, 0.95) AS p95_carbon_intensity
FROM country_gold GROUP BY year"""

MAP_VALUES = f"""WITH {GOLD},
caps AS (SELECT year, quantile_cont(avg_carbon_intensity, 0.95) AS p FROM country_gold GROUP BY year)
SELECT year, iso_code, country, region, avg_carbon_intensity,
       greatest(0.0, least(avg_carbon_intensity, p)) AS color_value
FROM country_gold JOIN caps USING (year)"""

TOP10_INTENSITY_BY_YEAR = f"""WITH {GOLD}
SELECT year, rank, country, iso_code, region, avg_carbon_intensity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY avg_carbon_intensity DESC,
                                    iso_code, country, region) AS INTEGER) AS rank
  FROM country_gold) WHERE rank <= 10"""

REGION_TREND_LINES = f"WITH {GOLD} SELECT region, year, avg_carbon_intensity FROM region_gold"

REGION_PAIRED_SERIES = f"""WITH {GOLD}
SELECT region, year, avg_gdp_per_capita, avg_carbon_intensity FROM region_gold"""

REGION_BASE100_INDEX = f"""WITH {GOLD},
based AS (
  SELECT region, year, avg_gdp_per_capita AS g, avg_carbon_intensity AS i,
         first_value(avg_gdp_per_capita) OVER w AS g0, first_value(avg_carbon_intensity) OVER w AS i0
  FROM region_gold WINDOW w AS (PARTITION BY region ORDER BY year))
SELECT region, year, 'gdp_per_capita_index' AS indicator, CASE WHEN g0 <> 0 THEN g / g0 * 100 END AS value FROM based
UNION ALL
SELECT region, year, 'carbon_intensity_index', CASE WHEN i0 <> 0 THEN i / i0 * 100 END FROM based"""

ENTITY_TRAJECTORIES = f"""WITH {GOLD}
SELECT country, iso_code, region, year, avg_gdp_per_capita, avg_carbon_intensity FROM country_gold"""

AVAILABLE_YEARS = f"WITH {GOLD} SELECT DISTINCT year FROM country_gold ORDER BY year DESC"

AVAILABLE_REGIONS = f"WITH {GOLD} SELECT DISTINCT region FROM region_gold ORDER BY region"

CONFLICTING_REGION_LABELS = f"""WITH {GOLD}
SELECT iso_code, list_sort(list(region)) AS labels, count(*) AS n_labels
FROM lookup GROUP BY iso_code HAVING count(*) >= 2"""

UNLABELLED_CODES = f"""WITH {SILVER}
SELECT iso_code, count(*) AS silver_rows FROM silver GROUP BY iso_code
HAVING sum(CASE WHEN region <> 'Unknown' THEN 1 ELSE 0 END) = 0"""

ENTITY_COVERAGE = f"""WITH {SILVER}
SELECT iso_code, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS years,
       max(year) - min(year) + 1 - count(DISTINCT year) AS missing_years
FROM silver GROUP BY iso_code"""

PANEL_REPEATS = f"""WITH {SILVER}
SELECT iso_code, year, count(*) AS rows, count(DISTINCT carbon_intensity) AS distinct_values
FROM silver GROUP BY iso_code, year HAVING count(*) > 1"""

DECADE_MEANS = f"""WITH {GOLD}
SELECT region, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       avg(avg_carbon_intensity) AS mean_carbon_intensity, avg(avg_gdp_per_capita) AS mean_gdp_per_capita,
       count(*) AS years
FROM region_gold GROUP BY ALL"""

INVALID_CODES = f"""WITH {SILVER}
SELECT iso_code, regexp_full_match(iso_code, '[A-Z]{{3}}') AS is_valid, count(*) AS rows
FROM silver GROUP BY iso_code"""

EFFICIENCY_RANKING = f"""WITH {GOLD},
scored AS (SELECT year, country, iso_code, region,
                  CASE WHEN avg_carbon_intensity <> 0 THEN 1.0 / avg_carbon_intensity END AS efficiency
           FROM country_gold)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY efficiency DESC NULLS LAST) AS INTEGER) AS efficiency_rank
FROM scored"""

YEAR_OVER_YEAR_CHANGE = f"""WITH {GOLD},
lagged AS (
  SELECT country, iso_code, region, year, avg_carbon_intensity AS i, avg_gdp_per_capita AS g,
         lag(year) OVER w AS prev_year, lag(avg_carbon_intensity) OVER w AS pi,
         lag(avg_gdp_per_capita) OVER w AS pg
  FROM country_gold WINDOW w AS (PARTITION BY country, iso_code, region ORDER BY year))
SELECT country, iso_code, region, year, prev_year,
       CASE WHEN pi <> 0 THEN (pi - i) / pi * 100 END AS intensity_reduction_pct,
       CASE WHEN pg <> 0 THEN (g - pg) / pg * 100 END AS gdp_growth_pct
FROM lagged WHERE prev_year IS NOT NULL"""

ENTITY_VS_REGION_GAP = f"""WITH {GOLD}
SELECT c.year, c.country, c.iso_code, c.region,
       CASE WHEN r.avg_carbon_intensity <> 0
            THEN (c.avg_carbon_intensity - r.avg_carbon_intensity) / r.avg_carbon_intensity * 100 END AS intensity_gap_pct,
       CASE WHEN r.avg_gdp_per_capita <> 0
            THEN (c.avg_gdp_per_capita - r.avg_gdp_per_capita) / r.avg_gdp_per_capita * 100 END AS gdp_gap_pct
FROM country_gold c JOIN region_gold r USING (year, region)"""

ENTITY_BASE100_INDEX = f"""WITH {GOLD},
based AS (
  SELECT country, iso_code, region, year, avg_gdp_per_capita AS g, avg_carbon_intensity AS i,
         first_value(avg_gdp_per_capita) OVER w AS g0, first_value(avg_carbon_intensity) OVER w AS i0
  FROM country_gold WINDOW w AS (PARTITION BY country, iso_code, region ORDER BY year))
SELECT country, iso_code, region, year,
       CASE WHEN g0 <> 0 THEN g / g0 * 100 END AS gdp_per_capita_index,
       CASE WHEN i0 <> 0 THEN i / i0 * 100 END AS carbon_intensity_index
FROM based"""

ENTITY_INTENSITY_TREND = f"""WITH {GOLD}
SELECT country, iso_code, region, count(*) AS n_years,
       regr_slope(avg_carbon_intensity, year) AS slope, avg(avg_carbon_intensity) AS mean_carbon_intensity
FROM country_gold GROUP BY country, iso_code, region HAVING count(*) >= 2"""

DUPLICATE_RAW_LINES = """SELECT file_id, line_number, count(*) AS copies FROM area_reports
GROUP BY file_id, line_number HAVING count(*) > 1"""

VALIDATE_RELEASE_FILES = f"""WITH {FILE_HEADERS},
counts AS (SELECT file_id, count(DISTINCT line_number) AS landed_lines, count(*) AS n
           FROM area_reports GROUP BY file_id)
SELECT fh.file_id, fh.release_id, len(fh.missing_headers) = 0 AS header_ok, fh.missing_headers,
       fh.release_id IN (SELECT release_id FROM releases) AS release_known, fh.declared_rows,
       coalesce(c.landed_lines, 0) AS landed_lines, coalesce(c.n - c.landed_lines, 0) AS repeated_lines,
       CASE WHEN fh.declared_rows IS NOT NULL THEN fh.declared_rows = coalesce(c.landed_lines, 0) END AS count_matches,
       CASE WHEN len(fh.missing_headers) = 0 THEN 'accepted' ELSE 'rejected' END AS status
FROM file_headers fh LEFT JOIN counts c USING (file_id)"""

RELEASE_LATENESS = """WITH f AS (
  SELECT file_id, release_id, published_at, landed_at
  FROM release_files JOIN releases USING (release_id))
SELECT file_id, release_id, published_at, landed_at,
       (epoch_us(landed_at) - epoch_us(published_at)) / 1e6 AS delay_seconds,
       EXISTS (SELECT 1 FROM f g WHERE g.published_at > f.published_at AND g.landed_at < f.landed_at)
         AS landed_out_of_order
FROM f"""

DAILY_LANDING_VOLUME = """SELECT CAST(f.landed_at AS DATE) AS landing_date, count(DISTINCT a.file_id) AS files,
       count(*) AS lines
FROM area_reports a JOIN release_files f USING (file_id) GROUP BY 1"""

_VERSIONED = f"""
{SILVER},
published AS (
  SELECT s.*, f.release_id, r.published_at
  FROM silver s JOIN release_files f USING (file_id) JOIN releases r USING (release_id)
)"""

CURRENT_PANEL = f"""WITH {_VERSIONED}
SELECT iso_code, year, country, carbon_intensity, gdp_per_capita, region, release_id, published_at
FROM (SELECT *, row_number() OVER (PARTITION BY iso_code, year
        ORDER BY published_at DESC, release_id DESC, file_id DESC, line_number DESC) AS rn
      FROM published) WHERE rn = 1"""

_CURRENT_PAIRED = f"""WITH {_VERSIONED},
lookup AS (SELECT DISTINCT iso_code, region FROM silver WHERE region <> 'Unknown'),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso_code, year
        ORDER BY published_at DESC, release_id DESC, file_id DESC, line_number DESC) AS rn
      FROM published) WHERE rn = 1),
paired AS (SELECT c.country, c.iso_code, l.region, c.carbon_intensity, c.gdp_per_capita, c.year
           FROM cur c JOIN lookup l USING (iso_code))"""

CURRENT_COUNTRY_GOLD = f"""{_CURRENT_PAIRED}
SELECT country, iso_code, region, avg(carbon_intensity) AS avg_carbon_intensity,
       avg(gdp_per_capita) AS avg_gdp_per_capita, year
FROM paired GROUP BY year, country, iso_code, region"""

CURRENT_REGION_GOLD = f"""{_CURRENT_PAIRED}
SELECT region, avg(carbon_intensity) AS avg_carbon_intensity, avg(gdp_per_capita) AS avg_gdp_per_capita,
       count(DISTINCT iso_code) AS countries_count, year
FROM paired GROUP BY year, region"""

_RELEASE_VERSIONS = f"""WITH {_VERSIONED},
versions AS (
  SELECT iso_code, year, release_id, published_at, carbon_intensity, gdp_per_capita FROM (
    SELECT *, row_number() OVER (PARTITION BY iso_code, year, release_id
                                 ORDER BY file_id DESC, line_number DESC) AS rn
    FROM published) WHERE rn = 1)"""

REVISION_SUMMARY = f"""{_RELEASE_VERSIONS},
ordered AS (
  SELECT *, first_value(carbon_intensity) OVER w AS first_ci, last_value(carbon_intensity) OVER w AS last_ci,
         count(*) OVER (PARTITION BY iso_code, year) AS n
  FROM versions
  WINDOW w AS (PARTITION BY iso_code, year ORDER BY published_at, release_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT DISTINCT iso_code, year, n AS versions, first_ci AS first_carbon_intensity,
       last_ci AS latest_carbon_intensity,
       CASE WHEN first_ci <> 0 THEN (last_ci - first_ci) / first_ci * 100 END AS revision_pct
FROM ordered"""

RELEASE_CHANGE_COUNTS = f"""{_RELEASE_VERSIONS},
prev AS (
  SELECT *, lag(carbon_intensity) OVER w AS pci, lag(gdp_per_capita) OVER w AS pgdp,
         lag(release_id) OVER w AS prid
  FROM versions WINDOW w AS (PARTITION BY iso_code, year ORDER BY published_at, release_id))
SELECT release_id, count(*) AS cells,
       sum(CASE WHEN prid IS NULL THEN 1 ELSE 0 END) AS new_cells,
       sum(CASE WHEN prid IS NOT NULL AND (carbon_intensity IS DISTINCT FROM pci
                                        OR gdp_per_capita IS DISTINCT FROM pgdp) THEN 1 ELSE 0 END) AS revised_cells,
       sum(CASE WHEN prid IS NOT NULL AND carbon_intensity IS NOT DISTINCT FROM pci
                 AND gdp_per_capita IS NOT DISTINCT FROM pgdp THEN 1 ELSE 0 END) AS unchanged_cells
FROM prev GROUP BY release_id"""


def _country_gold_of(src: str, prefix: str) -> str:
    """CTEs building the country gold table over the silver rows in ``src`` (own lookup)."""
    return f"""
{prefix}_lookup AS (SELECT DISTINCT iso_code, region FROM {src} WHERE region <> 'Unknown'),
{prefix}_gold AS (
  SELECT s.country, s.iso_code, l.region, avg(s.carbon_intensity) AS avg_carbon_intensity,
         avg(s.gdp_per_capita) AS avg_gdp_per_capita, s.year
  FROM {src} s JOIN {prefix}_lookup l USING (iso_code)
  GROUP BY s.year, s.country, s.iso_code, l.region)"""


# The incremental jobs' cut-off: the lower median of the files' landing times.
_CUTOFF = "cutoff AS (SELECT quantile_disc(landed_at, 0.5) AS t FROM release_files)"

REWRITE_GOLD_YEARS = f"""WITH {SILVER}, {_CUTOFF},
timed AS (SELECT s.*, f.landed_at FROM silver s JOIN release_files f USING (file_id)),
before_rows AS (SELECT * FROM timed WHERE landed_at <= (SELECT t FROM cutoff)),
after_rows AS (SELECT * FROM timed WHERE landed_at > (SELECT t FROM cutoff)),
{_country_gold_of('before_rows', 'old')},
{_country_gold_of('after_rows', 'new')}
SELECT * FROM new_gold
UNION ALL
SELECT * FROM old_gold WHERE year NOT IN (SELECT DISTINCT year FROM new_gold)"""

REFRESH_ALL_LAYERS = f"""WITH {GOLD}
SELECT 'bronze' AS layer, (SELECT count(*) FROM area_reports) AS rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold_country', (SELECT count(*) FROM country_gold)
UNION ALL SELECT 'gold_region', (SELECT count(*) FROM region_gold)
UNION ALL SELECT 'gold_trends', (SELECT count(*) FROM region_gold)"""

LAND_BRONZE = "SELECT * FROM area_reports"

QUARANTINE_REASON_COUNTS = f"""WITH {PARSED}
SELECT reason, count(*) AS rows FROM classified WHERE reason IS NOT NULL GROUP BY reason"""

YEAR_OVER_YEAR_DECOUPLING = f"""WITH changes AS ({YEAR_OVER_YEAR_CHANGE})
SELECT *, CASE WHEN intensity_reduction_pct IS NOT NULL AND gdp_growth_pct IS NOT NULL
               THEN gdp_growth_pct > 0 AND intensity_reduction_pct >= 0 END AS is_decoupled
FROM changes"""

REGION_YEAR_OVER_YEAR_CHANGE = f"""WITH {GOLD},
lagged AS (
  SELECT region, year, avg_carbon_intensity AS i, avg_gdp_per_capita AS g,
         lag(year) OVER w AS prev_year, lag(avg_carbon_intensity) OVER w AS pi,
         lag(avg_gdp_per_capita) OVER w AS pg
  FROM region_gold WINDOW w AS (PARTITION BY region ORDER BY year))
SELECT region, year, prev_year,
       CASE WHEN pi <> 0 THEN (pi - i) / pi * 100 END AS intensity_reduction_pct,
       CASE WHEN pg <> 0 THEN (g - pg) / pg * 100 END AS gdp_growth_pct
FROM lagged WHERE prev_year IS NOT NULL"""

REGION_DECADE_CHANGE = f"""WITH d AS ({DECADE_MEANS}),
lagged AS (
  SELECT region, decade, mean_carbon_intensity AS i, mean_gdp_per_capita AS g,
         lag(decade) OVER w AS prev_decade, lag(mean_carbon_intensity) OVER w AS pi,
         lag(mean_gdp_per_capita) OVER w AS pg
  FROM d WINDOW w AS (PARTITION BY region ORDER BY decade))
SELECT region, decade, prev_decade,
       CASE WHEN pi <> 0 THEN (pi - i) / pi * 100 END AS intensity_reduction_pct,
       CASE WHEN pg <> 0 THEN (g - pg) / pg * 100 END AS gdp_growth_pct
FROM lagged WHERE prev_decade IS NOT NULL"""

ENTITY_DECADE_MEANS = f"""WITH {GOLD}
SELECT country, iso_code, region, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       avg(avg_carbon_intensity) AS mean_carbon_intensity, avg(avg_gdp_per_capita) AS mean_gdp_per_capita,
       count(*) AS years
FROM country_gold GROUP BY ALL"""

REGION_P95_INTENSITY = f"""WITH {GOLD}
SELECT year, region, quantile_cont(avg_carbon_intensity, 0.95) AS p95_carbon_intensity
FROM country_gold GROUP BY year, region"""


_EMISSIONS = f"""{_CURRENT_PAIRED},
e AS (SELECT * FROM area_emissions WHERE code IS NOT NULL AND year IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY code, year ORDER BY record_id DESC) = 1),
p AS (SELECT * FROM area_population WHERE code IS NOT NULL AND year IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY code, year ORDER BY record_id DESC) = 1),
totals AS (
  SELECT c.iso_code, e.emissions_t, p.population, c.gdp_per_capita, c.gdp_per_capita * p.population AS gdp_total,
         c.carbon_intensity AS reported_carbon_intensity, c.year
  FROM cur c JOIN e ON e.code = c.iso_code AND e.year = c.year JOIN p ON p.code = c.iso_code AND p.year = c.year
  WHERE isfinite(e.emissions_t) AND p.population > 0),
emissions_gold AS (
  SELECT iso_code, emissions_t, population, gdp_per_capita, gdp_total,
         CASE WHEN gdp_total <> 0 THEN emissions_t * 1000 / gdp_total END AS carbon_intensity,
         reported_carbon_intensity,
         CASE WHEN gdp_total <> 0 AND reported_carbon_intensity <> 0
              THEN (emissions_t * 1000 / gdp_total - reported_carbon_intensity) / reported_carbon_intensity * 100
         END AS deviation_pct,
         year
  FROM totals)"""

BUILD_EMISSIONS_GOLD = f"{_EMISSIONS} SELECT * FROM emissions_gold"

BUILD_REGION_EMISSIONS_GOLD = f"""{_EMISSIONS}
SELECT region, sum(emissions_t) AS total_emissions_t, sum(gdp_total) AS total_gdp,
       CAST(sum(population) AS BIGINT) AS total_population,
       CASE WHEN sum(gdp_total) <> 0 THEN sum(emissions_t) * 1000 / sum(gdp_total) END AS carbon_intensity,
       count(DISTINCT iso_code) AS countries_count, year
FROM emissions_gold JOIN lookup USING (iso_code)
WHERE regexp_full_match(iso_code, '[A-Z]{{3}}') GROUP BY year, region"""

FOOTPRINT_DECOUPLING = f"""{_EMISSIONS},
pairs AS (
  SELECT coalesce(a.iso_code, b.iso_code) AS iso_code,
         CASE WHEN a.emissions_t > 0 THEN (a.emissions_t - b.emissions_t) / a.emissions_t * 100 END AS fell,
         CASE WHEN a.gdp_per_capita <> 0
              THEN (b.gdp_per_capita - a.gdp_per_capita) / a.gdp_per_capita * 100 END AS grew
  FROM (FROM emissions_gold WHERE year = 1990) a
  FULL JOIN (FROM emissions_gold WHERE year = 2023) b ON a.iso_code = b.iso_code)
SELECT iso_code, fell AS emissions_reduction_pct, grew AS gdp_growth_pct,
       CASE WHEN fell IS NOT NULL AND grew IS NOT NULL THEN fell > 0 AND grew > 0 END AS is_decoupled
FROM pairs"""

EMISSIONS_DRIVERS = f"""{_EMISSIONS},
pairs AS (
  SELECT a.iso_code, a.emissions_t AS e0, b.emissions_t AS e1, a.population AS p0, b.population AS p1,
         a.gdp_per_capita AS g0, b.gdp_per_capita AS g1,
         CASE WHEN a.emissions_t = b.emissions_t THEN a.emissions_t
              ELSE (b.emissions_t - a.emissions_t) / (ln(b.emissions_t) - ln(a.emissions_t)) END AS mean
  FROM emissions_gold a JOIN emissions_gold b ON a.iso_code = b.iso_code AND a.year = 1990 AND b.year = 2023
  WHERE least(a.emissions_t, b.emissions_t, a.gdp_per_capita, b.gdp_per_capita) > 0)
SELECT iso_code, e1 - e0 AS emissions_change_t, mean * ln(p1 / p0) AS population_effect_t,
       mean * ln(g1 / g0) AS gdp_effect_t, mean * ln((e1 / (p1 * g1)) / (e0 / (p0 * g0))) AS intensity_effect_t
FROM pairs"""

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

BUILD_AREA_DIMENSION = f"""WITH {SILVER},
spelled AS (
  SELECT upper(trim(iso_code, {_BLANKS})) AS area_code, iso_code, country,
         trim(nfc_normalize(country), {_BLANKS}) AS name,
         CASE WHEN region <> 'Unknown' THEN trim(nfc_normalize(region), {_BLANKS}) END AS label
  FROM silver),
names AS (SELECT area_code, name FROM spelled WHERE name IS NOT NULL GROUP BY area_code, name
          QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY count(*) DESC, name) = 1),
labels AS (SELECT area_code, label FROM spelled WHERE label IS NOT NULL GROUP BY area_code, label
           QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY count(*) DESC, label) = 1)
SELECT area_code, any_value(n.name) AS area_name, coalesce(any_value(l.label), 'Unknown') AS region,
       CASE WHEN regexp_full_match(area_code, '[A-Z]{{3}}-[0-9]{{4}}') THEN left(area_code, 3) END AS parent_code,
       count(DISTINCT iso_code) AS code_spellings, count(DISTINCT country) AS name_spellings
FROM spelled LEFT JOIN names n USING (area_code) LEFT JOIN labels l USING (area_code) GROUP BY area_code"""

REGION_LABEL_HISTORY = f"""WITH {_VERSIONED},
labelled AS (
  SELECT iso_code, release_id, published_at, region FROM published WHERE region <> 'Unknown'
  QUALIFY row_number() OVER (PARTITION BY iso_code, release_id ORDER BY file_id DESC, line_number DESC) = 1),
changes AS (
  SELECT * FROM labelled QUALIFY region IS DISTINCT FROM
    lag(region) OVER (PARTITION BY iso_code ORDER BY published_at, release_id))
SELECT iso_code, release_id AS first_release_id, region, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY iso_code ORDER BY published_at, release_id) AS valid_to
FROM changes"""

REGION_MEANS_BY_VINTAGE = f"""{_CURRENT_PAIRED},
vintages AS (SELECT DISTINCT CAST(year(published_at) AS INTEGER) AS vintage FROM releases),
known AS (
  SELECT v.vintage, p.* FROM vintages v JOIN published p ON year(p.published_at) <= v.vintage
  QUALIFY row_number() OVER (PARTITION BY v.vintage, p.iso_code, p.year
        ORDER BY p.published_at DESC, p.release_id DESC, p.file_id DESC, p.line_number DESC) = 1)
SELECT k.vintage, k.year, l.region, avg(k.carbon_intensity) AS avg_carbon_intensity,
       avg(k.gdp_per_capita) AS avg_gdp_per_capita, count(DISTINCT k.iso_code) AS countries_count
FROM known k JOIN lookup l USING (iso_code) GROUP BY ALL"""

WITHDRAW_RELEASE = f"""WITH {_VERSIONED}
SELECT iso_code, year, country, carbon_intensity, gdp_per_capita, region, release_id, published_at
FROM published
WHERE release_id <> (SELECT release_id FROM releases ORDER BY published_at DESC, release_id DESC LIMIT 1)
QUALIFY row_number() OVER (PARTITION BY iso_code, year
        ORDER BY published_at DESC, release_id DESC, file_id DESC, line_number DESC) = 1"""

GDP_INTENSITY_ELASTICITY = f"""{_CURRENT_PAIRED},
logs AS (SELECT iso_code, region, ln(gdp_per_capita) AS x, ln(carbon_intensity) AS y FROM paired
         WHERE gdp_per_capita > 0 AND carbon_intensity > 0),
own AS (SELECT iso_code, region, x - avg(x) OVER s AS x, y - avg(y) OVER s AS y,
               min(x) OVER s < max(x) OVER s AS varies
        FROM logs WINDOW s AS (PARTITION BY iso_code, region))
SELECT region, sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies) AS elasticity,
       count(DISTINCT iso_code) AS areas, count(*) AS observations
FROM own GROUP BY region"""

_BY_AREA = f"""WITH {_VERSIONED},
reported AS (
  SELECT upper(trim(iso_code, {_BLANKS})) AS area_code, year, carbon_intensity, gdp_per_capita FROM published
  QUALIFY row_number() OVER (PARTITION BY upper(trim(iso_code, {_BLANKS})), year
    ORDER BY published_at DESC, release_id DESC, file_id DESC, line_number DESC) = 1),
spans AS (SELECT area_code, min(year) AS y0, max(year) AS y1 FROM reported GROUP BY area_code),
years AS (SELECT area_code, unnest(range(y0, y1 + 1))::INTEGER AS year FROM spans),
around AS (
  SELECT y.area_code, y.year, max(r.year) FILTER (r.year <= y.year) AS a, min(r.year) FILTER (r.year >= y.year) AS b
  FROM years y JOIN reported r USING (area_code) GROUP BY y.area_code, y.year),
filled AS (
  SELECT x.area_code, x.year,
         CASE WHEN a = b THEN r.carbon_intensity
              ELSE r.carbon_intensity + (n.carbon_intensity - r.carbon_intensity) * (x.year - a) / (b - a) END AS carbon_intensity,
         CASE WHEN a = b THEN r.gdp_per_capita
              ELSE r.gdp_per_capita + (n.gdp_per_capita - r.gdp_per_capita) * (x.year - a) / (b - a) END AS gdp_per_capita,
         a = b AS is_reported
  FROM around x JOIN reported r ON r.area_code = x.area_code AND r.year = a
       JOIN reported n ON n.area_code = x.area_code AND n.year = b)"""

GAP_FILLED_PANEL = f"{_BY_AREA} SELECT * FROM filled"

TREND_BREAKS = f"""{_BY_AREA},
points AS (SELECT area_code, year, ln(carbon_intensity) AS y FROM filled WHERE is_reported AND carbon_intensity > 0),
cuts AS (
  SELECT c.area_code, c.year AS cut,
         regr_slope(p.y, p.year) FILTER (p.year < c.year) AS change_before,
         regr_slope(p.y, p.year) FILTER (p.year >= c.year) AS change_after,
         regr_syy(p.y, p.year) FILTER (p.year < c.year)
           - coalesce(regr_sxy(p.y, p.year) FILTER (p.year < c.year) ^ 2 / regr_sxx(p.y, p.year) FILTER (p.year < c.year), 0)
         + regr_syy(p.y, p.year) FILTER (p.year >= c.year)
           - coalesce(regr_sxy(p.y, p.year) FILTER (p.year >= c.year) ^ 2 / regr_sxx(p.y, p.year) FILTER (p.year >= c.year), 0) AS error,
         regr_syy(p.y, p.year) - regr_sxy(p.y, p.year) ^ 2 / regr_sxx(p.y, p.year) AS single
  FROM points c JOIN points p USING (area_code) GROUP BY c.area_code, c.year
  HAVING count(*) FILTER (p.year < c.year) >= 5 AND count(*) FILTER (p.year >= c.year) >= 5),
near AS (SELECT * FROM cuts QUALIFY error <= min(error) OVER (PARTITION BY area_code) + 1e-9)
SELECT area_code, cut AS break_year, change_before, change_after, CASE WHEN single >= 1e-9 THEN error / single END AS error_share
FROM near QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY cut) = 1"""

ROBUST_TRENDS = f"""{_BY_AREA},
points AS (SELECT area_code, year, carbon_intensity AS v FROM filled WHERE is_reported),
pairs AS (
  SELECT a.area_code, median((b.v - a.v) / (b.year - a.year)) AS median_slope, sum(sign(b.v - a.v)) AS s
  FROM points a JOIN points b ON a.area_code = b.area_code AND a.year < b.year GROUP BY a.area_code),
ties AS (
  SELECT area_code, sum(t)::BIGINT AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied
  FROM (SELECT area_code, v, count(*) AS t FROM points GROUP BY area_code, v) GROUP BY area_code),
tested AS (
  SELECT area_code, n, median_slope,
         CASE WHEN s = 0 THEN 0.0::DOUBLE ELSE (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18) END AS z
  FROM pairs JOIN ties USING (area_code))
SELECT *, CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend FROM tested"""

REGIONAL_INEQUALITY = f"""{_EMISSIONS},
areas AS ({BUILD_AREA_DIMENSION}),
people AS (
  SELECT c.year, a.region, c.gdp_per_capita AS g, p.population / sum(p.population) OVER (PARTITION BY c.year) AS share
  FROM cur c JOIN p ON p.code = c.iso_code AND p.year = c.year JOIN areas a ON a.area_code = c.iso_code
  WHERE regexp_full_match(c.iso_code, '[A-Z]{{3}}') AND p.population > 0 AND c.gdp_per_capita > 0),
means AS (SELECT year, sum(share * g) AS m, count(*) AS countries FROM people GROUP BY year),
pairs AS (SELECT a.year, sum(a.share * b.share * abs(a.g - b.g)) AS spread FROM people a JOIN people b USING (year) GROUP BY a.year),
total AS (SELECT year, sum(share * g / m * ln(g / m)) AS t FROM people JOIN means USING (year) GROUP BY year),
regions AS (SELECT year, region, sum(share) AS share, sum(share * g) / sum(share) AS g FROM people GROUP BY year, region),
apart AS (SELECT year, sum(share * g / m * ln(g / m)) AS t FROM regions JOIN means USING (year) GROUP BY year)
SELECT year, CASE WHEN spread / (2 * m) > 1e-12 THEN spread / (2 * m) ELSE 0 END AS gini,
       CASE WHEN total.t > 1e-12 THEN total.t ELSE 0 END AS theil,
       CASE WHEN apart.t > 1e-12 THEN apart.t ELSE 0 END AS theil_between,
       CASE WHEN total.t - apart.t > 1e-12 THEN total.t - apart.t ELSE 0 END AS theil_within, countries
FROM means JOIN pairs USING (year) JOIN total USING (year) JOIN apart USING (year)"""

_CLEAN_EMISSIONS = f"""WITH spelled AS (
  SELECT upper(trim(code, {_BLANKS})) AS area_code, year, record_id, emissions_t AS delivered_t
  FROM area_emissions WHERE code IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(code, {_BLANKS})), year ORDER BY record_id DESC) = 1),
finite AS (SELECT * FROM spelled WHERE isfinite(delivered_t)),
sized AS (SELECT *, median(abs(delivered_t)) FILTER (delivered_t <> 0) OVER (PARTITION BY area_code) AS typical FROM finite),
scales AS (
  SELECT s.area_code, s.year, s.delivered_t, n FROM sized s, range(-8, 9) r(n)
  WHERE delivered_t <> 0 OR n = 0
  QUALIFY row_number() OVER (PARTITION BY s.area_code, s.year
    ORDER BY CASE WHEN delivered_t <> 0 THEN abs(ln(abs(delivered_t) / typical) + n * ln(1000)) END, abs(n)) = 1),
clean AS (SELECT area_code, year, delivered_t, delivered_t * 1000.0::DOUBLE ^ n AS emissions_t, n <> 0 AS unit_corrected FROM scales)"""

BUILD_CLEAN_EMISSIONS = f"{_CLEAN_EMISSIONS} SELECT * FROM clean"

RECONCILED_EMISSIONS = f"""{_CLEAN_EMISSIONS},
parts AS (SELECT area_code, year, left(area_code, 3) AS country_code, emissions_t FROM clean
          WHERE regexp_full_match(area_code, '[A-Z]{{3}}-[0-9]{{4}}')),
sums AS (SELECT country_code, year, sum(emissions_t) AS s, sum(abs(emissions_t)) AS a FROM parts GROUP BY country_code, year)
SELECT p.area_code, p.year, p.country_code, p.emissions_t,
       CASE WHEN a <> 0 THEN p.emissions_t + (c.emissions_t - s) * abs(p.emissions_t) / a END AS reconciled_t
FROM parts p JOIN sums USING (country_code, year) LEFT JOIN clean c ON c.area_code = p.country_code AND c.year = p.year"""

INCOME_CURVE = f"""{_CURRENT_PAIRED},
logs AS (SELECT iso_code, region, gdp_per_capita AS g, ln(gdp_per_capita) - 9 AS x, ln(carbon_intensity) AS y
         FROM paired WHERE gdp_per_capita > 0 AND carbon_intensity > 0),
own AS (
  SELECT *, x - avg(x) OVER s AS dx, x * x - avg(x * x) OVER s AS dz, y - avg(y) OVER s AS dy FROM logs
  WINDOW s AS (PARTITION BY iso_code, region)),
bends AS (SELECT region, iso_code, count(DISTINCT g) > 2 AS bends FROM logs GROUP BY region, iso_code),
sums AS (
  SELECT region, sum(dx * dx) AS xx, sum(dx * dz) AS xz, sum(dz * dz) AS zz, sum(dx * dy) AS xy, sum(dz * dy) AS zy,
         min(g) AS low, max(g) AS high, count(DISTINCT iso_code) AS areas, count(*) AS observations, bool_or(bends) AS bends
  FROM own JOIN bends USING (region, iso_code) GROUP BY region),
solved AS (
  SELECT *, CASE WHEN bends THEN (zy * xx - xy * xz) / (xx * zz - xz * xz) END AS c,
         CASE WHEN bends THEN (xy * zz - zy * xz) / (xx * zz - xz * xz) END AS b FROM sums)
SELECT region, b - 18 * c AS linear, c AS quadratic,
       CASE WHEN c <> 0 AND exp(9 - b / (2 * c)) BETWEEN low AND high THEN exp(9 - b / (2 * c)) END AS turning_point_gdp,
       c < 0 AS is_peak, areas, observations
FROM solved"""

CODES_FOR_UNNAMED_ROWS = f"""WITH rejected AS ({QUARANTINE_REJECTED_ROWS}),
areas AS ({BUILD_AREA_DIMENSION}),
unnamed AS (
  SELECT trim(nfc_normalize(lower(entity)), {_BLANKS}) AS name, count(*) AS rows FROM rejected
  WHERE reason = 'null_code' AND trim(entity, {_BLANKS}) <> '' GROUP BY 1),
known AS (SELECT area_code, trim(nfc_normalize(lower(area_name)), {_BLANKS}) AS known FROM areas WHERE area_name <> ''),
pairs AS (
  SELECT name, area_code, 1 - levenshtein(name, known)::DOUBLE / greatest(length(name), length(known)) AS similarity
  FROM unnamed, known WHERE levenshtein(name, known) * 5 <= greatest(length(name), length(known))),
best AS (SELECT * FROM pairs QUALIFY similarity = max(similarity) OVER (PARTITION BY name)),
found AS (SELECT name, max(similarity) AS similarity, list(area_code ORDER BY area_code) AS codes FROM best GROUP BY name)
SELECT name, rows, similarity, coalesce(codes, []) AS proposed_codes FROM unnamed LEFT JOIN found USING (name)"""

OVERDUE_FILES = """
SELECT release_id, published_at, published_at + INTERVAL 24 HOUR AS due_at FROM releases r
WHERE NOT EXISTS (SELECT 1 FROM release_files f WHERE f.release_id = r.release_id AND f.landed_at <= r.published_at + INTERVAL 24 HOUR)
  AND r.published_at + INTERVAL 24 HOUR < (
    SELECT max(t) FROM (SELECT published_at AS t FROM releases UNION ALL SELECT landed_at FROM release_files))"""
