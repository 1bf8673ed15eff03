"""Column roles and cleaning rules for an annual panel of measures per area.

A *panel* names the roles columns play: the entity ``key`` (an area code), its display ``label``
(the area's name), the ``group`` it belongs to (a world region), the ``period`` (a calendar year)
and the measures observed for each entity and period. Operators take a :class:`Panel` instead of
hard-coding column names, so the same code serves any panel with this shape.

:data:`CARBON_PANEL` and :data:`CARBON_RULES` describe the delivered carbon-intensity panel.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Measure:
    """A measured column and the direction in which it improves."""

    name: str
    higher_is_better: bool


@dataclass(frozen=True)
class Panel:
    """Roles of the clean (silver) columns."""

    key: str = "iso_code"
    label: str = "country"
    group: str = "region"
    period: str = "year"
    measures: tuple[Measure, ...] = (
        Measure("carbon_intensity", higher_is_better=False),
        Measure("gdp_per_capita", higher_is_better=True),
    )
    # Group value given to rows delivered without a group label; such rows never define a label.
    unknown_group: str = "Unknown"

    @property
    def measure_names(self) -> list[str]:
        return [m.name for m in self.measures]

    @property
    def intensity(self) -> str:
        """The measure that should fall (the first lower-is-better measure)."""
        return next(m.name for m in self.measures if not m.higher_is_better)

    @property
    def wealth(self) -> str:
        """The measure that should rise (the first higher-is-better measure)."""
        return next(m.name for m in self.measures if m.higher_is_better)

    def mean_of(self, measure: str) -> str:
        """Name of a measure's mean column in the gold tables."""
        return f"avg_{measure}"

    @property
    def series(self) -> list[str]:
        """Columns that identify one entity series in the entity gold table."""
        return [self.label, self.key, self.group]


@dataclass(frozen=True)
class CleaningRules:
    """How raw delivered columns become the typed silver panel.

    ``raw_headers`` maps each required raw column to its CSV header text; a delivered file is
    accepted only when its header line holds all of them exactly. ``renames`` maps raw column
    names to clean names; unmapped columns keep their names. ``periods_from`` is the earliest
    accepted period; the latest is the current calendar year unless ``periods_to`` is given.
    """

    raw_headers: dict[str, str] = field(default_factory=dict)
    renames: dict[str, str] = field(default_factory=dict)
    decimal_columns: tuple[str, ...] = ()
    # Columns that carry provenance and pass through untouched, before and after the clean ones.
    leading_columns: tuple[str, ...] = ()
    trailing_columns: tuple[str, ...] = ()
    periods_from: int = 1960
    periods_to: int | None = None

    @property
    def required_raw(self) -> list[str]:
        return list(self.raw_headers)


# CSV headers of the six required columns of a delivered carbon-intensity file, by raw column name.
CARBON_RAW_HEADERS = {
    "entity": "Entity",
    "code": "Code",
    "year": "Year",
    "carbon_intensity": "Carbon intensity of GDP (kg CO2e per 2021 PPP $)",
    "gdp_per_capita": "GDP per capita, PPP (constant 2021 international $)",
    "world_region": "World region according to OWID",
}

CARBON_PANEL = Panel()

CARBON_RULES = CleaningRules(
    raw_headers=CARBON_RAW_HEADERS,
    renames={"entity": "country", "code": "iso_code", "world_region": "region"},
    decimal_columns=("carbon_intensity", "gdp_per_capita"),
    leading_columns=("file_id", "line_number"),
    trailing_columns=("notes",),
    periods_from=1960,
)

# Raw landed columns, in delivery order.
RAW_COLUMNS = [
    "file_id",
    "line_number",
    "entity",
    "code",
    "year",
    "carbon_intensity",
    "gdp_per_capita",
    "world_region",
    "notes",
]

# Silver columns in storage order; the period comes last because the table is partitioned by it.
SILVER_COLUMNS = [
    "file_id",
    "line_number",
    "country",
    "iso_code",
    "carbon_intensity",
    "gdp_per_capita",
    "region",
    "notes",
    "year",
]

# Reasons a landed row is kept out of silver, in the order they are checked.
DROP_REASONS = [
    "rejected_file",
    "null_code",
    "bad_year",
    "year_out_of_range",
    "bad_carbon_intensity",
    "bad_gdp_per_capita",
]
