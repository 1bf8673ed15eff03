"""From delivered text to the typed silver panel.

The cleaning is one narrow pass: a join of each landed line to its file's acceptance, then a
projection that parses text and a filter. Every landed line gets a ``reason`` column, null when
it is kept, so silver and the quarantine of dropped lines are two filters of the same rows and
always add up to the landed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import current_period
from panelkit.functions.parsing import decimal_text, digits_text, split_csv_header
from panelkit.spec import CARBON_PANEL, CARBON_RULES, CleaningRules, Panel


def check_required_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail, naming the columns, when any of ``required`` is absent; otherwise return ``df``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return df


def header_checks(release_files: DataFrame, rules: CleaningRules = CARBON_RULES) -> DataFrame:
    """Add ``header_ok`` and ``missing_headers`` to each delivered file.

    The header line is split at commas outside double quotes and unquoted; a file is accepted
    when it holds every required CSV header exactly, in any order, extra names allowed.
    ``missing_headers`` lists the absent ones in the rules' order.
    """
    required = F.array(*[F.lit(h) for h in rules.raw_headers.values()])
    names = split_csv_header("header_line")
    missing = F.coalesce(F.array_except(required, names), required)
    return release_files.withColumns(
        {"missing_headers": missing, "header_ok": F.size(missing) == 0}
    )


def accepted_files(release_files: DataFrame, rules: CleaningRules = CARBON_RULES) -> DataFrame:
    """``(file_id, release_id, landed_at)`` of files whose header is accepted."""
    return (
        header_checks(release_files, rules)
        .where("header_ok")
        .select("file_id", "release_id", "landed_at")
    )


def classify_landed(
    area_reports: DataFrame,
    files: DataFrame,
    rules: CleaningRules = CARBON_RULES,
    panel: Panel = CARBON_PANEL,
) -> DataFrame:
    """Parse every landed line and attach the first reason it would be dropped.

    ``files`` holds the accepted files (``file_id`` plus any provenance columns, which are
    carried along). Parsed values are added as private ``_..._value`` columns; raw columns
    stay. ``reason`` is null for lines that belong in silver.
    """
    raw_key = _raw_name(rules, panel.key)
    raw_period = _raw_name(rules, panel.period)
    known = files.withColumn("_accepted", F.lit(True))
    joined = area_reports.join(known, "file_id", "left")

    parsed = [digits_text(raw_period).alias("_period_value")]
    parsed += [decimal_text(raw).alias(f"_{raw}_value") for raw in rules.decimal_columns]
    # Parsed through a one-row inline: a filter on the parsed values cannot be pushed below it,
    # so each line's text is matched and cast once instead of again inside the filter.
    joined = joined.select("*", F.inline(F.array(F.struct(*parsed))))

    latest = F.lit(rules.periods_to) if rules.periods_to is not None else current_period()
    period = F.col("_period_value")
    reason: Column = F.when(F.col("_accepted").isNull(), F.lit("rejected_file"))
    reason = reason.when(F.col(raw_key).isNull(), F.lit(f"null_{raw_key}"))
    reason = reason.when(period.isNull(), F.lit(f"bad_{panel.period}"))
    reason = reason.when(
        ~period.between(F.lit(rules.periods_from), latest), F.lit(f"{panel.period}_out_of_range")
    )
    for raw in rules.decimal_columns:
        reason = reason.when(F.col(f"_{raw}_value").isNull(), F.lit(f"bad_{raw}"))
    return joined.withColumn("reason", reason).drop("_accepted")


def silver_rows(
    classified: DataFrame,
    rules: CleaningRules = CARBON_RULES,
    panel: Panel = CARBON_PANEL,
    extra: list[str] | None = None,
) -> DataFrame:
    """The kept lines of :func:`classify_landed` in silver form.

    Columns: provenance, renamed label/key, typed measures, the group (null becomes the
    panel's unknown group), trailing raw columns, any ``extra`` columns, then the period.
    """
    raw_group = _raw_name(rules, panel.group)
    cols: list[Column] = [F.col(c) for c in rules.leading_columns]
    cols.append(F.col(_raw_name(rules, panel.label)).alias(panel.label))
    cols.append(F.col(_raw_name(rules, panel.key)).alias(panel.key))
    for raw in rules.decimal_columns:
        cols.append(F.col(f"_{raw}_value").alias(rules.renames.get(raw, raw)))
    cols.append(F.coalesce(F.col(raw_group), F.lit(panel.unknown_group)).alias(panel.group))
    cols.extend(F.col(c) for c in rules.trailing_columns)
    cols.extend(F.col(c) for c in extra or [])
    cols.append(F.col("_period_value").alias(panel.period))
    return classified.where(F.col("reason").isNull()).select(*cols)


def quarantined_rows(classified: DataFrame, raw_columns: list[str]) -> DataFrame:
    """The dropped lines of :func:`classify_landed`: raw columns unchanged plus ``reason``."""
    return classified.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")


def _raw_name(rules: CleaningRules, clean: str) -> str:
    for raw, name in rules.renames.items():
        if name == clean:
            return raw
    return clean


# Single-step operators for panels that arrive with other layouts.


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns present in ``mapping``; others keep their names."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given Spark types; text that does not parse becomes null.

    Integer targets accept only digit text (``'1990.0'`` is null, not 1990); floating targets
    accept decimal text and turn NaN and infinite values into null.
    """
    casts = {}
    for name, data_type in types.items():
        if data_type in ("int", "integer", "bigint", "long", "smallint"):
            casts[name] = digits_text(name, data_type)
        elif data_type in ("double", "float"):
            casts[name] = decimal_text(name).cast(data_type)
        else:
            casts[name] = F.col(name).try_cast(data_type)
    return df.withColumns(casts)


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows where any ``required`` column is null (NaN counts as a value here)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fill_defaults(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls in the given columns with the given values."""
    return df.fillna(values)


def filter_period_range(df: DataFrame, period: str, lo: int, hi: int | None = None) -> DataFrame:
    """Keep periods from ``lo`` to ``hi`` (default: the current year), both inclusive."""
    upper = F.lit(hi) if hi is not None else current_period()
    return df.where(F.col(period).between(F.lit(lo), upper))


def exclude_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Keep rows whose ``column`` is not exactly ``sentinel`` (nulls drop out too)."""
    return df.where(F.col(column) != F.lit(sentinel))


def pick_measure(df: DataFrame, candidates: list[str]) -> str:
    """The first of ``candidates`` that is a column of ``df``."""
    for c in candidates:
        if c in df.columns:
            return c
    raise ValueError(f"none of the columns {candidates} is present")
