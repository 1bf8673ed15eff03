"""Reading delivered CSV text into typed values without Python UDFs.

Every function returns a Column built from Spark SQL expressions, so it runs inside whole-stage
code generation and can be pushed, pruned and folded by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import ColumnLike, as_column

# Patterns end in \z (the very end of the text): $ would also match before a final line break.

# White space that may surround a value.
WHITE_SPACE = " \t\n\r\f\v"

# A whole number: digits only, after surrounding white space is removed.
DIGITS_PATTERN = r"^[0-9]+\z"

# A decimal number in plain or exponent notation: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. Decimal commas, thousands separators,
# NaN and infinity words do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Commas that separate CSV fields: those followed by an even number of double quotes.
CSV_FIELD_SEPARATOR = r",(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)"


def digits_text(text: ColumnLike, data_type: str = "int") -> Column:
    """Trimmed text made only of digits, cast to ``data_type``; anything else is null.

    ``'1990'`` and ``' 1990'`` give 1990; ``'1990.0'``, ``'n.d.'`` and null give null. A number too
    large for the type gives null rather than an error.
    """
    trimmed = F.btrim(as_column(text), F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(DIGITS_PATTERN), trimmed.try_cast(data_type))


def decimal_text(text: ColumnLike) -> Column:
    """Trimmed decimal text as a double; other text, NaN and infinite values are null.

    ``'0.25'``, ``' 1e-3'`` and ``'0'`` parse; ``'0,25'``, ``'12,345.6'``, ``'n/a'``, ``'NaN'``,
    empty text and ``'1e999'`` (infinite as a double) give null.
    """
    trimmed = F.btrim(as_column(text), F.lit(WHITE_SPACE))
    value = trimmed.try_cast("double")
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite, value)


def split_csv_header(header_line: ColumnLike) -> Column:
    """Split a CSV header line at commas outside double quotes and drop the quotes.

    Returns ``array<string>``; the names are not trimmed, so they compare exactly.
    """
    fields = F.split(as_column(header_line), CSV_FIELD_SEPARATOR)
    return F.transform(fields, lambda name: F.regexp_replace(name, '"', ""))
