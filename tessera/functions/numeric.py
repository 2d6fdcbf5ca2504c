"""Number parsing and missing-value normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point (at least one digit),
# optional exponent, and nothing behind it (not even a line break). ASCII only, so full-width digits, '1,204', '1d' and 'NaN' do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(col: Column | str) -> Column:
    """Text cell to double: trims spaces, accepts only :data:`NUMBER_PATTERN`, else null."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c.cast("string"))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so every later step sees one kind of missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
