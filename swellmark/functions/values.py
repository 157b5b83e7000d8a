"""Parse and format the numbers, fill values and CSV cells in the archive's text files."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fill values: anything outside these bounds, plus the missing-value sentinel of 16-bit integer variables.
MIN_VALID_VALUE = -1e6
MAX_VALID_VALUE = 1e34
INTEGER_FILL = -32767

NULL_CELLS = ("", "NA", "nan")
NUMBER_PATTERN = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|-?inf)"
)


def parse_number(text: Column) -> Column:
    """Parse a decimal number, ``inf`` or ``-inf`` as a double, returning null for any other string."""
    return _to_double(text, text.rlike(rf"^{NUMBER_PATTERN}\z"))


def parse_numeric_cell(cell: Column) -> Column:
    """Parse a cell as a double, assuming it is already known to be numeric or null."""
    return _to_double(cell, ~cell.isin(*NULL_CELLS))


def parse_finite(text: Column) -> Column:
    """Parse like ``parse_number``, but also return null for infinite values."""
    number = parse_number(text)
    return F.when(is_finite(number), number)


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def is_whole(number: Column) -> Column:
    """Return whether a double has no fractional part, even outside the range of integer types."""
    return number == F.rint(number)


def is_valid(raw_value: Column) -> Column:
    """Return whether a reading is a valid measurement rather than a fill value, NaN or null."""
    return (
        raw_value.isNotNull()
        & raw_value.between(MIN_VALID_VALUE, MAX_VALID_VALUE)
        & (raw_value != INTEGER_FILL)
    )


def valid_or_null(raw_value: Column) -> Column:
    """Replace invalid readings with null."""
    return F.when(is_valid(raw_value), raw_value)


def cell_or_null(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~cell.isin(*NULL_CELLS), cell)


def format_number_text(number: Column, as_integer: Column | None = None) -> Column:
    """Format a double to round-trip through ``parse_number``. NaN becomes null; ``as_integer`` drops ``.0``."""
    text = (
        F.when(is_finite(number), number.cast("string"))
        .when(number == math.inf, "inf")
        .when(number < 0, "-inf")
    )
    if as_integer is None:
        return text
    return F.coalesce(
        F.when(as_integer, number.try_cast("bigint").cast("string")), text
    )


def wrap_bytes(text: Column) -> Column:
    """Wrap ``x`` as the bytes literal ``b'x'``, the format of single-character flags in observation files."""
    return F.concat(F.lit("b'"), text, F.lit("'"))


def unwrap_bytes(text: Column) -> Column:
    """Unwrap ``b'x'`` to ``x``, leaving other strings unchanged."""
    return F.regexp_replace(text, r"(?s)^b'(.*)'\z", "$1")


def needs_quotes(text: Column) -> Column:
    """Return whether a string needs CSV quoting because it contains a comma, double quote or line break."""
    return text.rlike(r'[,"\r\n]')


def csv_cell(text: Column) -> Column:
    """Format a string as a CSV cell, quoting and escaping only when needed."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes(text), quoted).otherwise(text)


def csv_line(first_cell: Column, other_cells: Column) -> Column:
    """Join ``first_cell`` and the ``other_cells`` array into a CSV line, writing nulls as empty cells."""
    return F.array_join(
        F.concat(F.array(first_cell.cast("string")), other_cells), ",", ""
    )


def list_or_empty(elements: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(elements, F.array())


def _to_double(text: Column, is_number: Column) -> Column:
    # Fast path: three in four cells are flags (a digit or a bytes literal), so handle them before the expensive checks.
    is_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    return (
        F.when(is_digit, text.try_cast("int").cast("double"))
        .when(text.startswith("b"), None)
        .when(is_number, text.try_cast("double"))
    )
