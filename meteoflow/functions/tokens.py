"""Typing of JSON tokens.

Rows of observation and metadata files are positional JSON arrays whose cells
have no fixed type. A reading counts only when its value token is a float, so
the token type is data. Cells are parsed once into ``array<variant>`` and each
cell is classified from its variant type, never from a string rendering
(which would make ``5.0`` and ``"5.0"`` look alike).

The builders return Spark SQL expression text over column names (or other
expression text), so a whole typed projection reaches the JVM in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"


def sql(expr: str) -> Column:
    """Column from expression text."""
    return F.expr(expr)


def parse_json_text(text: str) -> str:
    """JSON text to a variant; null when the text is not valid JSON.

    ``NaN`` and ``Infinity`` tokens are accepted, as a Python reader accepts them.
    """
    return f"from_json({text}, 'variant')"


def json_is_valid(text: str) -> str:
    """True when the whole text is one valid JSON document (``NaN`` and ``Infinity`` count as tokens).

    The parsers stop after the first document and ignore what follows it. So
    the text is read as the first of two cells: anything after it, even a
    closing bracket, changes the number of cells. The cheap length scan settles
    almost every row; the others, and texts with single quotes, which that scan
    takes for string marks, are parsed in full.
    """
    pair = f"concat('[', {text}, ',7]')"
    strict = f"from_json({pair}, 'variant', map('allowSingleQuotes', 'false'))"
    return (
        f"(CASE WHEN instr({text}, '\\'') = 0 AND json_array_length({pair}) = 2 THEN true "
        f"ELSE coalesce(size(try_variant_get({strict}, '$', 'array<variant>')) = 2, false) END)"
    )


def as_cells(variant: str) -> str:
    """The variant as ``array<variant>``; null unless it is a JSON array."""
    return f"try_variant_get({variant}, '$', 'array<variant>')"


def text_cells(text: str) -> str:
    """JSON text straight to ``array<variant>`` (null for non-arrays and bad text)."""
    return as_cells(parse_json_text(text))


def cell(cells: str, index: int) -> str:
    """Cell by 0-based index, or from the end when negative; null when absent."""
    return f"try_element_at({cells}, {index + 1 if index >= 0 else index})"


def token_type(c: str) -> str:
    """Variant type name of a cell (``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``STRING``...)."""
    return f"schema_of_variant({c})"


def is_number(c: str) -> str:
    t = token_type(c)
    return f"({t} IN {INT_TYPES} OR startswith({t}, 'DECIMAL') OR {t} = 'DOUBLE')"


def as_double(c: str) -> str:
    return f"try_variant_get({c}, '$', 'double')"


def as_text(c: str) -> str:
    """Cell as plain text: strings unquoted, numbers and booleans rendered, null for JSON null."""
    return f"CASE WHEN {token_type(c)} != 'VOID' THEN try_variant_get({c}, '$', 'string') END"


def string_cell(c: str) -> str:
    """The cell's text only when it is a JSON string."""
    return f"CASE WHEN {token_type(c)} = 'STRING' THEN try_variant_get({c}, '$', 'string') END"


def written_cell(text: str, index: int) -> str:
    """A cell of a JSON array as text: an integer keeps its digits, other numbers have a point or an exponent."""
    return cell(f"from_json({text}, 'array<string>')", index)


def value_kind(c: str, written: str | None = None) -> str:
    """Kind of a value token: float, int, string, null, nan or other.

    float is a finite number written with a fraction or exponent; nan covers
    NaN and infinities (also an exponent too large for a double). Variants hold
    numbers of 19 digits or more alike whether they have a fraction or not, so
    ``written`` (see ``written_cell``) decides on those. Without it they count as
    integers up to 38 digits.
    """
    t = token_type(c)
    d = as_double(c)
    long_number = f"{t} RLIKE '^DECIMAL.(19|[23][0-9]),0'"
    if written is not None:
        long_number = f"({long_number} OR {t} = 'DOUBLE') AND {written} RLIKE '^-?[0-9]+$'"
    return (
        f"CASE WHEN {t} IN {INT_TYPES} OR {long_number} THEN 'int' "
        f"WHEN startswith({t}, 'DECIMAL') THEN 'float' "
        f"WHEN {t} = 'DOUBLE' THEN CASE WHEN isnan({d}) OR abs({d}) = double('infinity') THEN 'nan' ELSE 'float' END "
        f"WHEN {t} = 'STRING' THEN 'string' WHEN {t} = 'VOID' THEN 'null' ELSE 'other' END"
    )


def number_value(c: str) -> str:
    """The number of an int or finite float token, else null."""
    d = as_double(c)
    return f"CASE WHEN {is_number(c)} AND NOT isnan({d}) AND abs({d}) != double('infinity') THEN {d} END"


def quality_passes(c: str) -> str:
    """Quality verdict: a JSON number equal to zero, or ``false``. ``"0"`` and null fail."""
    return (
        f"coalesce(CASE WHEN {is_number(c)} THEN {as_double(c)} = 0.0 "
        f"WHEN {token_type(c)} = 'BOOLEAN' THEN NOT try_variant_get({c}, '$', 'boolean') ELSE false END, false)"
    )


def normal_cell_text(c: str) -> str:
    """Canonical text of a cell for equality tests: numbers compared as numbers.

    ``2`` and ``2.0`` give the same text; strings keep their quotes so that
    ``"2"`` differs from ``2``.
    """
    return f"CASE WHEN {is_number(c)} THEN concat('#', cast({as_double(c)} AS STRING)) ELSE to_json({c}) END"


def row_text(row: str, cells: str | None = None) -> str:
    """JSON text of a row held as a variant, or of its ``cells``, that reads back with the same token types.

    Spark's own text drops the fraction of ``5.0`` and puts NaN and infinities in quotes.
    """
    cells = cells or as_cells(row)
    number = f"cast({as_double('x')} AS STRING)"
    cell_text = f"CASE {value_kind('x')} WHEN 'nan' THEN {number} WHEN 'float' THEN {number} ELSE to_json(x) END"
    return f"coalesce(concat('[', array_join(transform({cells}, x -> {cell_text}), ','), ']'), to_json({row}))"


def last_token_text(text: str, c: str) -> str:
    """The last cell of a JSON array as written: numbers verbatim from the text,
    strings with their quotes, and ``null``, ``true`` or ``false``."""
    t = token_type(c)
    return (
        f"CASE WHEN {t} = 'VOID' THEN 'null' "
        f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN try_variant_get({c}, '$', 'boolean') THEN 'true' ELSE 'false' END "
        f"WHEN {is_number(c)} THEN regexp_extract({text}, '([-+0-9.eE]+|NaN|-?Infinity)\\\\s*\\\\]\\\\s*$', 1) "
        f"ELSE to_json({c}) END"
    )
