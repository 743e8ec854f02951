"""Key expressions: station ids, file names and the lookup collation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookups of station ids and element abbreviations ignore case, accents and
# trailing spaces, as the relational store's collation does.
LOOKUP_COLLATION = "UNICODE_CI_AI_RTRIM"

# Observation file names: <kind>-<station id>-<period>.json. The station id
# itself holds hyphens, so the pattern is anchored at both ends.
FILE_NAME_PATTERN = r"^([^-]+)-(.+)-([0-9]+)\.json$"

CADENCE_OF_KIND = {"10m": "10M", "dly": "DLY"}


def lookup_key(col: Column) -> Column:
    """Collated key used for every registry lookup."""
    return F.collate(col, LOOKUP_COLLATION)


def binary_text(col: Column) -> Column:
    """Drop a collation again, for output columns."""
    return F.collate(col, "UTF8_BINARY")


def remove_spaces(col: Column) -> Column:
    """Remove every space, not only at the ends (metadata station ids carry stray spaces)."""
    return F.replace(col, F.lit(" "), F.lit(""))


def _nullif_empty(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def file_kind(file_name: Column) -> Column:
    """Text before the first hyphen of a file name (10m, dly, meta1, meta2)."""
    return _nullif_empty(F.regexp_extract(file_name, r"^([^-]*)-", 1))


def file_wsi(file_name: Column) -> Column:
    """Station id of an observation file: between the first and the last hyphen."""
    return _nullif_empty(F.regexp_extract(file_name, FILE_NAME_PATTERN, 2))


def file_period(file_name: Column) -> Column:
    """Period digits between the last hyphen and ``.json``."""
    return _nullif_empty(F.regexp_extract(file_name, FILE_NAME_PATTERN, 3))


def cadence_of_kind(kind: Column) -> Column:
    expr = F.lit(None).cast("string")
    for k, cad in CADENCE_OF_KIND.items():
        expr = F.when(kind == F.lit(k), F.lit(cad)).otherwise(expr)
    return expr


def base_name(path: Column) -> Column:
    """Part of a path or URL after its last slash."""
    return F.substring_index(path, "/", -1)
