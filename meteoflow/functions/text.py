"""Text renderings used by reports and exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_double_text(d: Column) -> Column:
    """Shortest decimal text that reads back as the same double, ``.0`` on whole numbers.

    Spark renders doubles with the shortest round-trip digits but switches to
    E notation outside [1e-3, 1e7). As a Python writer does, the plain form is
    used inside [1e-4, 1e16) and ``1e-05`` / ``1.5e+20`` style outside it.
    """
    java = d.cast("string")
    use_plain = java.contains("E") & (F.abs(d) >= F.lit(1e-4)) & (F.abs(d) < F.lit(1e16))
    plain = F.regexp_replace(F.regexp_replace(d.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0")
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    sci = F.concat(
        mantissa, F.lit("e"), F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(use_plain, plain)
        .when(java.contains("E"), sci)
        .otherwise(java)
    )


def element_label(name: Column, unit: Column) -> Column:
    """``name [unit]``, the label of an element in summaries."""
    return F.concat(name, F.lit(" ["), unit, F.lit("]"))


def escape_line_protocol(text: Column) -> Column:
    """Backslash before spaces, commas and equals signs."""
    return F.regexp_replace(text, r"([ ,=])", r"\\$1")
