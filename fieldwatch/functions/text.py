"""Text renderings of numbers and the alert / audit message formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(x: str | Column) -> Column:
    """Shortest decimal text that reads back to the same double, in plain notation.

    Spark renders a double the JVM way: the shortest round-trip digits, at least one
    digit after the point (``85.0``, ``80.25``), and scientific notation below 1e-3 or
    from 1e7 (``1.0E-4``). Scientific forms are rewritten in plain positional notation
    (``0.0001``) with string functions, so the whole conversion stays in the JVM.
    """
    s = _col(x).cast("string")
    # mantissa sign, integer digit(s), fraction digits and exponent of "d.dddE[-]n"
    sci = r"^(-?)(\d+)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, sci, 1)
    int_part = F.regexp_extract(s, sci, 2)
    frac = F.regexp_extract(s, sci, 3)
    exp = F.regexp_extract(s, sci, 4).cast("int")
    # drop a lone trailing zero of the mantissa fraction ("1.0E-4" -> digits "1")
    frac_digits = F.when(frac == F.lit("0"), F.lit("")).otherwise(frac)
    digits = F.concat(int_part, frac_digits)
    n_int = F.length(int_part)
    # position of the decimal point after shifting by the exponent
    point = n_int + exp
    negative_form = F.concat(
        sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits
    )
    padded = F.concat(digits, F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    int_text = padded.substr(F.lit(1), point)
    frac_text = F.when(
        F.length(padded) > point, padded.substr(point + 1, F.length(padded) - point)
    ).otherwise(F.lit("0"))
    positive_form = F.concat(sign, int_text, F.lit("."), frac_text)
    plain = F.when(point <= 0, negative_form).otherwise(positive_form)
    return F.when(s.rlike(sci), plain).otherwise(s)


def two_decimals(x: str | Column) -> Column:
    """Fixed two-decimal text, rounded half-even on the exact binary value.

    ``format_number`` with a pattern uses ``java.text.DecimalFormat``, which rounds the
    double's exact binary value (a double just below 2.675 gives ``2.67``) and, with
    the pattern ``0.00``, writes no grouping separators.
    """
    return F.call_function("format_number", _col(x), F.lit("0.00"))


def alert_message(animal_type: str | Column = "animalType", score: str | Column = "injuryIndex") -> Column:
    """Chat alert text: a headline, a space and a newline, then type and raw score."""
    return F.concat(
        F.lit("High Injury Index Alert! \nAnimal Type: "),
        _col(animal_type),
        F.lit(", Injury Index: "),
        double_text(score),
    )


def audit_line(
    batch_id: str | Column,
    obs_id: str | Column = "id",
    animal_type: str | Column = "animalType",
    score: str | Column = "injuryIndex",
) -> Column:
    """Per-record log line of the alerting stream."""
    return F.concat(
        F.lit("Batch: "),
        _col(batch_id).cast("string"),
        F.lit(", ID: "),
        _col(obs_id),
        F.lit(", Animal Type: "),
        _col(animal_type),
        F.lit(", Injury Index: "),
        double_text(score),
    )
