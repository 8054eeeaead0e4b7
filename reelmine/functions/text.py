"""Text helpers for comma-separated catalog, rating and basket lines."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r$", "")


def fields(line: str | Column, drop_trailing_empty: bool = True) -> Column:
    """Split a line on commas.

    With ``drop_trailing_empty`` the trailing empty fields are removed first, the
    way Java's ``String.split`` treats them, so ``"1,a,,"`` gives ``["1", "a"]``.
    Inner empty fields are kept.
    """
    c = _col(line)
    if drop_trailing_empty:
        c = F.regexp_replace(c, ",+$", "")
    return F.split(c, ",", -1)


def utf16_key(s: str | Column) -> Column:
    """A binary sort key that orders strings by UTF-16 code units.

    Spark compares strings by UTF-8 bytes (code point order); Java and the
    catalog tooling compare UTF-16 code units. The two differ only when a
    supplementary character meets one in U+E000..U+FFFF, and this key makes
    the UTF-16 order explicit.
    """
    return F.encode(_col(s), "UTF-16BE")


def _java_double(v: float) -> str | None:
    """Java's ``Double.toString`` layout with the shortest round-trip digits."""
    if v is None or math.isnan(v):
        return None if v is None else "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(v)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0")
    exp += len(digits) - len(ds)
    e10 = len(ds) + exp - 1  # exponent of the first significant digit
    neg = "-" if sign else ""
    if 1e-3 <= abs(v) < 1e7:
        if e10 >= 0:
            whole = ds[: e10 + 1].ljust(e10 + 1, "0")
            frac = ds[e10 + 1 :] or "0"
        else:
            whole, frac = "0", "0" * (-e10 - 1) + ds
        return f"{neg}{whole}.{frac}"
    return f"{neg}{ds[0]}.{ds[1:] or '0'}E{e10}"


@F.pandas_udf(StringType())
def _java_double_udf(v: pd.Series) -> pd.Series:
    return v.map(lambda x: None if x is None else _java_double(x))


def java_double_text(c: str | Column) -> Column:
    """Doubles as text: the shortest decimal that reads back to the same value,
    with at least one fractional digit, and ``E`` notation below 1e-3 or from
    1e7 up (``1.0``, ``3.3333333333333335``, ``1.0E-4``).

    Spark's own cast prints the JVM's digits, which on older JVMs are not
    always the shortest, so text sinks use this Arrow-batched formatter.
    """
    d = _col(c).cast("double")
    # Arrow hands nulls to pandas as NaN, so nulls are kept out of the UDF.
    return F.when(d.isNotNull(), _java_double_udf(d))
