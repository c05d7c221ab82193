"""Casts between delivered text and typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


# decimal digits with an optional sign, fraction and exponent
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(text: Column | str) -> Column:
    """True when the text is null or only spaces."""
    t = _col(text)
    return t.isNull() | (F.trim(t) == "")


def text_to_integer(text: Column | str, type_name: str = "int") -> Column:
    """Parse trimmed text as a whole number; blank gives null, bad text gives null.

    Plain digits are read exactly; the lossy exponent form of the CSV log
    ('1.76757E+12') is read through a double and accepted when whole.
    """
    t = F.trim(_col(text))
    t = F.when(t.rlike(NUMBER), t)  # a cast alone also takes '12d' and 'inf'
    exact = t.try_cast("bigint")
    as_double = t.try_cast("double")
    whole = F.when(~F.isnan(as_double) & (as_double == F.floor(as_double))
                   & (F.abs(as_double) < F.lit(9.0e18)), as_double.cast("bigint"))
    return F.coalesce(exact, whole).try_cast(type_name)


def text_to_double(text: Column | str) -> Column:
    """Parse trimmed text as a double; blank gives null, 'NaN' gives NaN."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER) | (t == "NaN"), t.try_cast("double"))


def unparsed(text: Column | str, parsed: Column) -> Column:
    """True when non-blank text failed to parse."""
    return ~blank(text) & parsed.isNull()


def cast_whole_decimal(value: Column | str, precision: int = 18) -> Column:
    """Store a fractional number at scale 0 by truncating toward zero.

    393.9 gives 393 and -41.7 gives -41, as a bulk loader that truncates
    rather than rounds stores them.  A direct decimal cast would round.
    """
    v = _col(value)
    return F.when(~F.isnan(v), v.cast("bigint")).cast(DecimalType(precision, 0))


def cast_on_insert(df: DataFrame, target: StructType) -> DataFrame:
    """Bind columns by position to a target schema, casting each to its type.

    Integers going into text columns become their decimal text ('1'..'12').
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(f"insert has {len(df.columns)} columns, target has "
                         f"{len(target.fields)}")
    return df.select([F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                      for c, f in zip(df.columns, target.fields)])
