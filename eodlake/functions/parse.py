"""Column expressions that type loosely delivered feed text.

All parsing is native Spark SQL (regex guards plus ``try_*`` casts), so it stays
inside whole-stage code generation. Each parser returns the typed value, or NULL
when the text is absent or unparseable; :func:`field_error` tells the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boolean spellings accepted by the feeds (after trimming and lower-casing).
TRUE_WORDS = ["1", "true", "y", "yes", "t"]
FALSE_WORDS = ["0", "false", "n", "no", "f"]

# Plain decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DASH_DATE = r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}$"
COMPACT_DATE = r"^[0-9]{8}$"
SLASH_DATE = r"^[0-9]{1,4}/[0-9]{1,2}/[0-9]{1,2}$"
CLOCK_HMS = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
CLOCK_HM = r"^[0-9]{1,2}:[0-9]{1,2}$"


#: All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(col: Column) -> Column:
    """Remove outer white space, Unicode spaces included."""
    return F.trim(col, F.lit(WHITE_SPACE))


def present(col: Column) -> Column:
    """The text itself, or NULL when it is NULL or empty (blank text counts as present)."""
    return F.when(col.isNull() | (col == F.lit("")), F.lit(None).cast("string")).otherwise(col)


def first_present(values: list[Column]) -> Column:
    """The first value that is neither NULL nor empty; a bad first value does not fall through."""
    return F.coalesce(*[present(v) for v in values]) if len(values) > 1 else present(values[0])


def parse_double(col: Column, stripped: bool = False) -> Column:
    """Plain decimal text as a double; commas, 'nan', 'inf' and overflow are invalid."""
    text = col if stripped else strip_ws(col)
    cast = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(F.abs(cast) != F.lit(float("inf")), cast)


def parse_number_text(text: Column) -> Column:
    """Trimmed decimal text as a double, before the finiteness check of :func:`finite`."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def finite(value: Column) -> Column:
    """The value, or NULL when it overflowed to infinity."""
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_long(col: Column, stripped: bool = False) -> Column:
    """Decimal text truncated toward zero; NULL when it does not fit a long."""
    text = col if stripped else strip_ws(col)
    as_decimal = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(DECIMAL_TEXT), as_decimal.try_cast("long"))


def parse_bool(col: Column, stripped: bool = False) -> Column:
    text = F.lower(col if stripped else strip_ws(col))
    return (F.when(text.isin(TRUE_WORDS), F.lit(True))
            .when(text.isin(FALSE_WORDS), F.lit(False)))


def parse_date(col: Column, stripped: bool = False) -> Column:
    """Year-month-day with '-', with no separator (8 digits) or with '/'."""
    text = col if stripped else strip_ws(col)
    return F.coalesce(
        F.when(text.rlike(DASH_DATE), F.try_to_date(text, "y-M-d")),
        F.when(text.rlike(COMPACT_DATE), F.try_to_date(text, "yyyyMMdd")),
        F.when(text.rlike(SLASH_DATE), F.try_to_date(text, "y/M/d")),
    )


def parse_time(col: Column, stripped: bool = False) -> Column:
    """H:m:s or H:m, written back as HH:mm:ss."""
    text = col if stripped else strip_ws(col)
    stamp = F.coalesce(
        F.when(text.rlike(CLOCK_HMS), F.try_to_timestamp(text, F.lit("H:m:s"))),
        F.when(text.rlike(CLOCK_HM), F.try_to_timestamp(text, F.lit("H:m"))),
    )
    return F.date_format(stamp, "HH:mm:ss")


PARSERS = {
    "string": lambda c, stripped=False: c,
    "double": parse_double,
    "long": parse_long,
    "bool": parse_bool,
    "date": parse_date,
    "time": parse_time,
}


def field_error(raw: Column, typed: Column, required: bool) -> Column:
    """1 when a required value is absent or a present value does not parse, else 0."""
    absent = raw.isNull()
    bad = (~absent) & typed.isNull()
    flag = (absent | bad) if required else bad
    return flag.cast("int")
