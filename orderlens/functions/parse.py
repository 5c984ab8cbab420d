"""Column functions that turn raw order text into typed values.

Every parser returns NULL for text it cannot read instead of raising, so a
cleaner can type first and drop incomplete rows afterwards. All of them are
built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Optional sign and digits, optionally followed by '.' and more digits; the
# first group is the integer part.
INTEGRAL_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?$"
# A plain decimal: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+([.][0-9]*)?$"
# Date, 'T' or a space, clock time with optional fraction, then an optional
# 'Z' or UTC offset, which is dropped without moving the clock; the first group
# is what stays.
DATETIME_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

# Payment outcome words, compared after trimming and lower-casing.
SUCCESS_WORDS = ("true", "t", "yes", "y", "1")
FAILURE_WORDS = ("false", "f", "no", "n", "0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The empty string becomes NULL; any other text is kept as it is."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def to_integral(c, data_type: DataType = LongType()) -> Column:
    """Integer part of trimmed '[sign]digits[.digits]' text, NULL if it does
    not fit ``data_type`` or is not such text ('3.7' -> 3, '-1' -> -1)."""
    return F.regexp_extract(F.trim(_col(c)), INTEGRAL_TEXT, 1).try_cast(data_type)


def to_money(c, data_type: DecimalType = DecimalType(18, 2)) -> Column:
    """Trimmed plain decimal text rounded half up to the type's scale;
    NULL for anything else ('$5.00', 'nan', '1e3') or on overflow."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))


def to_fractional(c, data_type: DataType = DoubleType()) -> Column:
    """Plain decimal text as a floating-point number, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))


def to_wall_clock(c) -> Column:
    """Date and time text ('T' or space between them) as a timestamp without
    zone. A trailing 'Z' or offset is dropped and the clock kept as written;
    impossible dates and times give NULL."""
    return F.regexp_extract(_col(c), DATETIME_TEXT, 1).try_cast(TimestampNTZType())


def payment_succeeded(c) -> Column:
    """True for a success word, False for a failure word, NULL otherwise
    (trimmed, case ignored)."""
    word = F.lower(F.trim(_col(c)))
    return F.when(word.isin(*SUCCESS_WORDS), F.lit(True)).when(word.isin(*FAILURE_WORDS), F.lit(False))


def parse_as(c, data_type: DataType) -> Column:
    """Type one raw text column by the cleaner's rules for ``data_type``."""
    if isinstance(data_type, StringType):
        return blank_to_null(c)
    if isinstance(data_type, (IntegerType, LongType, ShortType)):
        return to_integral(c, data_type)
    if isinstance(data_type, DecimalType):
        return to_money(c, data_type)
    if isinstance(data_type, (DoubleType, FloatType)):
        return to_fractional(c, data_type)
    if isinstance(data_type, TimestampNTZType):
        return to_wall_clock(c)
    if isinstance(data_type, BooleanType):
        return payment_succeeded(c)
    raise TypeError(f"no text parser for {data_type.simpleString()}")


def typed_columns(schema: StructType, source: dict | None = None) -> list[Column]:
    """One parsed column per schema field, aliased to the field name.
    ``source`` maps a field name to the raw column to read, by default the
    column of the same name."""
    source = source or {}
    return [parse_as(source.get(f.name, f.name), f.dataType).alias(f.name) for f in schema.fields]


def instant_to_utc_wall_clock(c) -> Column:
    """An instant (timestamp with zone) as its UTC wall-clock time without
    zone, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit("1970-01-01 00:00:00").cast(TimestampNTZType()))


def wall_clock_text(c) -> Column:
    """A wall-clock time as 'yyyy-MM-dd HH:mm:ss', whatever the session's zone."""
    return F.substring(_col(c).cast(TimestampNTZType()).cast("string"), 1, 19)


def truncated_clock(c, hour: bool) -> Column:
    """A wall-clock time cut to its hour or day, whatever the session's zone."""
    text = wall_clock_text(c)
    return F.concat(F.substring(text, 1, 13 if hour else 10), F.lit(":00:00" if hour else " 00:00:00")).cast(TimestampNTZType())
