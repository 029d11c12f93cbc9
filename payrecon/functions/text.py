"""Strict text-to-value parsing as Spark column expressions.

Spark's casts are lenient (``'2024-3-1'`` is a date, ``'.5'`` a decimal) and
under ANSI mode a plain ``cast`` of bad text fails the whole job.  These helpers
first check the exact accepted shape with a regular expression and then use
``try_cast``, so untrusted text becomes NULL instead of raising, and the result
does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, as $ also matches before a final line break.
# An optional sign, digits with an optional fraction, and an optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# yyyy-MM-dd, 'T' or one blank, HH:mm:ss, optional fraction, optional 'Z' or +-hh:mm.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Exactly yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


# One flat JSON object, without quotes or signs that a lenient parser would let pass.
PLAIN_OBJECT_PATTERN = r"^\s*\{[^{}'\x00-\x1F]*\}\s*\z"
# A value that starts like a number with more digits than a double keeps.
LONG_NUMBER_PATTERN = r":\s*-?[0-9.]{16}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: str | Column) -> Column:
    """Binary to text; invalid UTF-8 byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def decimal_from_text(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Text to decimal(precision, scale), rounded half up; NULL unless it is a plain number.

    Surrounding blanks are ignored.  Text that is not a number, or whose integer
    part does not fit the precision, gives NULL.
    """
    s = F.trim(_col(c))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def timestamp_from_text(c: str | Column) -> Column:
    """ISO-like text to a timestamp; text without an offset is taken as UTC.

    Accepts ``yyyy-MM-dd[T ]HH:mm:ss[.f][Z|+hh:mm]`` only; anything else, or a
    field out of range, gives NULL.
    """
    s = _col(c)
    with_zone = F.when(s.rlike(ZONE_SUFFIX_PATTERN), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))


def without_group_commas(c: str | Column) -> Column:
    """``1,204.50`` as ``1204.50``; text whose commas do not part groups of three digits stays as it is."""
    s = F.trim(_col(c))
    return F.when(s.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"), F.replace(s, F.lit(","), F.lit(""))).otherwise(_col(c))


def minute_from_text(c: str | Column) -> Column:
    """A real ``dd/MM/yyyy HH:mm`` in UTC to a timestamp; anything else gives NULL."""
    return timestamp_from_text(F.when(_col(c).rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"), F.regexp_replace(
        _col(c), r"^(..)/(..)/(....) (.....)", "$3-$2-$1T$4:00Z")))


def date_from_text(c: str | Column) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real day to a date; anything else gives NULL."""
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def flow_of(flow_name: str | Column) -> Column:
    """The last dot-separated part of a flow name, so qualified and bare names agree."""
    return F.substring_index(_col(flow_name), ".", -1)


def json_long(json_text: str | Column, path: str) -> Column:
    """An integer at a JSON path, NULL when absent or not an integer."""
    return F.get_json_object(_col(json_text), path).try_cast("bigint")


def strict_object(json_text: str | Column) -> Column:
    """The text of a JSON object that ``json_tuple`` reads without mistakes, empty for any other text or NULL.

    ``json_tuple`` accepts single quotes and text after the closing brace, and
    rounds numbers to doubles.  Objects that could be affected are parsed
    strictly and rewritten with every value as text; a field given twice makes
    them invalid.  All others pass as they are.  The result is never NULL, for
    which ``json_tuple`` may repeat the values of the row before.
    """
    s = _col(json_text)
    is_plain = s.rlike(PLAIN_OBJECT_PATTERN) & ~s.rlike(LONG_NUMBER_PATTERN)
    # Inside an array, anything after the object is an error or a second element.
    found = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), s, F.lit("]"))), "$", "array<map<string,string>>")
    rewritten = F.when(F.size(found) == 1, F.to_json(F.get(found, F.lit(0))))
    return F.coalesce(F.when(is_plain, s).otherwise(rewritten), F.lit(""))
