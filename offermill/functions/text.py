"""Column helpers for trimming strings, parsing numbers and rendering URL templates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Spark's casts also accept '5d', '1e3' and 'NaN', so validate against these patterns before casting.
_PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_INTEGER = rf"^{_PADDING}([+-]?[0-9]{{1,9}}){_PADDING}\z"
_DECIMAL = rf"^{_PADDING}([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)){_PADDING}\z"


def strip(text: Column | str, characters: Column | str = WHITE_SPACE) -> Column:
    """Trim ``characters`` from both ends. They are treated as a character set, not a prefix or suffix."""
    return F.btrim(text, F.lit(characters))


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null (not an empty string) if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def to_integer(text: Column | str) -> Column:
    """Parse an optionally signed integer of one to nine digits, ignoring surrounding whitespace; null if invalid."""
    return regexp_extract_or_null(text, _INTEGER).cast("int")


def to_decimal(text: Column | str) -> Column:
    """Parse an optionally signed plain decimal as a double, ignoring surrounding whitespace; null if invalid."""
    return regexp_extract_or_null(text, _DECIMAL).cast("double")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in ``template`` with the matching column. Returns null if any of those is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name].cast("string"))
    return F.concat(*parts)
