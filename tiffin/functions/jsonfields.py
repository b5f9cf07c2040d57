"""JSON validity, parsing and numeric fields inside documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_DECIMAL = "decimal(38,18)"
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object.

    Put in brackets, it must be an array of one value, which a single parse tells
    for malformed and empty text as well; an object begins with a brace. The parser
    accepts single quotes, so they are checked too.
    """
    col = F.col(text) if isinstance(text, str) else text
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    quoted = col.contains("'") & F.regexp_replace(col, JSON_STRING, "").contains("'")
    begins = col.startswith("{") | col.rlike(r"^[ \t\r\n]*\{")
    return F.coalesce(begins & alone & ~quoted, F.lit(False))


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse JSON text with a declared schema; absent fields become NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, schema)


def to_number(text: Column) -> Column:
    """A JSON number or numeric text as an exact wide decimal; NULL otherwise."""
    return text.try_cast(WIDE_DECIMAL)


def is_bad_number(text: Column) -> Column:
    """Present (not NULL) but neither a JSON number nor numeric text."""
    return text.isNotNull() & to_number(text).isNull()


def to_price(text: Column) -> Column:
    """An item or menu price as decimal(14,2), rounded half away from zero."""
    return to_number(text).cast("decimal(14,2)")


def to_bonus_5(text: Column) -> Column:
    """A loyalty bonus amount rounded half away from zero to 5 places."""
    return to_number(text).cast("decimal(19,5)")


def is_integer_text(text: Column) -> Column:
    """Text holding a whole number that fits a bigint (JSON ints arrive as text)."""
    return text.try_cast("bigint").isNotNull() & text.rlike(r"^\s*-?[0-9]+\s*$")
