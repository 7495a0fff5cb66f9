"""Decoding of JSON click messages: strict about names, loose about numbers.

A payload is accepted when it is one JSON object with double-quoted names,
every name is one of the eight message fields (case-sensitive), ``short_id``
is present and not null, and ``short_created_by`` is absent, null, ``""`` or a
number / numeric string whose value truncated toward zero fits a 32-bit int.
Text after the closing brace is ignored; a repeated name takes its last value.

Otherwise the message is rejected with the first reason that applies, in this
order: ``malformed``, ``unknown_field``, ``null_key``, ``bad_type``.

Everything is built from JVM-side expressions: one ``from_json`` into string
fields (strict options) for the values, and ``json_object_keys`` for the name
check.  Parsing every field as a string keeps ``"42"`` and ``4.7`` usable and
keeps strings byte-exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.schemas import MESSAGE_FIELDS

CORRUPT_COLUMN = "_corrupt_record"

# Reasons a message is set apart, in the order they are checked.
REASONS = ("malformed", "unknown_field", "null_key", "bad_type")

_RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# Strict parser options: names must be double-quoted, NaN/Infinity are not
# numbers, raw control characters inside strings are invalid.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
}

# A plain decimal number, optionally signed: group 1 is its exact integer part.
_PLAIN_NUMBER = r"^([-+]?[0-9]+)(\.[0-9]*)?$"
# Any numeric form (leading dot, exponent, plain): converted through DOUBLE.
_ANY_NUMBER = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def parse_payload(value: Column) -> Column:
    """Parse a payload into a struct of the eight fields as text, plus a corrupt marker."""
    return F.from_json(value, _RAW_SCHEMA, _JSON_OPTIONS)


def number_text(value: Column, name: str, parsed: Column) -> Column:
    """``parsed`` (the field ``name`` as text), spelled as in the payload when it is a JSON number.

    The parser renders numbers with a fraction or exponent anew: ``1.50`` as ``1.5``, ``1e3`` as ``1000.0``.
    """
    after_name = F.regexp_extract_all(value, F.lit(rf'"{name}"\s*:\s*(-?[0-9][-+.0-9eE]*|")'), F.lit(1))
    spelled = F.try_element_at(after_name, F.lit(-1))
    # Most values have no full stop, which is quicker to see than that a pattern does not match.
    rendered = parsed.contains(".") & parsed.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$")
    return F.when(rendered & (spelled.try_cast("double") == parsed.try_cast("double")), spelled).otherwise(parsed)


def creator_parts(text: Column) -> tuple[Column, Column]:
    """The two readings of a textual ``short_created_by``, each one regex per row.

    ``plain``: the exact integer part of a plain decimal number ("" otherwise);
    ``number``: the value of any numeric form as DOUBLE (null otherwise).
    """
    plain = F.regexp_extract(text, _PLAIN_NUMBER, 1)
    number = F.when(text.rlike(_ANY_NUMBER), text.try_cast("double"))
    return plain, number


def creator_from_parts(plain: Column, number: Column) -> Column:
    """INT from ``creator_parts``: the exact integer part of a plain number, else
    the DOUBLE truncated toward zero; null outside the 32-bit range."""
    exact = F.when(plain != "", plain.try_cast("decimal(38,0)"))
    truncated = F.when(F.abs(number) < 2147483649.0,
                       F.when(number < 0, F.ceil(number)).otherwise(F.floor(number)))
    value = F.coalesce(exact, truncated.try_cast("decimal(38,0)"))
    return F.when(value.between(_INT_MIN, _INT_MAX), value.cast("int"))


def creator_as_int(text: Column) -> Column:
    """Convert the textual ``short_created_by`` to INT, truncating toward zero.

    Null for null, ``""``, non-numeric text and values outside the 32-bit range.
    """
    return creator_from_parts(*creator_parts(text))


def creator_is_bad(text: Column, creator: Column | None = None) -> Column:
    """True when ``short_created_by`` is present but not a usable 32-bit number.

    ``creator`` is ``creator_as_int(text)`` when the caller has computed it.
    """
    creator = creator_as_int(text) if creator is None else creator
    return text.isNotNull() & (text != "") & creator.isNull()


def decode_reason(value: Column, parsed: Column, names: Column, creator: Column | None = None) -> Column:
    """The rejection reason of a payload, or null when it is accepted.

    ``parsed`` is ``parse_payload(value)``, ``names`` is
    ``json_object_keys(value)`` and ``creator`` (optional) is the INT
    ``short_created_by``; they are passed in so callers can compute each
    parse once and reuse it.
    """
    allowed = F.array(*[F.lit(n) for n in MESSAGE_FIELDS])
    malformed = (value.isNull() | parsed.isNull() | names.isNull()
                 | parsed.getField(CORRUPT_COLUMN).isNotNull())
    unknown = F.size(F.array_except(names, allowed)) > 0
    null_key = parsed.getField("short_id").isNull()
    bad_type = creator_is_bad(parsed.getField("short_created_by"), creator)
    return (F.when(malformed, F.lit(REASONS[0]))
            .when(unknown, F.lit(REASONS[1]))
            .when(null_key, F.lit(REASONS[2]))
            .when(bad_type, F.lit(REASONS[3])))


def decoded_fields(parsed: Column, short_id: Column, creator: Column) -> list[Column]:
    """The eight typed message fields in message order: two as given, the others from ``parse_payload`` output."""
    own = {"short_id": short_id, "short_created_by": creator}
    return [own.get(name, parsed.getField(name)).alias(name) for name in MESSAGE_FIELDS]
