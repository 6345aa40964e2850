"""Message codec: JSON observations on the wire, as Catalyst expressions.

A message is valid when its value is UTF-8 text holding one JSON object (white space
around it is allowed) with the keys ``id`` (a string, or an integer read as its
decimal text), ``timestamp`` (an integer), ``latitude``, ``longitude``,
``injuryIndex`` (numbers) and ``animalType`` (a string), spelled exactly so, present and
not null. Other keys are ignored.

Validation runs in one ``from_json`` pass with the strict Jackson options (no single
quotes, no NaN/Infinity tokens). ``id`` and ``animalType`` are read as VARIANT so the
JSON token type can be checked: a plain string schema would silently turn ``7.5``,
``true`` or a nested object into text. The numbers are read as typed doubles / longs,
which parses them bit-exactly and flags strings, fractions and other tokens as corrupt.
``from_json`` ignores text after the first value, so the trimmed text must also begin
with ``{`` and end with ``}``.

Only rejected messages take the slower path that names a reason: ``try_parse_json``
tells malformed text from well-formed JSON, and field lookups in that variant tell a
missing field from a wrongly typed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.schema import OBSERVATION_FIELDS

# JSON insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# Reject classes, in the order they are tested.
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_NOT_OBJECT = "not_object"
REASON_MISSING_FIELD = "missing_field"
REASON_WRONG_TYPE = "wrong_type"

_PARSE_SCHEMA = (
    "id variant, timestamp bigint, latitude double, longitude double, "
    "injuryIndex double, animalType variant, _corrupt string"
)
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}

# A JSON integer of any length.
_INTEGER = r"^-?[0-9]+$"
# A JSON scalar that is not a string, object or array, alone on the line.
_JSON_SCALAR = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|null)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value: str | Column = "value") -> Column:
    """The message value as text, or null when it is not valid UTF-8."""
    v = _col(value)
    return F.when(F.is_valid_utf8(v), v.cast("string"))


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def _single_value(text: Column) -> Column:
    """False when ``text`` holds anything but white space after its first JSON value.

    A marker is put behind the text in an array: it is the second element only if the
    text is exactly one value. The marker is a hash of the text, so no text can hold its own.
    """
    marker = F.hex(F.xxhash64(text))
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]'))
    return F.coalesce(F.get_json_object(wrapped, "$[1]") == marker, F.lit(False))


def _id_text(text: Column, j: Column) -> Column:
    """The id as text: a string as it is, an integer with all its digits, null for all else.

    A variant rounds long integers and shortens ``1.0``, so the digits of a number are taken from
    the message. A map of texts keeps them, and repeated keys in order, of which the last counts.
    """
    fields = F.map_entries(F.from_json(text, "map<string,string>", _PARSE_OPTIONS))
    last = F.element_at(F.filter(fields, lambda field: field["key"] == "id"), -1)["value"]
    whole = F.when(last == "-0", F.lit("0")).when(last.rlike(_INTEGER), last)
    kind = F.schema_of_variant(j["id"])
    return F.when(kind == "STRING", F.variant_get(j["id"], "$", "string")).when(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"), whole)


def _accepted(raw: Column, text: Column, first: Column, last: Column, j: Column, id_text: Column) -> Column:
    ok = (
        raw.isNotNull()
        & (F.length(raw) > 0)
        & text.isNotNull()
        & (first == F.lit("{"))
        & (last == F.lit("}"))
        & j["_corrupt"].isNull()
        & _single_value(text)
        & id_text.isNotNull()
        & j["timestamp"].isNotNull()
        & j["latitude"].isNotNull()
        & j["longitude"].isNotNull()
        & j["injuryIndex"].isNotNull()
        & _present(j["animalType"])
        & (F.schema_of_variant(j["animalType"]) == F.lit("STRING"))
    )
    return F.coalesce(ok, F.lit(False))


def _fields(accepted: Column, j: Column, id_text: Column) -> list[Column]:
    def keep(c: Column) -> Column:
        return F.when(accepted, c)

    return [
        keep(id_text).alias("id"),
        keep(j["timestamp"]).alias("timestamp"),
        keep(j["latitude"]).alias("latitude"),
        keep(j["longitude"]).alias("longitude"),
        keep(j["injuryIndex"]).alias("injuryIndex"),
        keep(F.variant_get(j["animalType"], "$", "string")).alias("animalType"),
    ]


def parse_message(value: str | Column = "value") -> Column:
    """Parse a binary or string message value into a struct (single expression form).

    Fields: ``accepted`` (boolean), ``reason`` (null when accepted), and the six
    observation fields (all null unless accepted). ``with_parsed`` gives the same
    columns from staged projections, which evaluates the JSON parse once per row.
    """
    raw = _col(value)
    text = value_text(raw)
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    first = trimmed.substr(1, 1)
    last = F.right(trimmed, F.lit(1))
    j = F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)
    id_text = _id_text(text, j)
    accepted = _accepted(raw, text, first, last, j, id_text)
    return F.struct(
        accepted.alias("accepted"),
        F.when(~accepted, reject_reason(raw, text, trimmed, j)).alias("reason"),
        *_fields(accepted, j, id_text),
    )


def with_parsed(df: DataFrame, value: str = "value", keep_value: bool = False) -> DataFrame:
    """Add ``accepted``, ``reason`` and the six observation fields parsed from ``value``.

    The parse is split into projections (text, then JSON, then the verdict, then the
    fields) so that the JSON text is parsed once per row and the verdict computed once,
    however many output columns read them. Works on batch and streaming DataFrames.
    """
    base = df.columns
    staged = df.withColumn("_text", value_text(value)).withColumn(
        "_trimmed", F.btrim(F.col("_text"), F.lit(JSON_WHITESPACE))
    )
    staged = staged.select(
        "*",
        F.from_json(F.col("_text"), _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_j"),
        F.col("_trimmed").substr(1, 1).alias("_first"),
        F.right(F.col("_trimmed"), F.lit(1)).alias("_last"),
    )
    raw, j = F.col(value), F.col("_j")
    staged = staged.select("*", _id_text(F.col("_text"), j).alias("_id"))
    staged = staged.select(
        "*", _accepted(raw, F.col("_text"), F.col("_first"), F.col("_last"), j, F.col("_id")).alias("accepted")
    )
    accepted = F.col("accepted")
    verdict = F.struct(
        accepted.alias("accepted"),
        F.when(~accepted, reject_reason(raw, F.col("_text"), F.col("_trimmed"), j)).alias("reason"),
        *_fields(accepted, j, F.col("_id")),
    )
    # The verdict leaves through a generator: Catalyst does not push filters on
    # generated columns below it, so a later filter such as "accepted" reads the
    # computed column instead of re-running the parse inside the filter.
    kept = [c for c in base if keep_value or c != value]
    return staged.select(*kept, F.inline(F.array(verdict)))


def reject_reason(raw: Column, text: Column, trimmed: Column, parsed: Column | None = None) -> Column:
    """First reject class that applies to a message known to be invalid.

    ``parsed`` is the message's ``from_json`` struct when the caller has it. The
    variant parser refuses objects with a repeated key, which ``from_json`` reads with
    the last value winning; such an object is classed from ``parsed`` instead, so a
    repeated key alone never makes a message malformed.
    """
    v = F.try_parse_json(text)
    first = trimmed.substr(1, 1)
    last = F.right(trimmed, F.lit(1))
    complete = (
        F.when(first == F.lit("{"), (last == F.lit("}")) & _single_value(text))
        .when(first == F.lit("["), last == F.lit("]"))
        .when(first == F.lit('"'), (last == F.lit('"')) & (F.length(trimmed) > 1))
        .otherwise(trimmed.rlike(_JSON_SCALAR))
    )
    missing = F.lit(False)
    for name in OBSERVATION_FIELDS:
        field = F.try_variant_get(v, f"$.{name}", "variant")
        missing = missing | field.isNull() | F.is_variant_null(field)
    if parsed is None:
        repeated_key = F.lit(False)
        missing_in_parsed = F.lit(False)
    else:
        repeated_key = v.isNull() & parsed["_corrupt"].isNull() & (first == F.lit("{")) & (last == F.lit("}"))
        missing_in_parsed = ~_present(parsed["id"]) | ~_present(parsed["animalType"])
        for name in ("timestamp", "latitude", "longitude", "injuryIndex"):
            missing_in_parsed = missing_in_parsed | parsed[name].isNull()
    return (
        F.when(raw.isNull() | (F.length(raw) == 0), F.lit(REASON_EMPTY))
        .when(text.isNull() | (v.isNull() & ~repeated_key) | ~complete, F.lit(REASON_MALFORMED))
        .when(first != F.lit("{"), F.lit(REASON_NOT_OBJECT))
        .when(repeated_key & missing_in_parsed, F.lit(REASON_MISSING_FIELD))
        .when(repeated_key, F.lit(REASON_WRONG_TYPE))
        .when(missing, F.lit(REASON_MISSING_FIELD))
        .otherwise(F.lit(REASON_WRONG_TYPE))
    )


def observation_json(
    obs_id: str | Column = "id",
    timestamp: str | Column = "timestamp",
    latitude: str | Column = "latitude",
    longitude: str | Column = "longitude",
    injury: str | Column = "injuryIndex",
    animal_type: str | Column = "animalType",
) -> Column:
    """Serialise the six observation fields as one JSON object (UTF-8 text)."""
    return F.to_json(
        F.struct(
            _col(obs_id).alias("id"),
            _col(timestamp).alias("timestamp"),
            _col(latitude).alias("latitude"),
            _col(longitude).alias("longitude"),
            _col(injury).alias("injuryIndex"),
            _col(animal_type).alias("animalType"),
        )
    )
