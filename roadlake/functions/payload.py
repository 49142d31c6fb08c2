"""Column functions for message payloads: bytes to text, JSON in and out, record ids and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Producer-side text form of an event time: ISO-8601 without zone, microseconds kept.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# JSON writer options for payloads: every key is written, JSON null included, and times keep microseconds.
PAYLOAD_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS}

_JSON_SPACE = " \t\r\n"


# A time of day in place of an event time. Spark would read it as that time today, differently on every day.
_TIME_OF_DAY = r'("timestamp"\s*:\s*")(\s*T?\d{1,2}:)'


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text to parse; invalid byte sequences become U+FFFD instead of failing the row, and
    an event time that lacks its date is marked so that it does not parse."""
    return F.regexp_replace(F.make_valid_utf8(value.cast("string")), _TIME_OF_DAY, "$1?$2")


def is_object_text(text: Column) -> Column:
    """True when the text is one JSON object, with nothing before or after it.

    Spark's JSON reader stops at the end of the first value and takes single quotes for double ones. A text whose
    only `}` is its last character and that has no single quote needs no closer look; others are read once more as
    the one element of a strict array.
    """
    inner = F.btrim(text, F.lit(_JSON_SPACE))
    plain = (F.instr(inner, "}") == F.length(inner)) & ~text.contains("'")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    one = F.when(plain, F.lit(True)).otherwise(F.coalesce(F.size(elements) == 1, F.lit(False)))  # reads again only if it must
    return inner.startswith("{") & inner.endswith("}") & one


def parse_payload(text: Column, schema: T.StructType, source_zone: str | None = None) -> Column:
    """Permissive parse against a feed schema: a value that does not fit its column is NULL, the rest is kept.

    Keys match exactly, unknown keys are ignored, and a payload that is not one JSON object yields NULL.
    Event times without a zone are read in `source_zone` (the session zone, UTC for these jobs, when None).
    """
    options = {"timeZone": source_zone} if source_zone else {}
    return F.when(is_object_text(text), F.from_json(text, schema, options))


def computed_once(expr: Column) -> Column:
    """`expr`, marked so that filters on it are not pushed below the projection that computes it.

    Spark pushes a filter through a projection of deterministic expressions by substituting them into the
    condition, so a filter on a decoded field would parse every payload a second time. Guarding the value
    with the task's partition id (always >= 0) makes it non-deterministic to the optimizer, so filters read
    the computed value instead. Filters on envelope columns still reach the scan.
    """
    return F.when(F.spark_partition_id() >= 0, expr)


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, OBJECT<...>, ARRAY<...>,
    VOID for JSON null, or NULL when the key is absent."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == F.lit("STRING"), F.lit(False))


def is_json_number(value: Column) -> Column:
    kind = json_type(value)
    return F.coalesce(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.lit(False))


def json_payload(record: Column) -> Column:
    """A struct as UTF-8 JSON bytes: NULL fields written as JSON null, times as ISO text with microseconds."""
    return F.encode(F.to_json(record, PAYLOAD_JSON_OPTIONS), "UTF-8")


def iso_format(ts: Column) -> Column:
    """Timestamp to ISO-8601 text without zone (session zone, UTC for these jobs)."""
    return F.date_format(ts, ISO_MICROS)


def iso_parse(text: Column, strict: bool = False) -> Column:
    """ISO-8601 text to timestamp; lenient parsing gives NULL for bad text, strict parsing raises."""
    return F.to_timestamp(text) if strict else F.try_to_timestamp(text)


def epoch_millis(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, truncated."""
    return F.unix_millis(ts)


def record_id(*parts: Column | str) -> Column:
    """Stable record id: lower-case hex MD5 of the parts joined by ':'. Retries of the same input get the same id."""
    if not parts:
        return F.expr("uuid()")
    return F.md5(F.concat_ws(":", *[p if isinstance(p, Column) else F.col(p) for p in parts]))


def hour_of(ts: Column) -> Column:
    """Event time truncated to its UTC hour."""
    return F.date_trunc("hour", ts)
