"""JSON decoding of feed messages and encoding of post envelopes.

Fields are parsed to VARIANT so that their JSON type can be checked: a field
counts only when it has the expected type, e.g. ``text`` only when it is a
string. Content after a complete leading object is ignored, and malformed
messages give nulls instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STATUS_FIELDS = "id VARIANT, lang VARIANT, text VARIANT, timestamp_ms VARIANT"
_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def string_field(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _integral_field(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).isin(_INTEGRAL), F.variant_get(v, "$", "bigint"))


def epoch_millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds as a zone-free timestamp in UTC; null outside years 1 to 9999."""
    in_range = ms.between(F.lit(_MIN_MILLIS), F.lit(_MAX_MILLIS))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(in_range, F.timestamp_add("MILLISECOND", ms, epoch))


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_fields(value: Column) -> Column:
    """The status fields of one raw message as a struct of VARIANT values."""
    return F.from_json(value, _STATUS_FIELDS, _STRICT)


def parse_notice_fields(value: Column) -> Column:
    """The fields that tell posts from notices, with ``malformed`` set where parsing failed.

    ``delete`` and ``limit`` keep their JSON text, since a VARIANT allows no repeated keys.
    """
    return F.from_json(value, "lang VARIANT, text VARIANT, delete STRING, limit STRING, malformed STRING",
                       _STRICT | {"columnNameOfCorruptRecord": "malformed"})


def starts_with_object(value: Column, fields: Column) -> Column:
    """Whether a message parsed by ``parse_notice_fields`` starts with a complete JSON object."""
    return F.coalesce(value.rlike(r"^[ \t\r\n]*\{") & fields.isNotNull() & fields["malformed"].isNull(), F.lit(False))


def holds_object(value: Column, fields: Column, name: str) -> Column:
    """Whether field ``name`` of a message parsed by ``parse_notice_fields`` is a JSON object.

    The text of a string may look like an object, so the message itself has to open one too.
    """
    opens = value.rlike(rf'"{name}"[ \t\r\n]*:[ \t\r\n]*\{{')
    return F.coalesce(fields[name].startswith("{") & opens, F.lit(False))


def deleted_id(value: Column, fields: Column) -> Column:
    """The integer at ``delete.status.id`` of a deletion notice, else null."""
    notice = F.from_json(F.when(holds_object(value, fields, "delete"), fields["delete"]), "status struct<id:variant>", _STRICT)
    return _integral_field(notice["status"]["id"])


def status_of(j: Column) -> Column:
    """Struct of ``post_id, ts, lang, text`` typed from parsed status fields."""
    ts_v = j["timestamp_ms"]
    ts_text = string_field(ts_v)
    millis = F.coalesce(
        F.when(ts_text.rlike("^[0-9]+$"), ts_text.try_cast("bigint")),
        _integral_field(ts_v),
    )
    return F.struct(
        _integral_field(j["id"]).alias("post_id"),
        epoch_millis_to_ntz(millis).alias("ts"),
        string_field(j["lang"]).alias("lang"),
        string_field(j["text"]).alias("text"),
    )


def envelope(text: Column) -> Column:
    """The compact one-element envelope ``[{"tweet":T}]`` of a text, as UTF-8 JSON."""
    return F.to_json(F.array(F.struct(text.alias("tweet"))))


def parse_envelope(stored: Column) -> Column:
    """A stored envelope, parsed: ``exact`` or, where that fails, its first ``tweet``.

    The parser ignores what follows a complete value. So the envelope becomes the first of
    two array elements, and the closing one shows whether the envelope was all there was.
    A VARIANT allows no repeated keys; envelopes that have some are read by their fields,
    where the last value counts.
    """
    marked = F.concat(F.lit("["), stored, F.lit(',"end"]'))
    exact = F.try_parse_json(marked)
    parts = F.from_json(marked, "array<string>", _STRICT)
    first = F.get(F.from_json(stored, "array<struct<tweet:variant>>", _STRICT), F.lit(0))["tweet"]
    whole = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "end")
    return F.struct(exact.alias("exact"), F.when(exact.isNull() & whole, first).alias("tweet"))


def envelope_text(parsed: Column) -> Column:
    """The ``tweet`` string of an envelope from ``parse_envelope``, else null."""
    marked = parsed["exact"]
    whole = (F.try_variant_get(marked, "$[1]", "string") == "end") & F.try_variant_get(marked, "$[2]", "variant").isNull()
    v = F.when(whole, F.try_variant_get(marked, "$[0]", "variant"))
    tweet = F.coalesce(F.try_variant_get(v, "$[0].tweet", "variant"), F.try_variant_get(v, "$.tweet", "variant"), parsed["tweet"])
    return F.when(F.schema_of_variant(tweet) == "STRING", F.variant_get(tweet, "$", "string"))
