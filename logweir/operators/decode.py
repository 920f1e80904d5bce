"""Tolerant decoding of delivered log messages (envelopes).

Each envelope body is parsed once into a ``VARIANT``.  The body is wrapped as
``[<body>,"<md5 of body>"]`` and the second element must come back intact, so
trailing text after the JSON value is caught and the parse stays strict (no
single quotes, trailing commas or comments).

Field spelling follows key *presence*: the camelCase name wins whenever it is
present, even as JSON null; otherwise the PascalCase name is used.  Other
spellings are ignored.  A repeated key keeps its last value (the session
setting ``spark.sql.variant.allowDuplicateKeys``).

A row is poison, first reason that applies:

``blank_body``      null, empty or white-space body
``malformed_json``  not strict JSON
``wrong_type``      not an object, or id/source/level/message/partitionKey
                    neither a string nor null
``blank_id``        the chosen id is null or blank
``too_long``        key over 256, source over 100, level over 50 or partition
                    key over 100 UTF-16 units (the stored table's limits)

Everything here is built-in column expressions: the decoder runs inside
whole-stage code generation with no Python on the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir import schemas
from logweir.functions import cut_utf16, is_blank, utf16_units
from logweir.functions.fence import evaluate_once
from logweir.session import prepare_session

POISON_REASONS = ("blank_body", "malformed_json", "wrong_type", "blank_id", "too_long")

# Body fields: (camelCase, PascalCase) spellings.
FIELDS = {
    "id": ("id", "Id"),
    "source": ("source", "Source"),
    "level": ("level", "Level"),
    "message": ("message", "Message"),
    "partition_key": ("partitionKey", "PartitionKey"),
    "timestamp": ("timestamp", "Timestamp"),
}
TYPED_FIELDS = ("id", "source", "level", "message", "partition_key")

# Defaults for null or absent fields at decoding time.
DEFAULT_SOURCE = "Unknown"
DEFAULT_LEVEL = "INFO"
DEFAULT_MESSAGE = ""

# ISO-8601 with a full date, in extended or basic form: date, optional time (hours
# and minutes, optional seconds and fraction) and optional zone.  No zone means UTC.
ISO_PATTERN = (r"^(\d{4}-\d{2}-\d{2}|\d{8})(?:T(\d{2}:\d{2}(?::\d{2})?|\d{4}(?:\d{2})?)(?:[.,](\d+))?)?"
               r"(Z|[+-]\d{2}(?::?\d{2})?)?\z")
US_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z"
US_FORMAT = "MM/dd/yyyy HH:mm:ss"

DECODED_COLUMNS = ["partition_id", "sequence_number", "batch_id", "event_key", "source",
                   "level", "message", "partition_key", "event_time", "enqueued_at",
                   "poison_reason"]
RECORD_FIELDS = ["event_key", "source", "level", "message", "partition_key", "event_time",
                 "enqueued_at"]


def iso_normalized(text: Column) -> Column:
    """An ISO-8601 text in extended form, with seconds, microseconds and a zone,
    ready for a timestamp cast."""
    def digits(i, width):
        return F.rpad(F.regexp_replace(F.regexp_extract(text, ISO_PATTERN, i), "[-:]", ""), width, "0")
    zone = F.regexp_extract(text, ISO_PATTERN, 4)
    offset = F.rpad(F.regexp_replace(zone, "[-+:]", ""), 4, "0")
    return F.concat(
        F.regexp_replace(digits(1, 8), r"(\d{4})(\d{2})(\d{2})", "$1-$2-$3T"),
        F.regexp_replace(digits(2, 6), r"(\d{2})(\d{2})(\d{2})", "$1:$2:$3."), digits(3, 6),
        F.when(zone.isin("", "Z"), "Z").otherwise(F.concat(
            F.substring(zone, 1, 1), F.substring(offset, 1, 2), F.lit(":"), F.substring(offset, 3, 2))))


def us_timestamp(text: Column) -> Column:
    """A ``MM/dd/yyyy HH:mm:ss`` text as a UTC timestamp; null otherwise."""
    return F.when(text.rlike(US_PATTERN), F.try_to_timestamp(
        F.concat(text, F.lit(" +0000")), F.lit(US_FORMAT + " Z")))


def classify_envelopes(env: DataFrame, now, cut_long: bool = False) -> DataFrame:
    """All envelope columns plus the decoded record fields and ``poison_reason``.

    ``now`` is the time given to events whose timestamp is absent, not a
    string, or unparsable.  ``cut_long`` cuts source, level and partition key to
    their limits instead of rejecting them.  ``has_id`` tells keys given in the
    body from those made of the log position.
    """
    prepare_session(env.sparkSession)
    now_col = F.lit(now).cast("timestamp")
    body = F.col("body")
    digest = F.md5(body)
    df = env.withColumn("_v", F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]'))))
    df = df.withColumn("_complete", F.coalesce(
        F.try_variant_get("_v", "$[1]", "string") == digest, F.lit(False)))
    # The document as a map of exact-case keys to values (null unless an object).
    df = df.withColumn("_m", F.expr("try_variant_get(_v, '$[0]', 'map<string,variant>')"))
    df = df.withColumn("_is_object", F.col("_m").isNotNull())
    # Each field's chosen value and its JSON type, computed once per row.
    df = df.select("*", *[
        F.coalesce(F.col("_m")[camel], F.col("_m")[pascal]).alias(f"_c_{n}")
        for n, (camel, pascal) in FIELDS.items()])
    df = df.select("*", *[F.schema_of_variant(F.col(f"_c_{n}")).alias(f"_t_{n}") for n in FIELDS])

    def present(n):
        return F.col(f"_c_{n}").isNotNull()

    def text(n):
        return F.when(F.col(f"_t_{n}") == "STRING", F.expr(f"variant_get(_c_{n}, '$', 'string')"))

    type_ok = F.lit(True)
    for n in TYPED_FIELDS:
        type_ok = type_ok & (F.col(f"_t_{n}").isNull() | F.col(f"_t_{n}").isin("STRING", "VOID"))

    fallback_key = F.concat_ws("_", F.coalesce(F.col("partition_key"), F.lit("none")),
                               F.col("sequence_number").cast("string"),
                               F.col("log_offset").cast("string"))
    df = df.withColumns({
        "_id": text("id"),
        "_id_present": present("id"),
        "_type_ok": type_ok,
        "_source": F.coalesce(text("source"), F.lit(DEFAULT_SOURCE)),
        "_level": F.coalesce(text("level"), F.lit(DEFAULT_LEVEL)),
        "_message": F.coalesce(text("message"), F.lit(DEFAULT_MESSAGE)),
        "_pk": F.when(present("partition_key"), text("partition_key"))
                .otherwise(F.col("partition_key")),
        "_ts_text": text("timestamp"),
    })
    if cut_long:
        df = df.withColumns({"_source": cut_utf16("_source", schemas.SOURCE_MAX),
                             "_level": cut_utf16("_level", schemas.LEVEL_MAX),
                             "_pk": cut_utf16("_pk", schemas.PARTITION_KEY_MAX)})
    df = df.withColumn("_key", F.when(F.col("_id_present"), F.col("_id")).otherwise(fallback_key))
    ts_text = F.col("_ts_text")
    df = df.withColumn("_iso_text", F.when(ts_text.rlike(ISO_PATTERN), iso_normalized(ts_text)))
    df = df.withColumn("_event_time", F.coalesce(
        F.col("_iso_text").try_cast("timestamp"), us_timestamp(ts_text), now_col))
    too_long = ((utf16_units("_key") > schemas.KEY_MAX)
                | (utf16_units("_source") > schemas.SOURCE_MAX)
                | (utf16_units("_level") > schemas.LEVEL_MAX)
                | F.coalesce(utf16_units("_pk") > schemas.PARTITION_KEY_MAX, F.lit(False)))
    reason = (F.when(is_blank("body"), "blank_body")
              .when(~F.col("_complete"), "malformed_json")
              .when(~F.col("_is_object") | ~F.col("_type_ok"), "wrong_type")
              .when(F.col("_id_present") & is_blank("_id"), "blank_id")
              .when(too_long, "too_long"))
    df = df.withColumn("poison_reason", evaluate_once(reason))
    ok = F.col("poison_reason").isNull()
    out = df.select(
        *[F.col(c) for c in schemas.ENVELOPE_COLUMNS if c != "partition_key"],
        F.col("partition_key").alias("envelope_partition_key"),
        F.when(ok, F.col("_key")).alias("event_key"),
        F.when(ok, F.col("_source")).alias("source"),
        F.when(ok, F.col("_level")).alias("level"),
        F.when(ok, F.col("_message")).alias("message"),
        F.when(ok, F.col("_pk")).alias("partition_key"),
        F.when(ok, F.col("_event_time")).alias("event_time"),
        F.when(ok, F.col("enqueued_at")).alias("record_enqueued_at"),
        F.col("_id_present").alias("has_id"), "poison_reason")
    return out


def decode_envelopes(env: DataFrame, now) -> DataFrame:
    """One row per envelope: log position, decoded record (null when poison)
    and the poison reason (null when the record is good)."""
    c = classify_envelopes(env, now)
    return c.select("partition_id", "sequence_number", "batch_id", "event_key", "source",
                    "level", "message", "partition_key", "event_time",
                    F.col("record_enqueued_at").alias("enqueued_at"), "poison_reason")


def records_of(classified: DataFrame) -> DataFrame:
    """Good rows of :func:`classify_envelopes`, as records with their delivery."""
    return classified.where(F.col("poison_reason").isNull()).select(
        "event_key", "source", "level", "message", "partition_key", "event_time",
        "enqueued_at", "sequence_number", "partition_id", "batch_id", "log_offset")


def poison_of(classified: DataFrame) -> DataFrame:
    """Poison rows of :func:`classify_envelopes`: the envelope as delivered plus
    its reason."""
    return classified.where(F.col("poison_reason").isNotNull()).select(
        "body", "partition_id", F.col("envelope_partition_key").alias("partition_key"),
        "sequence_number", "log_offset", "enqueued_at", "correlation_id", "batch_id",
        "poison_reason")


def split_poison(env: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """``(records, poison)`` of one set of envelopes."""
    c = classify_envelopes(env, now)
    return records_of(c), poison_of(c)
