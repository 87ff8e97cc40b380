"""Customer events carried as JSON message values: decode, validate, default, key and encode.

Decoding parses the event's fields into Spark's VARIANT type, which keeps JSON types, so a
missing key, an explicit ``null`` and a wrongly typed value can be told apart without a
Python UDF. A message that cannot become an event is not dropped silently: it gets a
``reject_reason`` and goes to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel.functions.text import strip_whitespace
from eventkeel.functions.uuids import is_time_uuid, time_uuid

# The event record's fields, in the order they are encoded.
EVENT_FIELDS = ("customer_id", "staff_id", "store_type", "group", "content", "time", "event_type")
# Fields without a default: each must be present, as a string or null.
REQUIRED_FIELDS = ("staff_id", "store_type", "group", "content")
# The event type an event gets when it names none.
DEFAULT_EVENT_TYPE = "BUY"

# How a message is parsed: strict JSON, each field with its own type, and the text itself if it is broken.
_BROKEN = "_broken"
_FIELD_TYPES = ", ".join(f"`{name}` variant" for name in EVENT_FIELDS) + f", {_BROKEN} string"
_JSON_RULES = {"columnNameOfCorruptRecord": _BROKEN, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Reject reasons, in the order they are tested.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TIME = "bad_time"

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _is_one_object(text: Column) -> Column:
    """Whether a text that begins with a JSON object holds nothing after it.

    As the only item of an array it must make the array's length 1, and 2 before another item. A
    text that closes the array itself has the same length in both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return _true(text.startswith("{") & (alone == 1) & (followed == 2))


def _decode_document(doc: Column) -> Column:
    """The event fields and reject reason of one parsed document, as a struct."""

    def kind(name: str) -> Column:
        return F.schema_of_variant(doc["fields"][name])

    def text(name: str) -> Column:
        return F.try_variant_get(doc["fields"][name], "$", "string")

    is_object = doc["whole"] & doc["fields"][_BROKEN].isNull()
    has_customer = _true(kind("customer_id") == "STRING")
    has_required = F.lit(True)
    for name in REQUIRED_FIELDS:
        has_required = has_required & _true(kind(name).isin("STRING", "VOID"))
    time_kind = kind("time")
    time_ok = time_kind.isNull() | (time_kind == "VOID") | ((time_kind == "STRING") & _true(is_time_uuid(text("time"))))
    reason = (
        F.when(~is_object, F.lit(MALFORMED))
        .when(~(has_customer & has_required), F.lit(MISSING_FIELD))
        .when(~time_ok, F.lit(BAD_TIME))
    )
    fields = [(F.lower(text(name)) if name == "time" else text(name)).alias(name) for name in EVENT_FIELDS]
    return F.struct(*fields, reason.alias("reject_reason"))


def decode_events(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the seven event fields and ``reject_reason`` (null for an accepted message).

    A message is accepted when its value, without surrounding white space, is a JSON object
    whose ``customer_id`` is a string and whose ``staff_id``, ``store_type``, ``group`` and
    ``content`` are present as strings or nulls; a ``time`` that is present and not null
    must be version-1 UUID text. Unknown keys are ignored, and of a repeated key the last value
    counts. Reasons, first that applies:
    ``malformed`` (empty, not JSON, not one object alone), ``missing_field``, ``bad_time``.
    Fields are returned as given: ``time`` lower-cased, absent fields null, no defaults.

    The parsed document is bound once through a lambda (``transform`` over a one-element
    array), so every field reads the same parse, even where the optimizer copies the
    expression into a filter, whose generated code does not share common subexpressions.
    """
    def parse(text: Column) -> Column:
        return F.struct(F.from_json(text, _FIELD_TYPES, _JSON_RULES).alias("fields"), _is_one_object(text).alias("whole"))

    doc = F.transform(F.array(strip_whitespace(_col(value))), parse)
    event = F.transform(doc, _decode_document)[0]
    decoded = messages.select("*", event.alias("_event"))
    return decoded.select(*[F.col(c) for c in messages.columns], "_event.*")


# The JSON type of a value, by the beginning of its VARIANT type's name; all others are numbers.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def field_types(value: str | Column) -> Column:
    """The top-level fields of a message that is a JSON object, as an array of ``field`` and ``type``; else null.

    Of a repeated field the first value counts.
    """
    def json_type(item: Column) -> Column:
        kind, found = F.schema_of_variant(item), F.lit("number")
        for begin, name in _JSON_TYPES.items():
            found = F.when(kind.startswith(begin), F.lit(name)).otherwise(found)
        return found

    def fields(text: Column) -> Column:
        parsed = F.transform(F.array(F.from_json(text, "map<string, variant>", _JSON_RULES)), lambda found: F.transform(
            F.array_distinct(F.map_keys(found)),
            lambda name: F.struct(name.alias("field"), json_type(F.element_at(F.map_values(found), F.array_position(F.map_keys(found), name).cast("int"))).alias("type"))))
        return F.when(_is_one_object(text), parsed[0])

    return F.transform(F.array(strip_whitespace(_col(value))), fields)[0]


def accepted_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNotNull())


def strict(decoded: DataFrame) -> DataFrame:
    """Fail the query on the first reject instead of quarantining it."""
    failed = F.raise_error(F.concat(F.lit("undecodable message: "), F.col("reject_reason")))
    return decoded.where(F.when(F.col("reject_reason").isNotNull(), failed).otherwise(F.lit(True))).drop(
        "reject_reason"
    )


def with_event_defaults(
    events: DataFrame, now: Column, clock_seq: str | Column, node: str | Column
) -> DataFrame:
    """Fill a missing or null ``time`` with a fresh time UUID and ``event_type`` with BUY.

    The new UUID embeds ``now`` (the processing time); ``clock_seq`` and ``node`` carry a
    row identity (topic partition and offset), so defaulted times never collide.
    ``time_defaulted`` records which rows got one.
    """
    return events.withColumns(
        {
            "time_defaulted": F.col("time").isNull(),
            "time": F.coalesce(F.col("time"), time_uuid(now, clock_seq, node)),
            "event_type": F.coalesce(F.col("event_type"), F.lit(DEFAULT_EVENT_TYPE)),
        }
    )


def composite_key(customer: str | Column, event_type: str | Column) -> Column:
    """``customer-event_type``; ('a-b', 'c') and ('a', 'b-c') share a key, a null prints as null."""
    return F.format_string("%s-%s", _col(customer), _col(event_type))


def encode_json(*columns: str) -> Column:
    """A JSON object of the named columns, nulls written as JSON null, no type hints."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
