"""JSON message payloads: encode records to one JSON value and parse values permissively.

Parsing never drops a record. A malformed value, a top-level array or a present field of the wrong type
sets ``corrupt``; an empty or blank value, the literal ``null`` and ``{}`` parse to all-null fields
without being corrupt. A number in a string field is kept as it is written.

Spark's own JSON parser does the work. It is laxer than this in a few cases: it takes ``true``, objects and arrays for
strings, rewrites numbers, accepts ``"NaN"`` as a number and ignores what follows the object. Its result shows when one of
these may have happened, and only then the value is read once more with regular expressions that follow JSON's grammar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.schemas import MESSAGE_SCHEMA, SENDER_SCHEMA

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
_NULL = "^[ \\t\\r\\n]*null[ \\t\\r\\n]*\\z"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

# JSON's grammar. Every repetition is possessive, so long values need no stack; other fields may nest this deep.
_DEPTH = 5
_BLANK = r"[ \t\r\n]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def _members(value: str, skip: str = "") -> str:
    return rf"(?:{skip}{_STRING}{_BLANK}:{_BLANK}{value}{_BLANK}(?:,{_BLANK}(?=\")|(?=\}})))*+"


def _value(depth: int) -> str:
    scalar = rf"{_STRING}|{_NUMBER}|true|false|null|NaN|-?Infinity"
    if depth == 0:
        return f"(?:{scalar})"
    inner = _value(depth - 1)
    items = rf"(?:{inner}{_BLANK}(?:,{_BLANK}(?!\])|(?=\])))*+"
    return rf"(?:{scalar}|\{{{_BLANK}{_members(inner)}\}}|\[{_BLANK}{items}\])"


_ANY = _value(_DEPTH)
_OBJECT = rf"^{_BLANK}\{{{_BLANK}{_members(_ANY)}\}}{_BLANK}\z"
# Strings that the parser may have made of something else, and a brace that may not be the last one.
_NOT_A_STRING = rf"^(?:[\[{{]|(?:true|false|{_NUMBER}|NaN|-?Infinity|[+-]?INF)\z)"
_INNER_END = r"\}[ \t\r\n]*+[^ \t\r\n,\]]"


def decode_payload(value: Column) -> Column:
    """Record bytes to UTF-8 text."""
    return value.cast("string")


def _written(text: Column, key: str) -> Column:
    """The value of ``key`` in a JSON object as it is written; empty if the key is absent."""
    name = rf'"{key}"{_BLANK}:'
    return F.regexp_extract(text, rf"^{_BLANK}\{{{_BLANK}{_members(_ANY, f'(?!{name})')}{name}{_BLANK}({_ANY})", 1)


def _string(parsed: Column, written: Column) -> tuple[Column, Column]:
    """A string field by what is written there, and whether that does not fit."""
    fits = written.rlike(rf'^(?:"|null|{_NUMBER}\z|\z)')
    number = written.rlike(rf"^{_NUMBER}\z")
    return F.when(number, written).when(fits, parsed), ~fits


def _reread(m: Column, text: Column) -> Column:
    """The fields of a message after a second, strict look at its text."""
    sender = _written(text, "sender")
    body, unfit_text = _string(m["text"], _written(text, "text"))
    chat, unfit_chat = _string(m["chat"], _written(text, "chat"))
    username, unfit_name = _string(m["sender"]["username"], _written(sender, "username"))
    unfit_time = _written(text, "timestamp").startswith('"')
    whole = text.rlike(_OBJECT)
    author = F.when(m["sender"].isNotNull(), F.struct(username.alias("username"), m["sender"]["id_sender"].alias("id_sender")))
    fields = {"id_message": m["id_message"], "text": body, "sender": author.cast(SENDER_SCHEMA), "chat": chat, "id_chat": m["id_chat"], "timestamp": F.when(~unfit_time, m["timestamp"])}
    corrupt = m[_CORRUPT].isNotNull() | ~whole | unfit_text | unfit_chat | unfit_name | unfit_time
    return F.struct(*[F.when(whole, value).alias(name) for name, value in fields.items()], corrupt.alias("corrupt"))


def parse_message(text: Column) -> Column:
    """Parse a JSON message against the six-field schema; returns a struct with the fields and ``corrupt``."""

    def checked(m: Column) -> Column:
        strings = [m["text"], m["chat"], m["sender"]["username"]]
        doubtful = F.isnan(m["timestamp"]) | (F.abs(m["timestamp"]) == float("inf")) | text.rlike(_INNER_END)
        for s in strings:
            doubtful = doubtful | F.coalesce(s.rlike(_NOT_A_STRING), F.lit(False))
        flagged = F.coalesce(m[_CORRUPT].isNotNull() & ~text.rlike(_NULL), F.lit(False))
        plain = F.struct(*[m[f.name].alias(f.name) for f in MESSAGE_SCHEMA.fields], flagged.alias("corrupt"))
        return F.when(doubtful & (m[_CORRUPT].isNull() | text.rlike(_OBJECT)), _reread(m, text)).otherwise(plain)

    parsed = F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)
    return F.get(F.transform(F.array(parsed), checked), F.lit(0))  # a function's argument is parsed once


def encode_message(
    id_message: Column,
    text: Column,
    sender: Column,
    chat: Column,
    id_chat: Column,
    timestamp: Column,
) -> Column:
    """Serialise the six message fields to one JSON object, writing null fields as JSON null."""
    record = F.struct(
        id_message.cast("int").alias("id_message"),
        text.alias("text"),
        sender.alias("sender"),
        chat.alias("chat"),
        id_chat.cast("bigint").alias("id_chat"),
        timestamp.cast("double").alias("timestamp"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})
