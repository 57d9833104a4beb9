"""The sale topic: reading messages and decoding them into staging rows.

A message carries one flat JSON object with the fifty sale fields. Decoding is
a single ``from_json`` to an all-text struct, followed by the typing rules of
:mod:`saleflake.functions.conform`. Where the parser would rewrite a bare number
(``1.50``, ``1e3``), numbers are put in quotes first, so that they keep their
literal. Both are narrow, per-row expressions: the
decode never shuffles and scales with the number of topic partitions.

Arrival order is ``_seq = msg_offset * 4 + msg_partition``: unique per message,
the same on every replay, and increasing with offset inside a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleflake.functions.conform import conform, text_column
from saleflake.schemas import MESSAGE_SCHEMA, SALE_FIELD_NAMES, SALE_TEXT_SCHEMA

# Stride between offsets in ``_seq``: how many partitions a topic has at most, unless
# a caller says otherwise.
PARTITION_STRIDE = 4

# A JSON string; unrolled and possessive, so that long texts do not recurse in the regex engine.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _nested(depth: int) -> str:
    """An object or array with others inside it, down to a depth."""
    inner = "" if depth == 1 else "|" + _nested(depth - 1)
    return r'[{\[][^"{}\[\]]*+(?:(?:' + _STRING + inner + r')[^"{}\[\]]*+)*+[}\]]'


# From the end of the last match on: the opening brace, anything but numbers, then one number that a value
# ends with. Numbers inside a value that is itself an object or array belong to that value's text.
_BARE_NUMBER = (r'(?s)\G((?:^\s*+\{)?+[^"0-9\-{\[]*+(?:(?:' + _STRING + "|" + _nested(4) + r')[^"0-9\-{\[]*+)*+)'
                r'(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?+[0-9]++)?+)(?=\s*+[,}\]])')
# A number that the JSON parser would write in another form: with an exponent, a minus zero, a fraction that ends
# in 0 or is very small, or many digits. Strings may look the same; these only cost the search for bare numbers.
_REWRITTEN_NUMBER = (r':\s*+(?=[\-0-9])(?!-?(?:[1-9][0-9]{0,14}|[1-9][0-9]{0,5}\.(?:0|[0-9]{0,5}[1-9])|0\.(?!000)[0-9]{0,5}[1-9])\s*+[,}]'
                     r'|0(?:\.0)?\s*+[,}])')
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def arrival_seq(offset: Column, partition: Column, stride: int = PARTITION_STRIDE) -> Column:
    """``offset * stride + partition``; a partition number at or above the stride fails the job."""
    too_many = F.raise_error(F.concat(
        F.lit("partition "), partition.cast("string"), F.lit(f" of a topic that is read with a stride of {stride}")))
    return F.when(partition >= stride, too_many.cast("long")).otherwise(
        offset.cast("long") * F.lit(stride) + partition.cast("long"))


def payload_object(payload: Column) -> Column:
    """The sale fields as text if the payload is exactly one JSON object, else NULL.

    The parser ignores what stands behind a value, so the payload is also read inside an array and
    inside an object. Text behind it would have to go on as both, which no text can. Nothing stands
    behind an object if the payload's first closing brace is its last character, so most are read once.
    """
    quoted = F.when(payload.rlike(_REWRITTEN_NUMBER), F.regexp_replace(payload, _BARE_NUMBER, '$1"$2"')).otherwise(payload)
    found = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), T.ArrayType(SALE_TEXT_SCHEMA), _STRICT)
    ended = F.from_json(F.concat(F.lit('{"payload":'), payload, F.lit(',"end":1}')), "end int", _STRICT)
    before_last = F.substring(payload.cast("binary"), F.lit(1), F.octet_length(payload) - 1).cast("string")
    closed = payload.endswith("}") & ~before_last.contains("}")
    return F.when(closed | ended["end"].isNotNull(), F.get(found, F.lit(0)))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages stored as Parquet (msg_offset, msg_partition, msg_timestamp, payload)."""
    return spark.read.parquet(path)


def stream_messages(spark: SparkSession, path: str | None = None, kafka: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """A streaming DataFrame of messages, from Kafka or from a folder of Parquet files.

    With ``kafka`` (options such as ``kafka.bootstrap.servers`` and
    ``subscribe``) the Kafka source is used and its columns are renamed to
    the message layout; otherwise Parquet message files in the folder
    ``path`` (only names matching ``glob``, if given) are read as they
    arrive, in order of modification time, however old they are.
    """
    if kafka is not None:
        raw = spark.readStream.format("kafka").options(**kafka).load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").cast("timestamp_ntz").alias("msg_timestamp"),
            F.col("value").cast("string").alias("payload"),
        )
    # Without this, files a week older than the newest one are left out for good.
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def decode_messages(messages: DataFrame, stride: int = PARTITION_STRIDE) -> DataFrame:
    """Decode and type every message; one output row per message.

    Output: ``_seq``, the fifty typed staging columns, ``msg_partition``,
    ``msg_offset``, ``msg_timestamp``, ``payload`` and ``reason`` (NULL when
    the message conforms). ``stride`` is above every partition number.
    """
    texts = messages.select(
        arrival_seq(F.col("msg_offset"), F.col("msg_partition"), stride).alias("_seq"),
        "msg_partition", "msg_offset", "msg_timestamp", "payload",
        payload_object(F.col("payload")).alias("_j"),
    ).select(
        "_seq", "msg_partition", "msg_offset", "msg_timestamp", "payload",
        F.col("_j").isNull().alias("_not_object"),
        *[F.col(f"_j.{name}").alias(text_column(name)) for name in SALE_FIELD_NAMES],
    )
    keep = ["_seq", "msg_partition", "msg_offset", "msg_timestamp", "payload", "_not_object"]
    typed = conform(texts, keep)
    reason = (
        F.when(F.col("payload").isNull(), F.lit("payload is NULL"))
        .when(F.trim(F.col("payload")) == F.lit(""), F.lit("payload is empty"))
        .when(F.col("_not_object"), F.lit("payload is not a JSON object"))
        .otherwise(F.col("reason"))
    )
    return typed.select(
        "_seq", *SALE_FIELD_NAMES, "msg_partition", "msg_offset", "msg_timestamp", "payload",
        reason.alias("reason"),
    )


def staged_rows(decoded: DataFrame) -> DataFrame:
    """The conforming rows of :func:`decode_messages`, in staging layout."""
    return decoded.where(F.col("reason").isNull()).select("_seq", *SALE_FIELD_NAMES)


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """The refused messages, payload unchanged, with the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "_seq", "msg_partition", "msg_offset", "payload", "reason"
    )
