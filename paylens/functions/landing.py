"""Parsing and validation expressions for landing lines.

A landing line is one text line of an order CSV file or a payment JSON Lines
file. These expressions turn a ``line`` column into typed fields and a
``problem`` label (null for a good line), all JVM-side: Spark's own CSV and
JSON parsers (``from_csv``, ``from_json``) split and type the text, and regular
expressions check each field against the rules of its position.

CSV rules (after the header): exactly 7 fields split on the separator (a
double-quoted field may hold it); a non-empty field 3 is a decimal number with
``.`` as point; 4 and 7 are whole numbers that fit 64 bits; 5 is a time
``yyyy-MM-ddTHH:mm:ss``. Empty fields are null.

JSON rules: the line is exactly one complete JSON object, and every present,
non-null declared field has the right kind. Numbers in string fields, missing
fields and extra fields are accepted. A processing time holds a full date and time
of day; an offset after it is accepted and left out, the clock time stays as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.schemas import PAYMENT_FILE_FIELDS, PAYMENT_FILE_SCHEMA

CSV_FIELDS = 7
CORRUPT = "_corrupt_record"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_WHOLE = r"^[+-]?[0-9]+$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}:?[0-9]{2})?$"
_BLANK = r"^\s*$"


def is_blank(line: Column) -> Column:
    """Empty or only white space."""
    return line.rlike(_BLANK)


# ---------------------------------------------------------------------- CSV


def csv_fields(line: Column, sep: str = ";") -> Column:
    """The 7 fields as strings (quotes removed, empty -> null), and the line itself if it has more or fewer."""
    schema = ", ".join(f"f{i} string" for i in range(1, CSV_FIELDS + 1)) + f", {CORRUPT} string"
    # A doubled quote stands for one; a backslash is an ordinary character.
    return F.from_csv(line, schema, {"sep": sep, "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def parse_csv_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` to TIMESTAMP_NTZ (null if the text or the date is invalid)."""
    return F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))


def _bad_whole(f: Column) -> Column:
    return f.isNotNull() & (~f.rlike(_WHOLE) | f.try_cast("bigint").isNull())


def csv_problem(fields: Column) -> Column:
    """Why a CSV data line is malformed, or null when it is valid."""
    f3, f4, f5, f7 = (fields.getField(f"f{i}") for i in (3, 4, 5, 7))
    return (
        F.when(fields.getField(CORRUPT).isNotNull(), F.lit("field_count"))
        .when(f3.isNotNull() & ~f3.rlike(_DECIMAL), F.lit("bad_unit_price"))
        .when(_bad_whole(f4), F.lit("bad_quantity"))
        .when(f5.isNotNull() & parse_csv_time(f5).isNull(), F.lit("bad_created_at"))
        .when(_bad_whole(f7), F.lit("bad_customer_id"))
    )


def csv_order_columns(fields: Column) -> list[Column]:
    """Typed order columns from the parsed fields, bound by position."""
    f = [fields.getField(f"f{i}") for i in range(1, CSV_FIELDS + 1)]
    return [
        f[0].alias("order_id"),
        f[1].alias("product"),
        f[2].try_cast("double").alias("unit_price"),
        f[3].try_cast("bigint").alias("quantity"),
        parse_csv_time(f[4]).alias("created_at"),
        f[5].alias("state"),
        f[6].try_cast("bigint").alias("customer_id"),
    ]


# --------------------------------------------------------------------- JSON

#: The processing time is read as text, because the parser takes a bare year for a time and rejects some offsets.
PAYMENT_TEXT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) if f.name == "data_processamento" else f for f in PAYMENT_FILE_SCHEMA.fields]
)
_JSON_SCHEMA = T.StructType([*PAYMENT_TEXT_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def json_record(line: Column) -> Column:
    """The line parsed by the declared payment schema, fields bound by exact name."""
    return F.from_json(line, _JSON_SCHEMA, _JSON_OPTIONS)


def parse_iso_time(text: Column, zone: str | None = None) -> Column:
    """An ISO date and time as TIMESTAMP_NTZ (null if the text is no such time).

    Without a ``zone`` an offset is left out and the clock time stays as written. With one,
    a time that has an offset becomes the same instant on that zone's wall clock.
    """
    clock = F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    if zone is None:
        return clock
    offset = F.regexp_extract(text, _ISO_TIME, 4)
    digits = F.regexp_replace(offset, "[^0-9]", "")
    minutes = F.substring(digits, 1, 2).try_cast("int") * 60 + F.substring(digits, 3, 2).try_cast("int")
    ahead = F.when(offset == "Z", 0).when(offset.startswith("-"), -minutes).otherwise(minutes)
    utc = F.timestamp_add("MINUTE", -ahead, clock)
    return F.when(offset == "", clock).otherwise(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def _looks_like_object(line: Column) -> Column:
    text = F.trim(line)
    return text.startswith("{") & text.endswith("}")


def is_one_object(line: Column) -> Column:
    """Exactly one complete JSON object, with nothing before or after it but white space."""
    # The functions stop reading where the first value ends. As an element of a list, a line with
    # anything after its object gives another length, or no list; with an element after it, so
    # does one that closes the list itself.
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    closed = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    # They also take single quotes for double ones; the record parser can be told not to.
    quoted = ~line.contains("'") | F.from_json(line, f"any string, {CORRUPT} string", _JSON_OPTIONS)[CORRUPT].isNull()
    return _looks_like_object(line) & F.coalesce(alone & closed & quoted, F.lit(False))


def json_problem(line: Column, record: Column) -> Column:
    """Why a JSON data line is malformed, or null when it is valid."""
    time = record.getField("data_processamento")
    return (
        F.when(~_looks_like_object(line), F.lit("not_an_object"))
        .when(record.isNull() | ~is_one_object(line), F.lit("invalid_json"))
        .when(record.getField(CORRUPT).isNotNull(), F.lit("bad_field_type"))
        .when(time.isNotNull() & parse_iso_time(time).isNull(), F.lit("bad_field_type"))
    )


def json_payment_columns(record: Column, zone: str | None = None) -> list[Column]:
    """Typed payment columns from the parsed record; ``zone`` as in :func:`parse_iso_time`."""
    fraud = record.getField("avaliacao_fraude")
    return [
        record.getField("id_pedido").alias("order_id"),
        record.getField("forma_pagamento").alias("payment_method"),
        record.getField("valor_pagamento").alias("amount"),
        record.getField("status").alias("approved"),
        parse_iso_time(record.getField("data_processamento"), zone).alias("processed_at"),
        F.when(
            fraud.isNotNull(),
            F.struct(fraud.getField("fraude").alias("is_fraud"), fraud.getField("score").alias("score")),
        ).alias("fraud_check"),
    ]


def json_field_drift(line: Column) -> Column:
    """Array of (field, drift) structs: declared fields missing from the object, and extra keys."""
    keys = F.json_object_keys(line)
    declared = F.array(*[F.lit(f) for f in PAYMENT_FILE_FIELDS])
    missing = F.transform(F.array_except(declared, keys), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("drift")))
    extra = F.transform(F.array_except(keys, declared), lambda k: F.struct(k.alias("field"), F.lit("extra").alias("drift")))
    return F.concat(missing, extra)
