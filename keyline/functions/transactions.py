"""Bank transaction values: ``{"name": .., "amount": .., "time": ..}`` JSON.

Values are parsed once with ``from_json`` against a declared schema whose
fields are VARIANT, so each field keeps its JSON type and the amount can be
coerced the way a lenient JSON reader does: integers as they are, decimals and
numeric strings truncated toward zero, ``true`` as 1 and ``false`` as 0,
``null`` and other strings as 0. A missing ``amount`` field (SQL null) differs
from a JSON ``null`` (a variant null): the first is rejected. Unparseable text
lands in the schema's corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions.instants import parse_instant, truncate_millis

# Reasons a transaction record is rejected, in the order they are tested.
REJECT_REASONS = ("null_key", "null_value", "malformed_json", "missing_amount", "bad_time")

# The declared schema of a transaction value, parsed as the only element of a wrapping array:
# anything after the object, such as a second one, then fails to parse or shows up as more elements.
TRANSACTION_SCHEMA = "v array<struct<name variant, amount variant, time variant>>, _after_value int, _corrupt_record string"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}
_PLAIN_NUMBER = r"^\s*([+-]?\d*)(?:\.\d*)?\s*$"
_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def coerce_amount(amount: Column) -> Column:
    """Lenient integer reading of a variant amount (null or unreadable gives 0)."""
    text = F.try_variant_get(amount, "$", "string")
    return F.coalesce(
        F.try_variant_get(amount, "$", "bigint"),
        F.when(text.rlike(_NUMBER), F.coalesce(
            F.regexp_extract(text, _PLAIN_NUMBER, 1).try_cast("bigint"), text.try_cast("double").try_cast("bigint"))),
        F.lit(0).cast("bigint"),
    )


def _wrapped(value: Column) -> Column:
    return F.concat(F.lit('{"v":['), value, F.lit('],"_after_value":1}'))


def _generated(*columns: Column) -> Column:
    """The columns as a generated row.

    Spark repeats an expression wherever its result is used, filters included, but not a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def with_parsed_transaction(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Add ``reason`` (null when accepted), ``name``, ``amount`` and ``time`` from text ``key``/``value``.

    Each document, and then each instant, is parsed once, in compiled code (Spark interprets lambda functions).
    """
    df, text = df.drop("reason", "name", "amount", "time"), F.col(value)
    parsed = df.select("*", _generated(F.from_json(_wrapped(text), TRANSACTION_SCHEMA, _JSON_OPTIONS).alias("_parsed")))
    parsed_value, doc = F.col("_parsed"), F.get(F.col("_parsed.v"), F.lit(0))
    instant = parse_instant(F.try_variant_get(doc.getField("time"), "$", "string"))
    parsed = parsed.select("*", _generated(instant.alias("_instant")))
    is_object = (
        text.rlike(r"^\s*\{") & parsed_value.getField("_corrupt_record").isNull()
        & (F.size(parsed_value.getField("v")) == 1) & parsed_value.getField("_after_value").eqNullSafe(1)
        # A value that closes the wrapping array itself adds fields to the wrapper.
        & (~text.rlike(r"\}\s*\]\s*,") | (F.size(F.json_object_keys(_wrapped(text))) == 2))
    )
    name, amount = doc.getField("name"), doc.getField("amount")
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(text.isNull(), F.lit("null_value"))
        .when(~is_object, F.lit("malformed_json"))
        .when(amount.isNull(), F.lit("missing_amount"))
        .when(F.col("_instant").isNull(), F.lit("bad_time"))
    )
    return parsed.select(*df.columns, _generated(
        reason.alias("reason"),
        F.when(F.schema_of_variant(name) == F.lit("STRING"), F.try_variant_get(name, "$", "string")).alias("name"),
        coerce_amount(amount).alias("amount"),
        truncate_millis(F.col("_instant")).alias("time"),
    ))
