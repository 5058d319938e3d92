"""Decoding of change records: text, envelope, after-image and readability.

A record is *readable* when its value is valid UTF-8 and one complete JSON
object; it *has a payload* when that object carries a ``payload`` object.  The
JSON is parsed exactly once per record: the parse sits in a generator, which
the optimizer does not inline into later filters and projections.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cleaning import clean_price, micros_to_timestamp
from tidemark.schemas import CORRUPT, WIRE_ROW, envelope_schema

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def _loose(row: T.StructType) -> T.StructType:
    """``row`` with text fields read as variants, which keep the JSON type that was sent."""
    return T.StructType([
        T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in row])


def _is_text(field: Column) -> Column:
    return F.schema_of_variant(field) == "STRING"


def _strict(image: Column, row: T.StructType) -> Column:
    """A row image read by ``_loose``, where a text field that is not JSON text is null."""
    fields = [
        (F.when(_is_text(image[f.name]), image[f.name].cast("string")) if isinstance(f.dataType, T.StringType)
         else image[f.name]).alias(f.name)
        for f in row
    ]
    return F.when(image.isNotNull(), F.struct(*fields))


def _wrong_text(image: Column, row: T.StructType) -> Column:
    """True when a text field of a row image holds a number, a boolean, an object or an array."""
    wrong = F.lit(False)
    for f in row:
        if isinstance(f.dataType, T.StringType):
            kind = F.schema_of_variant(image[f.name])
            wrong |= F.coalesce((kind != "STRING") & (kind != "VOID"), F.lit(False))
    return wrong


def _odd_text(text: Column, row: T.StructType) -> Column:
    """True for values in which a text field may hold something other than text or null.

    A name may be written with escapes, which no encoder needs for plain letters, so those
    values count as well.  Each pattern begins with fixed text, which is found fast.
    """
    names = [f.name for f in row if isinstance(f.dataType, T.StringType)]
    return reduce(or_, [text.rlike(rf'"{re.escape(name)}"\s*+:\s*+(?!"|null)') for name in names], text.rlike(r"\\u00[2-7]"))


def _typed(odd: Column, row: T.StructType) -> Column:
    """The payload of an odd value with its text fields read by their JSON types, and whether one was ``wrong``.

    ``odd`` is an array with the value as read by ``_loose``, or an empty one.  The lambda keeps
    this rare and long expression out of the code generated for all rows.
    """
    def strict(env: Column) -> Column:
        payload = env["payload"]
        fields = [
            (_strict(payload[f.name], row) if f.name in ("before", "after") else payload[f.name]).alias(f.name)
            for f in _without_corrupt(row)["payload"].dataType
        ]
        return F.struct(
            F.when(payload.isNotNull(), F.struct(*fields)).alias("payload"), _wrong_text(payload["after"], row).alias("wrong"))

    return F.get(F.transform(odd, strict), F.lit(0))


def _without_corrupt(row: T.StructType) -> T.StructType:
    return T.StructType([f for f in envelope_schema(row) if f.name != CORRUPT])


def _whole(text: Column, schema: T.DataType, odd: Column | None = None, loose: T.DataType | None = None) -> Column:
    """``text`` parsed as ``r``; ``end`` is the hash of ``text`` if that is one complete JSON value.

    The parser stops after a complete value and would not see what follows.  Only a single
    value can stand both as a member of an object and in an array, so it is put in both
    places (the second is skipped, not read), and no text can hold its own hash.  Where ``odd``
    is true, the value is also parsed as ``loose``, into the array ``odd``.
    """
    wrapper = T.StructType([
        T.StructField("r", schema), T.StructField("end", T.LongType()), T.StructField(CORRUPT, T.StringType())])
    more = []
    if odd is not None:
        wrapper = wrapper.add("odd", T.ArrayType(loose))
        more = [F.lit('],"odd":['), F.when(odd, text).otherwise("")]
    return F.from_json(F.concat(
        F.lit('{"r":'), text, F.lit(',"again":['), text, *more, F.lit('],"end":'), F.xxhash64(text).cast("string"), F.lit("}")),
        wrapper, _JSON_OPTIONS)


def value_text(value: Column | None = None) -> Column:
    """Value bytes as text; invalid bytes become U+FFFD rather than failing."""
    return (F.col("value") if value is None else value).cast("string")


def decode(raw: DataFrame, row: T.StructType = WIRE_ROW, keep: list[str] | None = None) -> DataFrame:
    """Parse each record's value into its envelope.

    Adds ``utf8`` (value is valid UTF-8), ``payload`` (the parsed payload
    struct, null when the value is not a complete JSON object with a payload
    object), ``corrupt`` (raw text when some field did not parse as declared)
    and ``has_payload`` (readable with a payload object).  ``keep`` names the
    raw columns to carry along (by default all of them).
    """
    keep = list(raw.columns) if keep is None else keep
    text = F.col("_text")
    texts = raw.select(*keep, value_text(F.col("value")).alias("_text"))
    read = texts.select(*keep, "_text", F.inline(F.array(F.struct(
        F.is_valid_utf8(text).alias("utf8"),
        _whole(text, _without_corrupt(row), _odd_text(text, row), _without_corrupt(_loose(row))).alias("env")))))
    typed = _typed(F.col("env.odd"), row)
    whole = F.col("env.end") == F.xxhash64("_text")
    payload = F.when(whole, F.when(F.size("env.odd") > 0, typed["payload"]).otherwise(F.col("env.r.payload")))
    faulty = F.coalesce(typed["wrong"], F.lit(False)) | F.col(f"env.{CORRUPT}").isNotNull() | ~whole
    out = read.select(*keep, F.inline(F.array(F.struct(
        F.col("utf8"), payload.alias("payload"), F.when(faulty, F.col("_text")).alias("corrupt")))))
    return out.select(
        *keep, "utf8", "payload", "corrupt",
        (F.coalesce(F.col("utf8"), F.lit(False)) & F.col("payload").isNotNull()).alias("has_payload"),
    )


def after_image(payload: Column | None = None, image: str = "after") -> list[Column]:
    """The seven order columns of a row image, cleaned into lake types."""
    img = (F.col("payload") if payload is None else payload)[image]
    return [
        img["id"].alias("id"),
        micros_to_timestamp(img["order_date"]).alias("order_date"),
        img["customer_name"].alias("customer_name"),
        img["product_name"].alias("product_name"),
        clean_price(img["price"]).alias("price"),
        img["quantity"].alias("quantity"),
        img["status"].alias("status"),
    ]


def keep_keyed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Records whose after-image is an object with a non-null integer id,
    whatever the operation says; drops deletes, tombstones and junk."""
    return df.where(F.col("has_payload") & F.col(f"{payload}.after.id").isNotNull())


def filter_ops(df: DataFrame, ops: tuple[str, ...] = ("c",)) -> DataFrame:
    """Readable records whose ``payload.op`` is one of ``ops``."""
    return df.where(F.col("has_payload") & F.col("payload.op").isin(*ops))


def is_one_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object and nothing else."""
    wrapped = _whole(text, T.MapType(T.StringType(), T.VariantType()))
    return F.coalesce((wrapped["end"] == F.xxhash64(text)) & wrapped["r"].isNotNull(), F.lit(False))


def after_field_mismatch(text: Column, row: T.StructType = WIRE_ROW) -> Column:
    """True when some field of ``payload.after`` has a JSON type that does not fit
    its declared type (such as a quantity sent as text).

    Only evaluated on the rare records whose envelope parse reported a fault.
    """
    after_json = F.get_json_object(text, "$.payload.after")
    schema = T.StructType([*_loose(row), T.StructField(CORRUPT, T.StringType())])
    after = F.from_json(after_json, schema, _JSON_OPTIONS)
    return after[CORRUPT].isNotNull() | _wrong_text(after, row)
