"""Bronze: fetch bodies decoded into one row per asset object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.keys import fetch_ts
from marketlake.functions.numbers import is_number_text, number_from_text
from marketlake.functions.payload import (
    as_object,
    explode_elements,
    field,
    field_text,
    json_kind,
    number_text,
)
from marketlake.schemas import BRONZE_FIELDS, BRONZE_NUMBER_FIELDS


def bronze_rows(landed: DataFrame, keep: list[str] | tuple = (), exact_numbers: bool = True, position: bool = False) -> DataFrame:
    """Decode landed files (``object_key``, ``body``) into bronze rows.

    One row per element of a valid array; the six asset fields as their JSON
    text (strings unquoted, numbers as written, NaN as 'NaN', NULL when null or
    absent); ``snapshot_ts`` from the object key.  A non-empty body that is not
    valid JSON gives one all-NULL row with ``_corrupt_record`` = the body.
    Empty bodies and ``[]`` give no row.

    ``exact_numbers=False`` skips the second parse that keeps the digits of
    numbers as written; their values are the same, so loads that only type the
    text into doubles use it.  ``position`` adds each element's place in its
    array, ``pos``.
    """
    keep, places = list(keep), ["pos"] if position else []
    el = F.col("element")
    if exact_numbers:
        elements = explode_elements(landed, keep=[*keep, "object_key"], token_fields=BRONZE_NUMBER_FIELDS)
        texts = [
            (number_text(el, F.col("tokens"), f) if f in BRONZE_NUMBER_FIELDS else field_text(el, f)).alias(f)
            for f in BRONZE_FIELDS
        ]
    else:
        elements = explode_elements(landed, keep=[*keep, "object_key"])
        texts = [field_text(el, f).alias(f) for f in BRONZE_FIELDS]
    return elements.select(
        *keep,
        *places,
        *texts,
        fetch_ts(F.col("object_key")).alias("snapshot_ts"),
        F.col("corrupt_body").alias("_corrupt_record"),
    )


def _number_value(element, name: str):
    """A JSON number gives its value (NaN included); a JSON string holding a
    decimal or exponent number or 'NaN' gives that number; anything else NULL."""
    value = field(element, name)
    kind = json_kind(value)
    return (
        F.when(kind == "number", F.try_variant_get(element, f"$.{name}", "double"))
        .when(kind == "string", number_from_text(field_text(element, name), allow_infinity=False))
    )


def _string_value(element, name: str):
    value = field(element, name)
    return F.when(json_kind(value) == "string", field_text(element, name))


def payload_rows(landed: DataFrame) -> DataFrame:
    """Typed asset rows of every valid-array body, keeping file and position."""
    elements = explode_elements(landed, keep=["file_id"]).where(F.col("pos").isNotNull())
    el = F.col("element")
    return elements.select(
        "file_id",
        F.col("pos").cast("int").alias("pos"),
        *[_string_value(el, f).alias(f) for f in ("id", "symbol", "name")],
        *[_number_value(el, f).alias(f) for f in BRONZE_NUMBER_FIELDS],
    )


REJECT_CORRUPT = "corrupt_file"
REJECT_MISSING_ID = "missing_id"
REJECT_BAD_NUMBER = "bad_number"


def reject_reason(element, corrupt_body):
    """The first reason a bronze element is rejected, or NULL when valid.

    corrupt_file: the body was not valid JSON.  missing_id: id is null,
    absent or not a string.  bad_number: a price, cap or volume is a string
    that is not a decimal/exponent number or 'NaN', or an object, array or
    boolean.  JSON null numbers are accepted.
    """
    bad_number = F.lit(False)
    for name in BRONZE_NUMBER_FIELDS:
        kind = json_kind(field(element, name))
        bad_number = bad_number | (kind == "other") | (
            (kind == "string") & ~F.coalesce(is_number_text(field_text(element, name)), F.lit(False))
        )
    return (
        F.when(corrupt_body.isNotNull(), F.lit(REJECT_CORRUPT))
        .when(json_kind(field(element, "id")) != "string", F.lit(REJECT_MISSING_ID))
        .when(bad_number, F.lit(REJECT_BAD_NUMBER))
    )


def validate_bodies(landed: DataFrame, keep: list[str] | tuple = ("file_id",)) -> DataFrame:
    """Every element of every body tagged with its reject reason (NULL = valid).

    Columns: ``keep``, pos, id, reject_reason, plus the bronze text fields and
    ``snapshot_ts`` so valid rows can be passed on unchanged.
    """
    keep = list(keep)
    elements = explode_elements(landed, keep=[*keep, "object_key"])
    el = F.col("element")
    return elements.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        field_text(el, "id").alias("id"),
        reject_reason(el, F.col("corrupt_body")).alias("reject_reason"),
        *[field_text(el, f).alias(f"bronze_{f}") for f in BRONZE_FIELDS],
        fetch_ts(F.col("object_key")).alias("snapshot_ts"),
        F.col("corrupt_body").alias("_corrupt_record"),
    )


def schema_validation(landed: DataFrame) -> DataFrame:
    """file_id, pos, id, reject_reason for every element (and corrupt body)."""
    return validate_bodies(landed).select("file_id", "pos", "id", "reject_reason")


def payload_profile(landed: DataFrame) -> DataFrame:
    """Per top-level field of the asset objects: how often it appears and with which JSON kinds."""
    elements = explode_elements(landed, keep=[]).where(F.col("pos").isNotNull())
    fields = elements.select(F.explode(as_object(F.col("element"))).alias("field", "value"))
    kind = json_kind(F.col("value"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(kind == "null").alias("nulls"),
        F.count_if(kind == "string").alias("strings"),
        F.count_if(kind == "number").alias("numbers"),
        F.count_if(kind == "other").alias("others"),
    )
