"""Fetch bodies: JSON arrays of asset objects.

A body is decoded once into a ``VARIANT``, which keeps each value's JSON kind
(string, number, null, object, ...) and the digits of numbers as written, and
accepts the bare ``NaN`` / ``Infinity`` tokens some fetches contain.  Fields are
then read from the variant without re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


# Marks the end of a body inside the envelope that it is parsed in.
END = "end of body"


def is_blank(body: Column) -> Column:
    """Empty bodies, which carry no records.  White space alone is not JSON, so it is corrupt."""
    return body.isNull() | (body == "")


def array_elements(body: Column) -> Column:
    """The elements of a body that is one valid JSON array; NULL for any other body.

    A parser stops at the end of the first JSON value and ignores what follows.
    The body is therefore parsed as a field of an envelope, which is only valid,
    and only has its two fields, if the body is one value from start to end.
    """
    envelope = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(f',"{END}":1}}')), "variant")

    def checked(doc: Column) -> Column:
        fields = F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))
        whole = (F.size(fields) == 2) & F.array_contains(fields, END)
        return F.when(whole, F.try_variant_get(doc, "$.body", "array<variant>"))

    # As an array element the envelope is parsed once, however often it is looked at.
    return F.get(F.transform(F.array(F.when(~is_blank(body), envelope)), checked), F.lit(0))


def is_corrupt(body: Column) -> Column:
    """A non-empty body that is not a valid JSON array."""
    return ~is_blank(body) & array_elements(body).isNull()


def field(element: Column, name: str) -> Column:
    """A top-level field of an element as a variant; SQL NULL when absent."""
    return F.try_variant_get(element, f"$.{name}", "variant")


def field_text(element: Column, name: str) -> Column:
    """A top-level field as text: strings unquoted, numbers as written, NaN as 'NaN'.

    NULL when the field is absent or JSON null.
    """
    return F.try_variant_get(element, f"$.{name}", "string")


def as_object(element: Column) -> Column:
    """An element's fields as a map; NULL when the element is not an object."""
    return F.try_variant_get(element, "$", "map<string,variant>")


def json_kind(value: Column) -> Column:
    """'absent', 'null', 'string', 'number' (NaN included) or 'other' (object, array, boolean)."""
    type_name = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(type_name == "STRING", F.lit("string"))
        .when(type_name.rlike(NUMBER_TYPES), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def token_texts(body: Column, names: list[str]) -> Column:
    """Per element, the named fields as text, with the digits of numbers as written.

    A JSON parser gives a number back in a form of its own (``12.50`` as
    ``12.5``), so the number tokens of these fields are quoted before parsing.
    """
    fields = "|".join(names)
    quoted = F.regexp_replace(body, rf'(?<!\\)("(?:{fields})"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    return F.from_json(quoted, "array<struct<" + ",".join(f"`{n}`:string" for n in names) + ">>")


def number_text(element: Column, tokens: Column, name: str) -> Column:
    """A number field's text as written; strings, NaN and infinities as ``field_text`` gives them."""
    digits = field_text(element, name)
    written = (json_kind(field(element, name)) == "number") & digits.rlike("^-?[0-9]")
    return F.when(written, F.coalesce(tokens[name], digits)).otherwise(digits)


def explode_elements(landed, keep: list[str], token_fields: list[str] | None = None):
    """One row per array element of each body, plus one row per corrupt body.

    Output columns: ``keep`` + ``pos`` (0-based, NULL for a corrupt body),
    ``element`` (variant, NULL for a corrupt body) and ``corrupt_body`` (the
    body of a corrupt file, else NULL).  Empty bodies and ``[]`` give no row.
    With ``token_fields``, a ``tokens`` struct of those fields' text renderings
    (see ``token_texts``) is added per element.

    Each body is parsed once per parser: the parsed arrays are zipped by
    position rather than indexed from inside the per-element lambda, which
    would re-parse the body for every element.
    """
    body = F.col("body")
    elements = array_elements(body)
    fields = [
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("variant").alias("element"),
        body.alias("corrupt_body"),
    ]
    if token_fields:
        token_type = "struct<" + ",".join(f"`{n}`:string" for n in token_fields) + ">"
        fields.append(F.lit(None).cast(token_type).alias("tokens"))
        zipped = F.arrays_zip(elements.alias("element"), token_texts(body, token_fields).alias("tokens"))
        rows = F.transform(
            zipped,
            lambda z, i: F.struct(
                i.alias("pos"),
                z["element"].alias("element"),
                F.lit(None).cast("string").alias("corrupt_body"),
                z["tokens"].alias("tokens"),
            ),
        )
    else:
        rows = F.transform(
            elements,
            lambda x, i: F.struct(i.alias("pos"), x.alias("element"), F.lit(None).cast("string").alias("corrupt_body")),
        )
    # A valid array gives its elements; any other non-empty body is corrupt; an empty one gives nothing.
    items = F.coalesce(rows, F.when(~is_blank(body), F.array(F.struct(*fields))))
    return landed.select(*keep, F.inline(items))
