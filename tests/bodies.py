"""A plain-Python reading of fetch bodies, used to check the Spark decoding row by row."""

from __future__ import annotations

import json
import re

NUMBER_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


class Num:
    """A JSON number with the text it was written as."""

    def __init__(self, text: str):
        self.text = text

    @property
    def value(self) -> float:
        return float(self.text)


def decode(body: str):
    """('blank'|'corrupt'|'array', elements)."""
    if body is None or body == "":
        return "blank", []
    try:
        doc = json.loads(
            body,
            parse_float=Num,
            parse_int=Num,
            parse_constant=lambda s: Num(s),
        )
    except ValueError:
        return "corrupt", []
    if not isinstance(doc, list):
        return "corrupt", []
    return "array", doc


def kind(obj, name):
    if not isinstance(obj, dict) or name not in obj:
        return "absent"
    v = obj[name]
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, Num):
        return "number"
    return "other"


def text(obj, name):
    """The bronze text of a field: strings as is, numbers as written, NULL for null/absent."""
    if not isinstance(obj, dict) or obj.get(name) is None:
        return None
    v = obj[name]
    if isinstance(v, str):
        return v
    if isinstance(v, Num):
        return v.text
    return json.dumps(v, separators=(",", ":"))


def number_from_text(t, allow_infinity=True):
    if t is None:
        return None
    s = t.strip()
    if NUMBER_TEXT.match(t):
        return float(s)
    if s == "NaN":
        return float("nan")
    if allow_infinity and s == "Infinity":
        return float("inf")
    if allow_infinity and s == "-Infinity":
        return float("-inf")
    return None


def is_number_text(t):
    return t is not None and (bool(NUMBER_TEXT.match(t)) or t.strip() == "NaN")
