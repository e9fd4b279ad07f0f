"""Pure-Python reference model for trimming, casting and strict JSON parsing of individual values."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import regex

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_TIME = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d+))?Z?)?", re.ASCII
)

COLUMN_TYPES = {
    "Edm.Int32": "decimal(38,0)",
    "Edm.Int64": "decimal(38,0)",
    "Edm.Decimal": "decimal(38,10)",
    "Edm.Double": "double",
    "Edm.Single": "double",
    "Edm.Boolean": "boolean",
    "Edm.DateTime": "timestamp_ntz",
}


def trim(text: str | None) -> str | None:
    return text and regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def clean(text: str | None) -> str | None:
    return trim(text) or None


def flag(text: str | None, default: bool) -> bool:
    return (
        default
        if text is None
        else trim(text).lower() in ("1", "true", "t", "yes", "y")
    )


def parse_key_columns(control_row: dict) -> list[str]:
    raw_keys = control_row["key_columns"] or ""
    return [
        trim(name)
        for name in raw_keys.split(";" if ";" in raw_keys else ",")
        if clean(name)
    ]


def sanitise(name: str) -> str:
    return re.sub(
        "_+",
        "_",
        re.sub(
            r"\W", "", name.replace("_x0020_", "_").replace("-", "_"), flags=re.ASCII
        ),
    )


def unescape(name: str) -> str:
    code_units = re.sub(
        "_x([0-9a-fA-F]{4})_", lambda match: chr(int(match[1], 16)), name
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16")


def _parse_decimal(text: str, scale: int) -> Decimal | None:
    if not _NUMBER.fullmatch(text):
        return None
    try:
        return Decimal(text).quantize(
            Decimal(1).scaleb(-scale), context=Context(38, ROUND_HALF_UP)
        )
    except InvalidOperation:
        return None


def _parse_timestamp(text: str) -> datetime | None:
    try:
        if match := _TIME.fullmatch(text):
            *parts, fraction = match.groups("0")
            return datetime(*map(int, parts), int(fraction.ljust(6, "0")[:6]))
        if match := re.fullmatch(r"/Date\((-?[0-9]+)\)/", text):
            return datetime(1970, 1, 1) + timedelta(milliseconds=int(match[1]))
    except (ValueError, OverflowError):
        pass
    return None


def typed(text: str | None, edm_type: str | None) -> object:
    column_type = COLUMN_TYPES.get(edm_type)
    if text is None or column_type is None:
        return text
    text = trim(text)
    if column_type == "double":
        return (
            float(text)
            if _NUMBER.fullmatch(text) or text.lower() in ("nan", "inf", "-inf")
            else None
        )
    if column_type == "boolean":
        boolean_literals = {True: "true t yes y on 1", False: "false f no n off 0"}
        return next(
            (
                value
                for value, literals in boolean_literals.items()
                if text.lower() in literals.split()
            ),
            None,
        )
    if column_type == "timestamp_ntz":
        return _parse_timestamp(text)
    return _parse_decimal(text, 10 if edm_type == "Edm.Decimal" else 0)


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its original text."""

    text: str

    def as_integer(self) -> int | None:
        return (
            int(self.text)
            if re.fullmatch(r"-?\d+", self.text) and -(2**63) <= int(self.text) < 2**63
            else None
        )


def parse_json(text: str | None) -> object:
    """Parse the text as a single JSON value, returning ``None`` if it is missing or invalid."""
    try:
        return json.loads(
            text or "", parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return None


def to_json_text(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                to_json_text(name) + ":" + to_json_text(item)
                for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(to_json_text(item) for item in value) + "]"
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def at(document: object, path: str, expected_type: type) -> object:
    """Return the value at a slash-separated path if it has the expected type, otherwise ``None``."""
    for name in path.split("/"):
        document = document.get(name) if isinstance(document, dict) else None
    if expected_type is int:
        return document.as_integer() if isinstance(document, JsonNumber) else None
    return document if isinstance(document, expected_type) else None
