"""Parse individual response bodies. This is the only per-row Python on the data path.

Spark's built-in parsers are lossy for these feeds: ``from_json`` converts numbers to doubles, which changes
``1.50`` and 30-digit amounts; variants sort object keys, which loses the column order; ``from_xml``
ignores namespaces, attributes of unknown elements, and text after the root. The standard library's C
parsers handle all of these correctly and run inside Spark tasks, on Arrow batches of bodies.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from xml.etree import ElementTree

from pyspark import cloudpickle

from feedmirror.functions.names import NAME_ESCAPE

# Wire formats, as named in the control table.
ATOM = "atom_xml_v3"
JSON_V2 = "odata_v2_json"
JSON_V2_DELTA = "odata_sap"
JSON_V4 = "odata_v4_json"
FORMATS = (ATOM, JSON_V2, JSON_V2_DELTA, JSON_V4)

# Pagination strategies, as named in the control table.
SINGLE_RESPONSE = "rest_api"
OFFSET_PAGING = "odata_v3"
LINK_PAGING = "sap"
SOURCE_TYPES = (SINGLE_RESPONSE, OFFSET_PAGING, LINK_PAGING)

# XML namespaces of Atom feeds and OData metadata.
_ATOM = "{http://www.w3.org/2005/Atom}"
_METADATA = "{http://schemas.microsoft.com/ado/2007/08/dataservices/metadata}"
_EDM_ENDING = "/ado/2008/09/edm}"

# Chunk size in characters. Feeds are parsed incrementally because the tree uses many times the memory of the raw text.
XML_CHUNK = 1 << 18

# Bound the cache of decoded names, since a task may read any number of entities, each with its own fields.
_FIELD_NAME_CACHE_SIZE = 4096

# Matches an escaped backslash, an escaped surrogate pair, or (captured) a lone surrogate, which is invalid Unicode.
_LONE_SURROGATE = re.compile(
    r"\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|(\\u[dD][89a-fA-F][0-9a-fA-F]{2})"
)


class Page(NamedTuple):
    """A parsed response body: its records, plus the unmodified next link and delta token."""

    records: list[dict[str, object]]
    link: str | None = None
    token: str | None = None


class _JsonNumber(str):
    """A JSON number that preserves its original text."""


class _JsonPunctuation(str):
    """A bracket, colon or comma token awaiting serialization."""


_LITERALS = {None: "null", True: "true", False: "false"}
_JSON_TYPES = {
    str: "string",
    _JsonNumber: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def get_json_type(value: object) -> str | None:
    """Return the JSON type of a field value, or ``None`` for null."""
    return _JSON_TYPES.get(type(value))


def to_compact_json(value: object) -> str:
    """Serialize a field value of any nesting depth to compact JSON, preserving key order and number formatting."""
    tokens, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, _JsonNumber | _JsonPunctuation):
            tokens.append(item)
        elif isinstance(item, dict):
            stack.append(_JsonPunctuation("}"))
            for index, (key, child) in reversed(list(enumerate(item.items()))):
                stack += [
                    child,
                    _JsonPunctuation(":"),
                    key,
                    _JsonPunctuation("," if index else ""),
                ]
            tokens.append("{")
        elif isinstance(item, list):
            stack.append(_JsonPunctuation("]"))
            for index, child in reversed(list(enumerate(item))):
                stack += [child, _JsonPunctuation("," if index else "")]
            tokens.append("[")
        else:
            tokens.append(
                json.encoder.encode_basestring(item)
                if isinstance(item, str)
                else _LITERALS[item]
            )
    return "".join(tokens)


class PageReader:
    """Parser for all four response formats. Create one per task, as it caches recently decoded field names.

    If ``with_fields`` is false, the records are only suitable for counting.
    """

    def __init__(self, with_fields: bool = True) -> None:
        self._with_fields = with_fields
        self._json = json.JSONDecoder(
            parse_int=_JsonNumber,
            parse_float=_JsonNumber,
            parse_constant=_reject_json_constant,
        )
        self._field_name = lru_cache(_FIELD_NAME_CACHE_SIZE)(_field_name)

    def read(self, response_format: str, body: str) -> Page | None:
        """Parse ``body`` into a page. Return ``None`` unless it is well-formed XML or exactly one JSON object."""
        try:
            return (
                self._read_atom(body)
                if response_format == ATOM
                else self._read_json(response_format, body)
            )
        except (ValueError, RecursionError, ElementTree.ParseError):
            return None

    def _read_atom(self, body: str) -> Page:
        records, decode_name = [], self._field_name
        content_tag = f"{_ATOM}content"
        properties_tag = f"{_METADATA}properties"
        null_attr = f"{_METADATA}null"
        for entry in _entries(body):
            content = entry.find(content_tag)
            properties = None if content is None else content.find(properties_tag)
            if properties is not None:
                fields = properties if self._with_fields else ()
                records.append(
                    {
                        decode_name(field.tag): (
                            None if field.get(null_attr) == "true" else field.text
                        )
                        for field in fields
                    }
                )
        return Page(records)

    def _read_json(self, response_format: str, body: str) -> Page:
        if "\\u" in body:
            body = _LONE_SURROGATE.sub(
                lambda match: "?" if match[1] else match[0], body
            )
        document = self._json.decode(body)
        if not isinstance(document, dict):
            raise ValueError("the body is not a JSON object")
        if response_format == JSON_V4:
            return Page(
                _get_child_objects(document, "value"),
                _get_typed_member(document, "@odata.nextLink", str),
            )
        envelope = _get_typed_member(document, "d", dict) or {}
        delta_token = (
            _get_typed_member(envelope, "__delta", str)
            if response_format == JSON_V2_DELTA
            else None
        )
        return Page(
            _get_child_objects(envelope, "results"),
            _get_typed_member(envelope, "__next", str),
            delta_token,
        )


def parse_edm_properties(body: str | None) -> list[tuple[str, str, bool]]:
    """Return the name, EDM type and nullability of each property of the ``Data`` entity type in an EDMX document.

    A missing or malformed document returns an empty list. For duplicate names, the last declaration is used.
    """
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return []
    properties = {}
    for element in root.iter():
        if (
            element.tag.endswith(f"{_EDM_ENDING}EntityType")
            and element.get("Name") == "Data"
        ):
            for child in element.findall(
                element.tag.removesuffix("EntityType") + "Property"
            ):
                name = child.get("Name")
                edm_type = child.get("Type")
                if name is not None and edm_type is not None:
                    properties[name] = (
                        name,
                        edm_type,
                        child.get("Nullable", "true").lower() == "true",
                    )
    return list(properties.values())


def is_metadata(body: str | None) -> bool:
    """Return whether ``body`` is well-formed XML with an EDM schema, which rules out truncated responses and login pages."""
    try:
        return any(
            element.tag.endswith("edm}Schema")
            for element in ElementTree.fromstring(body or "").iter()
        )
    except ElementTree.ParseError:
        return False


def _entries(body: str) -> Iterator[ElementTree.Element]:
    """Yield Atom entries in document order, removing completed ones from the tree before parsing the next chunk."""
    entry_tag = f"{_ATOM}entry"
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    for start in range(0, len(body), XML_CHUNK):
        if len(document) and (feed := document[0]).tag != entry_tag:
            for completed_element in feed[:-1]:
                yield from completed_element.iter(entry_tag)
            del feed[:-1]
        parser.feed(body[start : start + XML_CHUNK])
    parser.close()
    yield from document.iter(entry_tag)


def _get_typed_member(parent: dict, name: str, expected_type: type) -> object:
    value = parent.get(name)
    return value if type(value) is expected_type and value else None


def _get_child_objects(parent: dict, name: str) -> list[dict]:
    return [
        item
        for item in _get_typed_member(parent, name, list) or ()
        if type(item) is dict
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _field_name(tag: str) -> str:
    name = re.sub(
        NAME_ESCAPE, lambda match: chr(int(match[1], 16)), tag.rpartition("}")[2]
    )
    decoded_name = name.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "surrogatepass"
    )
    return decoded_name.encode(errors="replace").decode()


# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
