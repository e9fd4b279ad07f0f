"""Pure-Python reference model for response decoding and pagination, using different parsers from the library."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from types import SimpleNamespace
from urllib.parse import urljoin
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support.value_model import at, clean, to_json_text, parse_json, unescape

ATOM = "http://www.w3.org/2005/Atom"
METADATA = "http://schemas.microsoft.com/ado/2007/08/dataservices/metadata"
FORMATS = ("atom_xml_v3", "odata_v2_json", "odata_sap", "odata_v4_json")


def _parse_xml(body: str | None) -> minidom.Document | None:
    try:
        return minidom.parseString(body or "")
    except ExpatError:
        return None


def _get_child_elements(
    parent: minidom.Element, namespace: str | None = None, name: str | None = None
) -> list[minidom.Element]:
    elements = (
        node for node in parent.childNodes if node.nodeType == node.ELEMENT_NODE
    )
    return [
        node
        for node in elements
        if name is None or (node.namespaceURI, node.localName) == (namespace, name)
    ]


def _parse_atom_records(document: minidom.Document) -> Iterator[dict]:
    for entry in document.getElementsByTagNameNS(ATOM, "entry"):
        for content in _get_child_elements(entry, ATOM, "content")[:1]:
            for properties in _get_child_elements(content, METADATA, "properties")[:1]:
                yield {
                    unescape(field.localName): (
                        None
                        if field.getAttributeNS(METADATA, "null") == "true"
                        else "".join(
                            node.data
                            for node in field.childNodes
                            if isinstance(node, minidom.Text)
                        )
                        or None
                    )
                    for field in _get_child_elements(properties)
                }


def as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else to_json_text(value)


class Response(SimpleNamespace):
    """A decoded ``response_pages`` row, with ``problem`` on failure or ``records``, ``link`` and ``token`` on success."""

    def __init__(self, row: dict) -> None:
        super().__init__(**row, records=[], link=None, token=None)
        self.problem = self._decode()

    def _decode(self) -> str | None:
        if self.http_status != 200:
            return "http_error"
        if self.response_format not in FORMATS:
            return "unknown_format"
        if not clean(self.body):
            return "no_body"
        if self.response_format == "atom_xml_v3":
            if not (document := _parse_xml(self.body)):
                return "malformed"
            self.records = list(_parse_atom_records(document))
            return None
        if not isinstance(document := parse_json(self.body), dict):
            return "malformed"
        if self.response_format == "odata_v4_json":
            items, next_link = at(document, "value", list), at(
                document, "@odata.nextLink", str
            )
            self.link = urljoin(self.url, next_link) if next_link else None
        else:
            items, self.link = (
                at(document, "d/results", list),
                at(document, "d/__next", str) or None,
            )
        if self.response_format == "odata_sap":
            self.token = at(document, "d/__delta", str) or None
        self.records = [item for item in items or () if isinstance(item, dict)]
        return None


@dataclass
class Record:
    """A landed record, with its JSON ``values`` and their string representations in ``fields``."""

    page: Response
    record_no: int
    values: dict

    def __post_init__(self) -> None:
        self.fields = {name: as_text(value) for name, value in self.values.items()}
        self.place = (
            self.page.entity_id,
            self.page.audit_id,
            self.page.page_no,
            self.record_no,
        )


class Extract:
    """The responses for one run and entity, read in order starting at page 1."""

    def __init__(self, responses: list[Response]) -> None:
        self.audit_id = responses[0].audit_id
        self.entity_id = responses[0].entity_id
        self.key = (self.audit_id, self.entity_id)
        self.pages = {
            page.page_no: page
            for page in sorted(responses, key=lambda page: page.page_id)
        }
        self.read = []
        for self.last_page_no in count(1):
            if stop_reason := self._read_page(self.pages.get(self.last_page_no)):
                break
        self.ending = stop_reason
        self.failed = stop_reason in ("missing", "bad")
        self.batches = (
            [] if self.failed else [page for page in self.read if page.records]
        )
        self.saved_token = next(
            (page.token for page in reversed(self.batches) if page.token), None
        )
        self.records = [
            Record(
                page,
                record_no,
                {
                    k: v
                    for k, v in values.items()
                    if k != "AUDIT_ID" and k.lower() != "__metadata"
                },
            )
            for page in self.batches
            for record_no, values in enumerate(page.records, 1)
        ]

    def _read_page(self, page: Response | None) -> str | None:
        if page is None:
            return "missing"
        self.read.append(page)
        if page.problem:
            return "bad"
        if not page.records:
            return "empty"
        if page.source_type == "rest_api":
            return "single"
        return "last_link" if page.source_type == "sap" and not page.link else None


def _parse_declared_properties(body: str | None) -> dict[str, tuple[str, bool]]:
    document = _parse_xml(body)
    return {
        child.getAttribute("Name"): (
            child.getAttribute("Type"),
            not child.hasAttribute("Nullable")
            or child.getAttribute("Nullable").lower() == "true",
        )
        for entity_type in (
            document.getElementsByTagNameNS("*", "EntityType") if document else ()
        )
        if (entity_type.namespaceURI or "").endswith("/ado/2008/09/edm")
        and entity_type.getAttribute("Name") == "Data"
        for child in _get_child_elements(
            entity_type, entity_type.namespaceURI, "Property"
        )
        if child.hasAttribute("Name") and child.hasAttribute("Type")
    }


class FeedModel:
    """All responses and extracts, with ``loads``, ``records`` and ``declared`` properties indexed by entity."""

    def __init__(self, responses: list[dict], metadata: list[dict]) -> None:
        self.responses = [Response(row) for row in responses]
        grouped = defaultdict(list)
        for response in self.responses:
            grouped[response.audit_id, response.entity_id].append(response)
        self.extracts = {key: Extract(grouped[key]) for key in sorted(grouped)}
        self.by_entity = {}
        self.loads = {}
        self.records = {}
        for extract in self.extracts.values():
            self.by_entity.setdefault(extract.entity_id, []).append(extract)
            if extract.records:
                self.loads.setdefault(extract.entity_id, []).append(extract)
                self.records.setdefault(extract.entity_id, []).extend(extract.records)
        self.declared = defaultdict(
            dict,
            {
                row["entity_id"]: _parse_declared_properties(row["body"])
                for row in metadata
            },
        )
