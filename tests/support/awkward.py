"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, and much of it is intentionally malformed. Values are sampled from short lists
to produce duplicate keys, version ties, cyclic links and dangling references.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

from tests.support.feed_model import ATOM, FORMATS, METADATA

RUNS = [-3, 0, 7, 999, 1000, 65535, 65536, 200000, 2**40]
ENTITIES = [-1, 0, *range(1, 40), 2**33]
INSTANCES = [
    "NORTH",
    "NORTH",
    "NORTH",
    " NORTH ",
    "north",
    "SOUTH",
    "SO_TH",
    "SOUTH/EAST",
    "",
    " ",
    None,
]
NUMBERS = [
    "1",
    "2",
    "2",
    "0002",
    " 2\t",
    "2.5",
    "-2.5",
    "+3.",
    ".5",
    "1e3",
    "1E-2",
    "1,000",
    "12.5-",
    "1d",
    "0x1F",
]
NUMBERS += [
    "9" * 39,
    "1e40",
    "٣",
    "",
    " ",
    "NaN",
    "-inf",
    "Infinity",
    "0.00000000005",
    None,
    None,
]
BOOLEANS = ["true", "FALSE", " Y ", "off", "On", "0", "1", "2", "maybe", "", None]
TIMES = [
    "2025-02-15",
    "2025-02-14T23:59:59.9999999Z",
    " 2025-02-15 00:00:00 ",
    "2025-02-30",
    "2025",
    "0000-01-01",
]
TIMES += [
    "2025-02-15T24:00:00",
    "2025-02-15T10:00",
    "2025-02-15T10:00:00+01:00",
    "0001-01-01",
    "2025-02-15Z",
]
TIMES += [
    "/Date(1739577600000)/",
    "/Date(-1)/",
    "/Date(253402300800000)/",
    "/Date(1+0100)/",
    "",
    None,
]
MODES = ["D", "D", "U", "U", "C", "d", "D ", "", None]
FLAGS = ["1", " Yes ", "t", "0", "on", "", None, None]
TEXTS = ["a", "A", "a ", "", " ", "é", "\U0001f600", "～", 'q"\\', "<&>", "NaN", None]
STOCK_KEYS = [
    ["1", "01", "1 ", "", "～", "\U0001f600", *map(str, range(2, 14)), None],
    ["P", "P", "p", "Q", None],
]
FEEDS = {
    "STOCK": {
        "MATERIAL_NO": STOCK_KEYS[0],
        "PLANT": STOCK_KEYS[1],
        "DESCRIPTION": TEXTS,
        "QUANTITY": NUMBERS,
        "BLOCKED": BOOLEANS,
        "CHANGED_AT": TIMES,
        "ODQ_CHANGEMODE": MODES,
        "ODQ_ENTITYCNTR": NUMBERS,
        "WEIGHT_KG": NUMBERS,
    },
    "PURCHASE_LINES": {
        "OrderNo": TEXTS[:4] + [None],
        "LineNo": NUMBERS,
        "NetAmount": NUMBERS,
        "Closed": BOOLEANS,
    },
    "INSPECTION_ANSWERS": {
        "RowNum": NUMBERS,
        "Inspection Name": TEXTS,
        "Answer": TEXTS,
        "a-b": TEXTS,
        "a_b": TEXTS,
    },
}
RARE_FIELDS = [
    "__metadata",
    "__METADATA",
    "AUDIT_ID",
    "audit_id",
    "plant",
    "a_x0020_b",
    "ä",
    "a.b",
]
RAW_JSON = [
    "1.50",
    "-0",
    "1E+2",
    "1" * 30,
    "true",
    '{"z": 1.0, "a": [null, "\\u00e9\\n"]}',
    "[ ]",
    "{}",
]
EDM_TYPES = [
    "Edm.String",
    "Edm.Int32",
    "Edm.Decimal",
    "Edm.Single",
    "Edm.Boolean",
    "Edm.DateTime",
    "Edm.Guid",
]
URLS = [
    "https://h.test/svc/Data",
    " https://h.test//svc/Data ",
    "https://h.test/Data?a=1&b&a=%7e*+x&=&%zz=%C3#f?g",
]
URLS += [
    "https://h.test",
    "h.test/svc/Data",
    "https://h.test?x=/a/Data",
    "https://h.test/svc/data?",
    "",
    None,
]
SELECTIONS = [
    "{}",
    "[1]",
    "{bad",
    " ",
    None,
    '{"filter": 5}',
    '{"filter": ""}',
    '{"filter": " "}',
    '{"a": 1} x',
]
SELECTIONS += [
    '{"filter": "x", "filter": "??$filter=D ge {start_date}&a=é", "start_date": "2025-01-01"}'
]
SELECTIONS += [
    '{"filter": " ?b=2=3&{start_date}", "start_date": ""}',
    '{"start_date": " 1 ", "filter": null}',
]
MESSAGES = (
    ["Task start"] * 3
    + ["Parquet batch written"] * 4
    + ["Task success", "Task failed"] * 2
    + ["Note", None, 7]
)
ERRORS = [
    "Timeout",
    " Timeout\n",
    "a  \t b",
    "\U0001f600" * 180,
    "\U0001f600" * 4001,
    "",
    " ",
    None,
]


class _RowGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def time(self) -> datetime:
        return datetime(2025, 1, 1) + timedelta(
            seconds=self.randrange(40), microseconds=self.choice([0, 1])
        )

    def pick(self, **choices: list) -> dict:
        return {column: self.choice(values) for column, values in choices.items()}

    def some(self, probability: float, **choices: list) -> dict:
        return {
            name: value
            for name, value in self.pick(**choices).items()
            if self.chance(probability)
        }

    def stock_landing(self) -> list[dict]:
        rows = [
            self.pick(
                audit_id=RUNS[2:8],
                material_no=STOCK_KEYS[0],
                plant=STOCK_KEYS[1],
                description=TEXTS[:2],
            )
            | self.pick(
                quantity=NUMBERS,
                pallets=NUMBERS,
                weight_kg=NUMBERS,
                blocked=BOOLEANS,
                changed_at=TIMES,
            )
            | self.pick(
                odq_changemode=MODES,
                odq_entitycntr=NUMBERS[:6] + ["x", None],
                landed_at=[self.time()],
            )
            for _ in range(400)
        ]
        rows += self.choices(rows, k=60)
        return [row | {"row_id": row_id} for row_id, row in enumerate(rows, -5)]

    def stock_replica(self) -> list[dict]:
        decimals = [Decimal(1), Decimal(2), Decimal(3), Decimal(-3), None]
        rows = [
            self.pick(
                material_no=[*STOCK_KEYS[0], "x", "y"],
                plant=STOCK_KEYS[1],
                description=TEXTS[:2],
                audit_id=RUNS,
            )
            | self.pick(
                quantity=decimals,
                pallets=[None],
                odq_entitycntr=decimals,
                steward=TEXTS,
                odq_changemode=MODES,
            )
            | self.pick(
                weight_kg=[0.0, -0.0, 2.0, 2.5, float("nan"), float("-inf"), None]
            )
            | self.pick(
                blocked=[True, False, False, None],
                changed_at=[datetime(2025, 2, 15), None],
            )
            for _ in range(70)
        ]
        return rows + self.choices(rows, k=15)

    def inspection_landing(self) -> list[dict]:
        return [
            self.pick(
                audit_id=RUNS[2:7], row_num=NUMBERS, location_code=["01", "1", None]
            )
            | self.pick(
                answer=["yes", "Yes ", None],
                inspection_date=TIMES[:2] + [None],
                points_awarded=["1.5", "x"],
            )
            for _ in range(160)
        ]

    def job_runs(self) -> list[dict]:
        instances = [
            "SOUTH",
            "north",
            None,
            "NORTH",
            "SOUTH/EAST",
            "NORTH",
            "",
            "SOUTH",
            "WEST",
        ]
        return [
            {
                "audit_id": audit_id,
                "run_guid": f"guid-{audit_id % 999}",
                "source_instance": instance,
                "started_at": self.time(),
            }
            | self.pick(job_name=TEXTS, job_scheduler=["Timer", None])
            for audit_id, instance in zip(
                [12345, *RUNS[:5], *RUNS[6:]], instances, strict=True
            )
        ]

    def control_rows(self) -> list[dict]:
        filenames = [
            None,
            " ",
            "/{audit_id}.parquet",
            "{guid}/{x}",
            "same.parquet",
            "same.parquet",
        ]
        directories = ["NORTH", " /NORTH/ ", "/ NORTH", "//", None]
        connections = ["store", "store", "store", " ", None]
        target_tables = ["a-b", "A_b", "a_x0020_b", "a__b", "a-b", "ä", None]
        keys = [
            "MATERIAL_NO;PLANT",
            " OrderNo , LineNo,",
            "a-b;Answer, RowNum",
            "PLANT,PLANT,AUDIT_ID",
        ]
        keys += [" ; ", None, None]
        name_templates = ["{}", "{}", "{}", " {}\n", ""]
        guids = ["guid-0", "guid-7", "guid-1", "?", None]
        delta_urls = ["https://h.test/Data?!deltatoken='D 1'", " ", None, None]
        return [
            {
                "entity_id": entity_id,
                "source_entity": self.choice(name_templates).format(
                    _get_feed_name(entity_id)
                ),
            }
            | self.pick(
                source_instance=INSTANCES,
                status_id=[1, 1, 1, 1, 5, 2, None],
                updated_at=[self.time(), None],
            )
            | self.pick(running_status=[0, 0, 0, 0, 1, 1, 2, None], last_run_id=guids)
            | self.pick(
                last_error_message=["old", None],
                source_type=["sap", " odata_v3", "SAP", "", None],
            )
            | self.pick(
                response_format=[*FORMATS, "csv", " ", None],
                key_columns=keys,
                selection_json=SELECTIONS,
            )
            | self.pick(
                pool_id=["1", "-1", "+2", "9" * 19, None],
                order_id=NUMBERS,
                delta_indicator=NUMBERS,
            )
            | self.pick(
                source_connection_details=connections,
                source_metadata_service_url=[" https://h.test/m", "", None],
            )
            | self.pick(source_url_init=URLS, source_delta_url=delta_urls)
            | self.pick(
                stage_connection=connections,
                stage_container=["raw", " raw", "raw", ""],
                stage_directory=directories,
            )
            | self.pick(
                parquet_filename=filenames,
                local_parquet_path=filenames,
                delete_local_file=FLAGS[2:],
            )
            | self.pick(
                add_audit_id=FLAGS,
                add_entity_id=FLAGS,
                add_extracted_at_utc=FLAGS,
                archive_overwrite=FLAGS,
            )
            | self.pick(
                log_connection=connections[2:],
                log_container=["logs", None],
                log_directory=directories,
            )
            | self.pick(
                log_task_config_filename=filenames,
                log_execution_filename=filenames,
                archive_connection=connections,
            )
            | self.pick(
                archive_enabled=FLAGS[:4],
                archive_container=["archive", "archive ", "raw", None],
            )
            | self.pick(
                archive_delete_source_after=FLAGS,
                destination_database=["DB"],
                destination_schema=["s", "S"],
            )
            | self.pick(destination_table=target_tables)
            for entity_id in ENTITIES
            if entity_id % 13 != 5
        ]

    def stored_blobs(self) -> list[dict]:
        containers = ["raw", "archive", "RAW"]
        directories = ["", "NORTH/", " NORTH/", "NORTHERN/", "SOUTH/EAST/", "SOUTH//"]
        filenames = ["same.parquet", "", *(f"{audit_id}.parquet" for audit_id in RUNS)]
        paths = [
            f"{container}/{directory}{name}"
            for container in containers
            for directory in directories
            for name in filenames
        ]
        return [
            {
                "blob_path": path,
                "size_bytes": self.choice([0, 5, 2**40, None]),
                "modified_at": self.time(),
            }
            for path in [*self.sample(paths, 130), "raw/NORTH", "raw"]
        ]

    def task_outcomes(self) -> list[dict]:
        rows = [
            {"outcome_id": outcome_id, "finished_at": self.time()}
            | self.pick(
                audit_id=RUNS,
                entity_id=ENTITIES[:30],
                source_instance=INSTANCES[:-1],
                succeeded=[True, False],
            )
            | self.pick(
                error_message=ERRORS, delta_url=[f"token-{outcome_id}", " ", "", None]
            )
            for outcome_id in range(300)
        ]
        return rows + self.choices(rows, k=40)

    def _log_line(self, line_no: int) -> str | None:
        context = self.some(
            0.9, entity_id=[1, 1, 2, "1", 1.0, None], error=[*ERRORS, 5]
        )
        context |= self.some(0.9, batch_rows=[3, 40, -1, 2.5, "3"])
        record = {
            "Id": self.choice(
                [line_no] * 20
                + [line_no - 1, line_no + 65530, -line_no, "1", 1.5, 2**63, None]
            )
        }
        record |= self.some(0.95, Guid=["g", 1], JobName=TEXTS)
        record |= self.some(
            0.95, level=["INFO", "INFO", "ERROR", "error", " ERROR", None]
        )
        record |= self.some(
            0.95, message=MESSAGES, timestamp=[self.time().isoformat()] * 30 + TIMES
        )
        record |= {"context": context if self.chance(0.95) else [context]}
        line = json.dumps(
            record | ({"message": "Job finished"} if self.chance(0.015) else {}),
            ensure_ascii=False,
        )
        corrupt_lines = [
            line[:30] + line,
            "x" + line + line[:9],
            line + line,
            f"[{line}]",
            line + ",1",
            '{"Id": ' + "1" * 19,
        ]
        corrupt_lines += [f" {line}\r", line[:-1] + ', "Id": 3}', "", " ", None]
        return line if self.chance(0.8) else self.choice(corrupt_lines)

    def run_log_lines(self) -> list[dict]:
        rows = [
            {
                "audit_id": audit_id,
                "line_no": line_no,
                "raw_line": self._log_line(line_no),
            }
            for audit_id in RUNS[:-1]
            for line_no in range(1, self.choice([4, 60, 90]))
        ]
        return [
            *rows,
            *self.choices(rows, k=30),
            {"audit_id": RUNS[-1], "line_no": 1, "raw_line": "not a record"},
        ]

    def _task(self, probability: float) -> dict:
        entity = self.some(
            0.4,
            status_id=[5, "5", 2**40],
            running_status=[2, True],
            source_type=["sap", 1, None],
        )
        entity |= self.some(
            0.5,
            pool_id=[2, -1, 2.0],
            order_id=[3, 1e3, 2**63],
            delta_enabled=[0, False],
        )
        entity |= self.some(
            0.5, business_keys=[["a", " b ", ""], [], ["a", None], [1], "a", [" "]]
        )
        entity |= self.some(
            probability,
            entity_id=ENTITIES,
            source_instance=INSTANCES[:-1],
            entity_name=["N", ""],
        )
        urls = self.some(0.7, init=URLS, delta=["token", " ", "", None, 5])
        selection = self.some(
            0.6,
            start_date=["2025-01-01", "", 5],
            filter=['é\U0001f600"\\\n\x01/\x7f', None],
        )
        source = self.some(
            0.8, urls=[urls] * 5 + [None, []], selection=[selection] * 3 + [None, "x"]
        )
        source |= self.some(probability, credential=["c"]) | self.some(
            0.3, response_format=["odata_sap", None]
        )
        archive = self.some(
            0.7, enabled=[True, False, 1, "true"], container=["archive", 0]
        )
        bronze = self.some(
            0.7,
            landing=[self.some(0.6, container=["raw"], directory=[" d/"])],
            archive=[archive, None],
        )
        options = self.some(
            0.5,
            bronze=[bronze, bronze, 3],
            page_size=[5, None, "5"],
            parquet_path=[" {guid} "],
        )
        return {"entity": entity, "source": source, **options}

    def task_files(self) -> list[dict]:
        def make_well_formed_body() -> str:
            if self.chance(0.3):
                return json.dumps([self._task(1) for _ in range(12)])
            return json.dumps(
                {
                    "defaults": self._task(1),
                    "tasks": [self._task(0.9) for _ in range(12)],
                },
                indent=1,
            )

        task = self._task(1)
        payloads = [[], {"tasks": []}, {}, 5, [task, {}], [task, None], {"tasks": task}]
        payloads += [{"tasks": [task], "defaults": defaults} for defaults in (None, [])]
        payloads += [
            {"defaults": task, "tasks": [element]}
            for element in ({}, 7, {"source": None})
        ]
        bodies = [
            *map(json.dumps, payloads),
            "",
            make_well_formed_body()[:-1],
            make_well_formed_body() + "]",
        ]
        bodies.append(f'{{"tasks": 1, "tasks": [{json.dumps(task)}]}}')
        bodies = [make_well_formed_body() for _ in RUNS[1:]] + bodies
        audit_ids = [*RUNS[1:], RUNS[0], *range(300000, 300100)]
        return [
            {"audit_id": audit_ids[index], "saved_at": self.time(), "body": body}
            for index, body in enumerate(bodies)
        ]

    def service_metadata(self) -> list[dict]:
        def make_metadata_xml(entity_id: int) -> str | None:
            names = [
                *FEEDS[_get_feed_name(entity_id)],
                "Inspection_x0020_Name",
                "Gone",
                "AUDIT_ID",
                "a_x0020_b",
                "a_x002D_b",
            ]
            property_attrs = [
                self.some(0.95, Name=names, Type=EDM_TYPES)
                | self.some(0.7, Nullable=["false", "TRUE", "", "1"])
                for _ in range(14)
            ]
            properties_xml = "".join(
                "<Property "
                + " ".join(
                    f"{name}={quoteattr(value)}" for name, value in attrs.items()
                )
                + "/>"
                for attrs in property_attrs
            )
            edm_version = self.choice(["2008/09"] * 9 + ["2009/11"])
            body = (
                f'<Edmx><Schema xmlns="http://schemas.microsoft.com/ado/{edm_version}/edm"><EntityType Name="Data">{properties_xml}'
                '<Key><Property Name="Nested" Type="Edm.Int32"/></Key></EntityType>'
                '<EntityType Name="data"><Property Name="Other" Type="Edm.Int32"/></EntityType></Schema></Edmx>'
            )
            return (
                body
                if self.chance(0.85)
                else self.choice([None, "", body[:-3], body + "x"])
            )

        return [
            {
                "entity_id": entity_id,
                "fetched_at": self.time(),
                "body": make_metadata_xml(entity_id),
            }
            for entity_id in ENTITIES[2:]
        ]

    def replica_definitions(self) -> list[dict]:
        def make_columns(entity_id: int) -> list[dict | None] | None:
            names = [
                *FEEDS[_get_feed_name(entity_id)],
                *self.sample([*RARE_FIELDS, "PLANT", "LineNo", " ", None], 4),
            ]
            key_flags = (
                [True, False, False, False, None] if self.chance(0.8) else [False]
            )
            columns = [
                {"column_name": name}
                | self.pick(edm_type=[*EDM_TYPES, None], is_key=key_flags)
                for name in names
            ]
            return self.choice(
                [[column for column in columns if self.chance(0.85)]] * 9
                + [[None, *columns], [], None]
            )

        entity_ids = (entity_id for entity_id in ENTITIES if self.chance(0.85))
        return [
            {
                "entity_id": entity_id,
                "created_at": self.time(),
                "replica_columns": make_columns(entity_id),
            }
            for entity_id in entity_ids
        ]

    def entity_replicas(self) -> list[dict]:
        def make_fields(entity_id: int) -> list[dict | None] | None:
            field_structs = [
                {"field_name": name, "field_value": value}
                for name, value in self._fields(entity_id)
            ]
            return self.choice(
                [field_structs] * 12
                + [[*field_structs, None, {"field_name": "PLANT"}], None]
            )

        entity_ids = self.choices(self.sample(ENTITIES, 35), k=600)
        return [
            {
                "row_id": row_id,
                "entity_id": entity_id,
                "audit_id": self.choice(RUNS),
                "fields": make_fields(entity_id),
            }
            for row_id, entity_id in enumerate(entity_ids, -2)
        ]

    def _fields(self, entity_id: int) -> list[tuple[str, str | None]]:
        fields = [
            (name, self.choice(values))
            for name, values in FEEDS[_get_feed_name(entity_id)].items()
            if self.chance(0.93)
        ]
        fields += [
            (name, self.choice(TEXTS)) for name in RARE_FIELDS if self.chance(0.06)
        ]
        fields += [(name, "again") for name, _ in fields if self.chance(0.02)]
        return fields if self.chance(0.97) else []

    def _atom_body(self, records: list) -> str:
        def render_element(name: str, value: str | None) -> str:
            tag = "d:" + name.replace(" ", "_x0020_")
            if value is None:
                return self.choice(
                    [f'<{tag} m:null="true"/>', f'<{tag} m:null="true">x</{tag}>']
                )
            content = (
                escape(value)
                if self.chance(0.9)
                else f"<![CDATA[{value}]]><!-- note -->"
            )
            return f'<{tag} m:null="false">{content}</{tag}>'

        contents = (
            "".join(render_element(*field) for field in fields) for fields in records
        )
        entries = [
            f"<entry><content><m:properties>{content}</m:properties></content></entry>"
            for content in contents
        ]
        entries.insert(
            0,
            self.choice(
                [
                    "",
                    "",
                    "<entry><m:properties><d:a>1</d:a></m:properties><content/></entry>",
                ]
            ),
        )
        return f'<feed xmlns="{ATOM}" xmlns:m="{METADATA}" xmlns:d="urn:data">{"".join(entries)}</feed>'

    def _json_body(
        self, response_format: str, records: list, next_link: object, delta_url: object
    ) -> str:
        def render_member(name: str, value: str | None) -> str:
            return f"{json.dumps(name)}: {self.choice(RAW_JSON) if self.chance(0.02) else json.dumps(value)}"

        items = [
            "{" + ", ".join(render_member(*field) for field in fields) + "}"
            for fields in records
        ]
        records_json = (
            "["
            + ",".join(self.choice([[], [], [], ["null"], ["[{}]", "1"]]) + items)
            + "]"
        )
        if response_format == "odata_v4_json":
            return f'{{"value": {records_json}, "@odata.nextLink": {json.dumps(next_link)}}}'
        return f'{{"d": {{"results": {records_json}, "__next": {json.dumps(next_link)}, "__delta": {json.dumps(delta_url)}}}}}'

    def _response(
        self,
        entity_id: int,
        page_no: int,
        last_page_no: int,
        source_type: str,
        response_format: str,
    ) -> dict:
        base_url = "https://h.test/svc/a/Data"
        is_v4 = response_format == "odata_v4_json"
        next_page_no = (
            page_no + 1 if self.chance(0.8) else self.randint(1, last_page_no + 2)
        )
        next_link = (
            self.choice(
                [base_url, "", "../a/./Data", "/svc/a/Data", "//h.test/svc/a/Data"]
            )
            if is_v4
            else base_url
        )
        next_link = (
            f"{next_link}?page={next_page_no}"
            if page_no < last_page_no or self.chance(0.2)
            else self.choice([None, "", 5])
        )
        delta_url = self.choice(
            [f"{base_url}?token={self.randrange(3)}"] * 5 + ["", None]
        )
        is_empty = (
            page_no == last_page_no
            and source_type not in ("sap", "rest_api")
            or self.chance(0.06)
        )
        records = (
            []
            if is_empty
            else [self._fields(entity_id) for _ in range(self.randint(1, 3))]
        )
        is_atom = response_format == "atom_xml_v3"
        body = (
            self._atom_body(records)
            if is_atom
            else self._json_body(response_format, records, next_link, delta_url)
        )
        corrupt_bodies = [
            None,
            "",
            " ",
            body[:-2],
            body + body,
            f"[{body}]",
            "{}",
            '{"d": null}',
            '{"d": NaN}',
            "<a/>",
        ]
        starts_from_token = page_no == 1 and self.chance(0.8)
        return {
            "entity_id": entity_id,
            "page_no": page_no,
            "source_type": (
                source_type
                if self.chance(0.95)
                else self.choice(["rest_api", "odata_v3", "sap"])
            ),
            "response_format": (
                response_format
                if self.chance(0.98)
                else self.choice(["csv", "ODATA_SAP", *FORMATS])
            ),
            "url": (
                f"{base_url}?token={self.randrange(3)}"
                if starts_from_token
                else self._url(base_url, page_no, source_type)
            ),
            "http_status": 200 if self.chance(0.97) else self.choice([500, 204, None]),
            "fetched_at": self.time(),
            "body": body if self.chance(0.94) else self.choice(corrupt_bodies),
        }

    def _url(self, base_url: str, page_no: int, source_type: str) -> str:
        if source_type != "odata_v3":
            return f"{base_url}?page={page_no if self.chance(0.9) else 2}"
        skip = self.choice(
            [(page_no - 1) * 5] * 6
            + [7, "", "-5", "%35", "+5", "1" * 16, "5#x", "5&$skip=0"]
        )
        return f"{base_url}?{self.choice(['$top=5', '%24top=005', '$top=5', '$TOP=5', '$top'])}&$skip={skip}"

    def response_pages(self) -> list[dict]:
        rows = []
        for entity_id in ENTITIES[:-4] + ENTITIES[-1:]:
            source_type = self.choice(["rest_api", "odata_v3", "sap", "sap", "other"])
            response_format = self.choice([*FORMATS, "odata_sap"])
            for audit_id in self.sample(RUNS, self.randint(1, 8)):
                last_page_no = self.randint(1, 5)
                page_numbers = [
                    page_no
                    for page_no in range(1, last_page_no + 1)
                    if self.chance(0.97)
                ]
                page_numbers += [
                    page_no
                    for page_no in (-1, 0, 1, last_page_no, last_page_no + 1, 2**31 - 1)
                    if self.chance(0.08)
                ]
                rows += [
                    self._response(
                        entity_id, page_no, last_page_no, source_type, response_format
                    )
                    | {"audit_id": audit_id}
                    for page_no in page_numbers
                ]
        self.shuffle(rows)
        return [row | {"page_id": page_id} for page_id, row in enumerate(rows, -2)]


def _get_feed_name(entity_id: int) -> str:
    return list(FEEDS)[entity_id % len(FEEDS)]


def generate_edge_case_rows(table: str, seed: int = 1) -> list[dict]:
    """Generate rows for an input table. The output is deterministic for a given seed."""
    return getattr(_RowGenerator(f"{table}-{seed}"), table)()
