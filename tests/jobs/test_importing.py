"""Test raw file ingestion using synthetic files and a stubbed service."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmirror.plans import importing, replication
from feedmirror.sources.folders import read_parquet_as_text
from feedmirror.storage import Workspace
from tests.support.compare import assert_rows
from tests.support.frames import settings
from tests.support.services import make_stub_fetcher, make_linked_page


@pytest.fixture
def place(spark, tmp_path):
    return spark, str(tmp_path / "in"), str(tmp_path / "out")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


def test_imports_raw_files_as_tables(place, workspace, tmp_path):
    files = {
        "logs/run_12_ab.jsonl": "first\n\nthird\n",
        "logs/a b.txt": "stray",
        "tasks/tasks_12.json": "\ufeff[\n]",
    }
    for name, content in files.items():
        (tmp_path / "my files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my files" / name).write_text(content, encoding="utf-8")
    root = str(tmp_path / "my files")
    assert_rows(
        importing.import_run_logs(*place, f"{root}/logs"),
        [(12, 1, "first"), (12, 2, ""), (12, 3, "third")],
    )
    assert_rows(
        workspace.table("unattributed_log_lines").read().select("raw_line"),
        [("stray",)],
    )
    assert_rows(
        importing.import_task_files(*place, root).drop("saved_at"), [(12, "[\n]")]
    )
    listing_df = importing.import_storage_listing(*place, root).drop("modified_at")
    assert_rows(
        listing_df, [(name, len(content.encode())) for name, content in files.items()]
    )


def test_imports_landed_files_with_different_schemas(place, tmp_path):
    folder = tmp_path / "old landing"
    folder.mkdir()
    pq.write_table(
        pa.table({"n": [7], "tags": [["a"]], "AUDIT_ID": [999]}),
        folder / "E_999.parquet",
    )
    pq.write_table(
        pa.table({"n": ["007"], "__metadata": ["x"], "AUDIT_ID": [1000]}),
        folder / "E_1000.parquet",
    )
    pq.write_table(
        pa.table({"n": [1.5], "Is Open": [True], "AUDIT_ID": [1001]}),
        folder / "E [new].parquet",
    )
    result = importing.import_landed_files(*place, str(folder), "landed")
    assert sorted(result.columns) == ["Is Open", "audit_id", "n", "source_file", "tags"]
    expected = [
        (999, "7", '["a"]', None),
        (1000, "007", None, None),
        (1001, "1.5", None, "true"),
    ]
    assert_rows(result.select("audit_id", "n", "tags", "Is Open"), expected)

    pq.write_table(pa.table({"n": [1]}), folder / "unstamped.parquet")
    with pytest.raises(Exception, match="no audit_id in .*unstamped"):
        importing.import_landed_files(*place, str(folder), "landed")


def test_collects_one_file_path_per_schema(spark, tmp_path, monkeypatch):
    for i in range(12):
        pq.write_table(
            pa.table({"n": [i, i + 12]}), tmp_path / f"{i}.parquet", row_group_size=1
        )
    dataframe_cls = type(spark.range(0))
    collected = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    result = read_parquet_as_text(spark, str(tmp_path))
    assert str(collected).count(".parquet") == 1
    assert_rows(result.select("n"), [(str(i),) for i in range(24)])


@pytest.mark.parametrize("int96", [False, True])
def test_read_parquet_as_text_matches_native_reader(spark, tmp_path, int96):
    timestamp = datetime(1, 2, 3, 4, 5, 6)
    scalar_cols = {
        "local": pa.array([timestamp, None], pa.timestamp("ms")),
        "zoned": [timestamp.replace(tzinfo=UTC), None],
        "day": [date(1, 1, 1), None],
        "price": [Decimal("1.50"), None],
        "huge": pa.array([2**64 - 1, None], pa.uint64()),
        "ratio": pa.array([0.1, None], pa.float32()),
        "coded": pa.array(["a", None]).dictionary_encode(),
        "raw": [b"ab", None],
        "nothing": [None, None],
    }
    nested_cols = {
        "pairs": pa.array([[("k", 1)], None], pa.map_(pa.string(), pa.int8())),
        "parts": [[{"at": timestamp, "n": 1}], None],
    }
    pq.write_table(
        pa.table(scalar_cols | nested_cols),
        tmp_path / "a 1%.parquet",
        use_deprecated_int96_timestamps=int96,
    )
    string_exprs = [
        *(F.col(name).cast("string") for name in scalar_cols),
        *map(F.to_json, nested_cols),
    ]
    expected = (
        spark.read.parquet(str(tmp_path))
        .select("_metadata.file_path", *string_exprs)
        .collect()
    )
    assert_rows(read_parquet_as_text(spark, str(tmp_path)), expected)


def test_read_parquet_as_text_preserves_legacy_julian_dates(spark, tmp_path):
    with settings(spark, {"spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY"}):
        spark.sql("SELECT DATE '1000-01-01' AS day").write.parquet(
            str(tmp_path / "old")
        )
    assert_rows(
        read_parquet_as_text(spark, str(tmp_path)).select("day"), [("1000-01-01",)]
    )


def test_imported_task_file_runs_only_once(place, tmp_path):
    url = "https://h.test/Data"
    selection = {"filter": "since={start_date}", "start_date": "2025"}
    source = {
        "credential": "c",
        "response_format": "odata_v2_json",
        "urls": {"init": url},
        "selection": selection,
    }
    entity = {
        "entity_id": 5,
        "source_instance": "I",
        "entity_name": "N",
        "source_type": "odata_v3",
    }
    (tmp_path / "tasks").mkdir()
    (tmp_path / "tasks/tasks_3.json").write_text(
        json.dumps([{"entity": entity, "source": source, "page_size": 2}] * 2)
    )
    pages = {
        0: make_linked_page({"n": 1}, {"n": 2}),
        2: make_linked_page({"n": 3}),
        4: make_linked_page(),
    }
    fetcher = make_stub_fetcher(
        {f"{url}?since=2025&$top=2&$skip={skip}": body for skip, body in pages.items()}
    )

    importing.create_missing_tables(*place)
    importing.import_task_files(*place, str(tmp_path / "tasks"))
    assert_rows(
        replication.task_file_run(*place, fetcher),
        [(3, 1, 5, 1, 0, 3, None), (3, 2, 5, 2, 0, 3, None)],
    )
    assert_rows(replication.task_file_run(*place, fetcher), [])
