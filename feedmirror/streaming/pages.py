"""Decode and land responses as they arrive, exposing each extract once its page chain is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedmirror.operators.extracts import EXTRACT_KEY, Extracts
from feedmirror.sources.responses import decode_responses
from feedmirror.storage import Workspace
from feedmirror.streaming.batches import maintain_summary

PAGES_TABLE = "streamed_pages"
STATES_TABLE = "extract_states"
STATE_SCHEMA = "audit_id bigint, entity_id bigint, extract_state string, rows_landed bigint, saved_token string"


def _compute_extract_states(decoded: DataFrame) -> DataFrame:
    summary_df = Extracts.walk(decoded).summary()
    ending = F.col("ending")
    state = (
        F.when(ending == "missing", "waiting")
        .when(ending == "bad", "broken")
        .otherwise("complete")
    )
    return summary_df.select(
        *EXTRACT_KEY, state.alias("extract_state"), "rows_landed", "saved_token"
    )


def land_pages(responses_df: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Land each response's records exactly once, and track extracts as ``complete``, ``waiting`` or ``broken``.

    Pages may arrive out of order. A retry replaces its page regardless of when it arrives, and can repair
    a broken extract or invalidate a complete one.
    """
    decoded_df = decode_responses(responses_df)
    return maintain_summary(
        decoded_df,
        workspace,
        PAGES_TABLE,
        STATES_TABLE,
        EXTRACT_KEY,
        _compute_extract_states,
    )


def read_completed_records(workspace: Workspace) -> DataFrame:
    """Return the landed records of all currently complete extracts."""
    return Extracts.walk(
        workspace.table(PAGES_TABLE).read(), records=F.col("records")
    ).landed_records()
