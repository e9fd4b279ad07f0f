"""Which responses count: walking each extract by its paging rule.

An *extract* is what one run fetched for one entity. Of several responses for one page number, the last
one fetched is the *page*. Reading starts at page 1 and goes up by one until the first of these endings:

=============  ======================================================================
``missing``    there is no such page; the extract fails
``bad``        the page cannot be decoded; the extract fails
``empty``      the page has no records
``single``     the source sends everything in one response
``last_link``  the source pages by links and this page has none
=============  ======================================================================

The records of the pages that were read are *landed*, unless the extract fails.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmirror.functions.columns import first_matching_label, all_not_null
from feedmirror.operators.keyed import first_per_key, lookup
from feedmirror.sources.responses import DecodeLevel, decode_responses, explode_records
from feedmirror.sources.wire import LINK_PAGING, SINGLE_RESPONSE
from feedmirror.storage import checkpointed, stage

EXTRACT_KEY = ["audit_id", "entity_id"]

# A long extract is dealt out to at most this many lanes, in stretches of adjacent pages.
_LANES = 1 << 14
_PAGES_PER_CHUNK = 64

_PAGE_METADATA_COLUMNS = (
    "page_id",
    "page_no",
    "fetched_at",
    "problem",
    "record_count",
    "delta_token",
)


@dataclass(frozen=True)
class Extracts:
    """Decoded responses together with the outcome of walking them.

    Nothing runs until a result is used, and within one query each body is decoded once. To use several
    results, start from ``staged`` or call ``checkpointed``.

    Attributes:
        pages: One row per page, with ``is_read`` and its extract's ``ending``, ``last_page_no`` and ``failed``.
        payload: The landed pages with their ``records``, if ``pages`` does not carry those.
    """

    pages: DataFrame
    payload: DataFrame | None = None

    @classmethod
    def counted(cls, responses: DataFrame) -> Extracts:
        """Walk raw responses without keeping their records."""
        return cls.walk(decode_responses(responses.drop("url"), DecodeLevel.COUNTS))

    @classmethod
    def with_names(cls, responses: DataFrame, **kept: Column) -> Extracts:
        """Walk raw responses, keeping of each page just the ``kept`` expressions over its ``field_names``."""
        return cls.walk(
            decode_responses(responses.drop("url"), DecodeLevel.NAMES), **kept
        )

    @classmethod
    def with_records(
        cls, responses: DataFrame, reshape: Callable[[Column], Column] | None = None
    ) -> Extracts:
        """Walk raw responses, keeping each page's ``records``: maps of fields, or what ``reshape`` makes of each."""
        return cls.walk(_with_records(responses, reshape), records=F.col("records"))

    @classmethod
    def staged(
        cls, responses: DataFrame, reshape: Callable[[Column], Column] | None = None
    ) -> Extracts:
        """Like ``with_records``, but decoded and walked now, without sorting or shuffling any record.

        The records are stored once, and retries and endings are settled on the narrow columns beside them.
        """
        decoded = stage(_with_records(responses, reshape))
        walked = cls.walk(decoded).checkpointed()
        filled = decoded.filter(F.col("record_count") > 0)
        # Few pages with records are not landed. Staged, their ids are broadcast if they really are few.
        landed = walked.landed_pages().select("page_id")
        passed_over = stage(
            lookup(filled.select("page_id"), landed, ["page_id"], "left_anti")
        )
        return cls(walked.pages, lookup(filled, passed_over, ["page_id"], "left_anti"))

    @classmethod
    def walk(cls, decoded: DataFrame, **kept: Column) -> Extracts:
        """Walk rows of ``decode_responses``. Each ``kept`` expression becomes a further column of ``pages``.

        The ending is a minimum over the extract's page slots, found by partial aggregation and handed back
        to each of its lanes. So no task ever sees a whole extract.
        """
        slot = F.col("slot")
        # Both sides of the join must read the same shuffle, or bodies are decoded twice. So no join key may be
        # nullable in a way that makes the optimizer push a filter down one side only.
        lane = F.hash(F.floor(slot / _PAGES_PER_CHUNK)).bitwiseAND(_LANES - 1)
        slots = _build_expected_pages(
            decoded.filter(all_not_null(EXTRACT_KEY)), kept
        ).withColumn("lane", lane)
        ending = F.when(F.isnull("page"), "missing").otherwise(F.col("page.ends_with"))
        stop = F.when(
            (slot >= 1) & ending.isNotNull(), F.struct(slot, ending.alias("ending"))
        )
        endings = (
            slots.groupBy(*EXTRACT_KEY)
            .agg(F.min(stop).alias("stop"), F.collect_set("lane").alias("lanes"))
            .select(
                *EXTRACT_KEY,
                F.explode("lanes").alias("lane"),
                "stop.ending",
                F.col("stop.slot").cast("int").alias("last_page_no"),
                F.col("stop.ending").isin("missing", "bad").alias("failed"),
            )
        )
        pages = slots.filter(F.isnotnull("page")).select(*EXTRACT_KEY, "lane", "page.*")
        walked = pages.join(endings.hint("shuffle_hash"), [*EXTRACT_KEY, "lane"]).drop(
            "lane", "ends_with"
        )
        return cls(
            walked.withColumn(
                "is_read", F.col("page_no").between(1, F.col("last_page_no"))
            )
        )

    def checkpointed(self) -> Extracts:
        """The same extracts, decoded and walked now."""
        return Extracts(checkpointed(self.pages), self.payload)

    def summary(self, **more: Column) -> DataFrame:
        """One row per extract: how it ended, its counts, ``saved_token`` and ``error``, and ``more`` aggregates."""
        is_read = F.col("is_read")
        records = F.coalesce("record_count", F.lit(0))
        page_no = F.col("page_no")
        landed = _is_landed()
        cause = F.coalesce(F.max(F.when(is_read, F.col("problem"))), "ending")
        error = F.format_string("Extract failed at page %d: %s", "last_page_no", cause)
        return self.pages.groupBy(*EXTRACT_KEY, "ending", "last_page_no", "failed").agg(
            F.sum(F.when(is_read, records).otherwise(0)).alias("records_read"),
            F.count_if(page_no > F.col("last_page_no")).alias("pages_ignored"),
            F.sum(F.when(landed, records).otherwise(0)).alias("rows_landed"),
            F.max_by(
                "delta_token", F.when(landed & F.isnotnull("delta_token"), page_no)
            ).alias("saved_token"),
            F.when(F.col("failed"), error).alias("error"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            *(aggregate.alias(name) for name, aggregate in more.items()),
        )

    def failures(self) -> DataFrame:
        """The extracts that failed, and why."""
        return (
            self.summary()
            .filter("failed")
            .select(*EXTRACT_KEY, "ending", "last_page_no", "error")
        )

    def landed_pages(self) -> DataFrame:
        """The rows of ``pages`` whose records are landed."""
        return self.pages.filter(_is_landed())

    def first_pages(self) -> DataFrame:
        """One of the ``landed_pages`` per extract that lands anything, since page 1 then has records."""
        return self.landed_pages().filter(F.col("page_no") == 1)

    def batches(self) -> DataFrame:
        """Just the place and the ``records`` of each of the ``landed_pages``."""
        landed = self.landed_pages() if self.payload is None else self.payload
        return landed.select("page_id", *EXTRACT_KEY, "page_no", "records")

    def landed_records(self) -> DataFrame:
        """One row per landed record, with its ``fields``."""
        return explode_records(self.batches())


def _with_records(
    responses: DataFrame, reshape: Callable[[Column], Column] | None
) -> DataFrame:
    decoded = decode_responses(responses.drop("url"))
    return (
        decoded.withColumn("records", F.transform("records", reshape))
        if reshape
        else decoded
    )


def _is_landed() -> Column:
    return F.col("is_read") & ~F.col("failed") & (F.col("record_count") > 0)


def _build_expected_pages(decoded: DataFrame, kept: dict[str, Column]) -> DataFrame:
    """One row per page number that reading may ask for, with its ``page``, which is null if it is missing.

    Each response fills its own slot, and opens one for its successor and one for page 1.
    """
    ends_with = first_matching_label(
        {
            "bad": F.isnotnull("problem"),
            "empty": F.col("record_count") == 0,
            "single": F.col("source_type") == SINGLE_RESPONSE,
            "last_link": (F.col("source_type") == LINK_PAGING) & F.isnull("next_link"),
        }
    )
    page = F.struct(
        *_PAGE_METADATA_COLUMNS,
        ends_with.alias("ends_with"),
        *(value.alias(name) for name, value in kept.items()),
    )
    page_no = F.col("page_no").cast("bigint")
    absent = F.lit(None)
    opened = [(page_no, page), (page_no + 1, absent), (F.lit(1), absent)]
    slots = F.array(
        *(
            F.struct(slot.alias("slot"), content.alias("page"))
            for slot, content in opened
        )
    )
    return (
        decoded.select(*EXTRACT_KEY, F.inline(slots))
        .groupBy(*EXTRACT_KEY, "slot")
        .agg(F.max_by("page", "page.page_id").alias("page"))
    )


def drop_superseded_responses(responses: DataFrame) -> DataFrame:
    """Drop the responses that a retry replaced."""
    return first_per_key(responses, [*EXTRACT_KEY, "page_no"], [F.desc("page_id")])


def get_latest_runs(rows: DataFrame) -> DataFrame:
    """Per entity: the ``audit_id`` of the newest run in which it has any of the ``rows``."""
    return rows.groupBy("entity_id").agg(F.max("audit_id").alias("audit_id"))


def filter_to_latest_run(rows: DataFrame) -> DataFrame:
    """Keep, for each entity, only the rows of its ``newest_runs``. ``rows`` is read twice."""
    return lookup(rows, get_latest_runs(rows), EXTRACT_KEY, "left_semi")
