"""Tests for safe casts: hand-picked inputs, and fuzzed inputs checked against the Python reference model."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedmirror.functions import edm, times
from tests.support import value_model
from tests.support.awkward import BOOLEANS, NUMBERS, TIMES
from tests.support.compare import assert_rows
from tests.support.frames import evaluate, settings


def test_integers_round_half_away_from_zero_and_overflow_to_null(spark):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        "\u00a0007\u3000": 7,
        "1e3": 1000,
        "9" * 38: Decimal("9" * 38),
        "0e999999999999": 0,
    }
    cases |= {
        "1e-999999999999": 0,
        "9" * 38 + ".5": None,
        "1e999999999999": None,
        "1,000": None,
        "\x011": None,
    }
    assert evaluate(spark, edm.to_integer, cases) == cases


def test_decimals_round_to_ten_places(spark):
    cases = {
        "0.00000000005": Decimal("1e-10"),
        "-.00000000004": 0,
        "1e28": None,
        "1e27": Decimal("1e27"),
    }
    assert evaluate(spark, edm.to_decimal, cases) == cases


def test_timestamps_do_not_depend_on_session_time_zone(spark):
    cases = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59.1234569": datetime(2024, 2, 29, 23, 59, 59, 123456),
        " /Date(1400000000000)/\n": datetime(2014, 5, 13, 16, 53, 20),
        "/Date(-62135596800000)/": datetime.min,
        "/Date(-62135596800001)/": None,
        "/Date(99999999999999999999)/": None,
        "2023-02-29": None,
        "2024-01-01T00:00:60": None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, edm.to_timestamp, cases) == cases


def test_durations_ignore_dst_in_session_time_zone(spark):
    def compute_duration(start, end):
        return times.microseconds_between(
            edm.to_timestamp(start), edm.to_timestamp(end)
        )

    cases = {
        ("2024-03-10T01:59:59.5", "2024-03-10T02:00:00"): 500_000,
        ("2024-03-11", "2024-03-10"): -86_400_000_000,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, compute_duration, cases) == cases


@pytest.mark.parametrize("edm_type", [*value_model.COLUMN_TYPES, "Edm.Guid"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_match_reference_model_on_fuzzed_inputs(spark, edm_type, ansi):
    # Fuzz valid literals by mutating each at one random position.
    rng = random.Random(edm_type)
    texts = [text for text in NUMBERS + BOOLEANS + TIMES if text is not None]
    for text in texts * 40:
        position = rng.randint(0, len(text))
        inserted = rng.choice([*"0159+-.eE TZ:\t\u2003df", ""])
        texts.append(text[:position] + inserted + text[position + rng.randint(0, 1) :])
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result_df = df.select("text", edm.typed(F.col("text"), edm_type))
        assert_rows(
            result_df,
            [(text, value_model.typed(text, edm_type)) for text in [*texts, None]],
        )


def test_canonical_text_normalizes_equivalent_values(spark):
    cases = {
        ("007", "Edm.Int32"): "7",
        ("7.0", "Edm.Int64"): "7",
        ("007", None): "007",
        ("x", "Edm.Int32"): None,
    }
    assert evaluate(spark, edm.canonical_text, cases) == cases
