"""Test native heap trimming in the driver JVM."""

import pytest

from crossfoot.llm import scratch
from crossfoot.llm.native_heap import trim_native_heap
from tests.support import rows


def test_trim_returns_jvm_report(spark):
    report = trim_native_heap(spark)
    if report is None:
        pytest.skip("This JVM cannot trim its native heap")
    assert "Trim native heap" in report or "Not available" in report


def test_trims_heap_after_long_running_step(spark, monkeypatch):
    trim_calls = []
    monkeypatch.setattr(scratch, "trim_native_heap", trim_calls.append)
    monkeypatch.setattr(scratch, "_TRIM_AFTER_SECONDS", 0)

    assert rows(scratch.store(spark.range(2)).frame) == [(0,), (1,)]
    assert trim_calls == [spark]
