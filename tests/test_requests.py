"""Model calls: answers are stored before the next call and never paid for twice."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from lakeward.operators import requests

SCHEMA = "qualified_name string, kind string, request_id string, prompt string"
# Requests made up for the test; "a" and "c" ask the same.
ROWS = [("a", "asset_description", "r1aa", "hello"), ("b", "asset_description", "r2bb", "boom"),
        ("c", "asset_description", "r1aa", "hello"), ("d", "pii_classification", "r3cc", "known")]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-")


def _logged_call(folder: str):
    def call(request: dict) -> str:
        with open(f"{folder}/calls.log", "a") as log:
            log.write(request["request_id"] + "\n")
        if request["prompt"] == "boom":
            raise RuntimeError("refused")
        return request["prompt"].upper()
    return call


def _sent(folder: str) -> Counter:
    return Counter(Path(folder, "calls.log").read_text().split())


def test_only_failed_requests_are_sent_again(spark, folder):
    frame = spark.createDataFrame(ROWS, SCHEMA)
    latest = spark.createDataFrame([("d", "pii_classification", "ok", "stored"), ("a", "asset_description", "error", None)],
                                   "asset_qn string, request_kind string, status string, response_text string")
    want = {("a", "answered", "HELLO", None), ("b", "failed", None, "refused"), ("c", "answered", "HELLO", None),
            ("d", "recorded", "stored", None)}
    for run in (1, 2):
        rows = requests.answer_requests(frame, latest, _logged_call(folder), f"{folder}/store").collect()
        assert {(r["qualified_name"], r["status"], r["response_text"], r["error"]) for r in rows} == want and len(rows) == 4
        assert _sent(folder) == {"r1aa": 1, "r2bb": run}


def test_a_task_that_is_run_again_reuses_its_calls(folder):
    batch = pa.RecordBatch.from_pylist([{"request_id": f"id{i}", "prompt": "boom" if i == 1 else str(i)} for i in range(5)])
    task = requests._calls(_logged_call(folder), f"{folder}/calls", f"{folder}/errors")
    lost = task(iter([batch]))
    # The executor goes away after three calls.
    first = [next(lost).to_pylist()[0] for _ in range(3)]
    lost.close()
    again = [b.to_pylist()[0] for b in task(iter([batch]))]
    assert again[:3] == first and [r["error"] for r in again] == [None, "refused", None, None, None]
    assert _sent(folder) == {f"id{i}": 1 for i in range(5)}
