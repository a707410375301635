"""Sending model requests through a caller's function, without ever paying twice for an answer.

A call costs money and seconds, so what it returned is stored before the next
one is made:

* Each answer is one small file below ``calls`` in the store, named by its
  request id and put in place in one step. A task that is run again, because its
  executor was lost, finds the files of its first run and only goes on from there.
* After a run, its answers are in one Parquet table below ``answers``. Later runs
  take them from there by a join and send only what is open.

Errors are kept for the run that met them; the next run sends those requests again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER = "request_id string, response_text string, error string"


class CallFiles:
    """One file for each finished call below a folder that all executors reach."""

    def __init__(self, folder: str):
        self.fs, self.folder = pafs.FileSystem.from_uri(folder) if urlparse(folder).scheme else (pafs.LocalFileSystem(), folder)

    def _path(self, request_id: str) -> str:
        return f"{self.folder}/{request_id[:3]}/{request_id}.json"

    def get(self, request_id: str) -> dict | None:
        path = self._path(request_id)
        if self.fs.get_file_info(path).type != pafs.FileType.File:
            return None
        with self.fs.open_input_stream(path) as f:
            return json.loads(f.read())

    def put(self, request_id: str, answer: dict) -> None:
        path = self._path(request_id)
        part = f"{path}.{uuid.uuid4().hex}"
        self.fs.create_dir(path.rpartition("/")[0], recursive=True)
        with self.fs.open_output_stream(part) as f:
            f.write(json.dumps(answer).encode())
        self.fs.move(part, path)


def stored_answers(requests: DataFrame, store: str) -> DataFrame:
    """(request_id, response_text): the answers that earlier runs left in a store."""
    spark = requests.sparkSession
    try:
        return spark.read.schema(ANSWER).parquet(f"{store}/answers").where("error is null").select("request_id", "response_text")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "request_id string, response_text string")


def _calls(call: Callable[[dict], str], answered: str, failed: str):
    def run(batches):
        answers, errors = CallFiles(answered), CallFiles(failed)
        for batch in batches:
            # One request at a time: a batch that is lost half-way has all its finished calls stored.
            for request in batch.to_pylist():
                key = request["request_id"]
                found = answers.get(key) or errors.get(key)
                if found is None:
                    try:
                        found = {"response_text": str(call(request)), "error": None}
                        answers.put(key, found)
                    except Exception as refused:
                        found = {"response_text": None, "error": str(refused)}
                        errors.put(key, found)
                yield pa.RecordBatch.from_pylist([{"request_id": key, **found}], pa.schema(
                    [("request_id", pa.string()), ("response_text", pa.string()), ("error", pa.string())]))
    return run


def send_requests(requests: DataFrame, call: Callable[[dict], str], store: str) -> DataFrame:
    """(request_id, response_text, error) for each distinct request.

    ``call`` gets a request's row as a dict and returns the answer's text; an error it raises is kept
    for that request and stops no other. ``store`` is a folder that all executors reach.
    """
    spark, run = requests.sparkSession, uuid.uuid4().hex
    known = stored_answers(requests, store)
    still_open = requests.dropDuplicates(["request_id"]).join(known, "request_id", "left_anti")
    sent = still_open.mapInArrow(_calls(call, f"{store}/calls", f"{store}/errors/{run}"), ANSWER)
    sent.write.mode("append").parquet(f"{store}/answers")
    errors = spark.read.schema(ANSWER).parquet(f"{store}/answers").where("error is not null")
    settled = stored_answers(requests, store).withColumn("error", F.lit(None).cast("string")).dropDuplicates(["request_id"])
    failed = (errors.dropDuplicates(["request_id"]).join(settled, "request_id", "left_anti"))
    return settled.unionByName(failed).join(requests.select("request_id").distinct(), "request_id", "left_semi")


def answer_requests(requests: DataFrame, latest: DataFrame, call: Callable[[dict], str], store: str) -> DataFrame:
    """Every request with its answer: recorded before, answered now or in an earlier run, or failed.

    ``latest`` has the settled answers of the catalog's own records; what they answer is not sent.
    """
    recorded = latest.where("status = 'ok'").select(
        F.col("asset_qn").alias("qualified_name"), F.col("request_kind").alias("kind"), F.col("response_text").alias("recorded"),
        F.lit(True).alias("known"))
    asked = requests.join(recorded, ["qualified_name", "kind"], "left")
    sent = send_requests(asked.where("known is null").select(requests.columns), call, store)
    answered = asked.join(sent, "request_id", "left")
    status = F.when(F.col("known"), "recorded").when(F.col("error").isNull(), "answered").otherwise("failed")
    return answered.select("qualified_name", "kind", status.alias("status"),
                           F.when(F.col("known"), F.col("recorded")).otherwise(F.col("response_text")).alias("response_text"),
                           F.when(F.col("known").isNull(), F.col("error")).alias("error"))
