"""The producer, which writes API responses to the stage as daily files and logs the status of every call."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions import exprs
from isobarn.operators.joins import fetch_by_id
from isobarn.operators.replies import (
    get_call_status,
    with_target_file,
    without_repeated_keys,
)
from isobarn.schemas import TIMESTAMP
from isobarn.sources import stage
from isobarn.warehouse.layer import Layer, log_task_run
from isobarn.warehouse.run_log import Outcome, RunLog, step

CALLS_SCHEMA = {
    "call_id": "BIGINT",
    "called_ts": TIMESTAMP,
    "filename": "STRING",
    "forecast_date": "DATE",
    "status_code": "INT",
    "status": "STRING",
    "wrong_payload": "BOOLEAN",
    "message": "STRING",
}


class Producer(Layer):
    """Writes response bodies to `stage_folder` and maintains the API call log."""

    def __init__(
        self, spark: SparkSession, folder: str, run_log: RunLog, stage_folder: str
    ):
        super().__init__(spark, folder, run_log)
        self.stage_folder = stage_folder

    def calls(self) -> DataFrame:
        """Return the call log, with the status of every API call so far."""
        return self.snapshot.read("calls", CALLS_SCHEMA)

    def files(self) -> DataFrame:
        """Return the currently staged files: filename, forecast_date, call_id, stored_calls and body."""
        files_df = _aggregate_calls_by_file(self.calls()).selectExpr(
            "filename", "forecast_date", "last_call.call_id", "stored_calls"
        )
        bodies_df = stage.read_bodies(files_df, self.stage_folder)
        return bodies_df.selectExpr("* EXCEPT (body)", "CAST(body AS STRING) AS body")

    @log_task_run("land_replies")
    def land(
        self,
        responses_df: DataFrame,
        on_new_files: Callable[[DataFrame], object] | None = None,
    ) -> Outcome:
        """Stage the responses of unprocessed calls, leaving each file with its latest response.

        `on_new_files` acts as the stage's file arrival notification. It receives the filename, upload_id and
        arrived_ts of newly created files while each still contains its first response.

        The call log is committed last, so a retry after a failure simply rewrites the same files.
        """
        with step("check replies"):
            new_responses_df = self._unseen(responses_df)
            new_parts = self.snapshot.write_split(
                get_call_status(new_responses_df), "status"
            )
        if not new_parts:
            return Outcome.SKIPPED
        call_parts = [*self.snapshot.parts("calls"), *new_parts]
        files_df = _aggregate_calls_by_file(
            self.snapshot.read_parts(call_parts, CALLS_SCHEMA)
        )

        if on_new_files is not None:
            existing_files_df = (
                self.calls().filter("status = 'Success'").select("filename").distinct()
            )
            new_files_df = files_df.join(existing_files_df, "filename", "left_anti")
            self._store(new_responses_df, new_files_df.selectExpr("first_call.call_id"))
            on_new_files(
                new_files_df.selectExpr(
                    "filename",
                    "first_call.call_id AS upload_id",
                    "first_call.called_ts AS arrived_ts",
                )
            )
            files_df = files_df.filter("stored_calls > 1")
        self._store(new_responses_df, files_df.selectExpr("last_call.call_id"))
        self._publish({"calls": call_parts})
        return Outcome.DONE

    def _unseen(self, responses_df: DataFrame) -> DataFrame:
        if self.snapshot.version == 0:
            return responses_df
        call_ids_df = responses_df.select("call_id").join(
            self.calls(), "call_id", "left_anti"
        )
        return fetch_by_id(responses_df, call_ids_df, "call_id")

    def _store(self, responses_df: DataFrame, call_ids_df: DataFrame) -> None:
        with step("store files"):
            selected_df = with_target_file(
                fetch_by_id(responses_df, call_ids_df, "call_id")
            )
            stage.write_files(selected_df, self.stage_folder, without_repeated_keys)


def _aggregate_calls_by_file(calls_df: DataFrame) -> DataFrame:
    return (
        calls_df.filter("status = 'Success'")
        .groupBy("filename", "forecast_date")
        .agg(
            *exprs(
                "min(struct(called_ts, call_id)) AS first_call",
                "max(struct(called_ts, call_id)) AS last_call",
                "count(*) AS stored_calls",
            )
        )
    )
