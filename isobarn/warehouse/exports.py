"""Export forecasts as JSON Lines, partitioned by forecast date."""

from pyspark.sql import DataFrame

from isobarn.operators.nest import add_document_metadata, nest_history
from isobarn.warehouse.layer import Layer, log_task_run
from isobarn.warehouse.run_log import Outcome, step


class ExportLayer(Layer):
    """The latest export for each forecast date, in the same file format that ingestion reads."""

    def folders(self) -> dict[str, str]:
        """Return a mapping of forecast date (yyyy-MM-dd) to export directory."""
        return {part.label: part.path for part in self.snapshot.parts("documents")}

    def documents(self) -> DataFrame:
        """Read the exported documents, each with its point, date, filename and hour count."""
        return add_document_metadata(
            self.snapshot.read("documents", {"body": "STRING"}, "text")
        )

    @log_task_run("export")
    def export(self, history_df: DataFrame) -> Outcome:
        """Export history rows, overwriting only the date partitions present in the input."""
        with step("write documents"):
            new_parts = self.snapshot.write_split(
                nest_history(history_df),
                "forecast_date",
                name="forecast_date",
                file_format="text",
                gather="forecast_date",
            )
        exported_dates = {part.label for part in new_parts}
        unchanged_parts = [
            part
            for part in self.snapshot.parts("documents")
            if part.label not in exported_dates
        ]
        self._publish({"documents": unchanged_parts + new_parts})
        return Outcome.DONE
