"""Work tables: job outputs that are fully overwritten on every run."""

from pyspark.sql import DataFrame

from isobarn.warehouse.layer import Layer
from isobarn.warehouse.run_log import step


class WorkLayer(Layer):
    """Named tables whose schemas are stored in the snapshot metadata."""

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot.read(table, self.snapshot.notes[f"columns of {table}"])

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the written data. `rows` may be derived from the same table."""
        with step(f"write {table}"):
            part = self.snapshot.write(rows)
        self._publish({table: [part]}, {f"columns of {table}": dict(rows.dtypes)})
        return self.read(table)
