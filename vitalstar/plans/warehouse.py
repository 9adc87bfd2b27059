"""Warehouse storage: a root folder with one subfolder per table."""

from collections.abc import Callable
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from vitalstar import schema
from vitalstar.functions.text import build_identifier
from vitalstar.operators.columns import conform_to_schema
from vitalstar.schema import SchemaDict
from vitalstar.settings import Run
from vitalstar.sources import files
from vitalstar.sources.scratch import new_folder
from vitalstar.sources.store import BatchTable, Table
from vitalstar.sources.tables import ORIGIN_FILE, find_table, read_origin, read_table

MONTH_PARTITION_COLUMNS = ("annee", "mois")
RECORD_COUNTS = (
    "records_processed",
    "records_inserted",
    "records_updated",
    "records_superseded",
    "records_failed",
)
# Run records use 64-bit counts and have more columns than the run history that seeds a warehouse.
RUN_RECORD_SCHEMA: SchemaDict = {
    **schema.TABLE_SCHEMAS["load_runs"],
    **dict.fromkeys(RECORD_COUNTS, "bigint"),
    "records_accepted": "bigint",
    "execution_time_seconds": "int",
}


class BatchIdConflict(ValueError):
    """Raised when a batch ID is reused for different input, whose rows would not be stored."""


class Warehouse:
    """The persisted data layers, star schema and audit tables.

    ``folder`` defaults to a new path in the cluster's shared folder. ``origin`` is a data folder
    or another warehouse to seed from. It is read-only: each star and audit table is copied from
    it on first write. The bronze table is stored as ``raw_reports`` so that every job can use a
    warehouse as its input.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, origin: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = (folder or new_folder(spark, "warehouse")).rstrip("/")
        if origin:
            self._start_from(origin)

        self.receipts = self.batches("workbook_receipts", schema.RECEIPT_SCHEMA)
        self.bronze = self.batches("raw_reports", schema.BRONZE_SCHEMA)
        self.quarantine = self.batches("quarantined_reports", schema.QUARANTINE_SCHEMA)
        self.silver = self.batches(
            "silver_reports",
            schema.SILVER_SCHEMA,
            MONTH_PARTITION_COLUMNS,
            geo_id=build_identifier(*schema.LOCATION_COLUMNS),
        )
        self.latest = self.table(
            "latest_reports", schema.LATEST_REPORT_SCHEMA, MONTH_PARTITION_COLUMNS
        )

        self.geography = self._star_table("geo_dimension", key_columns=("geo_key",))
        self.time = self._star_table("time_dimension")
        self.causes = self._star_table("death_causes", key_columns=("cause_key",))
        self.facts = {
            name: self._star_table(name, ("date_key",), ("fait_id", "geo_key"))
            for name in schema.FACT_GRAINS
        }

        self.runs = self._audit_table("load_runs", RUN_RECORD_SCHEMA)
        self.checks = self._audit_table(
            "quality_checks", schema.TABLE_SCHEMAS["quality_checks"]
        )

    def create_tables(self) -> None:
        """Create any missing silver, quarantine, star and audit tables with their schemas."""
        star_tables = (self.geography, self.time, self.causes, *self.facts.values())
        for table in (
            self.silver,
            self.quarantine,
            *star_tables,
            self.runs,
            self.checks,
        ):
            table.create()

    def claim(self, run: Run, **inputs: Any) -> None:
        """Register a batch ID's inputs before any write, and reject reuse with different inputs."""
        claim_path = self.path(f"_batches/{quote(run.batch_id, safe='')}.json")
        if (
            stored_inputs := files.get_or_create_json(
                self.spark, claim_path, lambda: inputs
            )
        ) != inputs:
            raise BatchIdConflict(
                f"The batch {run.batch_id} holds {stored_inputs}; give {inputs} another id"
            )

    def path(self, name: str) -> str:
        """Return the path of a table or other named entry in the warehouse."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the named table."""
        return read_table(self.spark, self.folder, name)

    def table(
        self, name: str, layout: SchemaDict, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Return a table that is overwritten in full or by partition."""
        return Table(self.spark, self.path(name), layout, partition_by)

    def batches(
        self,
        name: str,
        layout: SchemaDict,
        partition_by: tuple[str, ...] = (),
        **generated: Column,
    ) -> BatchTable:
        """Return a table that is written by batch and computes its own ``generated`` columns."""
        return BatchTable(
            self.spark, self.path(name), layout, partition_by, generated=generated
        )

    def store(
        self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite a derived table if ``df`` passes ``check``, and return the stored rows."""
        table = self.table(name, dict(df.dtypes))
        table.replace(df, check)
        return table.read()

    def log(self, name: str, df: DataFrame, run: Run) -> DataFrame:
        """Write a report to its history table with the batch ID and run time, then read it back."""
        log_df = df.withColumns(
            {"batch_id": lit(run.batch_id), "run_time": run.timestamp}
        )
        history = self.batches(name, dict(log_df.dtypes))
        history.replace_batch(log_df, run.batch_id)
        return history.read_batch(run.batch_id).select(*df.columns)

    def _start_from(self, origin: str) -> None:
        origin = files.qualify_path(self.spark, origin)
        stored_origin = read_origin(self.spark, self.folder)
        if origin in (stored_origin, files.qualify_path(self.spark, self.folder)):
            return
        if stored_origin:
            raise ValueError(
                f"{self.folder} started from {stored_origin} and cannot start from {origin}"
            )
        if not files.exists(self.spark, origin):
            raise FileNotFoundError(f"The folder {origin} to start from does not exist")
        files.create_json(self.spark, self.path(ORIGIN_FILE), {"folder": origin})

    def _seed(self, name: str, layout: SchemaDict) -> Callable[[], DataFrame | None]:
        def read_seed() -> DataFrame | None:
            seed_df = find_table(self.spark, self.folder, name)
            skip_conform = seed_df is None or dict(seed_df.dtypes) == layout
            return seed_df if skip_conform else conform_to_schema(seed_df, layout)

        return read_seed

    def _star_table(
        self,
        name: str,
        partition_by: tuple[str, ...] = (),
        key_columns: tuple[str, ...] = (),
    ) -> Table:
        layout = schema.TABLE_SCHEMAS[name]
        seed = self._seed(name, layout)
        return Table(
            self.spark, self.path(name), layout, partition_by, key_columns, seed
        )

    def _audit_table(self, name: str, layout: SchemaDict) -> BatchTable:
        return BatchTable(
            self.spark, self.path(name), layout, seed=self._seed(name, layout)
        )
