"""Append-only tables loaded from numbered deliveries, with auto-incrementing ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.operators.defaults import with_defaults
from ridegauge.sources import files
from ridegauge.sources.schemas import GeneratedDefault, TableSpec
from ridegauge.sources.tables import StoredTable

_STORED, _RESERVED = "stored-", "ids-through-"


class AppendOnlyTable:
    """A table with one immutable partition per delivery.

    A ledger of empty marker files, read in one listing, tracks committed deliveries and reserved
    ids. Ids are reserved before their rows are written, so an interrupted run leaves a gap, as with
    a database sequence, and ids are never reused. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        serial_cols = [
            field.name
            for field in spec.fields
            if field.default is GeneratedDefault.SERIAL
        ]
        if not serial_cols:
            raise ValueError(f"{spec.name} has no serial id")
        (self.id_column,) = serial_cols
        self._spark = spark
        self._spec = spec
        self._ledger = f"{path}/_ledger"
        schema = spec.schema.add("delivery", "integer")
        self._table = StoredTable(spark, path, schema, partition_by=("delivery",))

    def stored_deliveries(self) -> set[int]:
        return set(self._entries(_STORED))

    def read(self) -> DataFrame:
        """Read all committed deliveries, including the ``delivery`` partition column."""
        return self._table.read(
            [f"delivery={delivery_id}" for delivery_id in self.stored_deliveries()]
        )

    def append(self, df: DataFrame, delivery_id: int) -> None:
        """Append a delivery with ids above the high-water mark, unless it is already committed.

        Missing columns get their defaults. Ids supplied in the input are preserved, and later
        generated ids continue above them.
        """
        if delivery_id in self.stored_deliveries():
            return
        partition_path = f"{self._table.path}/delivery={delivery_id}"
        if not files.is_write_complete(self._spark, partition_path):
            output_df = with_defaults(
                df, self._spec, max([0, *self._entries(_RESERVED)])
            )
            self._enter(_RESERVED, output_df.agg(F.max(self.id_column)).first()[0] or 0)
            output_df.write.parquet(partition_path, mode="overwrite")
        self._enter(_STORED, delivery_id)

    def _entries(self, prefix: str) -> list[int]:
        markers = files.list_names(self._spark, self._ledger)
        return [
            int(marker.removeprefix(prefix))
            for marker in markers
            if marker.startswith(prefix)
        ]

    def _enter(self, prefix: str, number: int) -> None:
        files.write_text_file(self._spark, f"{self._ledger}/{prefix}{number}", "")


def append_pending_deliveries(
    spark: SparkSession, landing_dir: str, table: AppendOnlyTable
) -> None:
    """Append uncommitted Parquet deliveries from ``<landing_dir>/<number>`` in ascending order."""
    committed_ids = table.stored_deliveries()
    for name in sorted(
        filter(str.isdecimal, files.list_names(spark, landing_dir)), key=int
    ):
        if int(name) not in committed_ids:
            table.append(spark.read.parquet(f"{landing_dir}/{name}"), int(name))
