"""Default values for columns missing from an incoming batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.operators.numbering import with_sequential_ids
from ridegauge.sources.schemas import Field, GeneratedDefault, TableSpec


def with_defaults(batch: DataFrame, spec: TableSpec, last_id: int = 0) -> DataFrame:
    """Conform a batch to the table's full schema, filling missing columns with their defaults.

    Nulls in existing columns are preserved. Serial IDs continue from ``last_id`` without gaps and
    are stable across repeated reads.
    """
    missing = [field for field in spec.fields if field.name not in batch.columns]
    if required := [
        field.name for field in missing if field.required and field.default is None
    ]:
        raise ValueError(
            f"a delivery of {spec.name} needs the columns {', '.join(required)}"
        )
    for field in missing:
        batch = _with_default(batch, field, last_id)
    return batch.select(*(F.col(field.name).cast(field.type) for field in spec.fields))


def _with_default(df: DataFrame, field: Field, last_id: int) -> DataFrame:
    if field.default is GeneratedDefault.SERIAL:
        return with_sequential_ids(df, field.name, last_id + 1)
    if field.default is GeneratedDefault.LOAD_TIME:
        return df.withColumn(field.name, F.current_timestamp())
    return df.withColumn(field.name, F.lit(field.default))
