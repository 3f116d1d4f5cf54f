"""Find the data folders of the tests, and write small hand-made tables as Parquet files, as the jobs read them."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from metricwatch.sources import schemas

_ARROW = {
    T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
    T.DoubleType: pa.float64(), T.TimestampNTZType: pa.timestamp("us"),
}


def dataset(name: str) -> str:
    """Folder of one data size, inside the folder that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def arrow_schema(spark_schema: T.StructType) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[type(f.dataType)]) for f in spark_schema.fields])


def write(folder: str, name: str, rows: list[dict], file_name: str | None = None) -> str:
    """Write ``rows`` (dicts; missing columns are NULL) as ``<folder>/<name>.parquet``."""
    schema = schemas.BY_NAME[name]
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    table = pa.table(cols, schema=arrow_schema(schema))
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, file_name or f"{name}.parquet")
    pq.write_table(table, path)
    return path


def copy(src_folder: str, dst_folder: str, name: str) -> None:
    os.makedirs(dst_folder, exist_ok=True)
    pq.write_table(pq.read_table(os.path.join(src_folder, f"{name}.parquet")),
                   os.path.join(dst_folder, f"{name}.parquet"))
