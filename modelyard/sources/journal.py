"""A durable progress log for iterative jobs, with one small row per step."""

import secrets
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.store import exists, resolve_hadoop_path


@dataclass(frozen=True)
class Journal:
    """A Parquet table in `folder` that the driver appends to without starting a Spark job.

    Each row is written to a temporary file and committed by renaming it after its step. An
    interruption therefore never leaves a partial or duplicate step.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame | None:
        """Return the recorded rows, or None if the journal is empty."""
        return (
            self.spark.read.parquet(self.folder)
            if exists(self.spark, self._file(1))
            else None
        )

    def append(self, step: int, row: dict, schema: str) -> None:
        """Record a step. Step numbers start at 1."""
        sink = pa.BufferOutputStream()
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        pq.write_table(pa.Table.from_pylist([row], arrow_schema), sink)
        fs, temp_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/_{secrets.token_hex(8)}"
        )
        stream = fs.create(temp_path)
        try:
            stream.write(sink.getvalue().to_pybytes())
        finally:
            stream.close()
        _, final_path = resolve_hadoop_path(self.spark, self._file(step))
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise FileExistsError(
                f"another attempt has recorded step {step} in {self.folder}"
            )

    def _file(self, step: int) -> str:
        return f"{self.folder}/step-{step:06d}.parquet"
