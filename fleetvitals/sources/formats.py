"""Parquet and CSV table formats that round-trip without data loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


class Parquet:
    """The default format, which round-trips without special handling."""

    def write(
        self, rows: DataFrame, path: str, partition_by: str | list[str] | None
    ) -> None:
        rows.write.parquet(path, partitionBy=partition_by)

    def read(
        self,
        spark: SparkSession,
        base_path: str,
        paths: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        return spark.read.schema(schema).option("basePath", base_path).parquet(*paths)


class Csv:
    """RFC 4180 CSV with a header. Timestamps keep microsecond precision, and arrays are serialized as JSON.

    Output is gzip-compressed, since every line of a series repeats its identifiers. Uncompressed files can also be read.
    """

    _DIALECT = {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    # The files are not splittable, so cap the records per file to keep read tasks small as the table grows.
    _PACKING = {
        "compression": "gzip",
        "zlib.compress.level": "THREE",
        "maxRecordsPerFile": "1000000",
    }
    _TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
    # A null is written as an empty cell and an empty string as "". Spark's reader distinguishes them only if nullValue
    # is set to something else. This sentinel consists of Unicode noncharacters, which do not occur in real text.
    _UNUSED_TEXT = "\ufdd0\ufdd1"

    def write(
        self, rows: DataFrame, path: str, partition_by: str | list[str] | None
    ) -> None:
        serialized_df = rows.withColumns(
            {name: to_json(name) for name in _get_array_fields(rows.schema)}
        )
        writer = serialized_df.write.options(**self._PACKING)
        writer.save(
            path,
            "csv",
            partitionBy=partition_by,
            timestampFormat=self._TIME_FORMAT,
            **self._DIALECT,
        )

    def read(
        self,
        spark: SparkSession,
        base_path: str,
        paths: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        array_fields = _get_array_fields(schema)
        csv_fields = [
            (
                StructField(field.name, StringType())
                if field.name in array_fields
                else field
            )
            for field in schema
        ]
        reader = spark.read.options(
            basePath=base_path,
            multiLine="true",
            nullValue=self._UNUSED_TEXT,
            **self._DIALECT,
        )
        rows = reader.csv(list(paths), StructType(csv_fields))
        return rows.withColumns(
            {
                name: from_json(name, data_type)
                for name, data_type in array_fields.items()
            }
        )


FORMATS = {"parquet": Parquet(), "csv": Csv()}


def _get_array_fields(schema: StructType) -> dict[str, ArrayType]:
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
