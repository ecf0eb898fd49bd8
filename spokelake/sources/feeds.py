"""Configuration for a product's input feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokelake.operators.frames import empty_dataframe
from spokelake.sources.csv_lines import is_header, parse_csv
from spokelake.sources.json_documents import parse_documents
from spokelake.sources.json_lines import parse_json_lines
from spokelake.sources.schemas import TextFormats


class Layout(Enum):
    CSV = "csv"
    JSON_LINES = "json"
    JSON_DOCUMENTS = "documents"


@dataclass(frozen=True)
class Feed:
    """An input feed's source location, parsing options and target dataset."""

    dataset: str
    """Base name of the published datasets, without the period suffix."""
    source: str
    """Source table or folder in the raw zone."""
    layout: Layout
    schema_name: str
    formats: TextFormats = TextFormats()
    control_column: str | None = None
    """Integer column that is summed over each published dataset as a control total."""
    reshape: Callable[[DataFrame], DataFrame] = lambda records: records
    """Transform applied to all parsed records before they are split into valid and invalid."""

    def records(
        self,
        deliveries: DataFrame,
        schema: StructType,
        keep: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Parse a batch or stream of lines or documents into valid and invalid records."""
        if self.layout is Layout.CSV:
            records = parse_csv(
                deliveries.filter(~is_header()), schema, self.formats, keep
            )
        elif self.layout is Layout.JSON_LINES:
            records = parse_json_lines(deliveries, schema, self.formats, keep)
        else:
            records = parse_documents(deliveries, schema, self.formats, keep)
        return self.reshape(records)

    def no_deliveries(self, spark: SparkSession, passthrough_ddl: str) -> DataFrame:
        """Return an empty input for :meth:`records`, including the ``passthrough_ddl`` columns."""
        null_string = F.lit(None).cast("string")
        if self.layout is Layout.JSON_DOCUMENTS:
            return empty_dataframe(spark, passthrough_ddl).withColumn(
                "body", null_string
            )
        line_columns = {"line_no": null_string.cast("bigint"), "line": null_string}
        return empty_dataframe(spark, passthrough_ddl).withColumns(line_columns)

    def stored_type(
        self, spark: SparkSession, schema: StructType, passthrough_ddl: str
    ) -> StructType:
        """Return the output schema of :meth:`records`, with the ``passthrough_ddl`` columns first."""
        passthrough = StructType.fromDDL(passthrough_ddl)
        record_schema = self.records(
            self.no_deliveries(spark, passthrough_ddl), schema, passthrough.names
        ).schema
        return StructType(
            [
                *passthrough,
                *[
                    field
                    for field in record_schema
                    if field.name not in passthrough.names
                ],
            ]
        )
