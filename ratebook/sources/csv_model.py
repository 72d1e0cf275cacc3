"""Model tables as comma-separated files: UTF-8, a header line, comma
separator, CRLF line ends and an empty field for a missing value.

The published sample shape has no quoting and suits tables of codes and
numbers.  Tables with free text are written with quotes where a value needs
them, so that names and descriptions may hold anything."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.sources.schemas import BILLING_SCHEMA, RESOLVED_SCHEMA, SCHEMAS, columns_of

MODEL_SCHEMAS = {
    "resolved_rates": RESOLVED_SCHEMA,
    "billing_summary": BILLING_SCHEMA,
    "dim_providers": columns_of(
        "providers", "provider_id", "tax_id", "provider_name", "state", "city", "legal_type", category="category_name"
    ),
    "dim_procedures": columns_of("procedures", "procedure_id", "procedure_code", "description"),
    "active_specialties": columns_of("provider_specialties", "provider_id", "specialty"),
    "occupation_map": SCHEMAS["occupation_map"],
}

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "lineSep": "\r\n",
    "quote": "",
    "escapeQuotes": "false",
    "nullValue": "",
    "emptyValue": "",
    # Blanks are data (occupation codes and names carry them): keep them.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


QUOTED_OPTIONS = CSV_OPTIONS | {"quote": '"', "escape": '"', "escapeQuotes": "true"}


def write_model_csv(df: DataFrame, path: str, quoted: bool = False) -> None:
    """Write a model table; ``quoted`` lets its values hold commas, quotes and line breaks."""
    if not quoted:
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        return
    # The CSV writer would turn a line feed within a value into the line end of the file,
    # so it makes the lines one by one and the text writer ends them.
    options = {k: v for k, v in QUOTED_OPTIONS.items() if k != "lineSep"}
    lines = df.select(F.to_csv(F.struct(*df.columns), options).alias("value"))
    header = pa.RecordBatch.from_pydict({"value": [",".join(df.columns)]})

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield header
        yield from batches

    lines.mapInArrow(headed, "value string").write.mode("errorifexists").option("lineSep", "\r\n").text(path)


def read_model_csv(spark: SparkSession, path: str, table: str, quoted: bool = False) -> DataFrame:
    """Read a model CSV with its declared types, failing on any malformed row
    and on a missing or misnamed column; NULL and empty text both come back as NULL.

    A quoted value may hold line breaks, so each file of a quoted table is read
    by one task.
    """
    return (
        spark.read.schema(MODEL_SCHEMAS[table])
        .options(**({**QUOTED_OPTIONS, "multiLine": "true"} if quoted else CSV_OPTIONS))
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
