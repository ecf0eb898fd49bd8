"""Corpus table schemas, and derived document columns shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_COLUMNS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read ``<source_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(CORPUS_COLUMNS[table_name]).parquet(
        f"{source_dir}/{table_name}.parquet"
    )


def sanitise_text(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit("")))


def text_key(column_name: str = "text") -> Column:
    """Return a 128-bit hash of the text, to use as a compact join or grouping key."""
    return F.unhex(F.substring(F.sha2(sanitise_text(column_name), 256), 1, 32))


def with_text_key(documents: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid name collisions, and add its ``text_key``."""
    return documents.select(
        F.struct("*").alias("document"), text_key().alias("text_key")
    )
