"""Tests for writing one raw file per document, using synthetic content."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokelake.plans.ingest.inspection import lake_inventory
from spokelake.sinks.raw_files import write_document_files
from spokelake.sources.tables import read_table
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, body string"
DOCUMENTS = [(1, "é\r\n{}"), (1, "é\r\n{}"), (None, ""), (2, None)]


def read_file_contents(directory):
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return sorted(path.read_bytes() for path in files if "_SUCCESS" not in path.name)


def test_writes_exactly_one_file_per_document(spark, tmp_path):
    write_document_files(
        create_df(spark, DOCUMENT_SCHEMA, DOCUMENTS), f"{tmp_path}/my raw/2023%07"
    )
    assert read_file_contents(tmp_path) == [b"\n"] * 2 + ["é\r\n{}\n".encode()] * 2
    assert [path.name for path in (tmp_path / "my raw").iterdir()] == ["2023%07"]


def test_overwrites_previous_output_only_on_success(spark, tmp_path):
    output_dir = f"{tmp_path}/month"
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [(1, "old")])
    write_document_files(docs_df, output_dir)
    with pytest.raises(Exception, match="unreadable"):
        failing_col = F.raise_error(F.lit("unreadable")).cast("string")
        write_document_files(docs_df.withColumn("body", failing_col), output_dir)
    assert read_file_contents(tmp_path) == [b"old\n"]
    write_document_files(docs_df.limit(0), output_dir)
    assert read_file_contents(output_dir) == [] and read_file_contents(
        f"{tmp_path}/_replaced"
    ) == [b"old\n"]


def test_inventory_totals_match_written_document_files(spark, awkward, tmp_path):
    inventory_df = lake_inventory(spark, awkward, str(tmp_path)).filter(
        "dataset = 'station_docs'"
    )
    bodies = [row.body for row in read_table(spark, awkward, "station_docs").collect()]
    file_contents = read_file_contents(tmp_path / "bike-data/raw/station_docs")
    assert file_contents == sorted(f"{body}\n".encode() for body in bodies)
    totals = inventory_df.agg(F.sum("file_count"), F.sum("total_bytes")).first()
    assert tuple(totals) == (len(file_contents), sum(map(len, file_contents)))
