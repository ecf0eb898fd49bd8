import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampNTZType

from spokelake.bikeshare import STATION_SCHEMA, TRIP_SCHEMA
from spokelake.functions import geo, text, times
from spokelake.operators.reshape import hoist_struct, replace_column
from spokelake.sources.schemas import (
    SchemaError,
    TextFormats,
    parse_schema,
    record_type,
)
from spokelake.sources.tables import RawTables
from tests.support import at, create_df, records


def struct(*fields):
    field_specs = [
        {"name": name, "type": data_type, "nullable": False, "metadata": {}}
        for name, data_type in fields
    ]
    return json.dumps({"type": "struct", "fields": field_specs})


@pytest.mark.parametrize(
    "body",
    [
        "",
        '"integer"',
        TRIP_SCHEMA.json()[:80],
        ArrayType(TRIP_SCHEMA).json(),
        struct(),
        struct(("a", "number")),
        struct(("a", "long"), ("A", "long")),
        struct(("a", {"type": "udt", "pyClass": "os.system"})),
    ],
    ids=[
        "empty",
        "plain",
        "cut",
        "array",
        "no fields",
        "unknown type",
        "repeated",
        "user type",
    ],
)
def test_parse_schema_rejects_invalid_schemas(body):
    with pytest.raises(SchemaError):
        parse_schema(body)


def test_record_type_drops_corrupt_record_column_and_makes_fields_nullable():
    schema = parse_schema(struct(("at", "timestamp"), ("Corrupted", "string")))
    assert record_type(schema, TextFormats()) == StructType().add(
        "at", TimestampNTZType()
    )


def test_built_in_schemas_match_stored_schemas(spark, sample):
    raw_tables = RawTables(spark, sample)
    formats = TextFormats()
    for name, built_in_schema in {
        "trip_v1.json": TRIP_SCHEMA,
        "station_v1.json": STATION_SCHEMA,
    }.items():
        assert record_type(raw_tables.schema(name), formats) == record_type(
            built_in_schema, formats
        )
    with pytest.raises(SchemaError):
        raw_tables.schema("missing.json")


def evaluate_columns(spark, *columns):
    (row,) = records(
        spark.range(1).select(*[c.alias(f"c{n}") for n, c in enumerate(columns)])
    )
    return list(row.values())


def test_time_functions_ignore_session_dst_transitions(spark):
    dst_gap_timestamp = times.timestamp_ntz_literal("2023-03-12 02:30:15.5")
    assert evaluate_columns(
        spark,
        times.floor_timestamp(dst_gap_timestamp, times.HOUR),
        times.add_seconds(dst_gap_timestamp, times.SECONDS_PER_DAY),
        times.whole_seconds_between(
            dst_gap_timestamp, times.start_of_day(dst_gap_timestamp)
        ),
        times.epoch_to_text(F.lit(1678588215)),
        times.epoch_to_text(F.lit(2**62)),
        times.parse_timestamp(F.lit("3/12/2023 2:30"), "M/d/yy H:mm", "M/d/yyyy H:mm"),
        times.parse_timestamp(F.lit("2/30/23 2:30"), "M/d/yy H:mm"),
        times.floor_timestamp(
            times.timestamp_ntz_literal("1969-12-31 23:59:59.5"),
            times.SECONDS_PER_MINUTE,
        ),
    ) == [
        at("2023-03-12 02:00"),
        at("2023-03-13 02:30:15.5"),
        -9016,
        "2023-03-12 02:30:15",
        None,
        at("2023-03-12 02:30"),
        None,
        at("1969-12-31 23:59"),
    ]


def test_coordinate_validation_and_distances(spark):
    def make_point(latitude, longitude):
        return F.lit(latitude).cast("double"), F.lit(longitude).cast("double")

    coordinates = [(90, -180), (0, 1), (0, 0), (90.1, 0), (math.nan, 1), (None, 1)]
    is_valid = evaluate_columns(
        spark, *[geo.is_valid_position(make_point(*lat_lon)) for lat_lon in coordinates]
    )
    assert is_valid == [True, True, False, False, False, False]
    metres_per_degree = math.pi * geo.EARTH_RADIUS_METRES / 180
    assert evaluate_columns(
        spark,
        geo.distance_metres(make_point(0, 179.5), make_point(0, -179.5)),
        geo.distance_metres(make_point(-12, 30), make_point(12, -150)),
    ) == pytest.approx([metres_per_degree, 180 * metres_per_degree])


def test_csv_field_and_header_parsing(spark):
    line = F.lit(',\t"a, b" , NULL,"",Trip Énd ')
    values = F.transform(
        text.split_csv_fields(line), lambda field: text.parse_field_value(field, "NULL")
    )
    assert evaluate_columns(
        spark, values, text.parse_header_names(line), text.is_blank(F.lit(" \t"))
    ) == [
        [None, "a, b", None, "", "Trip Énd"],
        ["", "a,b", "null", "", "tripÉnd"],
        True,
    ]


def test_hoist_struct_and_replace_column_put_new_columns_first(spark):
    df = create_df(spark, "id int, size int", [(1, 2)])
    nested_df = df.select(
        "id", F.struct("size", F.col("id").alias("a.b")).alias("extra")
    )
    flat_df = replace_column(
        hoist_struct(nested_df, "extra"), "id", lambda value: value * 10
    )
    assert records(flat_df) == [{"id": 10, "size": 2, "a.b": 1}]
    assert flat_df.columns == ["id", "size", "a.b"]


def test_hoist_struct_rejects_name_collision_unless_prefixed(spark):
    nested_df = create_df(spark, "ID int", [(1,)]).withColumn(
        "extra", F.struct(F.lit(2).alias("id"))
    )
    with pytest.raises(ValueError, match="clash"):
        hoist_struct(nested_df, "extra")
    assert hoist_struct(nested_df, "extra", prefix="extra_").columns == [
        "extra_id",
        "ID",
    ]
