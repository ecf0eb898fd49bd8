"""Small synthetic input tables for edge cases. Most lines are deliberately malformed, and the data
is skewed toward a single bike, station, file, location and group of duplicates."""

import json
import math
import random
from datetime import timedelta

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from spokelake.bikeshare import STATION_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from spokelake.sources.tables import TABLE_COLUMNS
from tests.support import at

HEADER = ",".join(TRIP_COLUMNS)
CSV_TRIP = dict(
    zip(
        TRIP_COLUMNS,
        "540,7/4/23 12:05,7/4/23 12:14,11,Elm St & 1 Ave,40.5,-73.5,12,Oak Park,40.25,-73.75,9001,"
        "Customer,NULL,0".split(","),
    )
)
JSON_TRIP = {
    "tripduration": 540,
    "starttime": "7/4/2023 12:05:31 PM",
    "stoptime": "07/04/2023 12:14:31 PM",
    "startstationid": 11,
    "startstationname": "Elm St & 1 Ave",
    "startstationlatitude": 40.5,
    "bikeid": 9001,
    "usertype": "Customer",
}
STATION = {
    "id": "s11",
    "name": "Elm St & 1 Ave",
    "latitude": 40.5,
    "longitude": -73,
    "free_bikes": 4,
    "empty_slots": 16,
    "timestamp": "2023-07-04T17:45:10.123000Z",
    "extra": {"uid": "11", "renting": 1, "returning": 1, "last_updated": 1678588200},
}


def make_csv_line(**overrides):
    return ",".join(str(value) for value in {**CSV_TRIP, **overrides}.values())


def make_json_line(**overrides):
    return json.dumps({**JSON_TRIP, **overrides})


def station(**overrides):
    return {**STATION, **overrides}


def document(*stations, **top_level_fields):
    return json.dumps({**top_level_fields, "stations": list(stations)}, indent=1)


def make_file_rows(
    file_id, lines, period="202307", revision=1, schema="trip_v1.json", day=None, step=1
):
    """Build the rows of one delivered file, with line numbers incrementing by ``step``."""
    delivered_at = at(day or f"{period[:4]}-{period[4:]}-20") + timedelta(
        microseconds=500
    )
    return [
        {
            "file_id": file_id,
            "line_no": 1 + index * step,
            "load_period": period,
            "revision": revision,
            "schema_name": schema,
            "delivered_at": delivered_at,
            "line": line,
        }
        for index, line in enumerate(lines)
    ]


def make_document_rows(bodies, period="202307", first_id=1):
    start = at(f"{period[:4]}-{period[4:]}-05")
    return [
        (first_id + n, period, start + timedelta(hours=n), body)
        for n, body in enumerate(bodies)
    ]


def schema_files():
    def to_schema_json(*fields):
        return StructType(list(fields)).json()

    corrupt_record_field = StructField("Corrupted", StringType())
    widened_types = {"tripduration": LongType(), "birthyear": DoubleType()}
    widened_fields = [
        StructField(field.name, widened_types.get(field.name, field.dataType))
        for field in TRIP_SCHEMA
    ]
    minimal_fields = [
        StructField("file_id", IntegerType(), False),
        StructField("a.b c", StringType()),
    ]
    return [
        ("trip_v1.json", to_schema_json(*TRIP_SCHEMA, corrupt_record_field)),
        (
            "trip_v2.json",
            to_schema_json(
                *TRIP_SCHEMA, StructField("billdate", DateType()), corrupt_record_field
            ),
        ),
        ("trip_wide.json", to_schema_json(*widened_fields)),
        ("../tiny one.json", to_schema_json(*minimal_fields)),
        ("trip_list.json", ArrayType(TRIP_SCHEMA).json()),
        ("trip_cut.json", TRIP_SCHEMA.json()[:90]),
        ("station_v1.json", to_schema_json(*STATION_SCHEMA, corrupt_record_field)),
    ]


def _make_trip_lines(rng):
    numbers = [
        "abc",
        "1.0",
        "null",
        "\\N",
        "2147483648",
        "+7",
        "-0",
        "",
        '""',
        '"NULL"',
        '"12"',
        " 3\t",
    ]
    timestamps = [
        "3/12/23 2:30",
        "11/5/23 1:30",
        "07/04/23 00:00",
        "12/31/99 23:59",
        "2/30/23 1:00",
        "7/4/23 24:30",
        "7/4/2023 9:05",
        "7/4/2023 9:05:59",
        "2023-03-12 02:30:01",
        "7/4/23",
        "NULL",
    ]
    names = [
        '"Elm, North"',
        '""',
        '" padded "',
        "\tNULL ",
        "null",
        "Véon 🚲\xa0",
        "O'Neil \\ 5",
        "#1",
    ]
    dirty_lines = [
        HEADER,
        *[
            make_csv_line(tripduration=n, bikeid=100 + index)
            for index, n in enumerate(numbers)
        ],
        *[make_csv_line(starttime=timestamp) for timestamp in timestamps],
        *[make_csv_line(startstationname=name, usertype=name) for name in names],
        *[
            make_csv_line(endstationlatitude=n)
            for n in ["5d", "1.5f", "Inf", ".5", "7.", "-0.0", "4N"]
        ],
        make_csv_line(
            birthyear="1980.0", gender="null", stoptime="2023-07-04 12:14:09"
        ),
        make_csv_line(bikeid="NULL"),
        make_csv_line() + ",",
        make_csv_line().rsplit(",", 1)[0],
        make_csv_line() + "," * 30_000,
        make_csv_line(endstationname='"' + "," * 30_000 + '"'),
        HEADER,
        "",
        " \t ",
        "x" * 50_000,
        ",",
    ]

    def random_trip(month):
        start = (
            f"{month}/{rng.randint(10, 12)}/23 {rng.randint(7, 8)}:0{rng.randint(0, 3)}"
        )
        return make_csv_line(
            starttime=start,
            bikeid=rng.choice([1, 1, 2, 3]),
            tripduration=rng.randint(60, 62),
        )

    skewed_lines = [
        HEADER,
        *[random_trip(rng.choice([6, 7])) for _ in range(150)],
        *[make_csv_line()] * 100,
    ]
    short_file = [HEADER, random_trip(8), "", random_trip(8), make_csv_line(gender="x")]
    reversed_header = ",".join(reversed(TRIP_COLUMNS))
    reversed_line = ",".join(reversed(CSV_TRIP.values()))
    billdate_lines = [
        make_csv_line(billdate=d)
        for d in ["8/1/2023", "08/01/2023", "2/30/2023", "8/1/23", ""]
    ]
    return [
        *make_file_rows(1, dirty_lines),
        *make_file_rows(2, skewed_lines, day="2023-08-01"),
        *make_file_rows(3, short_file, "202308", day="2023-08-09"),
        *make_file_rows(4, short_file, "202308", day="2023-08-02", step=70_000),
        *make_file_rows(
            5,
            [short_file[0], *reversed(short_file[1:])],
            "202308",
            schema="trip_v0.json",
        ),
        *make_file_rows(
            6,
            [
                reversed_header.upper(),
                reversed_line,
                reversed_line + ",1",
                reversed_line[:40],
            ],
            "202308",
        ),
        *make_file_rows(
            7, ['"Bike Id", note ,bikeid,NULL,', "5,x,6,,", "y,x,6,,", "5"], "202308"
        ),
        *make_file_rows(
            8, [random_trip(8), random_trip(8)], "202308", schema="trip_cut.json"
        ),
        *make_file_rows(
            9, [HEADER, random_trip(8)], "202308", schema="station_v1.json"
        )[1:],
        *make_file_rows(
            10,
            [HEADER + ",billdate", *billdate_lines, make_csv_line()],
            "202308",
            schema="trip_v2.json",
        ),
        *make_file_rows(11, [HEADER, *[random_trip(9)] * 19, "?"], "202309"),
        *make_file_rows(12, [HEADER, *[random_trip(9) for _ in range(9)]], "202309", 2),
        *make_file_rows(
            13, [HEADER, *[random_trip(9) for _ in range(30)]], "202309", 3
        ),
        *make_file_rows(
            14, [HEADER, random_trip(10), "?"], "202310", schema="trip_wide.json"
        ),
        *make_file_rows(15, [HEADER], "202310", 2),
        *make_file_rows(16, ["", random_trip(11)], "202311"),
        *make_file_rows(
            17, ["n,t", "1,a", ",b", "c,d"], "202311", schema="../tiny one.json"
        ),
    ]


def _make_trip_json_lines(rng):
    dirty_lines = [
        make_json_line(),
        make_json_line(),
        make_json_line(tripduration="7"),
        make_json_line(tripduration=2.5),
        make_json_line(bikeid=True),
        make_json_line(gender=2**31),
        make_json_line(birthyear="NULL"),
        make_json_line(usertype="NULL"),
        make_json_line(usertype={"plan": "day"}),
        make_json_line(usertype=[1]),
        make_json_line(usertype=" Customer"),
        make_json_line(startstationlatitude="40.5"),
        make_json_line(startstationlatitude=41),
        make_json_line(Corrupted="no", BikeId=3, fault=1),
        make_json_line(starttime="3/12/2023 2:30:00 AM"),
        make_json_line(starttime="7/4/2023 12:00:00 AM"),
        make_json_line(starttime="7/4/2023 13:00:00 PM"),
        make_json_line(starttime=""),
        make_json_line(starttime=None),
        make_json_line(starttime=None),
        make_json_line(billdate="soon"),
        make_json_line()[:-1],
        make_json_line()[:45],
        make_json_line() + make_json_line(),
        make_json_line() + " x",
        make_json_line() + "}",
        f" [{make_json_line()}, {make_json_line(bikeid=2)}]",
        f"[{make_json_line()}, 5]",
        "[]",
        "[null]",
        "{}",
        "null",
        "5",
        '"text"',
        "{'bikeid': 1}",
        "timeout",
        "",
        "\t ",
    ]

    def random_trip(month):
        start = f"{month}/{rng.randint(10, 12)}/2023 {rng.randint(7, 8)}:0{rng.randint(0, 3)}:15 AM"
        return make_json_line(
            starttime=start,
            bikeid=rng.choice([1, 2, 4]),
            tripduration=rng.choice([62, None]),
        )

    billdate_lines = [
        make_json_line(billdate=d)
        for d in ["8/1/23", "08/01/99", "2/30/23", "8/1/2023", None]
    ]
    return [
        *make_file_rows(1, dirty_lines),
        *make_file_rows(
            2, [random_trip(7) for _ in range(60)], "202308", day="2023-08-03"
        ),
        *make_file_rows(3, billdate_lines, "202308", schema="trip_v2.json"),
        *make_file_rows(4, billdate_lines, "202309", schema="trip_list.json"),
        *make_file_rows(
            5,
            [random_trip(7) for _ in range(19)] + ["?"] + [make_json_line()] * 60,
            "202310",
        ),
        *make_file_rows(6, [""], "202311"),
        *make_file_rows(
            7, ['{"file_id": 5, "a.b c": 1}'], "202311", schema="../tiny one.json"
        ),
    ]


def _make_station_docs(rng):
    def station_with_extra(**overrides):
        return station(extra={**STATION["extra"], **overrides})

    def random_station():
        timestamp = f"2023-0{rng.randint(6, 8)}-10 08:00:00.000000{rng.choice(['Z', '+0200', '-04:30'])}"
        return station(
            id=rng.choice(["a", "a", "A", "b", None]),
            timestamp=timestamp,
            free_bikes=rng.choice([None, -1, 3]),
        )

    dirty_docs = [
        document(STATION, None, station(free_bikes="many"), STATION, area="north"),
        document(5, "closed", json.dumps(STATION), [STATION], True, {}, area={"no": 1}),
        document(
            station_with_extra(renting=True),
            station_with_extra(uid=11),
            station(extra="none"),
            station(extra=None),
        ),
        document(
            station(empty_slots=2.0),
            station(Name="x", name=["y"]),
            station(latitude="4,5"),
        ),
        document(
            station(timestamp="just now"),
            station(timestamp="2023-11-05 05:30:00.000000Z"),
        ),
        document(
            station_with_extra(payment=["key", None, 3], ebikes=2),
            station_with_extra(payment=[]),
            station_with_extra(payment="key"),
        ),
        document(
            station_with_extra(ebikes="two"),
            station_with_extra(payment={"a": {"b": 1}}),
            station(name="Véon 🚲", id=2.5),
        ),
        document(),
        "{}",
        '{"stations": null}',
        '{"stations": "down"}',
        '{"stations": {"id": 1}}',
        document(STATION)[:-2],
        document(STATION)[:70],
        document(STATION) + "{}",
        "[]",
        "null",
        f"[{document(STATION)}]",
        "<html>\n</html>",
        "{}",
    ]
    poll_docs = [
        document(*[random_station() for _ in range(size)]) for size in (3, 200, 2, 5)
    ]
    return [
        *make_document_rows(dirty_docs),
        *make_document_rows([*poll_docs, poll_docs[0]], "202308", 100),
        *make_document_rows([document()], "202309", 200),
    ]


def _make_trips(rng):
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    names = [
        "Elm St",
        "elm st",
        "Elm  St",
        "Oak Park",
        "Oak Pârk",
        "Pier 🚲",
        "",
        "Z" * 300,
    ]
    latitudes = [40.5, 40.51, 40.5, -0.0, 0.0, 91.0, math.nan, -40.5]
    start_times = [
        "2023-03-11 22:00",
        "2023-06-10 06:00",
        "2023-06-11 21:00",
        "1969-12-31 22:00",
    ]
    trips = []
    for _ in range(700):
        start = at(rng.choice(start_times)) + timedelta(
            minutes=rng.randrange(0, 360, 10)
        )
        duration_seconds = rng.choice(
            [600, 600, 1200, 3600, 0, -600, 86_400, 86_401, 600.25]
        )
        trip = {
            "tripduration": maybe_null(
                int(duration_seconds) + rng.choice([0, 0, 60, 61, 2**30])
            ),
            "starttime": maybe_null(start),
            "stoptime": maybe_null(start + timedelta(seconds=duration_seconds)),
            "bikeid": maybe_null(rng.choice([1, 1, 2, 3, 4, 2**60, 2**60 + 1])),
            "usertype": maybe_null(
                rng.choice(["Subscriber", "Customer", "customer", "all", ""])
            ),
            "birthyear": maybe_null(rng.choice([1922, 1923, 1984, 2018, 2019])),
            "gender": maybe_null(rng.choice([0, 1, 2, 9])),
        }
        for prefix in ("start", "end"):
            trip[f"{prefix}stationid"] = maybe_null(
                rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, -8])
            )
            trip[f"{prefix}stationname"] = maybe_null(rng.choice(names))
            trip[f"{prefix}stationlatitude"] = maybe_null(rng.choice(latitudes))
            trip[f"{prefix}stationlongitude"] = maybe_null(
                rng.choice([0.0, 180.0, -73.5])
            )
        trips.append(
            {"load_period": rng.choice(["202303", "202305", "202306"]), **trip}
        )
    hot_key_trip = {
        "load_period": "202306",
        "bikeid": 1,
        "starttime": at("2023-06-10 07:01"),
    }
    unnamed_station_trip = {"load_period": "202306", "startstationid": 99}
    return [
        *trips,
        *rng.sample(trips, 60),
        *[hot_key_trip] * 300,
        unnamed_station_trip,
        *[{"load_period": "202301"}] * 3,
    ]


def _make_station_status(rng):
    coordinates = [
        (40.5, -73.5),
        (40.5001, -73.5),
        (0.0, 0.0),
        (math.nan, 1.0),
        (None, 1.0),
    ]
    rows = []
    for station_id, poll_count in [
        (1, 500),
        (2, 150),
        (3, 40),
        (4, 2),
        (9, 1),
        (None, 5),
    ]:
        timestamp = at("2023-06-10 00:00")
        free_bikes = 0
        name = "Elm St"
        for _ in range(poll_count):
            timestamp += timedelta(
                seconds=rng.choice([0, 0.5, 600, 600, 600, 1200, 1800, 6 * 3600, 9e4])
            )
            if rng.random() < 0.3:
                free_bikes = rng.choice([0, 0, 3, -1, None])
                name = rng.choice(["Elm St", "elm st", None])
            latitude, longitude = (
                coordinates[0] if rng.random() < 0.9 else rng.choice(coordinates)
            )
            lag_seconds = rng.choice([None, 0, 3600, 3600.5, 3601, -0.5, 1.7e9])
            reported_at = (
                None
                if lag_seconds is None
                else timestamp - timedelta(seconds=lag_seconds)
            )
            flags = rng.choice([0, 1, None]), rng.choice([0, 1, 1])
            counts = free_bikes, rng.choice([0, 5, 5, 5, 5, 5])
            polled_at = None if rng.random() < 0.02 else timestamp
            station_key = rng.choice([f"s{station_id}", "a", None])
            rows.append(
                (
                    station_id,
                    station_key,
                    name,
                    None,
                    latitude,
                    longitude,
                    *counts,
                    *flags,
                    reported_at,
                    polled_at,
                )
            )

    def make_status_row(station_id, latitude, longitude):
        position = {"latitude": latitude, "longitude": longitude}
        return {
            "stationid": station_id,
            "polled_at": at("2023-03-12 02:30"),
            "free_bikes": 0,
            **position,
        }

    antimeridian_rows = [
        make_status_row(100 + n, 10.0, (179.99 + n / 470 + 180) % 360 - 180)
        for n in range(12)
    ]
    polar_rows = [
        make_status_row(200 + n, 90 - rng.random() / 200, rng.uniform(-180, 180))
        for n in range(12)
    ]
    colocated_rows = [make_status_row(300 + n, 51.0, 7.0) for n in range(70)]
    clustered_rows = [
        make_status_row(400 + n, rng.gauss(51.002, 0.0012), rng.gauss(7, 0.002))
        for n in range(260)
    ]
    return [
        *rows,
        *rows[::7],
        {},
        *antimeridian_rows,
        *polar_rows,
        *colocated_rows,
        *clustered_rows,
    ]


def make_extreme_value_tables():
    """Build published tables containing the boundary values of each column type."""
    rng = random.Random(1)
    days = ["0001-01-02", "1582-10-10", "2023-06-10", "2023-06-26", "9999-12-28"]
    values_by_type = {
        "int": [-(2**31), 2**31 - 1, 0, 1, 600],
        "bigint": [-(2**63), 2**63 - 1, 0, 1],
        "double": [math.inf, -math.inf, math.nan, 90.0, -90.0, 45.0, 45.0],
        "string": ["", "\x00", "\uffff", "\U0010ffff", "Customer", "Subscriber"],
        "timestamp_ntz": [
            at(day) + timedelta(seconds=n) for day in days for n in (0, 60, 3600.5)
        ],
    }

    def generate_rows(table_name):
        columns = [column.split() for column in TABLE_COLUMNS[table_name].split(",")]
        for _ in range(1000):
            row = {
                name: rng.choice([*values_by_type[data_type], None])
                for name, data_type in columns
            }
            yield {**row, "load_period": rng.choice(["000001", "202306"])}

    return {name: list(generate_rows(name)) for name in ("trips", "station_status")}


def make_edge_case_tables():
    rng = random.Random(7)
    return {
        "schema_files": schema_files(),
        "trip_lines": _make_trip_lines(rng),
        "trip_json_lines": _make_trip_json_lines(rng),
        "station_docs": _make_station_docs(rng),
        "trips": _make_trips(rng),
        "station_status": _make_station_status(rng),
    }
