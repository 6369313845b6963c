"""Declarations of the eight raw datasets and of their processed tables.

Each dataset is described once: the schema its raw drop is read with, the file
format and reader options, where the drop sits inside a dated folder, how the
columns are renamed and dropped on load, how the processed table is written
(replaced whole or upserted by key) and its partition column.

Identifiers are 64-bit in the raw data, so every id is declared BIGINT.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

NAME_STRUCT = T.StructType(
    [T.StructField("forename", T.StringType()), T.StructField("surname", T.StringType())]
)


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl])


L, I, S, F, D = T.LongType(), T.IntegerType(), T.StringType(), T.FloatType(), T.DateType()

CIRCUITS_SCHEMA = _schema([
    ("circuitId", L), ("circuitRef", S), ("name", S), ("location", S), ("country", S),
    ("lat", F), ("lng", F), ("alt", I), ("url", S),
])
RACES_SCHEMA = _schema([
    ("raceId", L), ("year", I), ("round", I), ("circuitId", L), ("name", S),
    ("date", D), ("time", S), ("url", S),
])
CONSTRUCTORS_SCHEMA = _schema([
    ("constructorId", L), ("constructorRef", S), ("name", S), ("nationality", S), ("url", S),
])
DRIVERS_SCHEMA = _schema([
    ("driverId", L), ("driverRef", S), ("number", I), ("code", S), ("name", NAME_STRUCT),
    ("dob", D), ("nationality", S), ("url", S),
])
RESULTS_SCHEMA = _schema([
    ("resultId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
    ("grid", I), ("position", I), ("positionText", S), ("positionOrder", I), ("points", F),
    ("laps", I), ("time", S), ("milliseconds", I), ("fastestLap", I), ("rank", I),
    ("fastestLapTime", S), ("fastestLapSpeed", S), ("statusId", I),
])
PIT_STOPS_SCHEMA = _schema([
    ("raceId", L), ("driverId", L), ("stop", S), ("lap", I), ("time", S), ("duration", S),
    ("milliseconds", I),
])
LAP_TIMES_SCHEMA = _schema([
    ("race_id", L), ("driver_id", L), ("lap", I), ("position", I), ("time", S), ("milliseconds", I),
])
QUALIFYING_SCHEMA = _schema([
    ("qualifyId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
    ("position", I), ("q1", S), ("q2", S), ("q3", S),
])
DRIVER_UPDATES_SCHEMA = _schema([("driverId", L), ("dob", D), ("name", NAME_STRUCT)])

# Raw-zone declaration of results: the SQL table over every drop types a few
# fields differently from the load (points INT, fastestLapSpeed FLOAT, statusId STRING).
RAW_ZONE_RESULTS_SCHEMA = _schema([
    ("resultId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
    ("grid", I), ("position", I), ("positionText", S), ("positionOrder", I), ("points", I),
    ("laps", I), ("time", S), ("milliseconds", I), ("fastestLap", I), ("rank", I),
    ("fastestLapTime", S), ("fastestLapSpeed", F), ("statusId", S),
])

#: Facts and what is derived from them are stored by ranges of so many race ids: a folder then holds enough rows to be
#: worth its files, and there are far fewer folders than races to write, list and replace.
RACES_PER_FOLDER = 1024


@dataclass(frozen=True)
class Dataset:
    """How one raw dataset is read, shaped and stored."""

    name: str
    schema: T.StructType
    fmt: str  # csv | json
    location: str  # file or folder name inside <raw_root>/<file_date>/
    options: dict = field(default_factory=dict)
    renames: dict = field(default_factory=dict)
    drops: tuple = ()
    output: tuple = ()  # processed column order before the lineage columns
    write: str = "overwrite"  # overwrite | upsert
    merge_key: tuple = ()
    partition_by: str | None = None
    dedupe_key: tuple = ()
    # With a width above 1, facts are stored by ``<partition_by>_bucket = floor(<partition_by> / width)``
    # instead of one folder per value: the key still decides the folder, so upserts stay
    # partition-local, with width times fewer folders to list and write.
    bucket_width: int = 1

    def with_bucket_width(self, width: int) -> "Dataset":
        """The same dataset stored with a coarser partition column."""
        from dataclasses import replace

        return replace(self, bucket_width=width)

    @property
    def storage_partition(self) -> str | None:
        """The column the stored table is partitioned by."""
        if self.partition_by and self.bucket_width > 1:
            return f"{self.partition_by}_bucket"
        return self.partition_by


CIRCUITS = Dataset(
    name="circuits", schema=CIRCUITS_SCHEMA, fmt="csv", location="circuits.csv",
    options={"header": "true"},
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
    drops=("url",),
    output=("circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude"),
)
RACES = Dataset(
    name="races", schema=RACES_SCHEMA, fmt="csv", location="races.csv",
    options={"header": "true"},
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    drops=("url", "date", "time"),
    output=("race_id", "race_year", "round", "circuit_id", "name", "date_transform"),
    partition_by="race_year",
)
CONSTRUCTORS = Dataset(
    name="constructors", schema=CONSTRUCTORS_SCHEMA, fmt="json", location="constructors.json",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    drops=("url",),
    output=("constructor_id", "constructor_ref", "name", "nationality"),
)
DRIVERS = Dataset(
    name="drivers", schema=DRIVERS_SCHEMA, fmt="json", location="drivers.json",
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    drops=("url",),
    output=("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"),
)
RESULTS = Dataset(
    name="results", schema=RESULTS_SCHEMA, fmt="json", location="results.json",
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    drops=("statusId",),
    output=("result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
            "position_text", "position_order", "points", "laps", "time", "milliseconds",
            "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed"),
    write="upsert", merge_key=("result_id", "race_id"), partition_by="race_id",
    dedupe_key=("raceId", "driverId"),
)
PIT_STOPS = Dataset(
    name="pit_stops", schema=PIT_STOPS_SCHEMA, fmt="json", location="pit_stops.json",
    options={"multiLine": "true"},
    renames={"raceId": "race_id", "driverId": "driver_id"},
    output=("driver_id", "duration", "lap", "milliseconds", "stop", "time", "race_id"),
    write="upsert", merge_key=("driver_id", "stop", "race_id"), partition_by="race_id",
)
LAP_TIMES = Dataset(
    name="lap_times", schema=LAP_TIMES_SCHEMA, fmt="csv", location="lap_times",
    options={"header": "false"},
    output=("driver_id", "lap", "position", "time", "milliseconds", "race_id"),
    write="upsert", merge_key=("driver_id", "lap", "race_id"), partition_by="race_id",
)
QUALIFYING = Dataset(
    name="qualifying", schema=QUALIFYING_SCHEMA, fmt="json", location="qualifying",
    options={"multiLine": "true"},
    renames={"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id"},
    output=("qualify_id", "constructor_id", "driver_id", "number", "position", "q1", "q2", "q3", "race_id"),
    write="upsert", merge_key=("qualify_id", "race_id"), partition_by="race_id",
)

# The order in which one drop's loads run.
LOAD_ORDER = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
BY_NAME = {d.name: d for d in LOAD_ORDER}

# Lineage columns every processed table ends with.
LINEAGE_COLUMNS = ("ingestion_date", "data_source", "file_date")

# The three dated drops of the source, in load order.
DROP_DATES = ("2021-03-21", "2021-03-28", "2021-04-18")
