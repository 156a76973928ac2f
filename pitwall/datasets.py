"""Declared schemas and load rules of the eight raw racing datasets.

Every ingestion reads its input under a fixed, declared schema: inference
costs an extra pass over the data and would let a bad delivery change column
types. The specs below say how each dataset is stored in a delivery folder,
how its columns are renamed into the processed layer, which key identifies a
row and how the processed table is partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
FLT = T.FloatType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CIRCUITS_SCHEMA = _schema(
    ("circuitId", LONG), ("circuitRef", STR), ("name", STR), ("location", STR),
    ("country", STR), ("lat", DBL), ("lng", DBL), ("alt", INT), ("url", STR),
)
RACES_SCHEMA = _schema(
    ("raceId", LONG), ("year", INT), ("round", INT), ("circuitId", LONG), ("name", STR),
    ("date", DATE), ("time", STR), ("url", STR),
)
CONSTRUCTORS_SCHEMA = _schema(
    ("constructorId", LONG), ("constructorRef", STR), ("name", STR), ("nationality", STR),
    ("url", STR),
)
NAME_SCHEMA = _schema(("forename", STR), ("surname", STR))
DRIVERS_SCHEMA = _schema(
    ("driverId", LONG), ("driverRef", STR), ("number", INT), ("code", STR),
    ("name", NAME_SCHEMA), ("dob", DATE), ("nationality", STR), ("url", STR),
)
RESULTS_SCHEMA = _schema(
    ("resultId", LONG), ("raceId", LONG), ("driverId", LONG), ("constructorId", LONG),
    ("number", INT), ("grid", INT), ("position", INT), ("positionText", STR),
    ("positionOrder", INT), ("points", FLT), ("laps", INT), ("time", STR),
    ("milliseconds", INT), ("fastestLap", INT), ("rank", INT), ("fastestLapTime", STR),
    ("fastestLapSpeed", STR), ("statusId", INT),
)
PIT_STOPS_SCHEMA = _schema(
    ("raceId", LONG), ("driverId", LONG), ("stop", STR), ("lap", INT), ("time", STR),
    ("duration", STR), ("milliseconds", INT),
)
LAP_TIMES_SCHEMA = _schema(
    ("raceId", LONG), ("driverId", LONG), ("lap", INT), ("position", INT), ("time", STR),
    ("milliseconds", INT),
)
QUALIFYING_SCHEMA = _schema(
    ("qualifyId", LONG), ("raceId", LONG), ("driverId", LONG), ("constructorId", LONG),
    ("number", INT), ("position", INT), ("q1", STR), ("q2", STR), ("q3", STR),
)


@dataclass(frozen=True)
class Dataset:
    """How one raw dataset is delivered and loaded.

    ``file_format``/``options``/``file_name`` describe the files of one delivery;
    ``renames`` maps raw to processed names (unlisted columns keep their name,
    ``drops`` are removed); ``keys`` are the processed merge key (facts only);
    ``dedupe_keys``/``dedupe_order`` collapse repeats within one delivery.
    """

    name: str
    schema: T.StructType
    file_format: str
    file_name: str
    options: dict = field(default_factory=dict)
    renames: dict = field(default_factory=dict)
    drops: tuple = ()
    keys: tuple = ()
    dedupe_keys: tuple = ()
    dedupe_order: tuple = ()
    is_fact: bool = False

    def processed_columns(self) -> list[str]:
        return [self.renames.get(f.name, f.name) for f in self.schema.fields
                if f.name not in self.drops]


CIRCUITS = Dataset(
    "circuits", CIRCUITS_SCHEMA, "csv", "circuits.csv", {"header": "true"},
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
    drops=("url",),
)
RACES = Dataset(
    "races", RACES_SCHEMA, "csv", "races.csv", {"header": "true"},
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    drops=("date", "time", "url"),
)
CONSTRUCTORS = Dataset(
    "constructors", CONSTRUCTORS_SCHEMA, "json", "constructors.json",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    drops=("url",),
)
DRIVERS = Dataset(
    "drivers", DRIVERS_SCHEMA, "json", "drivers.json",
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    drops=("url",),
)
RESULTS = Dataset(
    "results", RESULTS_SCHEMA, "json", "results.json",
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    drops=("statusId",),
    keys=("result_id", "race_id"),
    # One result per race and driver within a delivery: the lowest resultId wins,
    # NULL-equal grouping, remaining ties broken by the other columns.
    dedupe_keys=("raceId", "driverId"),
    dedupe_order=("resultId", "constructorId", "number", "grid", "position", "positionText",
                  "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap",
                  "rank", "fastestLapTime", "fastestLapSpeed", "statusId"),
    is_fact=True,
)
PIT_STOPS = Dataset(
    "pit_stops", PIT_STOPS_SCHEMA, "json", "pit_stops.json", {"multiLine": "true"},
    renames={"raceId": "race_id", "driverId": "driver_id"},
    keys=("race_id", "driver_id", "stop"),
    dedupe_keys=("raceId", "driverId", "stop"),
    dedupe_order=("lap", "time", "duration", "milliseconds"),
    is_fact=True,
)
LAP_TIMES = Dataset(
    "lap_times", LAP_TIMES_SCHEMA, "csv", "lap_times",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    keys=("race_id", "driver_id", "lap"),
    dedupe_keys=("raceId", "driverId", "lap"),
    dedupe_order=("position", "time", "milliseconds"),
    is_fact=True,
)
QUALIFYING = Dataset(
    "qualifying", QUALIFYING_SCHEMA, "json", "qualifying", {"multiLine": "true"},
    renames={"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id"},
    keys=("race_id", "qualify_id"),
    dedupe_keys=("raceId", "qualifyId"),
    dedupe_order=("driverId", "constructorId", "number", "position", "q1", "q2", "q3"),
    is_fact=True,
)

DIMENSIONS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS)
FACTS = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
ALL = DIMENSIONS + FACTS
BY_NAME = {d.name: d for d in ALL}
