"""Column layout of the yearly on-time files and the schemas derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 positional fields of a yearly on-time file, in file order.
LAYOUT = [
    "Year", "Month", "DayofMonth", "DayOfWeek",
    "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut",
    "Cancelled", "CancellationCode", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Delivery columns that accompany each record in a loaded table.
DELIVERY = ["source_file", "loaded_at"]

# Fields that stay text in the typed table; every other layout field is an integer.
TEXT_FIELDS = {"UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"}

# Natural key of a scheduled flight.
FLIGHT_KEY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum",
              "Origin", "Dest", "CRSDepTime"]

# Cause-of-delay fields, in layout order.
CAUSE_FIELDS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
                "LateAircraftDelay"]

# Clock-time fields written as hhmm.
CLOCK_FIELDS = ["DepTime", "CRSDepTime", "ArrTime", "CRSArrTime"]

# Tail numbers that name no aircraft.
UNKNOWN_TAILS = ["NA", "0", "UNKNOW", ""]

# Each taxi binding is two (airport key, taxi value) field pairs.
# INTENDED reads taxi-out at the origin and taxi-in at the destination.
INTENDED_TAXI = [("Origin", "TaxiOut"), ("Dest", "TaxiIn")]
# AS_WRITTEN is what a reader one field to the right of INTENDED gets:
# (Dest, Cancelled) and (Distance, TaxiOut).
AS_WRITTEN_TAXI = [("Dest", "Cancelled"), ("Distance", "TaxiOut")]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LAYOUT])

# Delivery times are wall-clock times without a zone.
RECORD_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

TYPED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in TEXT_FIELDS else T.IntegerType(), True)
     for c in LAYOUT]
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])


def timestamp_output(df):
    """``df`` with a zone-less ``loaded_at`` presented as a session-zone
    timestamp, the type the record outputs declare; the wall-clock value is
    kept. Internal comparisons keep the zone-less form."""
    from pyspark.sql import functions as F

    if "loaded_at" in df.columns and df.schema["loaded_at"].dataType == T.TimestampNTZType():
        return df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    return df
