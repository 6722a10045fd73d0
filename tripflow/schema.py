"""Column names and schemas of the raw records and the stored trip table."""

from pyspark.sql import types as T

# Raw columns the load needs, in load order.
RAW_PICKUP = "tpep_pickup_datetime"
RAW_DROPOFF = "tpep_dropoff_datetime"
NEEDED_RAW = [
    RAW_PICKUP,
    RAW_DROPOFF,
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
]
TIME_COLUMNS = [RAW_PICKUP, RAW_DROPOFF]
NUMERIC_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "total_amount"]
RENAMES = {RAW_PICKUP: "pickup_datetime", RAW_DROPOFF: "dropoff_datetime"}

# Stored columns without the id, in CSV order.
DATA_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
]
STORED_COLUMNS = ["id"] + DATA_COLUMNS

# Partition column of the stored table: the first day of the pickup month.
PARTITION_COLUMN = "pickup_month"

STORED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("pickup_datetime", T.TimestampNTZType(), True),
        T.StructField("dropoff_datetime", T.TimestampNTZType(), True),
        T.StructField("passenger_count", T.IntegerType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
    ]
)

# Headerless positional CSV transfer format: the stored columns without the id.
CSV_SCHEMA = T.StructType(STORED_SCHEMA.fields[1:])

# Raw delivery records as the load reads them: the six needed columns plus the
# record's position and delivery file.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("src_row", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField(RAW_PICKUP, T.TimestampNTZType(), True),
        T.StructField(RAW_DROPOFF, T.TimestampNTZType(), True),
        T.StructField("passenger_count", T.DoubleType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
    ]
)

# Timestamp text in the transfer format: microseconds kept, whole seconds accepted.
CSV_TIMESTAMP_WRITE = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_TIMESTAMP_READ = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
