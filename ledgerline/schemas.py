"""Record schemas and the fixed vocabularies of the two domains."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic that carries police calls for service.
CALL_TOPIC = "city.police.calls.v1"

# The fourteen fields of a call message, in message order. All are text except
# call_date_time, which is typed after parsing.
CALL_FIELDS = [
    "crime_id", "original_crime_type_name", "report_date", "call_date", "offense_date",
    "call_time", "call_date_time", "disposition", "address", "city", "state", "agency_id",
    "address_type", "common_location",
]

# Calls are parsed as text, then call_date_time is typed from this exact form.
CALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"
CALL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# The declared call schema as it arrives on the wire: every field as text.
CALL_WIRE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in CALL_FIELDS])

# The typed call schema after parsing.
CALL_SCHEMA = T.StructType([
    T.StructField(f, T.TimestampType() if f == "call_date_time" else T.StringType(), True)
    for f in CALL_FIELDS
])

# The three metro lines in the order their flags are tested when a stop is
# labelled with one line (first true flag wins).
FLAG_ORDER = ["red", "blue", "green"]

# The order in which the board lists lines.
BOARD_LINE_ORDER = ["blue", "green", "red"]

# Train statuses and weather statuses a producer may send.
TRAIN_STATUSES = ["in_service", "out_of_service", "broken_down"]
WEATHER_STATUSES = ["sunny", "partly_cloudy", "cloudy", "windy", "precipitation"]

# Platform directions.
DIRECTIONS = ["a", "b"]

# Display colour of each line, and the colour used for any other value.
LINE_COLOURS = {"blue": "#1E90FF", "red": "#DC143C", "green": "#32CD32"}
DEFAULT_COLOUR = "0xFFFFFF"

# Board header values before any weather reading arrives.
DEFAULT_TEMPERATURE = 70.0
DEFAULT_WEATHER = "sunny"

# A platform with no train shows this.
EMPTY_PLATFORM = "---"

# A missing train status is read as this.
DEFAULT_TRAIN_STATUS = "out_of_service"

# Topic routing rules of the board's dispatcher: first rule whose text the topic
# contains decides the kind of message.
TOPIC_RULES = [("metro.station.arrivals", "arrival"), (CALL_TOPIC, "call")]

# Pattern of the per-station arrival topics.
ARRIVAL_TOPIC_PATTERN = r"^metro\.station\.arrivals\..*$"

# Months of each season (1-based), as used by the demand and weather models.
WINTER_MONTHS = [1, 2, 3, 10, 11, 12]
SUMMER_MONTHS = [6, 7, 8]

# Constraints of the stop table: maximum text lengths in characters.
STOP_MAX_LENGTHS = {"direction_id": 1, "stop_name": 70, "station_name": 70,
                    "station_descriptive_name": 200}
STOP_COLUMNS = ["stop_id", "direction_id", "stop_name", "station_name",
                "station_descriptive_name", "station_id", "order", "red", "blue", "green"]
STOP_NULLABLE = ["order"]

# Fixed schemas of the landed tables.
STOPS_SCHEMA = T.StructType([
    T.StructField("stop_id", T.LongType()), T.StructField("direction_id", T.StringType()),
    T.StructField("stop_name", T.StringType()), T.StructField("station_name", T.StringType()),
    T.StructField("station_descriptive_name", T.StringType()),
    T.StructField("station_id", T.LongType()), T.StructField("order", T.IntegerType()),
    T.StructField("red", T.BooleanType()), T.StructField("blue", T.BooleanType()),
    T.StructField("green", T.BooleanType()),
])

RIDERSHIP_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("station_name", T.StringType()),
    T.StructField("month_beginning", T.StringType()),
    T.StructField("avg_weekday_rides", T.DoubleType()),
    T.StructField("avg_saturday_rides", T.DoubleType()),
    T.StructField("avg_sunday_holiday_rides", T.DoubleType()),
    T.StructField("month_total", T.LongType()),
])

CODES_SCHEMA = T.StructType([
    T.StructField("disposition_code", T.StringType()), T.StructField("description", T.StringType()),
])

CALL_FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()), T.StructField("value", T.StringType()),
])

ARRIVALS_SCHEMA = T.StructType([
    T.StructField("key_ms", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
    T.StructField("station_id", T.LongType()), T.StructField("train_id", T.StringType()),
    T.StructField("direction", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("train_status", T.StringType()), T.StructField("prev_station_id", T.LongType()),
    T.StructField("prev_direction", T.StringType()),
])

ENTRIES_SCHEMA = T.StructType([
    T.StructField("key_ms", T.LongType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()), T.StructField("line", T.StringType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("key_ms", T.LongType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("temperature", T.FloatType()),
    T.StructField("status", T.StringType()),
])

TABLE_SCHEMAS = {
    "stops": STOPS_SCHEMA,
    "ridership_monthly": RIDERSHIP_SCHEMA,
    "disposition_codes": CODES_SCHEMA,
    "call_feed": CALL_FEED_SCHEMA,
    "arrivals": ARRIVALS_SCHEMA,
    "turnstile_entries": ENTRIES_SCHEMA,
    "weather_readings": WEATHER_SCHEMA,
}

# Keys that identify one message in each landed log; rows equal on the key are copies.
MESSAGE_KEYS = {
    "call_feed": ["msg_id"],
    "arrivals": ["topic", "kafka_partition", "log_offset"],
    "turnstile_entries": ["kafka_partition", "log_offset"],
    "weather_readings": ["kafka_partition", "log_offset"],
}

# Total order of messages in a log whose producer clock may tie.
MESSAGE_ORDER = ["key_ms", "kafka_partition", "log_offset"]
