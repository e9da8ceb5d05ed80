"""Fixed schemas of the journal, the plan catalog and the snapshots.

Schemas are always applied on read, never inferred, so a malformed file can
not change a column's type.
"""

from pyspark.sql import types as T

# The eight fields of a journal line, in their stored order.
JOURNAL_FIELDS = [
    "id",
    "active",
    "subscription",
    "customer_first_name",
    "customer_last_name",
    "cost",
    "start_date",
    "end_date",
]

# Payload fields compared when deciding whether two versions of a customer
# differ (everything except the key).
PAYLOAD_FIELDS = JOURNAL_FIELDS[1:]

# Plan attributes copied from the catalog into an enriched row.
PLAN_FIELDS = ["numberOfChannels", "extras"]

# Columns of a snapshot row, without its date label.
SNAPSHOT_FIELDS = JOURNAL_FIELDS + PLAN_FIELDS

# The ordering that decides which of a customer's rows is newest: later
# journal day, then later arrival, then later line.
VERSION_ORDER = ["date", "loaded_at", "line_no"]

EXTRAS_TYPE = T.MapType(T.StringType(), T.StringType(), valueContainsNull=True)

JOURNAL_FILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("active", T.BooleanType(), True),
        T.StructField("subscription", T.StringType(), True),
        T.StructField("customer_first_name", T.StringType(), True),
        T.StructField("customer_last_name", T.StringType(), True),
        T.StructField("cost", T.LongType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
    ]
)

# A journal directory as read: the file fields plus `date` from the
# `date=YYYY-MM-DD` directory name.
JOURNAL_SCHEMA = T.StructType(
    JOURNAL_FILE_SCHEMA.fields + [T.StructField("date", T.DateType(), True)]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("subscription", T.StringType(), False),
        T.StructField("numberOfChannels", T.LongType(), False),
        T.StructField("extras", EXTRAS_TYPE, True),
    ]
)

SNAPSHOT_FILE_SCHEMA = T.StructType(
    JOURNAL_FILE_SCHEMA.fields
    + [
        T.StructField("numberOfChannels", T.LongType(), True),
        T.StructField("extras", EXTRAS_TYPE, True),
    ]
)

# A snapshot store as read: file columns plus `date` from the directory name.
SNAPSHOT_SCHEMA = T.StructType(
    SNAPSHOT_FILE_SCHEMA.fields + [T.StructField("date", T.DateType(), True)]
)
