"""Explicit schemas of the event and account tables.

Reading with a fixed schema keeps ingestion from guessing types and makes
the streaming readers (which require a schema) agree with the batch ones.
"""

from pyspark.sql import types as T

LOGINS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("time_stamp", T.TimestampNTZType()),
    T.StructField("visited", T.IntegerType()),
])

APP_USERS = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("creation_time", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("creation_source", T.StringType()),
    T.StructField("last_session_creation_time", T.LongType()),
    T.StructField("opted_in_to_mailing_list", T.IntegerType()),
    T.StructField("enabled_for_marketing_drip", T.IntegerType()),
    T.StructField("org_id", T.LongType()),
    T.StructField("invited_by_user_id", T.LongType()),
])

RIDERS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("last_trip_date", T.DateType()),
    T.StructField("avg_dist", T.DoubleType()),
    T.StructField("avg_rating_by_driver", T.DoubleType()),
    T.StructField("avg_rating_of_driver", T.DoubleType()),
    T.StructField("surge_pct", T.DoubleType()),
    T.StructField("avg_surge", T.DoubleType()),
    T.StructField("trips_in_first_30_days", T.IntegerType()),
    T.StructField("black_user", T.BooleanType()),
    T.StructField("weekday_pct", T.DoubleType()),
])
