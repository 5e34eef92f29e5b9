"""Declared schemas and readers for the landing feeds.

Schemas are fixed, never inferred. A landing CSV binds by position; unparsable values become
null. Every feed row carries its landing day (``landed_on``), its landing file
(``file_name``) and its arrival order (``seq``), which is what "last row wins" means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING_COLUMNS = [
    T.StructField("landed_on", T.DateType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("seq", T.LongType()),
]

# Columns of each feed as the landing CSV carries them, in file order.
EMP_CSV = T.StructType([
    T.StructField("emp_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("emp_id", T.LongType()),
])
TIMEFRAME_CSV = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("designation", T.StringType()),
    T.StructField("start_date", T.LongType()),
    T.StructField("end_date", T.DoubleType()),
    T.StructField("salary", T.IntegerType()),
])
QUOTA_CSV = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("leave_quota", T.IntegerType()),
    T.StructField("quota_year", T.IntegerType()),
])
HOLIDAY_CSV = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("holiday_date", T.DateType()),
])
LEAVE_CSV = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("leave_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

FEED_CSV_SCHEMAS = {
    "emp": EMP_CSV,
    "timeframe": TIMEFRAME_CSV,
    "quota": QUOTA_CSV,
    "holiday": HOLIDAY_CSV,
    "leave": LEAVE_CSV,
}

# Feed tables: the CSV columns plus the landing columns.
FEED_TABLES = {f"{name}_feed": T.StructType(list(schema.fields) + LANDING_COLUMNS)
               for name, schema in FEED_CSV_SCHEMAS.items()}

MESSAGE_FEED = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
])

WORD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("script_name", T.StringType()),
    T.StructField("execution_timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("script_type", T.StringType()),
    T.StructField("file_processed", T.StringType()),
    T.StructField("details", T.StringType()),
])

TABLE_SCHEMAS = dict(FEED_TABLES, message_feed=MESSAGE_FEED, message_replay=MESSAGE_FEED, word_lines=WORD_LINES, run_log=RUN_LOG)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table below ``root`` with its declared schema.

    Selecting the declared columns by name keeps the scan's ReadSchema to what the schema
    names, and casts guard against a writer that widened or narrowed a type.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_landing(rows: DataFrame) -> DataFrame:
    """Add ``landed_on``, ``file_name`` and ``arrival`` to rows of a file scan.

    ``landed_on`` is the day folder of the file (``.../<yyyy-mm-dd>/<file>.csv``). ``arrival``
    orders files: by landing day (15 bits), then by when the file was written (17 bits: to
    the second on that day, to the hour for files that come later), then by the place of the scanned block in its file (31 bits).
    """
    day = F.to_date(F.nullif(F.regexp_extract("_metadata.file_path", r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1),
                             F.lit("")))
    written = F.unix_seconds("_metadata.file_modification_time")
    late = F.greatest(F.lit(0), written - F.unix_date(day).cast("long") * 86400)
    since = F.least(F.when(late < 86400, late).otherwise(86400 + F.floor((late - 86400) / 3600)),
                    F.lit((1 << 17) - 1))
    return rows.select(
        "*", day.alias("landed_on"), F.col("_metadata.file_path").alias("file_name"),
        (F.unix_date(day).cast("long") * F.lit(1 << 48) + since * F.lit(1 << 31)
         + F.col("_metadata.file_block_start")).alias("arrival"))


def with_seq(landed: DataFrame) -> DataFrame:
    """Turn ``arrival`` into ``seq``, the arrival order of single rows.

    A row's number within its block never exceeds the bytes before it there, so adding it to the
    block's place keeps the rows of a file in order, however many partitions read it.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return landed.withColumn("seq", F.col("arrival") + row).drop("arrival")


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read landing CSV files of one feed with the declared schema (header, by position).

    ``seq`` is the arrival order: later days, then later files of a day, then later rows.
    """
    rows = (spark.read.schema(FEED_CSV_SCHEMAS[feed]).option("header", True)
            .option("mode", "PERMISSIVE").csv(path))
    return with_seq(with_landing(rows))


def read_word_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the word-list files in a folder, as the stored ``word_lines`` table has them.

    Lines are numbered from 1 within their file, which one task reads whole; a word list is
    bounded by its language, not by the messages. Blank lines hold no words and are left out. A
    file may also be a folder ``file_name=<name>``, as Spark writes it.
    """
    name = F.coalesce(F.nullif(F.regexp_extract("_metadata.file_path", "/file_name=([^/]+)/", 1), F.lit("")),
                      F.col("_metadata.file_name"))
    files = spark.read.text(path, wholetext=True).select(name.alias("file_name"), "value")
    lines = files.select("file_name", F.posexplode(F.split("value", "\r?\n")).alias("at", "line"))
    return lines.where(F.trim("line") != "").select("file_name", (F.col("at") + 1).alias("line_no"), "line")
