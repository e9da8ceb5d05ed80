"""Structured Streaming versions of the journal jobs.

Every job reads a streaming DataFrame (typed journal rows, or raw lines for
intake), keeps its state in Spark's checkpointed state store and publishes
each micro-batch with `foreachBatch` into `<out>/epoch=NNNNNNNNNNNN/`:

- a batch is written under a hidden staging name and renamed into place,
  so readers never see half a batch;
- a batch whose folder already exists is skipped, so a batch replayed after
  a stop (same epoch id, same rows) is written exactly once.

With the checkpoint this gives output without loss or duplicates across
stops and restarts. Readers resolve the log with `latest_per_key` (state
tables) or read it whole (append-only outputs).

For a real deployment use the RocksDB state store provider
(`spark.sql.streaming.stateStore.providerClass`) so large state spills to
local disk and is checkpointed incrementally.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.functions.rows import row_digest
from tidemark.operators.versions import plan_catalog
from tidemark.plans.intake import split_lines
from tidemark.schemas import JOURNAL_FIELDS, PAYLOAD_FIELDS, SNAPSHOT_FIELDS, SNAPSHOT_FILE_SCHEMA, VERSION_ORDER
from tidemark.session import Files

EPOCH_DIGITS = 12
FOLD_EVERY = 16


def epoch_publisher(root: str, write: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function publishing each epoch once under `root`."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        files = Files(spark, root)
        target = f"{root}/epoch={epoch_id:0{EPOCH_DIGITS}d}"
        if files.exists(target):
            return
        staging = f"{root}/_staging/epoch={epoch_id:0{EPOCH_DIGITS}d}-{uuid.uuid4().hex[:12]}"
        write(batch, staging)
        if not files.exists(staging):
            files.mkdirs(staging)
        files.rename(staging, target)

    return publish


def _parquet(batch: DataFrame, path: str) -> None:
    batch.write.mode("errorifexists").parquet(path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from `checkpoint`)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All published epochs of a log, with their `epoch` number."""
    files = Files(spark, root)
    if not any(d.startswith("epoch=") for d in files.list_dirs(root)):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("epoch", T.LongType())]))
    return spark.read.schema(schema).parquet(root)


def read_newest_rows(spark: SparkSession, root: str, schema: T.StructType, only: str = "true") -> DataFrame:
    """The newest row per id of a log, by date, arrival and line, over the rows that fit `only`.

    Reading starts from the last compaction, so its cost follows the number of ids.
    """
    folded = [name for name in Files(spark, root).list_dirs(f"{root}/_folded") if name.startswith("epoch=")]
    log = read_log(spark, root, schema).where(only)
    if folded:
        earlier = spark.read.schema(log.drop("epoch").schema).parquet(f"{root}/_folded/{folded[-1]}")
        log = log.where(F.col("epoch") > int(folded[-1].removeprefix("epoch="))).drop("epoch").unionByName(earlier)
    order = Window.partitionBy("id").orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    return log.withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r", "epoch")


def folding(
    publish: Callable[[DataFrame, int], None], root: str, schema: T.StructType, only: str = "true"
) -> Callable[[DataFrame, int], None]:
    """`publish` that also writes down the newest rows per id once in every FOLD_EVERY epochs."""

    def publish_and_fold(batch: DataFrame, epoch_id: int) -> None:
        publish(batch, epoch_id)
        if epoch_id % FOLD_EVERY == FOLD_EVERY - 1:
            newest = read_newest_rows(batch.sparkSession, root, schema, only)
            epoch_publisher(f"{root}/_folded", _parquet)(newest, epoch_id)

    return publish_and_fold


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The value of each key from its newest epoch."""
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "epoch")


_STATE_SCHEMA = T.StructType(
    SNAPSHOT_FILE_SCHEMA.fields
    + [
        T.StructField("date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
    ]
)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def arrival_day() -> Column:
    """The UTC day on which a line arrived."""
    return F.expr("date_from_unix_date(cast(floor(unix_micros(loaded_at) / 86400000000) as int))")


def dedup_stream(source: DataFrame, out: str, checkpoint: str) -> None:
    """Pass one copy of each journal line; later copies are dropped.

    Copies agree on (date, loaded_at, line_no), and so on the arrival day by
    which the log is partitioned. Each batch is compared with the published
    lines of its own arrival days, however long ago those were, so a late
    line is never taken for a repeat and no state has to expire.
    """
    spark = source.sparkSession
    schema = T.StructType(source.schema.fields + [T.StructField("arrival_day", T.DateType())])

    def write(batch: DataFrame, path: str) -> None:
        rows = batch.withColumn("arrival_day", arrival_day()).dropDuplicates(VERSION_ORDER)
        days = [r[0] for r in batch.select(arrival_day()).distinct().collect()]
        known = read_log(spark, out, schema).where(F.col("arrival_day").isin(days)).select(*VERSION_ORDER)
        rows.join(known, VERSION_ORDER, "left_anti").write.partitionBy("arrival_day").parquet(path)

    run_until_caught_up(source.writeStream.foreachBatch(epoch_publisher(out, write)), checkpoint)


def read_deduplicated(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The lines passed by `dedup_stream`; `schema` is that of its source."""
    schema = T.StructType(schema.fields + [T.StructField("arrival_day", T.DateType())])
    return read_log(spark, out, schema).drop("epoch", "arrival_day")


def day_counts_stream(source: DataFrame, out: str, checkpoint: str) -> None:
    """Running rows and distinct customers per journal day, late lines included.

    Two stateful queries over the same source: a count per day, and a
    de-duplication of (date, id) followed by a count per day. Both emit only
    the days updated in each batch.
    """
    rows = source.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    ids = source.where(F.col("id").isNotNull()).dropDuplicates(["date", "id"]).groupBy("date").agg(
        F.count(F.lit(1)).alias("distinct_ids")
    )
    run_until_caught_up(
        rows.writeStream.outputMode("update").foreachBatch(epoch_publisher(f"{out}/rows", _parquet)),
        f"{checkpoint}/rows",
    )
    run_until_caught_up(
        ids.writeStream.outputMode("update").foreachBatch(epoch_publisher(f"{out}/ids", _parquet)),
        f"{checkpoint}/ids",
    )


def read_day_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = latest_per_key(read_log(spark, f"{out}/rows", T.StructType.fromDDL("date date, rows bigint")), ["date"])
    ids = latest_per_key(
        read_log(spark, f"{out}/ids", T.StructType.fromDDL("date date, distinct_ids bigint")), ["date"]
    )
    return rows.join(ids, "date", "left").select(
        "date", "rows", F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids")
    )


MICROS_PER_HOUR = 3_600_000_000


def too_late(days: int = 7):
    """loaded_at more than `days` after the end of the journal day (UTC)."""
    end_of_day = (F.unix_date("date") + 1) * F.lit(86_400_000_000)
    return F.unix_micros("loaded_at") - end_of_day > F.lit(days * 86_400_000_000)


def route_late_stream(source: DataFrame, main: str, side: str, checkpoint: str, days: int = 7) -> None:
    """Send lines arriving more than `days` after their day ended to `side`.

    Stateless; every batch is split in two, each half published once.
    """
    late = too_late(days)
    hours = F.floor(
        (F.unix_micros("loaded_at") - (F.unix_date("date") + 1) * F.lit(86_400_000_000)) / F.lit(MICROS_PER_HOUR)
    ).cast("long")

    def split(batch: DataFrame, epoch_id: int) -> None:
        epoch_publisher(side, _parquet)(
            batch.where(late).select("date", "loaded_at", "line_no", "id", hours.alias("lag_hours")), epoch_id
        )
        epoch_publisher(main, _parquet)(batch.where(~late), epoch_id)

    run_until_caught_up(source.writeStream.foreachBatch(split), checkpoint)


def quarantine_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse raw lines as they arrive: good rows and quarantined bad lines.

    Each batch goes through the same single-pass split as the batch intake,
    into `<out>/epoch=N/outcome=good|bad/date=D/`.
    """

    def write(batch: DataFrame, path: str) -> None:
        split_lines(batch, path)

    run_until_caught_up(lines.writeStream.foreachBatch(epoch_publisher(out, write)), checkpoint)


def snapshot_stream(source: DataFrame, catalog: DataFrame, out: str, checkpoint: str) -> None:
    """Maintain the current state while journal lines stream in, in any order.

    Valid rows (exact catalog plan) feed a streaming aggregation that keeps,
    per id, the newest row by (date, loaded_at, line_no); a late row older
    than the held one changes nothing. The aggregation combines map-side
    before its shuffle, so a hot customer costs one row per task per batch.
    Each batch publishes the ids it changed, with their plan attributes; every few
    batches the whole state is written down, so that readers need not go further back.
    """
    cat = plan_catalog(catalog)
    valid = source.join(cat.select("subscription"), "subscription", "left_semi")
    order = F.struct(*VERSION_ORDER)
    state = valid.groupBy("id").agg(
        F.max_by(F.struct(*JOURNAL_FIELDS, *VERSION_ORDER), order).alias("row")
    ).select("row.*")

    def write(batch: DataFrame, path: str) -> None:
        batch.join(cat, "subscription").select(*SNAPSHOT_FIELDS, *VERSION_ORDER).write.mode(
            "errorifexists"
        ).parquet(path)

    publish = folding(epoch_publisher(out, write), out, _STATE_SCHEMA)
    run_until_caught_up(state.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def read_stream_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The state table: each id's newest published row."""
    return read_newest_rows(spark, out, _STATE_SCHEMA)


_CHANGE_LOG_SCHEMA = (
    "id bigint, date date, loaded_at timestamp, line_no bigint, payload bigint, change string, record string, arrival_day date"
)


def change_feed_stream(source: DataFrame, catalog: DataFrame, out: str, checkpoint: str) -> None:
    """Emit, for each valid line as it arrives, how it changed its customer.

    Valid lines have a non-null id and an exact catalog plan. In order of
    arrival, each is a `repeat` (a copy of any earlier line), an `insert` (the
    customer's first), `stale` (older than the newest before it), `no_change`
    (newer, same payload) or an `update`. `read_change_feed` reads the result.

    The log holds the feed by arrival day, which is where copies of a line
    are looked for, and each batch's newest row per customer, with a hash of the
    payload, which is enough to tell whether it changed. The newest row
    before a line is the greatest of the stored one, that of the batch's
    earlier hours and that of its own hour, so a customer's lines of one
    batch spread over as many tasks as there are hours.
    """
    spark = source.sparkSession
    cat = plan_catalog(catalog)
    schema = T.StructType.fromDDL(_CHANGE_LOG_SCHEMA)
    line = F.struct(*VERSION_ORDER, "payload")

    def write(batch: DataFrame, path: str) -> None:
        valid = batch.where(F.col("id").isNotNull()).join(cat.select("subscription"), "subscription", "left_semi")
        rows = valid.select("id", *VERSION_ORDER, row_digest(PAYLOAD_FIELDS).alias("payload")).checkpoint()
        days = [r[0] for r in rows.select(arrival_day()).distinct().collect()]
        log = read_log(spark, out, schema)
        known = (
            log.where((F.col("record") == "feed") & F.col("arrival_day").isin(days))
            .select(*VERSION_ORDER)
            .distinct()
            .withColumn("_known", F.lit(True))
        )
        copies = Window.partitionBy(*VERSION_ORDER).orderBy("id")
        rows = (
            rows.withColumn("_copy", F.row_number().over(copies) > 1)
            .join(known, VERSION_ORDER, "left")
            .withColumn("_repeat", F.col("_copy") | F.col("_known").isNotNull())
            .withColumn("_hour", F.date_trunc("hour", "loaded_at"))
        )
        held = read_newest_rows(spark, out, schema, "record = 'held'").select("id", line.alias("_held"))
        hours = rows.groupBy("id", "_hour").agg(F.max(line).alias("_newest"))
        earlier = Window.partitionBy("id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
        hours = hours.withColumn("_before", F.max("_newest").over(earlier)).join(held, "id", "left")
        hours = hours.select("id", "_hour", F.greatest("_held", "_before").alias("_before"))
        within = Window.partitionBy("id", "_hour").orderBy("loaded_at", "date", "line_no", "_repeat")
        before = F.greatest("_before", F.max(line).over(within.rowsBetween(Window.unboundedPreceding, -1)))
        judged = rows.join(hours, ["id", "_hour"]).withColumn("_last", before)

        change = (
            F.when(F.col("_repeat"), "repeat")
            .when(F.col("_last").isNull(), "insert")
            .when(line < F.col("_last"), "stale")
            .when(F.col("payload") == F.col("_last.payload"), "no_change")
            .otherwise("update")
        )
        feed = judged.select(
            "id", *VERSION_ORDER, F.lit(None).cast("long").alias("payload"), change.alias("change"),
            F.lit("feed").alias("record"), arrival_day().alias("arrival_day"),
        )
        newest = rows.groupBy("id").agg(F.max(line).alias("line")).select(
            "id", "line.*", F.lit(None).cast("string"), F.lit("held"), F.lit(None).cast("date")
        )
        feed.union(newest).write.partitionBy("record", "arrival_day").parquet(path)

    publish = folding(epoch_publisher(out, write), out, schema, "record = 'held'")
    run_until_caught_up(source.writeStream.foreachBatch(publish), checkpoint)


def read_change_feed(spark: SparkSession, out: str) -> DataFrame:
    """date, loaded_at, line_no, id and change of every valid line."""
    log = read_log(spark, out, T.StructType.fromDDL(_CHANGE_LOG_SCHEMA))
    return log.where("record = 'feed'").select(*VERSION_ORDER, "id", "change")


def journal_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 8) -> DataFrame:
    """Stream Parquet files from a landing folder, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )
