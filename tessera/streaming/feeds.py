"""Monthly case rates, policy means and the base table kept current while the feeds land.

They read their feed as a file stream with the declared schema and update the
monthly table in ``foreachBatch``; the stream checkpoint and the table's
version log live together under the job's output folder.

* Case rates: a daily table keeps the latest report per (code, day), one
  folder a month.  Each batch is merged into the months it touches, and their
  rates are computed anew, so a revision that lands months later replaces the
  earlier count, repeats count once and no row is dropped for lateness.  Other
  months are neither read nor rewritten.
* Policy means: each batch adds its per-(region, month) sums and counts to
  the stored ones, so the means are exact over all rows of a month whatever
  the batching and arrival order.
* Base table: each batch is merged into the months it holds rows of; the newest
  release of a (region, month) wins.  Other months are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.codes import normalize_code
from tessera.functions.dates import month_start, parse_iso_date
from tessera.functions.maths import safe_div
from tessera.operators import prepare
from tessera.plans.delivery import merge_months, release_table
from tessera.plans.feeds import policy_rows
from tessera.sources.feeds import FEED_SCHEMAS, feed_path, read_feed
from tessera.sources.segments import SegmentTable
from tessera.sources.sinks import write_table
from tessera.streaming.versions import VersionLog
from tessera.workspace import cut_lineage, data_key, table_path

MONTHLY_KEYS = ["region", "month"]
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RATE_SCHEMA = T.StructType(
    [T.StructField("region", T.StringType()), T.StructField("month", T.DateType()), T.StructField("cases_per_100k", T.DoubleType())]
)


def _run(stream: DataFrame, apply, root: str) -> None:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def _file_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a glob pattern the path may name a single landed file as well as a
    # folder of delivered files (a plain file path is refused as a stream base).
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _case_reports(batch: DataFrame, area_codes: DataFrame) -> DataFrame:
    scope = area_codes.where("in_scope").select(F.col("code3").alias("code"), F.col("code2").alias("region"))
    rows = (
        batch.select(
            normalize_code("iso_code").alias("code"),
            parse_iso_date("date").alias("day"),
            "new_cases",
            "population",
            "loaded_at",
        )
        .where(F.col("day").isNotNull() & F.col("population").isNotNull())
        .join(scope, "code")
    )
    return rows.withColumn("month", month_start("day"))


def _latest_reports(rows: DataFrame) -> DataFrame:
    return prepare.dedupe_latest(
        rows,
        keys=["code", "day"],
        order_by=["loaded_at", "new_cases", "population"],
        values=["region", "month", "new_cases", "population", "loaded_at"],
    )


def _monthly_rates(latest: DataFrame) -> DataFrame:
    rate = safe_div("new_cases", "population") * F.lit(100000.0)
    return latest.groupBy(*MONTHLY_KEYS).agg(F.coalesce(F.sum(rate), F.lit(0.0)).alias("cases_per_100k"))


def case_rates_stream(spark: SparkSession, source: str, area_codes: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Runs the case-rate stream over everything landed at ``source``; returns the monthly table."""
    log = VersionLog(spark, root)
    daily = SegmentTable(spark, f"{root}/daily", "month", REPORT_SCHEMA, by_group=True)
    rates = SegmentTable(spark, f"{root}/monthly", "month", RATE_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = log.last_batch()
        if before is not None and batch_id <= before:
            return
        landed = cut_lineage(_latest_reports(_case_reports(batch, area_codes)))
        touched = landed.select("month").distinct()
        stored = daily.current(before).join(touched, "month", "left_semi")
        daily.replace(batch_id, touched, _latest_reports(stored.unionByName(landed)))
        rates.replace(batch_id, touched, _monthly_rates(daily.current(batch_id).join(touched, "month", "left_semi")))
        log.record(batch_id, f"{rates.root}/rows/_batch={batch_id}")

    _run(_file_stream(spark, source, FEED_SCHEMAS["case_reports"], max_files), apply, root)
    return rates.current(log.last_batch())


def policy_means_stream(spark: SparkSession, source: str, area_codes: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Runs the policy-mean stream over everything landed at ``source``; returns the monthly table."""
    log = VersionLog(spark, f"{root}/monthly_sums")
    schema = spark.read.parquet(source).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            return
        rows = policy_rows(batch, area_codes)
        partial = rows.groupBy(*MONTHLY_KEYS).agg(
            F.sum("index").alias("index_sum"), F.count("index").alias("index_count")
        )
        previous = log.latest(before=batch_id)
        sums = partial if previous is None else spark.read.parquet(previous).unionByName(partial)
        sums = sums.groupBy(*MONTHLY_KEYS).agg(
            F.sum("index_sum").alias("index_sum"), F.sum("index_count").cast("bigint").alias("index_count")
        )
        version = log.version_path(batch_id)
        write_table(sums, version, sort_within=MONTHLY_KEYS)
        log.record(batch_id, version)

    _run(_file_stream(spark, source, schema, max_files), apply, root)
    current = log.current()
    if current is None:
        return spark.createDataFrame([], "region string, month date, policy_stringency double")
    mean = F.when(F.col("index_count") > 0, F.col("index_sum") / F.col("index_count"))
    return current.select(*MONTHLY_KEYS, mean.alias("policy_stringency"))


def base_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Merges every delivery landed at ``source`` into the table at ``root``; returns the current table."""
    log, table = VersionLog(spark, root), release_table(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = log.last_batch()
        if before is not None and batch_id <= before:
            return
        merge_months(table, batch_id, before, batch)
        log.record(batch_id, f"{root}/rows/_batch={batch_id}")

    _run(_file_stream(spark, source, FEED_SCHEMAS["base_panel"], max_files), apply, root)
    return table.current(log.last_batch())


def stream_base_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the kept-current base table, maintained from the stream of deliveries."""
    return base_stream(spark, feed_path(data_dir, "base_panel"), table_path(spark, data_key(data_dir), "streams/base_panel"))


def stream_case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly case rates kept current from the landed case feed."""
    root = table_path(spark, data_key(data_dir), "streams/case_rates_by_month")
    return case_rates_stream(spark, feed_path(data_dir, "case_reports"), read_feed(spark, data_dir, "area_codes"), root)


def stream_policy_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly policy means kept current from the landed policy feed."""
    root = table_path(spark, data_key(data_dir), "streams/policy_means")
    return policy_means_stream(spark, feed_path(data_dir, "policy_daily"), read_feed(spark, data_dir, "area_codes"), root)
