"""Jobs on incoming deliveries of the base extract: validation and the kept-current panel table.

``validate_base_panel`` splits every delivered row into accepted and
quarantined tables.  ``base_release_upsert`` applies deliveries in arrival
order to a persistent table in which the newest vintage of each
(region, month) wins, rewriting only the months a batch has rows of; each
applied batch is recorded in a log whose last record id marks how far the
deliveries were applied, so a stopped run resumes after the last recorded batch
and a re-applied batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import prepare
from tessera.operators.validate import check_base_rows
from tessera.plans.feeds import BASE_MEASURES, base_rows
from tessera.sources.feeds import read_feed
from tessera.sources.segments import SegmentTable
from tessera.sources.sinks import write_table
from tessera.streaming.versions import VersionLog
from tessera.workspace import cut_lineage, data_key, table_path

RELEASE_COLUMNS = ["region", "month", "record_id", "released_at", *BASE_MEASURES]
RELEASE_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("released_at", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in BASE_MEASURES],
    ]
)
DEFAULT_BATCHES = 4


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return table_path(spark, data_key(data_dir), name)


def validate_base_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: every base row with its first broken rule; accepted and quarantined rows written apart."""
    checked = cut_lineage(check_base_rows(read_feed(spark, data_dir, "base_panel"), read_feed(spark, data_dir, "area_codes")))
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), _out(spark, data_dir, "deliveries/accepted"))
    write_table(checked.where(F.col("reason").isNotNull()), _out(spark, data_dir, "deliveries/quarantine"))
    return checked


def merge_release(current: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """The table after applying ``delivery``: per (region, month) the latest release, ties to the greatest record id.

    Taking the greatest ``(released_at, record_id)`` is order-free and
    idempotent, so re-applying a delivery or applying deliveries in any
    grouping gives the same table.
    """
    rows = base_rows(delivery).select(*RELEASE_COLUMNS)  # normalised and dated, as stored rows are
    both = rows if current is None else current.select(*RELEASE_COLUMNS).unionByName(rows)
    merged = prepare.dedupe_latest(both, keys=["region", "month"], order_by=["released_at", "record_id"], values=RELEASE_COLUMNS)
    return merged.select(*RELEASE_COLUMNS)


def release_table(spark: SparkSession, root: str) -> SegmentTable:
    """The kept-current base table under ``root``, one folder a month."""
    return SegmentTable(spark, root, "month", RELEASE_SCHEMA, by_group=True)


def merge_months(table: SegmentTable, batch: int, before: int | None, delivery: DataFrame) -> None:
    """Merges ``delivery`` into the months it has rows of, as number ``batch``; ``before`` is the last applied one."""
    landed = cut_lineage(delivery)
    touched = base_rows(landed).select("month").distinct()
    stored = table.current(before).join(touched, "month", "left_semi")
    table.replace(batch, touched, merge_release(stored, landed))


def batch_bounds(base: DataFrame, n_batches: int) -> list[tuple[int, int]]:
    """Equal-width ``record_id`` ranges covering the delivery, in arrival order (inclusive bounds)."""
    lo, hi = base.agg(F.min("record_id"), F.max("record_id")).first()
    if lo is None:
        return []
    width = max(1, -(-(hi - lo + 1) // n_batches))
    return [(start, min(hi, start + width - 1)) for start in range(lo, hi + 1, width)]


def apply_deliveries(spark: SparkSession, base: DataFrame, target: str, n_batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Applies the rows of ``base`` not yet applied to the table at ``target``; returns the current table.

    Deliveries arrive in ``record_id`` order, so the batch log's last record id
    is a high-water mark: rows at or below it were applied before and are
    skipped, newer rows are split into up to ``n_batches`` record-id batches.
    Each batch writes the months it touches and then appends one row to the
    log.  A batch that was written but not logged is written again under the
    same number, so a stop at any point loses and doubles nothing.
    """
    log, table = VersionLog(spark, target), release_table(spark, target)
    done = log.entries()
    number = done[-1]["batch"] if done else None
    pending = base.where(F.col("record_id") > int(done[-1]["version"])) if done else base
    for first, last in batch_bounds(pending, n_batches):
        before, number = number, 0 if number is None else number + 1
        merge_months(table, number, before, pending.where(F.col("record_id").between(first, last)))
        log.record(number, str(last))
    return table.current(number)


def base_release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the kept-current base table after applying every delivery in arrival order."""
    base = read_feed(spark, data_dir, "base_panel")
    return apply_deliveries(spark, base, _out(spark, data_dir, "base_by_month"))
