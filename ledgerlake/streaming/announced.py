"""Load exactly the files that storage notifications announce, each once.

Notifications repeat, come late, and may announce files without rows.  Each micro-batch
looks up the landings of the files it announces, leaves out those that an
earlier batch loaded, and writes rows and log entries under its own batch
id.  A restarted or replayed batch replaces only what it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.landing import CREATED
from ledgerlake.operators.projections import stamp_landing_date
from ledgerlake.schemas import PARTITION_COLUMN, TXN_COLUMNS
from ledgerlake.sources.files import scan_files
from ledgerlake.sources.workspace import checkpoint_root
from ledgerlake.streaming.sinks import BATCH, start, write_batch

_LOG = f"object_key string, announced_at timestamp_ntz, landed_at timestamp_ntz, row_count long, {BATCH} long"


def _of_files(landed: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of the given files.  A batch announces few names next to the rows, so the names go to the rows and no row moves."""
    return landed.join(F.broadcast(files), files.columns, "left_semi")


def load_announced_files(notices: DataFrame, landed: DataFrame, target: str, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start loading files of ``landed`` into ``target`` as the stream ``notices`` announces them.

    A notice of a new object finds its key's latest landing up to the notice's time.  A key is loaded at the
    first notice that finds rows, with all rows of that landing, and never again.  :func:`read_load_log` tells what was loaded.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        held = scan_files(spark, log, "parquet", _LOG).where((F.col(BATCH) < batch_id) & F.col("landed_at").isNotNull())
        announced = batch.where(F.col("event_name") == CREATED).select("object_key", "event_time").distinct()
        waiting = announced.join(held.select("object_key"), "object_key", "left_anti")
        landings = _of_files(landed, waiting.select(F.col("object_key").alias("source_file")).distinct()).groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("row_count"))
        found = (
            waiting.join(landings, (F.col("source_file") == F.col("object_key")) & (F.col("landed_at") <= F.col("event_time")))
            .groupBy("object_key", "event_time")
            .agg(F.max(F.struct("landed_at", "row_count")).alias("landing"))
            .groupBy("object_key")
            .agg(F.min(F.struct("event_time", "landing")).alias("first"))
            .select("object_key", "first.landing.*")
            .checkpoint()
        )
        chosen = found.select(F.col("object_key").alias("source_file"), "landed_at")
        rows = stamp_landing_date(_of_files(landed, chosen))
        write_batch(rows.select(*TXN_COLUMNS, "source_file", PARTITION_COLUMN), target, batch_id, by=[PARTITION_COLUMN])
        entries = announced.groupBy("object_key").agg(F.min("event_time").alias("announced_at")).join(found, "object_key", "left")
        write_batch(entries, log, batch_id)

    return start(notices, load, checkpoint, available_now=available_now)


def read_load_log(spark: SparkSession, log: str) -> DataFrame:
    """``(object_key, announced_at, landed_at, row_count, status)`` per announced file; status is ``loaded`` or ``no_rows``."""
    loaded = F.max("landed_at").isNotNull()  # one entry of a key has a landing at most
    return scan_files(spark, log, "parquet", _LOG).groupBy("object_key").agg(
        F.min("announced_at").alias("announced_at"),
        F.max("landed_at").alias("landed_at"),
        F.coalesce(F.max("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.when(loaded, "loaded").otherwise("no_rows").alias("status"),
    )
