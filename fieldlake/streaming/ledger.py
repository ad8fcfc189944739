"""What each trigger of a streaming ingest accepted, and how far it had come.

The ledger has a row for every trigger, also for one that found no new file.
Two small tables hold it: the triggers with any facts about them, and the batches that
each micro-batch accepted. Both are written under their own number, so a trigger or
micro-batch that runs again after a stop leaves them as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.schema import BATCH
from fieldlake.session import configure
from fieldlake.sinks.parquet import exists

TRIGGERS = "trigger_no bigint, run_id bigint, started_at timestamp, batch_mark string"
ACCEPTED = f"trigger_no bigint, {BATCH} string"


class TriggerLedger:
    """The ledger stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.trigger_no = configure(spark), path, 0

    def open(self, trigger_no: int, facts: dict) -> None:
        """Begin a trigger: micro-batches recorded from now on belong to it.

        ``facts`` may tell ``run_id``, ``started_at`` and ``batch_mark``, the mark of a batch ingest that
        runs beside the stream.
        """
        self.trigger_no = trigger_no
        row = {"run_id": None, "started_at": None, "batch_mark": None, **facts, "trigger_no": trigger_no}
        table = self.spark.createDataFrame([row], TRIGGERS)
        table.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/triggers/{trigger_no}")

    def record(self, epoch_id: int, batches: DataFrame) -> None:
        """Note the accepted ``batches`` of a micro-batch with the trigger that took it first."""
        path = f"{self.path}/accepted/{epoch_id}"
        if not exists(self.spark, f"{path}/_SUCCESS"):
            rows = batches.select(F.lit(self.trigger_no).cast("bigint").alias("trigger_no"), BATCH)
            rows.write.mode("overwrite").parquet(path)

    def _read(self, name: str, schema: str) -> DataFrame:
        if not exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}/*")

    def report(self) -> DataFrame:
        """``trigger_no, run_id, started_at, batch_mark, accepted, stream_mark``.

        ``stream_mark`` is the greatest batch id accepted up to a trigger, compared as text, and
        null before the first. It never falls, although late files may be accepted after it.
        """
        counts = self._read("accepted", ACCEPTED).groupBy("trigger_no").agg(
            F.count("*").alias("accepted"), F.max(BATCH).alias("greatest")
        )
        # One row per trigger, so that a single task can put them in order.
        so_far = Window.orderBy("trigger_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            self._read("triggers", TRIGGERS)
            .join(counts, "trigger_no", "left")
            .withColumn("accepted", F.coalesce("accepted", F.lit(0)))
            .withColumn("stream_mark", F.max("greatest").over(so_far))
            .drop("greatest")
        )
