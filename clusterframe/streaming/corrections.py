"""A label table kept current from a stream of curator corrections.

Each micro-batch upserts its winning correction per reading into a log
folder named by the batch id (a replayed batch overwrites its own folder, so
the log holds every batch exactly once).  The table is read by merging the
stored labels with the latest correction per reading across the log; the
latest correction is the one with the greatest (updated_at, update_id), so
the result does not depend on the order or batching of the corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterframe.operators.quality import apply_label_updates, latest_updates
from clusterframe.sources.resumable import path_exists


class LabelTable:
    def __init__(self, spark: SparkSession, root: str, base_labels: DataFrame, key: str = "reading_id"):
        self.spark = spark
        self.root = root
        self.base = base_labels
        self.key = key

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: write this batch's winners to its log folder."""
        winners = latest_updates(batch, self.key)
        winners.write.mode("overwrite").parquet(f"{self.root}/log/batch={batch_id}")

    def table(self) -> DataFrame:
        """``key, species, last_update_id`` with every logged correction applied."""
        if path_exists(self.spark, f"{self.root}/log"):
            log = self.spark.read.parquet(f"{self.root}/log").drop("batch")
        else:
            log = self.spark.createDataFrame(
                [], f"{self.key} bigint, update_id bigint, updated_at timestamp, action string, species string"
            )
        return apply_label_updates(self.base, log, self.key)
