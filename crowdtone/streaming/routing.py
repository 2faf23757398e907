"""Deduplicate an at-least-once feed to one record per post, routing late posts to a separate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtone.functions.clock import is_late
from crowdtone.operators.shaping import union_all
from crowdtone.sources.inputs import DataLocation
from crowdtone.sources.table import Table
from crowdtone.streaming.job import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    cache_batch,
    force_evaluation,
)

ROUTES = ("on_time", "late")


class DeliveryRouter(StreamJob):
    """Routes each post to ``on_time_posts`` or ``late_posts``.

    There is no watermark, because a redelivery must be detected no matter how late it arrives.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, data: DataLocation, output: str | None = None
    ):
        super().__init__(spark, data, output)
        self.routes = {
            route: self.change_log(f"{route}_posts", key=["post_id"])
            for route in ROUTES
        }

    @property
    def journal(self) -> Table:
        return self.routes[ROUTES[0]]

    def transform(self, stream: DataFrame) -> DataFrame:
        posts = stream.groupBy("post_id").agg(
            F.min_by("ts", "received_at").alias("ts"),
            F.min("received_at").alias("received_at"),
            F.count("*").alias("n_deliveries"),
        )
        return posts.withColumn("route", F.when(is_late(), "late").otherwise("on_time"))

    def process(self, batch: DataFrame, epoch: int) -> None:
        with cache_batch(batch):
            if self.journal.has_epoch(epoch):
                force_evaluation(batch)
            # Retract redelivered posts from both tables, since an earlier delivery can change a post's route.
            redelivered = (
                batch.filter("n_deliveries > 1").select("post_id") if epoch else None
            )
            for route, table in self.routes.items():
                table.record(
                    batch.filter(F.col("route") == route), epoch, withdrawn=redelivered
                )

    def result(self) -> DataFrame:
        return union_all(table.read() for table in self.routes.values())


def stream_route_deliveries(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one record per post with its delivery count, in separate tables for on-time and late posts."""
    return DeliveryRouter(spark, data, output).run(pace)
