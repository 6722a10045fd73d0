"""The stored report summary: made once from the stored trips, then kept up with each delivery.

A refresh reads only the delivery and the summary itself. Its new rows and the list of deliveries
that they hold are published together, in one step, so a delivery counts once: after a stop nothing
of it is visible and it can be applied again, and after it was published it is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.clean import clean_trips
from tripflow.operators.summary import merge, summarise
from tripflow.plans.load import file_contents
from tripflow.sources.versions import current_folder, new_version

DELIVERIES = "source_file string, contents string"


class ChangedDeliveryError(RuntimeError):
    """A delivery file that the summary already counts came again with other records."""


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary at ``path`` as last published."""
    return spark.read.parquet(f"{current_folder(spark, path)}/summary")


def _publish(summary: DataFrame, deliveries: dict[str, str], path: str) -> None:
    spark = summary.sparkSession
    listed = spark.createDataFrame(sorted(deliveries.items()), DELIVERIES)
    with new_version(spark, path) as folder:
        summary.write.parquet(f"{folder}/summary")
        listed.coalesce(1).write.parquet(f"{folder}/deliveries")


def create_summary(trips: DataFrame, path: str) -> None:
    """Summarise the stored ``trips`` at ``path``, in place of any earlier summary there."""
    _publish(summarise(trips), {}, path)


def refresh_summary(raw: DataFrame, path: str) -> DataFrame:
    """Add the clean records of ``raw`` to the summary at ``path`` and return it.

    Delivery files that it counts already are skipped. If one of them has other records now, it raises
    ChangedDeliveryError and changes nothing, as single trips can't be taken out of a summary.
    """
    spark = raw.sparkSession
    counted = spark.read.schema(DELIVERIES).parquet(f"{current_folder(spark, path)}/deliveries")
    known, given = {r["source_file"]: r["contents"] for r in counted.collect()}, file_contents(raw)
    changed = sorted(f for f in given if f in known and known[f] != given[f])
    if changed:
        raise ChangedDeliveryError(f"already counted with other records: {', '.join(changed[:5])}; create the summary anew")
    new = {f: c for f, c in given.items() if f not in known}
    if new:
        files = spark.createDataFrame([(f,) for f in new], "new_file string")
        # The few names go to the records: by name, all records of a file would meet in one task.
        batch = raw.join(F.broadcast(files), F.col("source_file").eqNullSafe(F.col("new_file")), "left_semi")
        _publish(merge(read_summary(spark, path), summarise(clean_trips(batch))), known | new, path)
    return read_summary(spark, path)
