"""Running per-archive counts of uploaded members, images with people and people, as a stream.

A stateful streaming aggregation keyed by archive: Spark keeps the per-archive counts in its state store
(checkpointed), so a restart resumes from the last committed batch and no member is counted twice. Each
batch writes the complete current table (overwrite), which is idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.images import MIN_CONFIDENCE, PERSON_CLASS
from quarry.session import scratch_dir, ship_package
from quarry.sources.tables import read_if_written, stream_path

UPLOAD_SCHEMA = ("archive_id bigint, uploaded_at timestamp, member string, is_dir boolean, content binary, "
                 "boxes array<struct<cls:int, conf:double, x1:double, y1:double, x2:double, y2:double>>")


def people_per_archive_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    ship_package(spark)
    out = out_dir or scratch_dir(spark, f"people_per_archive/{uuid.uuid4().hex}")
    table_path = f"{out}/counts"
    uploads = (spark.readStream.schema(UPLOAD_SCHEMA).parquet(stream_path(data_dir, "image_uploads")))
    kept = F.size(F.filter(F.coalesce("boxes", F.array()),
                           lambda b: (b["cls"] == PERSON_CLASS) & (b["conf"] > MIN_CONFIDENCE)))
    files = uploads.where(~F.col("is_dir")).select(
        "archive_id", F.when(F.col("boxes").isNull(), F.lit(0)).otherwise(kept).alias("_people"))
    counts = files.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count_if(F.col("_people") > 0).alias("n_images_with_people"),
        F.sum("_people").cast("bigint").alias("n_people"))
    # Archives whose members are all directories still get a row of zeros.
    all_archives = uploads.select("archive_id").groupBy("archive_id").agg(F.count(F.lit(1)).alias("_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    def write_ids(batch: DataFrame, batch_id: int) -> None:
        batch.select("archive_id").write.mode("overwrite").parquet(f"{out}/archives")

    for frame, sink, name in ((counts, write, "counts"), (all_archives, write_ids, "archives")):
        q = (frame.writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", f"{out}/_checkpoint/{name}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    ids = spark.read.parquet(f"{out}/archives")
    current = read_if_written(spark, table_path, "archive_id bigint, n_members bigint, n_images_with_people bigint, n_people bigint")
    if current is None:
        return ids.select("archive_id", *[F.lit(0).cast("bigint").alias(c) for c in
                                         ("n_members", "n_images_with_people", "n_people")])
    return ids.join(current, "archive_id", "left").select(
        "archive_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_members", "n_images_with_people", "n_people")])
