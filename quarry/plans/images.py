"""Image uploads: list archive members, filter logged person detections, annotate them, and pack the
images that show people into one output archive per upload.

Detection filtering and annotation are JVM array expressions (``posexplode`` of the box list, filters,
casts). Packing goes through the ``zip_archives`` data source: each task writes its archives one after another to
the shared storage of ``spark.checkpoint.dir``, and the written archives are read back to verify their member lists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import format_two_decimals_half_even
from quarry.session import checkpointed, scratch_dir
from quarry.sources.archives import write_zip_archives, zip_member_lists
from quarry.sources.tables import read_table

PERSON_CLASS = 0
MIN_CONFIDENCE = 0.5
CAPTION_LABEL = "person"
CAPTION_OFFSET = 5


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_uploads")


def members_df(uploads: DataFrame) -> DataFrame:
    return uploads.where(~F.col("is_dir")).select(
        "archive_id", "member", F.octet_length("content").cast("bigint").alias("n_bytes"))


def person_boxes_df(uploads: DataFrame, cls: int = PERSON_CLASS, min_conf: float = MIN_CONFIDENCE) -> DataFrame:
    """One row per kept box: class ``cls`` with confidence strictly above ``min_conf``."""
    files = uploads.where(~F.col("is_dir") & F.col("boxes").isNotNull())
    boxes = files.select("archive_id", "member", F.posexplode("boxes").alias("box_index", "b"))
    return (boxes.where((F.col("b.cls") == cls) & (F.col("b.conf") > min_conf))
            .select("archive_id", "member", F.col("box_index").cast("int"), F.col("b.conf").alias("conf"),
                    F.col("b.x1").alias("x1"), F.col("b.y1").alias("y1"), F.col("b.x2").alias("x2"),
                    F.col("b.y2").alias("y2")))


def images_with_people_df(uploads: DataFrame) -> DataFrame:
    return (person_boxes_df(uploads).groupBy("archive_id", "member")
            .agg(F.count(F.lit(1)).alias("n_people")))


def annotations_df(uploads: DataFrame) -> DataFrame:
    boxes = person_boxes_df(uploads)
    left, top = F.col("x1").cast("int"), F.col("y1").cast("int")
    return boxes.select(
        "archive_id", "member", "box_index", left.alias("left"), top.alias("top"),
        F.col("x2").cast("int").alias("right"), F.col("y2").cast("int").alias("bottom"),
        F.concat(F.lit(CAPTION_LABEL + " "), format_two_decimals_half_even(F.col("conf"))).alias("caption"),
        left.alias("label_x"), (top - CAPTION_OFFSET).alias("label_y"))


def upload_errors_df(uploads: DataFrame) -> DataFrame:
    """Members that could not be decoded (no detector output): recorded instead of failing the upload."""
    return (uploads.where(~F.col("is_dir") & F.col("boxes").isNull())
            .select("archive_id", "member", F.lit("not a decodable image").alias("error")))


# ------------------------------------------------------------------------------------------ packing
def pack_archives(members: DataFrame, archive_ids: DataFrame, out_dir: str) -> DataFrame:
    """Write one ZIP per archive id under ``out_dir`` holding its (member, content) rows under their original names;
    archives without members get an empty ZIP. Returns (archive_id, n_members), read back from the written files, and
    fails if a file does not list exactly its members."""
    name = F.concat(F.lit("archive_"), F.col("archive_id").cast("string"), F.lit(".zip")).alias("archive")
    named = archive_ids.select("archive_id", name)
    write_zip_archives(members.select(name, "member", "content"), named, out_dir)

    def summed(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.groupBy("archive").agg(F.count("member").alias(f"n{suffix}"),
                                           F.sum(F.xxhash64("member").cast("decimal(38,0)") * F.col("member").isNotNull().cast("int")).alias(f"names{suffix}"))

    written = checkpointed(named.join(summed(zip_member_lists(named, out_dir), ""), "archive"))
    differs = (written.join(summed(members.select(name, "member"), "_sent"), "archive", "left")
               .where((F.col("n") != F.coalesce("n_sent", F.lit(0))) | (F.col("names") != F.coalesce("names_sent", F.lit(0)))))
    wrong = differs.select("archive").limit(5).collect()
    if wrong:
        raise RuntimeError(f"archives that do not list the members written to them: {', '.join(r[0] for r in wrong)}")
    return written.select("archive_id", F.col("n").alias("n_members"))


def manifest_df(uploads: DataFrame) -> DataFrame:
    return images_with_people_df(uploads)


def _output_dir(spark: SparkSession) -> str:
    return scratch_dir(spark, f"result_archives/{uuid.uuid4().hex}")


# ------------------------------------------------------------------------------------------------ jobs
def list_image_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return members_df(read_uploads(spark, data_dir))


def person_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_boxes_df(read_uploads(spark, data_dir))


def images_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return images_with_people_df(read_uploads(spark, data_dir))


def detection_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotations_df(read_uploads(spark, data_dir))


def pack_result_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    uploads = read_uploads(spark, data_dir)
    manifest = manifest_df(uploads)
    members = (manifest.join(uploads.select("archive_id", "member", "content"), ["archive_id", "member"])
               .select("archive_id", "member", "content"))
    return pack_archives(members, uploads.select("archive_id").distinct(), out_dir or _output_dir(spark))


def detect_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole upload job: skip directories, record undecodable members, keep images with a confident
    person, write each upload's output archive and, beside the archives, a table of annotations; return the
    manifest of output members."""
    uploads = read_uploads(spark, data_dir)
    manifest = manifest_df(uploads)
    target = out_dir or _output_dir(spark)
    images = manifest.join(uploads.select("archive_id", "member", "content"), ["archive_id", "member"])
    pack_archives(images.select("archive_id", "member", "content"), uploads.select("archive_id").distinct(), target)
    annotations_df(uploads).write.mode("overwrite").parquet(f"{target}/annotations")
    upload_errors_df(uploads).write.mode("overwrite").parquet(f"{target}/errors")
    return manifest.select("archive_id", "member", "n_people")


LIST_IMAGE_MEMBERS_SQL = """
SELECT archive_id, member, CAST(octet_length(content) AS BIGINT) AS n_bytes
FROM image_uploads WHERE NOT is_dir"""

_PERSON_BOXES_SQL = f"""
SELECT archive_id, member, CAST(i - 1 AS INTEGER) AS box_index, b.conf AS conf, b.x1 AS x1, b.y1 AS y1,
       b.x2 AS x2, b.y2 AS y2
FROM (SELECT archive_id, member, unnest(boxes) AS b, unnest(range(1, len(boxes) + 1)) AS i
      FROM image_uploads WHERE NOT is_dir AND boxes IS NOT NULL)
WHERE b.cls = {PERSON_CLASS} AND b.conf > {MIN_CONFIDENCE}"""

PERSON_DETECTIONS_SQL = _PERSON_BOXES_SQL
IMAGES_WITH_PEOPLE_SQL = f"""
SELECT archive_id, member, count(*) AS n_people FROM ({_PERSON_BOXES_SQL}) GROUP BY archive_id, member"""
DETECTION_ANNOTATIONS_SQL = f"""
SELECT archive_id, member, box_index, CAST(trunc(x1) AS INTEGER) AS "left", CAST(trunc(y1) AS INTEGER) AS top,
       CAST(trunc(x2) AS INTEGER) AS "right", CAST(trunc(y2) AS INTEGER) AS bottom,
       '{CAPTION_LABEL} ' || printf('%.2f', conf) AS caption, CAST(trunc(x1) AS INTEGER) AS label_x,
       CAST(trunc(y1) AS INTEGER) - {CAPTION_OFFSET} AS label_y
FROM ({_PERSON_BOXES_SQL})"""
DETECT_ARCHIVES_SQL = IMAGES_WITH_PEOPLE_SQL
