"""File sources: ZIP members round trip through the archive packer; delimited exports with a schema."""

import os
import tempfile

from conftest import data_dir
from quarry.plans import images
from quarry.sources.files import read_delimited, read_zip_members


def test_zip_members_round_trip(spark):
    out = tempfile.mkdtemp(prefix="quarry-test-zipread-")
    images.pack_result_archives(spark, data_dir("sf0.01"), out_dir=out).collect()
    got = {(os.path.basename(r["archive"]), r["member"]): bytes(r["content"])
           for r in read_zip_members(spark, os.path.join(out, "*.zip")).collect()}
    uploads = spark.read.parquet(f"{data_dir('sf0.01')}/image_uploads.parquet")
    manifest = images.manifest_df(uploads).join(uploads, ["archive_id", "member"]).collect()
    want = {(f"archive_{r['archive_id']}.zip", r["member"]): bytes(r["content"]) for r in manifest}
    assert got == want


def test_delimited_exports_keep_types_and_order(spark, tmp_path):
    # Made-up rows for the test: a quoted comma, quotes, a line break, empty fields and a malformed number.
    (tmp_path / "b.csv").write_text('id,email\n7," padded "\n,""\n')
    (tmp_path / "a.csv").write_text('id,email\n1,"a,b@x.com"\n2,\nx,"say ""hi""\r\nthere"\n2,\n')
    rows = read_delimited(spark, str(tmp_path), "id bigint, email string", multiline=True, row_number=True).orderBy("row_no")
    assert [tuple(r) for r in rows.collect()] == [
        (1, 1, "a,b@x.com"), (2, 2, None), (3, None, 'say "hi"\r\nthere'), (4, 2, None), (5, 7, " padded "), (6, None, "")]


def test_row_numbers_of_a_file_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "long.csv").write_text("n\n" + "".join(f"{i}\n" for i in range(1, 20_001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_delimited(spark, str(tmp_path), "n bigint", row_number=True)
        assert found.rdd.getNumPartitions() > 1 and found.where("row_no = n").count() == found.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
