"""Archive packing writes one verified ZIP per upload."""

import os
import tempfile
import zipfile

from conftest import data_dir
from quarry.plans import images


def test_pack_result_archives_round_trip(spark):
    out = tempfile.mkdtemp(prefix="quarry-test-zip-")
    got = {r["archive_id"]: r["n_members"] for r in
           images.pack_result_archives(spark, data_dir("sf0.01"), out_dir=out).collect()}
    uploads = spark.read.parquet(f"{data_dir('sf0.01')}/image_uploads.parquet")
    manifest = images.manifest_df(uploads).collect()
    want = {}
    for r in manifest:
        want.setdefault(r["archive_id"], set()).add(r["member"])
    all_ids = {r[0] for r in uploads.select("archive_id").distinct().collect()}
    assert set(got) == all_ids
    for aid in all_ids:
        with zipfile.ZipFile(os.path.join(out, f"archive_{aid}.zip")) as zf:
            assert set(zf.namelist()) == want.get(aid, set())
        assert got[aid] == len(want.get(aid, set()))


def test_caption_rounding_half_even(spark):
    df = spark.createDataFrame([(0.625,), (0.8751,), (0.665,), (2.675,)], "c double")
    from quarry.functions.columns import format_two_decimals_half_even
    got = [r[0] for r in df.select(format_two_decimals_half_even("c")).collect()]
    # 0.625 is an exact tie (to even); 0.665 is stored just above its half and 2.675 just below.
    assert got == ["0.62", "0.88", "0.67", "2.67"]


def test_people_per_archive_stream_matches_batch(spark):
    out = tempfile.mkdtemp(prefix="quarry-test-stream-")
    from quarry.streaming.uploads import people_per_archive_stream
    got = {r["archive_id"]: tuple(r)[1:] for r in people_per_archive_stream(spark, data_dir("sf0.01"), out).collect()}
    uploads = spark.read.parquet(f"{data_dir('sf0.01')}/image_uploads.parquet")
    people = {(r["archive_id"], r["member"]): r["n_people"] for r in images.images_with_people_df(uploads).collect()}
    want = {}
    for r in uploads.collect():
        m, i, p = want.get(r["archive_id"], (0, 0, 0))
        if not r["is_dir"]:
            n = people.get((r["archive_id"], r["member"]), 0)
            m, i, p = m + 1, i + (1 if n else 0), p + n
        want[r["archive_id"]] = (m, i, p)
    assert got == want
