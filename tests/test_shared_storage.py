"""Streams and archive jobs give the same results when their folders are URIs, also when they are run again."""

import zipfile

import pytest

from conftest import assert_rows_match, data_dir
from quarry.plans import images, retail
from quarry.sources.storage import files_in, whole_file
from quarry.streaming import shop, uploads

ROWS = lambda df: [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("job, batch", [(shop.order_items_stream_clean, retail.clean_order_items), (shop.daily_orders_stream, retail.daily_orders_summary)])
def test_shop_streams(spark, tmp_path, job, batch):
    want = ROWS(batch(spark, data_dir("sf0.01")))
    for _ in range(2):
        found = ROWS(job(spark, data_dir("sf0.01"), f"file://{tmp_path}/out"))
        assert found
        assert_rows_match(found, want)


def test_people_per_archive(spark, tmp_path):
    people = sum(r["n_people"] for r in images.images_with_people(spark, data_dir("sf0.01")).collect())
    for _ in range(2):
        rows = uploads.people_per_archive_stream(spark, data_dir("sf0.01"), f"file://{tmp_path}/out").collect()
        assert sum(r["n_people"] for r in rows) == people > 0


@pytest.mark.parametrize("job", [images.pack_result_archives, images.detect_archives])
def test_archives(spark, tmp_path, job):
    job(spark, data_dir("sf0.01"), f"file://{tmp_path}/out").collect()
    want = {(f"archive_{r['archive_id']}.zip", r["member"]) for r in images.images_with_people(spark, data_dir("sf0.01")).collect()}
    found = {(f.name, name) for f in (tmp_path / "out").glob("*.zip") for name in zipfile.ZipFile(f).namelist()}
    assert found == want and want
    assert not list((tmp_path / "out").glob(".archive*"))


def test_a_missing_member_is_noticed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(images, "write_zip_archives", lambda members, archives, folder: write(members.limit(1), archives, folder))
    from quarry.sources.archives import write_zip_archives as write
    with pytest.raises(RuntimeError, match="do not list the members"):
        images.pack_result_archives(spark, data_dir("sf0.01"), f"file://{tmp_path}/out")


def test_a_file_appears_only_when_complete(tmp_path):
    place = f"file://{tmp_path}/some folder/a.bin"
    with pytest.raises(ZeroDivisionError), whole_file(place) as stream:
        stream.write(b"half")
        1 / 0
    assert files_in(f"file://{tmp_path}", (".bin",)) == []
    for content in (b"first", b"again"):
        with whole_file(place) as stream:
            stream.write(content)
    assert (tmp_path / "some folder" / "a.bin").read_bytes() == b"again"
    assert [size for _, size in files_in(f"file://{tmp_path}", (".bin",))] == [5]
