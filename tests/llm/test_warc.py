"""Archives are read back as written; repeated payloads are kept once; archives from elsewhere can be read."""

import gzip
import hashlib

from quarry.llm.warc import page_records, read_warc, write_warc

PAGE = "<html>" + "é" * 60 + "</html>"  # 133 bytes


def _pages(spark):
    # Made up for the test.
    rows = [(3, "http://a.example/3", PAGE), (1, "http://a.example/1\r\nWARC-Type: fake", PAGE), (2, None, PAGE), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", ""), (8, "u", "WARC/1.1\r\n\r\n" * 20_000), (None, "u", PAGE), (9, "u", "x\x00\r\n\r\n"),
            (10, "u", "WARC/1.1\r\n\r\n" * 20_000), (10, "u", "WARC/1.1\r\n\r\n" * 20_000)]
    return spark.createDataFrame([(*r, "n", "d", 1) for r in rows], "page_id long, url string, html string, digest string, id string, salt int")


def test_round_trip_keeps_repeated_payloads_once(spark, tmp_path):
    pages = _pages(spark)
    write_warc(page_records(pages), f"file://{tmp_path}/pages")
    found = {r["record_id"]: r for r in read_warc(spark, f"file://{tmp_path}/pages").collect() if "uuid" not in r["record_id"]}
    html = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    refers = {3: 1, 2: 1, 10: 8}
    assert set(found) == {f"urn:page:{i}" for i in range(1, 11)}
    for i in range(1, 11):
        r = found[f"urn:page:{i}"]
        assert r["record_type"] == ("revisit" if i in refers else "response")
        assert r["refers_to"] == (f"urn:page:{refers[i]}" if i in refers else None)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html[i]), "sha256:" + hashlib.sha256(html[i]).hexdigest())
        assert r["payload"] == (None if i in refers else html[i])
    assert found["urn:page:1"]["target_uri"] == "http://a.example/1%0D%0AWARC-Type: fake" and found["urn:page:2"]["target_uri"] is None
    everything = read_warc(spark, f"file://{tmp_path}/pages")
    assert everything.count() == 12
    assert everything.where("record_id like 'urn:uuid:%'").first()["payload"] == PAGE.encode()


def test_filters_reach_the_headers(spark, tmp_path):
    write_warc(page_records(_pages(spark)), str(tmp_path / "pages"))
    found = read_warc(spark, str(tmp_path / "pages")).where("record_type = 'response' and payload_bytes > 5 and target_uri like 'http%'")
    assert [r["record_id"] for r in found.collect()] == ["urn:page:1"]
    assert "Filter" not in found._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert read_warc(spark, str(tmp_path / "pages"), payloads=False).where("payload is not null").count() == 0
    write_warc(page_records(_pages(spark).limit(0)), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_archives_from_elsewhere(spark, tmp_path):
    record = lambda kind, n, block: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{n}>\r\ncontent-length: {len(block)}\r\n"
                                     f"Content-Type: text/plain\r\n\r\n").encode() + block + b"\r\n\r\n"
    records = [record("warcinfo", 0, b"software: made up for the test"), record("resource", 1, b"z" * 50_000), record("metadata", 2, b"")]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    for name in ("plain.warc", "packed.warc.gz"):
        rows = read_warc(spark, str(tmp_path / name)).collect()
        assert [(r["record_type"], r["record_id"], r["payload_bytes"]) for r in rows] == [
            ("warcinfo", "urn:x:0", 30), ("resource", "urn:x:1", 50_000), ("metadata", "urn:x:2", 0)]
        assert rows[1]["payload"] == b"z" * 50_000
        assert read_warc(spark, str(tmp_path / name)).where("record_type = 'metadata'").count() == 1
