import glob
import hashlib

import numpy as np

from panelwise.llm import warc

ROWS = [(i, f"http://x/{i}", f"<p>page {i % 40}</p>" * 80) for i in range(100)]
ROWS += [(200, None, None), (201, "http://x/ y\r\n", ""), (202, "u", "é" * 400), (203, "u", "é" * 400), (-5, "u", "WARC/1.1\r\n\r\n" * 200), (1 << 40, "far", "x")]


def expected():
    last = {}
    for i, _, html in ROWS:
        last[html or ""] = max(i, last.get(html or "", i))
    for i, _, html in ROWS:
        data = (html or "").encode()
        again = len(data) >= 1000 and last[html] != i
        yield i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last[html] if again else None


def test_archives_read_back_and_are_deterministic(spark, tmp_path):
    table = spark.createDataFrame([(*r, 0) for r in ROWS], "page_id long, url string, html string, shard int")
    contents = []
    for name, parts in (("a", 3), ("b", 7)):
        folder = str(tmp_path / name)
        manifest = warc.write_archives(table.repartition(parts), folder, shard_bytes=20_000, file_bytes=1500).collect()
        assert sorted(map(tuple, warc.read_archives(spark, folder).collect())) == sorted(expected())
        files = sorted(glob.glob(f"{folder}/*.warc.gz"))
        assert len(files) == len(manifest) > 3
        contents.append([open(f, "rb").read() for f in files])
    assert contents[0] == contents[1]


def test_payload_survives_byte_for_byte(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(ROWS, "page_id long, url string, html string"), str(tmp_path / "c"))
    back = {}
    for f in glob.glob(f"{tmp_path}/c/*.warc.gz"):
        back |= {h["warc-record-id"]: payload.decode() for h, _, payload in warc.read_records(open(f, "rb").read()) if h["warc-type"] == "response"}
    assert all(back.get(f"<urn:page:{i}>", html or "") == (html or "") for i, _, html in ROWS)


def test_repeated_rows_and_empty_table(spark, tmp_path):
    table = spark.createDataFrame([ROWS[0], ROWS[0]], "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "d"))
    assert warc.read_archives(spark, str(tmp_path / "d")).count() == 2
    warc.write_archives(table.limit(0), str(tmp_path / "e"))
    assert warc.read_archives(spark, str(tmp_path / "e")).count() == 0


def test_pages_without_id_and_a_folder_written_twice(spark, tmp_path):
    kind = "page_id long, url string, html string"
    folder = str(tmp_path / "f")
    warc.write_archives(spark.createDataFrame(ROWS, kind), folder, shard_bytes=20_000)
    warc.write_archives(spark.createDataFrame([(None, "u", "y" * 2000), (None, None, None), (3, "u", "y" * 2000)], kind), folder)
    found = [(r["page_id"], r["payload_bytes"], r["record_type"]) for r in warc.read_archives(spark, folder).collect()]
    assert sorted(found, key=str) == [(3, 2000, "response"), (None, 0, "response"), (None, 2000, "response")]
    assert not glob.glob(f"{folder}/_temporary*")


def test_crowded_ids_are_spread_over_shards(spark):
    """A few far ids must not push all others into one shard."""
    ids = [-(1 << 61), 1 << 61, *range(5000, 6000), *[7777] * 50]
    starts = warc.shard_starts(spark.createDataFrame([(i, 100) for i in ids] + [(None, 5)], "page_id long, bytes long"), 2000)
    sizes = np.bincount(np.searchsorted(starts, ids, side="right"))
    assert len(starts) > 40 and sorted(sizes)[-2] <= 40 and max(sizes) <= 70
    assert warc.shard_starts(spark.createDataFrame([], "page_id long, bytes long"), 2000) == []
