"""Deterministic sharded WARC archives of web pages, and their reader.

Pages are range-sorted by id into shards of about equal size.  A task rolls a
shard's files by compressed size and writes them under temporary names; files
get their final names, and a manifest, only after all tasks have succeeded.
The same pages always yield the same files, whatever the cluster does.

Of pages with an equal payload of some length, that with the largest id is
written as response and the others as revisits of it, without a body.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.staging import new_folder, staged

SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
_BINS = 10_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with headers and digests made anew."""
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if refers_to is not None else payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {''.join((url or 'about:blank').split())}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: {digest(payload)}", f"WARC-Block-Digest: {digest(block)}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def shard_starts(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """First id of every shard but the first, from ``page_id, bytes`` rows.

    Ids are counted in bins of equal width.  A bin of more than ``shard_bytes`` is
    divided again within its own range, until each fits or holds a single id.
    """
    low, high = sizes.agg(F.min("page_id"), F.max("page_id")).first()
    held: dict[int, int] = {}
    full = [] if low is None else [(low, high + 1)]
    while full:
        each = max(2, _BINS // len(full))
        bins = [(x, min(x + width, b)) for a, b in full for width in [-(-(b - a) // each)] for x in range(a, b, width)]
        starts, ends = (np.array(x, np.int64) for x in zip(*((a, b - 1) for a, b in bins)))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("page_id").to_numpy()
                at = np.maximum(np.searchsorted(starts, ids, side="right") - 1, 0)
                inside = (starts[at] <= ids) & (ids <= ends[at])
                which, where = np.unique(at[inside], return_inverse=True)
                total = np.bincount(where, batch.column("bytes").to_numpy()[inside], len(which)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(total)], ["bin", "bytes"])

        known = sizes.filter("page_id is not null").select("page_id", "bytes")
        found = dict(known.mapInArrow(place, "bin long, bytes long").groupBy("bin").agg(F.sum("bytes")).collect())
        full = []
        for i, n in sorted(found.items()):
            if n > shard_bytes and bins[i][1] - bins[i][0] > 1:
                full.append(bins[i])
            else:
                held[bins[i][0]] = n
    starts = sorted(held)
    before = np.cumsum([0] + [held[x] for x in starts])[:-1] // shard_bytes
    return [starts[i] for i in range(1, len(starts)) if before[i] != before[i - 1]]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "2000-01-01T00:00:00Z",
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` rows as ``folder/part-*.warc.gz`` with a ``manifest.json``; returns the manifest.

    Null html is an empty payload.  Rows that repeat an id are each written, and rows
    without an id are written whole, as responses, into the first shard.
    An earlier archive in the folder is replaced by the new manifest.
    ``folder`` is any path or URI that all executors reach.
    """
    html = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    sizes = staged(pages.select(F.col("page_id").cast("long").alias("page_id"), F.octet_length(html).cast("long").alias("bytes"), F.sha1(html).alias("digest")), "page-sizes")
    starts = shard_starts(sizes, shard_bytes)
    kept = (sizes.filter(F.col("bytes") >= least_bytes).groupBy("digest", "bytes")
            .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")).filter("first < refers_to"))
    revisits = (sizes.join(kept, ["digest", "bytes"]).filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct())
    # A page's notes sort before the page itself, so its payload moves only once.
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.lit(1).alias("kind"), F.col("url").cast("string").alias("url"), html.alias("html"), F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"))
    notes = revisits.select("page_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("html"), "digest", "refers_to")
    shard = F.size(F.filter(F.lit(starts).cast("array<long>"), lambda first: first <= F.col("page_id"))) if starts else F.lit(0)
    ordered = (rows.unionByName(notes).withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard", "page_id", "kind", "url", "html"))
    scratch = f"{folder}/_temporary-{uuid.uuid4().hex}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(scratch)
        store.create_dir(root, recursive=True)
        out, name, now, roll, count, size, notes_of = None, "", None, 0, 0, 0, (None, {})
        done: list[dict] = []

        def close() -> None:
            out.close()
            done.append({"temporary": name, "file": f"part-{now:06d}-{roll:05d}.warc.gz", "records": count, "bytes": size})

        for batch in batches:
            for r in batch.to_pylist():
                if r["kind"] == 0:
                    notes_of = (r["page_id"], {**(notes_of[1] if notes_of[0] == r["page_id"] else {}), r["digest"]: r["refers_to"]})
                    continue
                if out and (r["shard"] != now or size >= file_bytes):
                    close()
                    roll, out = (roll + 1 if r["shard"] == now else 0), None
                if out is None:
                    now, name, count, size = r["shard"], uuid.uuid4().hex, 0, 0
                    out = store.open_output_stream(f"{root}/{name}")
                told = notes_of[1] if notes_of[0] == r["page_id"] else {}
                refers_to = told.get(hashlib.sha1(r["html"]).hexdigest()) if told else None
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(record(r["page_id"], r["url"], r["html"], refers_to, date)) + packer.flush()
                out.write(data)
                count, size = count + 1, size + len(data)
        if out:
            close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("temporary", pa.string()), ("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    manifest = staged(ordered.mapInArrow(run, "temporary string, file string, records long, bytes long"), "archive-manifest")
    _commit(manifest, folder, scratch)
    return manifest.drop("temporary")


def _commit(manifest: DataFrame, folder: str, scratch: str) -> None:
    """Give the files of successful tasks their final names; the manifest comes last."""
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(folder)
    _, hidden = fs.FileSystem.from_uri(scratch)
    files = sorted(manifest.collect(), key=lambda r: r["file"])
    store.create_dir(root, recursive=True)
    for r in files:
        store.move(f"{hidden}/{r['temporary']}", f"{root}/{r['file']}")
    with store.open_output_stream(f"{root}/manifest.json.tmp") as out:
        out.write(json.dumps([{"file": r["file"], "records": r["records"], "bytes": r["bytes"]} for r in files]).encode())
    store.move(f"{root}/manifest.json.tmp", f"{root}/manifest.json")
    if store.get_file_info(hidden).type == fs.FileType.Directory:  # what failed or repeated tasks of this run left
        store.delete_dir(hidden)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of every record of a compressed archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    headers = lambda lines: {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        lines = []
        while (line := stream.readline().rstrip(b"\r\n")):
            lines.append(line.decode())
        head = headers(lines)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        yield head, headers(http.decode().split("\r\n")[1:]), payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives that the manifest in ``folder`` lists: page, full payload's length and digest, type, target."""
    listed = spark.read.schema("file string").json(f"{folder}/manifest.json")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
             .withColumn("file", F.substring_index("path", "/", -1)).join(listed, "file", "left_semi").select("content"))
    number = lambda urn: int(urn.rpartition(":")[2].rstrip(">")) if urn != "<urn:page:>" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for head, http, payload in read_records(content.as_py()):
                    digest = base64.b32decode(head["warc-payload-digest"].partition(":")[2]).hex()
                    if head["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {head['warc-record-id']}")
                    rows.append({"page_id": number(head["warc-record-id"]), "payload_bytes": int(http["content-length"]), "payload_digest": digest,
                                 "record_type": head["warc-type"], "refers_to": number(head["warc-refers-to"]) if "warc-refers-to" in head else None})
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return files.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and read every record back."""
    folder = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
