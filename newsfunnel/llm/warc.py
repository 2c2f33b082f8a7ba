"""Write pages as WARC archives and read them back.

Records are sorted by page id over all tasks.  Each task writes its range as
gzip members, one per record, and starts a new file when the compressed size
passes a limit.  Headers, record ids, dates and digests follow from the page
alone, so a repeated attempt writes the same bytes.  Every attempt writes under
a temporary name of its own; the attempt that Spark counts reports its files in
the manifest, and only those get their final names.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.llm.common import scale, text_or_empty
from newsfunnel.llm.words import packed_text, unpacked
from newsfunnel.session import stored

RECORD_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_SHARED_BYTES = 100
MANIFEST = "path string, temporary string, records long, bytes long, sha256 string"


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """(page_id, url, html, digest, refers_to), html compressed: refers_to is the smallest page_id with the same payload.

    It is NULL for that page itself (and for exact repeats of its row), for
    payloads under `least_bytes` and for rows without a page_id.  Only the
    digests of repeated payloads are joined back, so their number, and not
    that of the copies, sets the size of the join's smaller side.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_or_empty("html").alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    # Spark only divides a hot payload in the join if both sides come straight from files or shuffles.
    first = stored(rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("last > first")
                   .select("digest", "first"), "repeated_payloads")
    refers = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    return rows.withColumn("html", packed_text("html")).join(first, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record.  A revisit has no content; its headers name the page that has it."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": "".join((url or "about:blank").splitlines()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Page-Id": "" if page_id is None else page_id,
        "X-Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to, digest), "WARC-Profile": REVISIT_PROFILE, "X-Refers-To-Page-Id": refers_to}
        payload = b""
    fields |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}", "Content-Length": len(payload)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder URI; a plain path is local."""
    if "://" not in uri and uri.startswith("file:"):
        uri = "file://" + uri[len("file:"):]
    return pyarrow.fs.FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = 256 << 20, rows_per_task: int = 50_000) -> DataFrame:
    """Write `pages` (as from mark_revisits) under `folder`; returns the stored manifest of the files.

    `folder` must be on storage that every executor reaches.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(folder)
        store.create_dir(top, recursive=True)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        files, out, count, digest, size = [], None, 0, None, 0

        def close():
            out.close()
            name = f"pages-{part:06d}-{len(files):04d}.warc.gz"
            files.append((name, f".{attempt}-{len(files)}.tmp", count, size, digest.hexdigest()))

        for batch in batches:
            ids, urls, packed, digests, firsts = batch.columns
            for page_id, url, html, payload_digest, refers_to in zip(ids, urls, unpacked(packed), digests, firsts, strict=True):
                if out is None:
                    out = store.open_output_stream(posixpath.join(top, f".{attempt}-{len(files)}.tmp"))
                    count, digest, size = 0, hashlib.sha256(), 0
                member = gzip.compress(record(page_id.as_py(), url.as_py(), html.encode(), payload_digest.as_py(),
                                              refers_to.as_py()), 5, mtime=0)
                out.write(member)
                digest.update(member)
                count, size = count + 1, size + len(member)
                if size >= roll_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        columns = list(zip(*files, strict=True)) or [[]] * 5
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         names=["path", "temporary", "records", "bytes", "sha256"])

    order = ["page_id", "digest", "url"]
    tasks = scale(pages, rows_per_task)
    spread = max(tasks, pages.sparkSession.sparkContext.defaultParallelism)
    manifest = stored(pages.repartitionByRange(spread, *order).sortWithinPartitions(*order).mapInArrow(write, MANIFEST), "warc_manifest")
    return stored(manifest.mapInArrow(_committer(folder), MANIFEST), "warc_committed")


def _committer(folder: str):
    """Give the files of a manifest their final names; doing it twice changes nothing."""

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(folder)
        for batch in batches:
            for path, temporary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                source = posixpath.join(top, temporary)
                if store.get_file_info(source).type != pyarrow.fs.FileType.NotFound:
                    store.move(source, posixpath.join(top, path))
            yield batch

    return commit


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, content) of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        content = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
        yield fields, content


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """(page_id, url, html, payload_bytes, payload_digest, record_type, refers_to) of every record in the manifest's files.

    `html` is NULL for revisits.  A response whose content does not match its
    digest, or a file whose size differs from the manifest, raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(folder)
        for batch in batches:
            for path, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                name = posixpath.join(top, path)
                if store.get_file_info(name).size != size:
                    raise ValueError(f"{name} differs from its manifest")
                rows = []
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for fields, content in parse_records(io.BufferedReader(file, 1 << 20)):
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        response = fields["WARC-Type"] == "response"
                        if response and hashlib.sha256(content).hexdigest() != digest:
                            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
                        rows.append((int(fields["X-Page-Id"]) if fields["X-Page-Id"] else None, fields["WARC-Target-URI"],
                                     content.decode() if response else None, int(fields["X-Payload-Length"]), digest,
                                     fields["WARC-Type"], int(fields["X-Refers-To-Page-Id"]) if not response else None))
                        if len(rows) == 500:
                            yield _rows(rows)
                            rows = []
                yield _rows(rows)

    files = manifest.select("path", "bytes")
    parts = scale(files, 1)
    return files.repartition(parts, "path").mapInArrow(
        read, "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["page_id", "url", "html", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
