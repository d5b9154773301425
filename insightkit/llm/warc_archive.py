"""Web archives: writes pages as WARC files and reads them back.

Pages are dealt to shards by ranges of their id and sorted, so equal input gives equal files. Each shard's records are
compressed one by one and roll into a new file at a size limit. Files are written under temporary names; only those
that the stored manifest names move to their final ones, so repeated or lost tasks leave no half-written archive behind.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from posixpath import basename

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.shared import bind, read_table, shared_folder, stored

#: A file ends once its compressed records reach this size, a shard once its payloads do.
FILE_BYTES = 64 << 20
SHARD_BYTES = 32 << 20
#: Compressed bytes that a task reads, on average.
READ_BYTES = 4 << 20
#: Ids looked at to place the shards' borders; more make shards more even, never the files' content wrong.
BORDER_SAMPLE = 20_000
ID_PREFIX = "urn:page:"
WRITTEN = datetime(2024, 1, 1, tzinfo=timezone.utc)
_MANIFEST = "path string, final string, records long, bytes long, sha256 string"


def digest_text(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written: datetime = WRITTEN) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names the response with an equal one."""
    date = written.strftime("%Y-%m-%dT%H:%M:%SZ")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join((url or "").split())
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {target or 'about:blank'}", f"WARC-Payload-Digest: sha1:{digest_text(payload)}",
        f"WARC-Block-Digest: sha1:{digest_text(block)}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


class _Roller:
    """Writes one shard's records into files of a limited size, each under a name of its own."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.number, self.out = shard, file_bytes, 0, None
        self.done: list[tuple] = []

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.path = f"{self.folder}/part-{uuid.uuid4().hex}"
            self.out, self.hash, self.size, self.records = self.files.open_output_stream(self.path), hashlib.sha256(), 0, 0
        self.out.write(data)
        self.hash.update(data)
        self.size, self.records = self.size + len(data), self.records + 1
        if self.size >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((basename(self.path), f"{self.shard:06d}-{self.number:05d}.warc.gz", self.records, self.size, self.hash.hexdigest()))
            self.out, self.number = None, self.number + 1


def _borders(pages: DataFrame, shard_bytes: int) -> list[int]:
    """Ids at which new shards begin, from a sample that depends on the ids alone."""
    totals = pages.agg(F.count("id").alias("n"), F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).alias("bytes")).first()
    step = max(1, totals["n"] // BORDER_SAMPLE)
    shards = totals["bytes"] // shard_bytes + 1
    ids = [r[0] for r in pages.select("id").filter(F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(step)) == 0))
           .orderBy("id").limit(3 * BORDER_SAMPLE).collect()] if shards > 1 else []
    return sorted({ids[len(ids) * k // shards] for k in range(1, shards)}) if ids else []


def _shard(key: Column, borders: list[int]) -> Column:
    """Number of borders at or below the key, found in two steps so that many borders cost little; null is in shard 0."""
    step = 128
    array = lambda values: F.array(*[F.lit(v) for v in values]).cast("array<long>")
    below = lambda values: F.size(F.filter(values, lambda b: b <= key))
    coarse = F.greatest(F.lit(0), below(array(borders[::step])) - 1) * step
    return F.coalesce(bind(coarse, lambda c: c + below(F.slice(array(borders), c + 1, F.lit(step)))), F.lit(0))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Writes one record per row below ``folder``, a place that all executors reach, and returns the manifest.

    Of equal payloads with at least ``min_revisit_bytes``, the one with the smallest id is a response and the others
    revisit it. Null pages have an empty payload. Rows that repeat the response's id are responses too, and so are rows
    without an id.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    marked = rows.filter(F.octet_length("html") >= min_revisit_bytes).select("id", F.unhex(F.sha1(F.encode("html", "UTF-8"))).alias("digest"))
    firsts = marked.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    # Marks travel with the pages and sort just before theirs, which saves a join that would move every page again.
    # Each has the payload's digest, as rows that share an id may have different payloads.
    marks = marked.join(firsts, "digest").filter("id > first").select("id", "digest", "first").distinct()
    no = lambda name, kind: F.lit(None).cast(kind).alias(name)
    every = rows.select("*", no("digest", "binary"), no("first", "long"), F.lit(1).alias("mark")).unionByName(
        marks.select("id", no("url", "string"), no("html", "string"), "digest", "first", F.lit(0).alias("mark")))
    borders = _borders(rows, shard_bytes)
    shard = _shard(F.col("id"), borders).alias("shard")
    part_folder = f"{folder}/parts"
    target, at = fs.FileSystem.from_uri(part_folder)
    target.create_dir(at)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        roller, marked_id, refers_to = None, None, {}
        done: list[tuple] = []
        for batch in batches:
            for number, key, url, html, digest, first, mark in zip(*[batch[c] for c in ("shard", "id", "url", "html", "digest", "first", "mark")]):
                if roller is None or roller.shard != number:
                    if roller:
                        roller.close()
                        done += roller.done
                    roller = _Roller(part_folder, number, file_bytes)
                if mark == 0:
                    if key != marked_id:
                        marked_id, refers_to = key, {}
                    refers_to[bytes(digest)] = int(first)
                    continue
                payload = html.encode()
                equal = refers_to.get(hashlib.sha1(payload).digest()) if key == marked_id else None
                roller.add(record(None if key == "" else int(key), url, payload, equal))
        if roller:
            roller.close()
            done += roller.done
        yield pd.DataFrame(done, columns=["path", "final", "records", "bytes", "sha256"])

    as_text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)  # pandas would turn ids with nulls into floats
    dealt = every.select(shard, "*").repartition("shard").sortWithinPartitions("shard", "id", "mark", "url", "html")
    manifest = stored(dealt.select("shard", as_text("id"), as_text("url"), "html", "digest", as_text("first"), "mark").mapInPandas(write, _MANIFEST),
                      "warc-manifest")

    def commit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part, final in zip(batch["path"], batch["final"]):
                if files.get_file_info(f"{root}/parts/{part}").type != fs.FileType.NotFound:
                    files.move(f"{root}/parts/{part}", f"{root}/{final}")
            yield batch

    return stored(manifest.mapInPandas(commit, _MANIFEST).select(
        F.concat(F.lit(f"{folder}/"), "final").alias("file"), "records", "bytes", "sha256"), "warc-archives")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a file of compressed records, one record in memory at a time."""
    data = b""
    while data := data or stream.read(1 << 20):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data and not (data := stream.read(1 << 20)):
                raise EOFError("an archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record of the manifest's files, checked against its digests; revisits have no payload of their own."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"

    def number(field: str | None) -> str | None:
        return field[len(ID_PREFIX) + 1 : -1] or None if field else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                files, path = fs.FileSystem.from_uri(file)
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for fields, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind = fields["WARC-Type"]
                        if f"sha1:{digest_text(block)}" != fields["WARC-Block-Digest"] or kind == "response" and digest_text(payload) != digest:
                            raise ValueError(f"{file}: a record's digest does not fit")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        rows.append((number(fields["WARC-Record-ID"]), size, digest, kind, number(fields.get("WARC-Refers-To")),
                                     fields["WARC-Target-URI"], payload if with_payload and kind == "response" else None))
                        held += len(payload) if with_payload else 200
                        if held > 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = [part.split()[0] for part in schema.split(", ")]
    text_ids = schema.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    # Spark sees only the files' short names and would give them all to one task.
    size = archives.agg(F.sum("bytes")).first()[0] or 0
    found = archives.select("file").repartition(1 + size // READ_BYTES, "file").mapInPandas(read, text_ids)
    found = found.withColumn("page_id", F.col("page_id").cast("long")).withColumn("refers_to", F.col("refers_to").cast("long"))
    return found if with_payload else found.drop("payload")


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages in a fresh shared folder and lists what the archives hold."""
    archives = write_archives(read_table(spark, data_dir, "pages"), shared_folder(spark, "archive"))
    return read_archives(archives).drop("url")
