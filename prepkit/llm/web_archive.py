"""Pages as WARC archives, and archives read back in parallel.

Writing: one record per page. Of equal payloads, the page with the smallest number keeps the payload
and the others become ``revisit`` records that refer to it.

Reading: an archive is split among tasks, which can only look for the mark that begins a record. A
page can hold that mark too. So each mark found gives a candidate with the offset at which its
record, by its own length, would end and the next begin. From the file's start, pointers are doubled
round by round until every record on the chain is known; marks inside payloads are never reached.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table

MARK = "WARC/1.1\r\n"
# What ends a record.
BREAK = "\r\n\r\n"
# Payloads under this many bytes are stored again each time.
LEAST_SHARED = 100
# Copies of each shared payload's row, over which its pages are spread when they look it up.
SPREAD = 16


def _pack(batches):
    """Payloads compressed for the shuffle, at the level from which more time saves little."""
    pack = zstandard.ZstdCompressor(level=6)
    for batch in batches:
        packed = [pack.compress((t.as_buffer() if t.is_valid else b"")) for t in batch["html"]]
        yield batch.drop_columns(["html"]).append_column("packed", pa.array(packed, pa.binary()))


def _records(date: str):
    def run(batches):
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            out = []
            for page, url, digest, size, original, packed in zip(*(c.to_pylist() for c in batch.columns)):
                revisit = original is not None
                payload = b"" if revisit else unpack.decompress(packed)
                head = [
                    f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
                    f"WARC-Date: {date}", "WARC-Target-URI: " + " ".join((url or "").split()),
                    f"WARC-Payload-Digest: sha256:{digest.hex()}", f"WARC-Payload-Length: {size}",
                    *([f"WARC-Refers-To: <urn:page:{original}>"] if revisit else []), "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"]
                out.append(MARK.encode() + "\r\n".join(head).encode() + BREAK.encode() + payload)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()).cast(pa.string())], names=["record"])

    return run


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``pages (page_id, url, html)`` as WARC files in the folder ``path``.

    Null html is an empty payload, a null URL an empty one, and white space in a URL becomes a single
    space, so that it can't end its line. Repeated rows are written each time. A page without a number never shares
    its payload. Other columns are ignored."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url"), html.alias("html"),
                         F.unhex(F.sha2(html, 256)).alias("digest"), F.octet_length(html).alias("size"))
    shared = (
        pages.where(f"size >= {LEAST_SHARED} and page_id is not null").groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last")).where("original < last")
        .select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    )
    packed = pages.mapInArrow(_pack, "page_id long, url string, digest binary, size int, packed binary")
    (
        packed.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))
        .join(shared, ["digest", "part"], "left")
        .select("page_id", "url", "digest", "size", F.when(F.col("original") < F.col("page_id"), F.col("original")).alias("original"), "packed")
        .mapInArrow(_records(date), "record string")
        .write.option("lineSep", BREAK).text(path)
    )


def reachable(offset: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Which offsets the chain of successors from the first one reaches; ``offset`` ascends.

    Every round doubles the length of all jumps, so a file of n records takes log2(n) rounds."""
    n = len(offset)
    at = np.minimum(np.searchsorted(offset, successor), n - 1)
    jump = np.append(np.where(offset[at] == successor, at, n), n)  # n: the end, or no record's start
    known = np.zeros(n + 1, bool)
    known[0] = True
    while True:
        more = known.copy()
        more[jump[known]] = True
        if (more == known).all():
            return known[:n]
        known, jump = more, jump[jump]


def _follow(table: pa.Table) -> pa.Table:
    """The records of one file among its candidates, with the last piece that belongs to each."""
    table = table.sort_by([("block", "ascending"), ("piece", "ascending")])
    length = table["bytes"].to_numpy() + len(MARK)
    offset = np.cumsum(length) - length - len(MARK)  # of the mark before each piece
    table, offset = table.slice(1), offset[1:]  # the first piece is what precedes the first mark: nothing
    known = reachable(offset, offset + table["claimed"].to_numpy())
    here = np.flatnonzero(known)
    last = np.append(here[1:], len(offset)) - 1
    pieces = table["piece"].to_numpy()
    return table.take(pa.array(here)).drop_columns(["block", "bytes", "claimed"]).append_column("last", pa.array(pieces[last] if len(here) else pieces[:0]))


def _field(head, name: str, value: str = "([^\r]*)"):
    return F.regexp_extract(head, rf"(?:^|\r\n){name}: {value}(?:\r\n|$)", 1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record in the WARC
    files that :func:`write_archives` wrote to ``path``.

    Length and digest of a response are those of the payload read; a revisit's come from its header."""
    pieces = spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"), "value")

    def parsed(df: DataFrame) -> DataFrame:
        head = F.substring_index("value", BREAK, 1)
        payload = F.substr("value", F.length(head) + 5, F.length("value") - F.length(head) - 8)
        revisit = _field(head, "WARC-Type") == "revisit"
        return df.select(
            *[c for c in df.columns if c != "value"],
            F.octet_length("value").cast("long").alias("bytes"),
            (len(MARK) + F.octet_length(head) + 8 + F.coalesce(_field(head, "Content-Length", r"(\d{1,18})").try_cast("long"), F.lit(0))).cast("long").alias("claimed"),
            _field(head, "WARC-Record-ID", r"<urn:page:(-?\d*)>").try_cast("long").alias("page_id"),
            F.when(revisit, _field(head, "WARC-Payload-Length").try_cast("long")).otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
            F.unhex(F.when(revisit, _field(head, "WARC-Payload-Digest", "sha256:([0-9a-f]*)")).otherwise(F.sha2(payload, 256))).alias("payload_digest"),
            _field(head, "WARC-Type").alias("record_type"),
            _field(head, "WARC-Refers-To", r"<urn:page:(-?\d*)>").try_cast("long").alias("refers_to"),
        )

    columns = ["page_id", "payload_bytes", F.lower(F.hex("payload_digest")).alias("payload_digest"), "record_type", "refers_to"]
    fields = "file string, piece long, page_id long, payload_bytes long, payload_digest binary, record_type string, refers_to long, last long"
    records = write_table(parsed(pieces).groupBy("file").applyInArrow(_follow, fields), run_folder(spark, "records"))
    whole = records.where("piece = last").select(columns)
    torn = records.where("piece < last").select("file", F.col("piece").alias("first"), "last")
    if torn.isEmpty():
        return whole
    # Payloads with marks inside were read in pieces; these are put together and parsed again.
    joined = (
        pieces.join(torn, (pieces["file"] == torn["file"]) & F.col("piece").between(F.col("first"), F.col("last")))
        .groupBy(torn["file"], "first")
        .agg(F.array_sort(F.collect_list(F.struct("piece", "value"))).alias("pieces"))
        .select(F.array_join(F.transform("pieces", lambda p: p["value"]), MARK).alias("value"))
    )
    return whole.unionByName(parsed(joined).select(columns))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives under the checkpoint folder, and read back."""
    path = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
