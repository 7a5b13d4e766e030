"""Removal of passages that occur earlier in the corpus, found as exact runs of words.

A window is ``size`` consecutive words. To find the windows that occur twice, equal windows have to
meet, and windows are as many as words. So they travel in bulk:

1. Each window has a minimiser, the smallest fingerprint of the 5-word runs inside it. Equal
   windows have equal minimisers, and about nine windows in a row share one. Such a row of windows
   goes to the minimiser's bucket as one piece, which needs one position instead of nine. All
   pieces that a task sends to one bucket are packed into one string.
2. A task first looks for repeats among its own texts and sends every window once. However often a
   passage occurs, its bucket gets it at most once per task.
3. A common phrase may be the minimiser of very many different windows. A first look at some of the texts finds such
   minimisers, and deals each one's windows to several buckets by their own fingerprints, which keeps equal windows together.
   It also sets the number of buckets, so that they stay small however large the corpus is.
4. Sorting a bucket's windows by fingerprint and position shows exactly which ones occur earlier.
   These come back as spans of words, and the texts are cut by them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.words import byte_codes, mix, window_hashes, word_hashes
from prepkit.operators.ordered import work_table
from prepkit.sources.tables import read_table

# Words in the runs whose smallest fingerprint is a window's minimiser.
SEED_WORDS = 5
# Buckets per task, which sorts one at a time.
BUCKETS_PER_PARTITION = 8
# Most windows that a bucket should hold.
BUCKET_WINDOWS = 1 << 21
# Share of the texts that are looked at to deal the windows. The result doesn't depend on it.
LOOK = 0.02
# Fewest windows of one minimiser, among those looked at, that tell a common one.
COMMON = 200
# Texts whose windows a task compares at a time before it sends them.
TEXTS = 2500

_CODES = byte_codes()
_PIECE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("count", "<i4")])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def pieces(doc: np.ndarray, at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of consecutive positions in one document with equal values in ``same``: the pieces, and
    the index at which each begins."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
    for x in same:
        new[1:] |= x[1:] != x[:-1]
    begin = np.flatnonzero(new)
    out = np.empty(len(begin), _PIECE)
    out["doc"], out["start"], out["count"] = doc[begin], at[begin], np.diff(np.append(begin, len(doc)))
    return out, begin


def occurs_earlier(window: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether an equal window has a smaller (document, position); the input is ordered by these."""
    order = np.argsort(window, kind="stable")
    ordered = window[order]
    first = np.ones(len(order), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    head = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    out = np.zeros(len(order), bool)
    out[order] = (doc[head] != doc[order]) | (at[head] != at[order])
    return out


def _minimisers(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(window, minimiser, owner, at)``: every window's fingerprint and minimiser, the index of its text, and its first word there."""
    words, first = word_hashes(texts, _CODES)
    window = window_hashes(words, size)
    if not len(window):
        return window, window, np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))[: len(window)]
    whole = np.arange(len(window)) + size <= first[1:][owner]
    minimiser = sliding_min(window_hashes(words, SEED_WORDS), size - SEED_WORDS + 1)[whole]
    return window[whole], minimiser, owner[whole], np.flatnonzero(whole) - first[owner[whole]]


def _count_minimisers(size: int):
    def run(batches):
        for batch in batches:
            _, minimiser, _, _ = _minimisers(batch["text"], size)
            names, n = np.unique(minimiser, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n, pa.int64())], names=["minimiser", "n"])

    return run


class Dealing:
    """How windows are dealt to buckets: by minimiser, and those of a common minimiser to several buckets in a row."""

    def __init__(self, buckets: int, common: dict[int, int]):
        self.buckets = buckets
        self.names = np.array(sorted(common), np.uint64)
        self.parts = np.array([common[m] for m in sorted(common)], np.uint64)

    def bucket(self, minimiser: np.ndarray, window: np.ndarray) -> np.ndarray:
        out = mix(minimiser) % np.uint64(self.buckets)
        if len(self.names):
            at = np.minimum(np.searchsorted(self.names, minimiser), len(self.names) - 1)
            parts = np.where(self.names[at] == minimiser, self.parts[at], np.uint64(1))
            out = (out + window % parts) % np.uint64(self.buckets)
        return out.astype(np.int64)


def deal(texts: DataFrame, size: int, least_buckets: int) -> Dealing:
    """Plan the buckets for ``texts (doc_id, text)`` from the windows of some of them.

    A minimiser is common if it has more windows than a bucket should hold on average; there are fewer of these than buckets."""
    seen = texts.sample(LOOK, seed=1).select("text").mapInArrow(_count_minimisers(size), "minimiser long, n long").groupBy("minimiser").agg(F.sum("n").alias("n"))
    seen = work_table(seen, "minimisers")
    total = seen.agg(F.sum("n")).head()[0] or 0
    buckets = max(least_buckets, int(total / LOOK / BUCKET_WINDOWS))
    fair = max(COMMON, total / buckets)
    common = {r.minimiser % (1 << 64): min(buckets, int(r.n // fair) + 1) for r in seen.where(F.col("n") > fair).collect()}
    return Dealing(buckets, common)


def _send(size: int, dealing: Dealing):
    """Texts to packed pieces: ``(bucket, pieces, windows)``. Pieces without windows are repeats
    already found among the task's own texts."""

    def run(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS):
                part = batch.slice(begin, TEXTS).sort_by("doc_id")
                window, minimiser, owner, at = _minimisers(part["text"], size)
                if not len(window):
                    continue
                doc = part["doc_id"].to_numpy()[owner]
                again = occurs_earlier(window, doc, at)

                known, _ = pieces(doc[again], at[again])
                window, doc, at = window[~again], doc[~again], at[~again]
                bucket = dealing.bucket(minimiser[~again], window)
                sent, start = pieces(doc, at, bucket)
                bucket = bucket[start]
                order = np.argsort(bucket, kind="stable")
                counts = sent["count"][order].astype(np.int64)
                shift = start[order] - (np.cumsum(counts) - counts)
                window = window[np.arange(len(window)) + np.repeat(shift, counts)]
                names, cut = np.unique(bucket[order], return_index=True)
                cuts = np.append(cut, len(order))
                ends = np.append(0, np.cumsum(counts))[cuts]
                sent = sent[order]
                rows = [(int(b), sent[i:j].tobytes(), window[k:l].tobytes())
                        for b, i, j, k, l in zip(names, cuts[:-1], cuts[1:], ends[:-1], ends[1:])]
                if len(known):
                    rows.append((int(known["doc"][0]) % dealing.buckets, known.tobytes(), b""))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                    names=["bucket", "pieces", "windows"]) if rows else pa.RecordBatch.from_pylist(
                        [], pa.schema([("bucket", pa.int64()), ("pieces", pa.binary()), ("windows", pa.binary())]))

    return run


def _spans(found: np.ndarray, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(found["doc"]), pa.array(found["start"]), pa.array(found["start"] + found["count"] + np.int32(size - 1))],
        names=["doc_id", "start", "stop"])


def _repeats_in_bucket(sent: np.ndarray, window: np.ndarray) -> np.ndarray:
    count = sent["count"].astype(np.int64)
    begin = np.cumsum(count) - count
    order = np.lexsort((sent["start"], sent["doc"]))
    sent, count, begin = sent[order], count[order], begin[order]
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    window = window[np.repeat(begin, count) + within]
    doc, at = np.repeat(sent["doc"], count), (np.repeat(sent["start"], count) + within).astype(np.int32)
    again = occurs_earlier(window, doc, at)
    return pieces(doc[again], at[again])[0]


def _sort_buckets(size: int):
    """Packed pieces, ordered by bucket, to the spans of words that repeat earlier ones."""

    def run(batches):
        bucket, held = None, []

        def flush():
            if held:
                sent, window = (b"".join(x) for x in zip(*held))
                held.clear()
                yield _spans(_repeats_in_bucket(np.frombuffer(sent, _PIECE), np.frombuffer(window, np.uint64)), size)

        for batch in batches:
            for b, sent, window in zip(*(c.to_pylist() for c in batch.columns)):
                if not window:
                    yield _spans(np.frombuffer(sent, _PIECE), size)
                    continue
                if b != bucket:
                    yield from flush()
                    bucket = b
                held.append((sent, window))
        yield from flush()

    return run


def _cut(batches):
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            n_words.append(len(words))
            if spans.is_valid:
                edges = spans.values.flatten()
                depth = np.zeros(len(words) + 1, np.int32)
                np.add.at(depth, edges[0].to_numpy(), 1)
                np.subtract.at(depth, edges[1].to_numpy(), 1)
                stay = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
                words = [words[i] for i in stay.tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for every row of ``docs (doc_id, text)``.

    A word goes if it lies in a run of ``size`` words that also starts earlier: in a document with a
    smaller id, or earlier in the same one. All runs are judged on the texts as given. ``text`` holds
    the words that stay, joined by single spaces; upper and lower case differ. Null texts have no
    words; texts under ``size`` words stay whole. Rows repeating an id and text count as one
    document and are cut alike; a row without an id is compared with nothing. Other columns are ignored.
    """
    if size < SEED_WORDS:
        raise ValueError(f"windows need at least {SEED_WORDS} words")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = texts.where("doc_id is not null")
    dealing = deal(known, size, partitions * BUCKETS_PER_PARTITION)
    spans = (
        known.mapInArrow(_send(size, dealing), "bucket long, pieces binary, windows binary")
        .repartition(dealing.buckets // BUCKETS_PER_PARTITION, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_sort_buckets(size), "doc_id long, start int, stop int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 20-word runs that occur earlier, with a digest of what is kept."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
