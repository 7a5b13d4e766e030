"""Benchmark items that leaked into documents, whole or with a few words changed.

An item of n words may differ from a document's passage in ``budget(n)`` word edits. Cut into one
piece more than that, at least one piece of a leaked item stands unchanged in the document. So every
document is searched for the pieces, and only around a hit is the edit distance computed, with one
bit per word of the item (Myers' method).

Benchmarks are small beside a corpus: their tables are sent to the tasks, and documents are never
shuffled. A benchmark beyond ``BLOCK_WORDS`` is worked through in blocks of that size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.words import WHITE_SPACE, byte_codes, window_hashes, word_hashes
from prepkit.sources.tables import read_table

# Words in the shortest piece; shorter items can't be told from ordinary text.
PIECE = 5
# Words of benchmark items that are searched for at a time.
BLOCK_WORDS = 2_000_000
# Texts searched at a time.
TEXTS = 1000

# Case and punctuation don't hide a leak.
_CODES = byte_codes(fold_case=True, separators=WHITE_SPACE + b"!\"'(),-.:;?[]`")


def budget(words: int) -> int:
    """Word edits within which an item counts as leaked: the most that leave pieces of ``PIECE`` words."""
    return words // PIECE - 1


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edit distance between ``item`` and any stretch of ``text``, and where the first such
    stretch ends. Bit i of the masks stands for word i of the item."""
    where: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, w in enumerate(text.tolist(), 1):
        equal = where.get(w, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ~(horizontal | up) & full, up & horizontal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        best = min(best, (distance, end))
    return best


class Items:
    """Benchmark items ready to be searched for: their words, and where their pieces begin."""

    def __init__(self, ids: list, texts: list):
        words, first = word_hashes(pa.array(texts, pa.string()), _CODES)
        self.words = {i: words[a:b] for i, a, b in zip(ids, first[:-1], first[1:]) if b - a >= PIECE}
        anchors = []
        for i, w in self.words.items():
            parts = budget(len(w)) + 1
            starts = window_hashes(w, PIECE)
            anchors += [(int(starts[k * len(w) // parts]), i, k * len(w) // parts, (k + 1) * len(w) // parts) for k in range(parts)]
        anchors.sort()
        self.pieces = [a[1:] for a in anchors]
        self.anchor = np.array([a[0] for a in anchors], np.uint64)
        # A quick first test: whether any anchor has these 20 bits.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.anchor & np.uint64(0xFFFFF)] = True

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text's index, item_id, distance, start, stop)`` of every item's best match in each text."""
        words, first = word_hashes(texts, _CODES)
        window = window_hashes(words, PIECE)
        at = np.flatnonzero(self.maybe[window & np.uint64(0xFFFFF)])
        low, high = (np.searchsorted(self.anchor, window[at], side) for side in ("left", "right"))
        hit = high > low
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried: dict[tuple[int, int], int] = {}
        for p, a, b in zip(at[hit].tolist(), low[hit].tolist(), high[hit].tolist()):
            text = int(np.searchsorted(first, p, "right")) - 1
            for item, begin, end in self.pieces[a:b]:
                item_words = self.words[item]
                if p + end - begin > first[text + 1] or not np.array_equal(words[p : p + end - begin], item_words[begin:end]):
                    continue
                key, edits = (text, item), budget(len(item_words))
                if tried.get(key) == p - begin or found.get(key, (1,))[0] == 0:
                    continue
                tried[key] = p - begin  # further pieces in the same place lead to the same stretch
                start = max(int(first[text]), p - begin - edits)
                stretch = words[start : min(int(first[text + 1]), p - begin + len(item_words) + edits)]
                distance, stop = best_match(item_words, stretch)
                if distance <= edits:
                    back = best_match(item_words[::-1], stretch[:stop][::-1])[1]
                    match = (distance, start + stop - back - int(first[text]), start + stop - int(first[text]))
                    found[key] = min(found.get(key, match), match)
        for (text, item), match in found.items():
            yield text, item, *match


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items, fetched and prepared in blocks of at most ``BLOCK_WORDS`` words (and one item)."""
    ids, texts, size = [], [], 0
    for row in items.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        n = len(row.text.split())
        if ids and size + n > BLOCK_WORDS:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += n
    yield Items(ids, texts)


def _find(shared):
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                rows = list(shared.value.search(part["text"]))
                if rows:
                    text, *rest = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(text)), *(pa.array(x, pa.int64()) for x in rest)],
                        names=["doc_id", "item_id", "distance", "start", "stop"])

    return run


def _drop(shared):
    def run(batches):
        for batch in batches:
            leaked = {n for s in range(0, batch.num_rows, TEXTS) for n in (s + x[0] for x in shared.value.search(batch["text"].slice(s, TEXTS)))}
            yield batch.filter(pa.array([n not in leaked for n in range(batch.num_rows)], pa.bool_()))

    return run


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, distance, start, stop)``: each item of ``items (item_id, text)`` found in a
    text of ``docs (doc_id, text)``, with its word edits and its place in words.

    Null texts, and items without an id or under ``PIECE`` words, match nothing. A document that holds an item twice
    has one row, for the closest match; repeated rows of ``docs`` give repeated rows. Other columns are ignored."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    schema = "doc_id long, item_id long, distance long, start long, stop long"
    found = [texts.mapInArrow(_find(context.broadcast(block)), schema) for block in item_blocks(items)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no item; see :func:`leaks`."""
    for block in item_blocks(items):
        docs = docs.mapInArrow(_drop(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
