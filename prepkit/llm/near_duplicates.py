"""Near-duplicate documents: similarity sketches find candidates, full shingle sets decide.

1. Every text becomes its set of word shingles. Documents with equal sets form one class, so a
   text copied a million times is compared once.
2. Each class gets a sketch of ``bands * ROWS`` coordinates. In a round, every shingle is hashed
   into one coordinate, which keeps the smallest hash it receives; rounds go on until no
   coordinate is empty. Long texts need one or two rounds instead of one hash per coordinate
   and shingle, and the last rounds fill each coordinate in turn, so the sketch always completes.
   Two sets agree in a coordinate with the probability of their Jaccard similarity.
3. Classes that agree in a whole band of coordinates are candidates. All classes connected by
   bands form a family; every link lies inside one.
4. Inside a family, documents are searched breadth first: each document reached is compared, on
   full sets, with those not reached yet. A family of near copies empties at once, so this takes
   far fewer comparisons than all pairs. Families beyond ``BLOCK_SHINGLES`` are dealt in blocks,
   and every pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.components import connected_components
from prepkit.llm.words import byte_codes, mix, window_hashes, word_hashes
from prepkit.operators.ordered import work_table
from prepkit.sources.tables import read_table

# Coordinates per band. Unrelated documents of similarity s share a band with odds s**ROWS.
ROWS = 6
# A link at the threshold shares no band with at most this probability.
MISS = 1e-6
# Shingles of one family that a task holds from each of its two blocks (8 bytes each).
BLOCK_SHINGLES = 4_000_000
# Texts turned into sketches at a time.
TEXTS = 1000

_EMPTY = np.uint64(2**64 - 1)
_CODES = byte_codes(fold_case=True)


def bands_for(percent: int) -> int:
    """How many bands keep the chance of missing a link at ``percent`` similarity below ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** ROWS)))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct fingerprints of every ``size`` consecutive words of each text, A-Z read as a-z.

    A text with fewer words has its whole sequence as its one shingle; without words, none."""
    words, first = word_hashes(texts, _CODES)
    windows = window_hashes(words, size)
    sets = []
    for i, j in zip(first[:-1].tolist(), first[1:].tolist()):
        if j - i >= size:
            x = np.sort(windows[i : j - size + 1])
            sets.append(x[np.append(True, x[1:] != x[:-1])])
        else:
            sets.append(window_hashes(words[i:j], j - i) ^ np.uint64(j - i) if j > i else words[:0])
    return sets


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each (non-empty) set; see the module's text, point 2."""
    out = np.full(len(sets) * size, _EMPTY)
    shingles = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    for turn in range(2 * size):
        hashed = mix(shingles + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        place = (hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if turn < size else np.uint64(turn - size)
        at = row * size + place.astype(np.int64)
        free = out[at] == _EMPTY
        np.minimum.at(out, at[free], (hashed << np.uint64(32) | hashed >> np.uint64(32))[free])
        open_rows = (out.reshape(-1, size) == _EMPTY).any(axis=1)
        if not open_rows.any():
            break
        still = open_rows[row]
        shingles, row = shingles[still], row[still]
    return out.reshape(-1, size)


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """A fingerprint of each band of each set's sketch, as ``(sets, bands)``."""
    coordinates = sketches(sets, bands * ROWS).reshape(len(sets), bands, ROWS)
    keys = np.arange(bands, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(ROWS):
        keys = mix(keys + coordinates[:, :, k])
    return keys.view(np.int64)


def _describe(size: int, bands: int):
    """Per text: id, set size, a 128-bit fingerprint of the set, and its band keys."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                sets = shingle_sets(part.column(1), size)
                full = [i for i, x in enumerate(sets) if len(x)]
                keys: list = [None] * len(sets)
                if full:
                    for i, k in zip(full, band_keys([sets[i] for i in full], bands)):
                        keys[i] = k
                sums = [[int(mix(x ^ np.uint64(salt)).sum()) - 2**63 for x in sets] for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                     pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return run


def reach(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set that it is connected to by links of at least
    ``percent`` Jaccard similarity (its own if it has none before it)."""
    root = np.arange(len(sets))
    size = np.array([len(x) for x in sets])
    shingle, code = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(code, np.cumsum(size)[:-1])
    marked = np.zeros(len(shingle), np.int32)
    left, flat = np.arange(len(sets)), code  # those not reached, and their shingles end to end
    start = np.cumsum(size) - size
    waiting = np.ones(len(sets), bool)
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queue = [seed]
        while queue and waiting.any():
            x = queue.pop()
            if 2 * np.count_nonzero(waiting[left]) < len(left):
                stay = waiting[left]
                flat = flat[np.repeat(stay, size[left])]
                left = left[stay]
                start = np.cumsum(size[left]) - size[left]
            marked[own[x]] = 1
            common = np.add.reduceat(marked[flat], start)
            marked[own[x]] = 0
            linked = left[(100 * common >= percent * (size[left] + size[x] - common)) & waiting[left]]
            root[linked] = seed
            waiting[linked] = False
            queue.extend(linked.tolist())
    return root


def _search(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        root = reach(shingle_sets(table["text"], size), percent)
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(ids[root], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs (doc_id, text)``.

    Two documents are linked when the sets of their ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest id that links
    lead to, and ``kept`` marks the document that bears it. Null and wordless texts have no
    shingles and no links. Rows that repeat an id count as one document; a row without an id is
    compared with nothing and kept. Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    bands = bands_for(percent)
    described = work_table(texts.mapInArrow(
        _describe(size, bands), "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "shingles")
    same = ["n_shingles", "set_a", "set_b"]
    classes = work_table(described.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")), "shingle-classes")

    banded = classes.select("first_id", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("first_id").alias("b"), F.max("first_id").alias("last")).where("b < last")
    families = connected_components(banded.join(shared, "key").selectExpr("first_id as a", "b"))

    members = families.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = members.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own"))
    # Each pair of blocks (low, high) meets in one task; a family of one block has the pair (0, 0).
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or own <> other")
    links = (
        texts.join(paired, "doc_id")
        .select("doc_id", "text", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .groupBy("component", "low", "high")
        .applyInArrow(_search(size, percent), "a long, b long")
    )
    found = connected_components(links).withColumnRenamed("node", "first_id")

    named = classes.drop("keys").join(found, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return described.drop("keys").join(named, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, that no near duplicate stands for: one of each group, as :func:`near_duplicates` finds them.

    The row with the smallest id stays. Every row is judged by its own text, whether its id is null, repeated or neither; of rows
    equal in id and text, one stays."""
    key = F.xxhash64(F.col("doc_id").cast("long"), "text")
    rows = docs.select(key.alias("doc_id"), F.struct("*").alias("row"))
    groups = near_duplicates(rows.select("doc_id", "row.text"), size, percent).select("doc_id", "component_id")
    named = groups.join(rows.select("doc_id", F.col("row.doc_id").alias("id")), "doc_id")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first")).select("first.doc_id")
    return rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)
