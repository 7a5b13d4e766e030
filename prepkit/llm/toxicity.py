"""Toxic passages: stretches of text whose words speak for the toxic class.

1. Every word is hashed to one of ``FEATURES`` slots, and so is its stem (its first ``STEM`` bytes),
   since insults are inflected. Slots are counted over all documents, and over
   a bounded sample of labelled ones by class.
2. A slot's weight is the log-odds of its rate in toxic against clean texts, and a word's
   weight that of its word or stem, whichever is higher. The corpus counts serve
   as a Dirichlet prior, which draws the log-odds of rare words towards zero. Log-odds count in proportion
   to their certainty, which grows with every label that shows the word; a word without any costs ``NEUTRAL``.
3. One scan from left to right finds all maximal scoring segments of a text.
4. How high segments score by chance in a text of n words follows an extreme-value law, whose decay
   comes from the corpus counts. A logistic curve, fitted on the labelled sample, turns evidence
   and its surprise under that law into a probability. A labelled text is measured without its own
   counts, or words that only it holds would make the curve too sure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.words import byte_codes, stem_hashes, word_hashes
from prepkit.sources.tables import read_table

FEATURES = 1 << 18
STEM = 4
# Labelled documents that the classifier learns from at most; chosen by a hash of their ids.
LABELLED = 50_000
# Weight of the corpus counts, in words.
PRIOR_WORDS = 3_000.0
# Standard errors at which log-odds count half. Copies of a text and words repeated in it are no independent
# observations, so this is far above the usual two.
DOUBT = 24.0
# What a word without evidence costs a segment.
NEUTRAL = -0.2
# Texts hashed at a time.
TEXTS = 1000

# Words are runs of letters here, so that marks around them don't matter.
_CODES = byte_codes(fold_case=True, separators=bytes(b for b in range(128) if not chr(b).isalpha()))
_COUNTS = "slot long, n long, toxic long, clean long"
_PASSAGES = "array<struct<start: int, stop: int, weight: double>>"


def slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots of every word and its stem, as two columns, and each text's first word (n + 1 values)."""
    words, first = word_hashes(texts, _CODES)
    both = np.column_stack([words, stem_hashes(texts, _CODES, STEM)])
    return (both % np.uint64(FEATURES)).astype(np.int64), first


def _count(batches):
    """Slot counts of a whole partition: of all words, of toxic texts and of clean texts."""
    total = np.zeros((3, FEATURES), np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            part = batch.slice(start, TEXTS)
            slot, first = slots(part["text"])
            label = np.repeat(part["toxic"].fill_null(-1).to_numpy(zero_copy_only=False), np.diff(first))
            for row, chosen in zip(total, (slot, slot[label == 1], slot[label == 0])):
                row += np.bincount(chosen.ravel(), minlength=FEATURES)
    seen = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *total[:, seen])], names=["slot", "n", "toxic", "clean"])


def slot_weights(n: np.ndarray, toxic: np.ndarray, clean: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The weight in a segment of slots with these counts; ``totals`` has the sums over all slots.

    Certainty comes from the likelihood ratio between one rate for both classes and a rate for each,
    so a word never seen in clean texts becomes certain by its toxic ones alone."""
    prior = PRIOR_WORDS * (n + 1) / (totals[0] + FEATURES)
    odds = [(c + prior) / (total + PRIOR_WORDS - c - prior) for c, total in ((toxic, totals[1]), (clean, totals[2]))]
    log_odds = np.log(odds[0] / odds[1])
    ratio = np.zeros(len(n))
    for c, total in ((toxic, totals[1]), (clean, totals[2])):
        expected = (toxic + clean) * total / max(totals[1] + totals[2], 1)
        ratio += 2 * c * np.log(np.where(c > 0, c, 1) / np.where(c > 0, expected, 1))
    ratio = np.maximum(ratio, 0)
    return np.where((log_odds > 0) & (toxic > 0), NEUTRAL + ratio / (ratio + DOUBT**2) * (log_odds - NEUTRAL), NEUTRAL)


def weights(n: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, float]:
    """Each slot's weight in a segment, and the decay of chance scores."""
    weight = slot_weights(n, toxic, clean, np.array([n.sum(), toxic.sum(), clean.sum()]))
    # The decay solves sum(rate * exp(decay * weight)) = 1; without evidence any value serves.
    rate = (n + 1) / (n + 1).sum()
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (rate * np.exp(middle * weight)).sum() < 1 else (low, middle)
    return weight, max(low, 1e-3)


def maximal_segments(weight: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence as ``(start, stop, sum)``.

    A segment is maximal if no part of it scores more and no longer segment with that property
    holds it. Only positive values can begin or end one, so the scan visits just those. Every segment
    keeps the place of the nearest one before it that starts from a lower sum; a search follows these
    links, so the time is linear in the text's length."""
    sums = np.append(0.0, np.cumsum(weight))
    hits = np.flatnonzero(weight > 0)
    found: list[tuple[int, int, float, float, int]] = []  # start, stop, sum before, sum after, link
    for i, before, after in zip(hits.tolist(), sums[hits].tolist(), sums[hits + 1].tolist()):
        start, j = i, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            start, _, before, _, link = found[j]
            del found[j:]
            j = link
        found.append((start, i + 1, before, after, j))
    return [(a, b, y - x) for a, b, x, y, _ in found]


def evidence(segments: list[tuple[int, int, float]], n: int, decay: float) -> tuple[float, float]:
    """Two measures of a text: all its segments' evidence, and how much they exceed what chance
    makes of ``n`` words."""
    scores = decay * np.array([s for _, _, s in segments])
    return float(np.log1p(scores.sum())), float(np.log1p(np.maximum(scores - np.log(max(n, 1)), 0).sum()))


def weights_without(slot: np.ndarray, toxic: bool, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The weights of a labelled text's slots, as the other texts' labels have them."""
    own, place, times = np.unique(slot, return_inverse=True, return_counts=True)
    n, *labelled = counts[:, own]
    labelled[0 if toxic else 1] = labelled[0 if toxic else 1] - times
    totals = totals - slot.size * np.array([0, toxic, not toxic])
    return slot_weights(n, *labelled, totals)[place.reshape(slot.shape)]


def _measure(shared):
    def run(batches):
        weight, decay, counts = shared.value
        totals = counts.sum(axis=1)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                slot, first = slots(part["text"])
                score = weight[slot].max(axis=1)
                for i, j, toxic in zip(first[:-1], first[1:], part["toxic"].to_pylist()):
                    if toxic is not None and j > i:
                        score[i:j] = weights_without(slot[i:j], toxic == 1, counts, totals).max(axis=1)
                segments = [maximal_segments(score[i:j]) for i, j in zip(first[:-1], first[1:])]
                measures = [evidence(s, j - i, decay) if s else (0.0, 0.0) for s, i, j in zip(segments, first[:-1], first[1:])]
                flat = [x for found in segments for x in found]
                columns = [pa.array([x[k] for x in flat], kind) for k, kind in enumerate((pa.int32(), pa.int32(), pa.float64()))]
                ends = pa.array(np.cumsum([0, *map(len, segments)]), pa.int32())
                passages = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "stop", "weight"]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["toxic"], *(pa.array(x, pa.float64()) for x in zip(*measures)), passages],
                    names=["doc_id", "toxic", "total", "surprise", "passages"])

    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic curve over the columns of ``x``, the last one being the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def toxicity(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """``(doc_id, score, passages)`` for every row of ``docs (doc_id, text)``, learned from ``labels
    (doc_id, toxic)``.

    ``score`` is the probability of the toxic label; ``passages`` lists the segments behind it, in
    words. Null and empty texts get the score of a text without evidence. A document labelled twice counts as toxic if
    one label says so; null labels are ignored, and without labels every score is 0.5. Rows are scored one by
    one, so repeated and null ids change nothing; other columns are ignored."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    known = (
        labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    )
    known = F.broadcast(known)  # at most ``labelled`` rows
    counted = texts.join(known, "doc_id", "left").select("text", "toxic").mapInArrow(_count, _COUNTS)
    table = counted.groupBy("slot").agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "clean"))).toPandas()
    counts = np.zeros((3, FEATURES))
    counts[:, table["slot"].to_numpy(int)] = table[["n", "toxic", "clean"]].to_numpy().T

    shared = context.broadcast((*weights(*counts), counts))
    schema = f"doc_id long, toxic int, total double, surprise double, passages {_PASSAGES}"
    sample = texts.join(known, "doc_id").mapInArrow(_measure(shared), schema).select("total", "surprise", "toxic").toPandas()
    a, b, c = fit_logistic(sample[["total", "surprise"]].to_numpy(float), sample["toxic"].to_numpy(float)).tolist()
    measured = texts.withColumn("toxic", F.lit(None).cast("int")).mapInArrow(_measure(shared), schema)
    return measured.select("doc_id", (1 / (1 + F.exp(-(a * F.col("total") + b * F.col("surprise") + c)))).alias("score"), "passages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
