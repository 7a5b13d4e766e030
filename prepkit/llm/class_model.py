"""Language-model scores from a class-based bigram model.

Every word belongs to a class. A word's probability is that of its class after the word before, times
its own share of the class. Classes are few, so their transitions are well estimated even for words
seen once.

1. Words are counted over all training texts. Those that make up at least ``CORE_SHARE`` of all tokens
   form the core; there can't be more than 1 / ``CORE_SHARE`` of them, however large the corpus.
2. Exchange clustering puts core words into classes: in each round a word moves to the class that makes
   its neighbours most likely, its own part in the counts of its present class left out. All words of a
   round choose by the same counts, so a round is one distributed job. Half of the words may move in a
   round, so that words don't swap places forever.
3. Every other word joins the class that fits its neighbours among the core words best.
4. Transitions are counted between the classes of all words and what stood before them: the class of
   a core word, or any word outside the core.

Words are known by 64-bit fingerprints. To score texts, each task holds the words that make up at least
``HEAD_SHARE`` of all tokens (again a bounded number); the others look up their counts in a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.words import byte_codes, word_hashes
from prepkit.operators.ordered import work_table
from prepkit.sources.tables import read_table

CLASSES = 64
ROUNDS = 4
CORE_SHARE = 2e-5
HEAD_SHARE = 2e-6
# Texts whose words are looked at together.
TEXTS = 2000
# Observations by which the classes' overall frequencies count in every transition.
PRIOR = 10.0
# The fingerprint of the token that ends every text, and stands before its first word.
END = np.uint64(1)

_CODES = byte_codes(fold_case=True)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of all texts in order, A-Z read as a-z, an end token after each text; and where texts start (n + 1 values)."""
    words, first = word_hashes(texts, _CODES)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _slices(batches, column: str = "text"):
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            part = batch.slice(start, TEXTS)
            yield part, *tokens(part.column(column))


def _places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted array ``known``; its length for words that aren't there."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, len(known))


def _before(values: np.ndarray, end: int) -> np.ndarray:
    """What stands before each token; an end token before the first."""
    return np.concatenate([[end], values[:-1]])


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _count_words(batches):
    for _, words, _ in _slices(batches):
        word, n = np.unique(words, return_counts=True)
        yield _batch(word=word.view(np.int64), n=n)


def _count_pairs(core: np.ndarray):
    """Neighbours of which at least one is a core word, by their places; others share the place after the last."""

    def run(batches):
        for _, words, _ in _slices(batches):
            place = _places(words, core)
            pairs, n = np.unique(_before(place, int(_places(np.array([END]), core)[0])) * (len(core) + 1) + place, return_counts=True)
            a, b = np.divmod(pairs, len(core) + 1)
            some = (a < len(core)) | (b < len(core))
            yield _batch(a=a[some], b=b[some], n=n[some])

    return run


def _count_transitions(classes: np.ndarray):
    """Transitions between the classes of neighbours, ``classes`` by place."""

    def run(batches):
        total = np.zeros((CLASSES + 1) ** 2, np.int64)
        for batch in batches:
            a, b, n = (batch.column(c).to_numpy() for c in ("a", "b", "n"))
            np.add.at(total, classes[a] * (CLASSES + 1) + classes[b], n)
        yield _batch(a=np.flatnonzero(total), n=total[total > 0])

    return run


def _count_contexts(classes: np.ndarray, part: int):
    """The classes before and after each core word whose turn it is, as ``context``: those after come behind all that stand before."""

    def run(batches):
        width = 2 * (CLASSES + 1)
        for batch in batches:
            a, b, n = (batch.column(c).to_numpy() for c in ("a", "b", "n"))
            key = np.concatenate([b * width + classes[a], a * width + CLASSES + 1 + classes[b]])
            turn = np.concatenate([b, a])
            mine = (turn % 2 == part) & (turn < len(classes) - 1)
            key, at = np.unique(key[mine], return_inverse=True)
            yield _batch(word=key // width, context=key % width, n=np.bincount(at, np.concatenate([n, n])[mine], len(key)).astype(np.int64))

    return run


def fits(contexts: np.ndarray, transitions: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
    """How well each class fits words with these counts of ``contexts`` (classes before, classes after), as log-likelihood.

    ``own`` holds the words' present classes, whose counts include the words themselves; these are left out there."""
    size = CLASSES + 1
    before, after = transitions[:, :CLASSES].T, transitions[:CLASSES]

    def weights(around: np.ndarray) -> np.ndarray:
        return np.log(around + 1) - np.log(around.sum(axis=-1, keepdims=True) + size)

    out = contexts @ np.concatenate([weights(before), weights(after)], axis=1).T
    if own is not None:
        rest = [np.maximum(around[own] - seen, 0) for around, seen in ((before, contexts[:, :size]), (after, contexts[:, size:]))]
        out[np.arange(len(own)), own] = (contexts * np.concatenate([weights(x) for x in rest], axis=1)).sum(axis=1)
    return out


def _choose(transitions: np.ndarray, classes: np.ndarray | None = None):
    """Add ``cls``, the best class for each ``word`` with its ``contexts``; core words are places in ``classes``."""

    def run(batches):
        for batch in batches:
            found = batch.column("contexts")
            row = np.repeat(np.arange(batch.num_rows), np.diff(found.offsets.to_numpy()))
            seen = found.flatten()
            contexts = np.zeros((batch.num_rows, 2 * (CLASSES + 1)))
            np.add.at(contexts, (row, seen.field("context").to_numpy()), seen.field("n").to_numpy())
            best = fits(contexts, transitions, None if classes is None else classes[batch.column("word").to_numpy()]).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.int32())], names=[*batch.schema.names, "cls"])

    return run


def _with_classes(contexts: DataFrame, transitions: np.ndarray, classes: np.ndarray | None = None) -> DataFrame:
    """``(word, contexts, cls)`` from ``(word, context, n)``, already dealt by word. Contexts are few, so no word's group is large."""
    summed = contexts.groupBy("word", "context").agg(F.sum("n").alias("n"))
    grouped = summed.groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("contexts"))
    return grouped.mapInArrow(_choose(transitions, classes), "word long, contexts array<struct<context: long, n: long>>, cls int")


def exchange_classes(pairs: DataFrame, counts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The class of every core word, and the transitions between classes, from their neighbours ``pairs (a, b, n)``.

    ``counts`` are the core words' frequencies. They begin in turn, by frequency, in each of the classes. The last
    value of the classes, and the last row and column of the transitions, stand for all words outside the core."""
    classes = np.full(len(counts) + 1, CLASSES, np.int64)
    classes[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) % CLASSES

    def transitions() -> np.ndarray:
        total = np.zeros((CLASSES + 1) ** 2, np.int64)
        for r in pairs.mapInArrow(_count_transitions(classes), "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).collect():
            total[r.a] = r.n
        return total.reshape(CLASSES + 1, CLASSES + 1)

    for turn in range(2 * rounds):
        contexts = pairs.mapInArrow(_count_contexts(classes, turn % 2), "word long, context long, n long").repartition("word")
        moved = _with_classes(contexts, transitions(), classes).select("word", "cls").toArrow()
        classes[moved["word"].to_numpy()] = moved["cls"].to_numpy()
    return classes, transitions()


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary (word, n, cls)`` is a table of all words; the arrays are of bounded size."""

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    core: np.ndarray  # fingerprints of the core words, sorted
    core_classes: np.ndarray  # their classes, then the one that stands for all other words
    head: np.ndarray  # fingerprints of the words that tasks hold, sorted
    head_counts: np.ndarray
    head_classes: np.ndarray
    after: np.ndarray  # log10 probability of a class (columns) after what stood before (rows)
    sizes: np.ndarray  # tokens of each class
    discount: float  # taken from every word's count, for words not seen
    unseen: np.ndarray  # log10 probability of a word not seen, after what stood before

    def base_score(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words by their counts alone, one added to each."""
        return np.log10((counts + 1) / (self.n_tokens + self.n_words + 1))

    def score(self, counts: np.ndarray, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 probability of words, by their counts (0: not seen) and classes, after what stood ``before``."""
        own = np.log10(np.maximum(counts - self.discount, 1e-9) / np.maximum(self.sizes[classes], 1))
        return np.where(counts > 0, self.after[before, classes] + own, self.unseen[before])


def _count_rare(core: np.ndarray, classes: np.ndarray):
    """Contexts of the words outside the core: what stood before and after, packed in one number."""

    def run(batches):
        size = CLASSES + 1
        end = int(classes[_places(np.array([END]), core)[0]])
        for _, words, _ in _slices(batches):
            cls = classes[_places(words, core)]
            rare = np.flatnonzero(cls == CLASSES)
            both = _before(cls, end)[rare] * size + cls[rare + 1]  # an end token follows every word
            yield _batch(word=words[rare].view(np.int64), both=both.astype(np.int32))

    return run


def _sorted(words: DataFrame, *columns: str) -> list[np.ndarray]:
    """The fingerprints of a bounded table of words in order, and these columns (0 for the end token, if it isn't there)."""
    table = words.select("word", *columns).toArrow()
    found = [table["word"].to_numpy().view(np.uint64), *(table[c].to_numpy() for c in columns)]
    if END not in found[0]:
        found = [np.append(x, x.dtype.type(first)) for x, first in zip(found, [END] + [0] * len(columns))]
    order = np.argsort(found[0])
    return [x[order] for x in found]


def fit_class_model(docs: DataFrame) -> ClassModel:
    """Learn classes, transitions and word counts from all of ``docs (text)``.

    A null text is empty. Learned from no rows, the model knows no words, and takes every text for one it hasn't seen."""
    texts = docs.select("text")
    words = work_table(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_tokens, n_words, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).head()
    is_end = F.col("word") == int(END)
    core, counts = _sorted(words.where((F.col("n") >= CORE_SHARE * n_tokens) | is_end), "n")
    pairs = work_table(texts.mapInArrow(_count_pairs(core), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "word-pairs")
    classes, transitions = exchange_classes(pairs, counts)

    size = CLASSES + 1
    both = F.array((F.col("both") / size).cast("int").cast("long"), (F.col("both") % size + size).cast("long"))
    contexts = texts.mapInArrow(_count_rare(core, classes), "word long, both int").repartition("word").select("word", F.explode(both).alias("context"), F.lit(1).cast("long").alias("n"))
    rare = work_table(_with_classes(contexts, transitions), "rare-words")
    before = rare.select("word", "cls", F.explode("contexts").alias("x")).where(F.col("x.context") < size)
    after = transitions[:, :CLASSES].astype(np.float64)
    for r in before.groupBy("cls", "x.context").agg(F.sum("x.n").alias("n")).collect():
        after[r.context, r.cls] += r.n

    known = words.sparkSession.createDataFrame(pa.table({"word": core.view(np.int64), "n": counts, "cls": pa.array(classes[:-1], pa.int32())}))
    n_before = F.aggregate("contexts", F.lit(0).cast("long"), lambda total, x: total + F.when(x["context"] < size, x["n"]).otherwise(0))
    vocabulary = known.where("n > 0").union(rare.select("word", n_before, "cls"))
    sizes, types = np.zeros((2, CLASSES))
    for r in vocabulary.groupBy("cls").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        sizes[r.cls], types[r.cls] = r.n, r.types
    # Words not seen take what all words of a class are discounted by, and all of a class without words.
    discount = (once + 1) / (once + 2 * twice + 2)
    after = (after + PRIOR * (sizes + 1) / (sizes + 1).sum()) / (after.sum(axis=1, keepdims=True) + PRIOR)
    unseen = after @ np.where(sizes > 0, discount * types / np.maximum(sizes, 1), 1)
    head = _sorted(vocabulary.where((F.col("n") >= HEAD_SHARE * n_tokens) | is_end), "n", "cls")
    return ClassModel(vocabulary, n_tokens, n_words, core, classes, *head, np.log10(after), sizes, discount, np.log10(unseen))


SCORES = "print long, doc_id long, texts long, n_tokens long, n_known long, base_score double, score double"


def _score_head(model: dict):
    """Sums over the words that the task holds, one row per text."""

    def run(batches):
        m = ClassModel(None, **model)
        end = int(m.core_classes[_places(np.array([END]), m.core)[0]])
        for part, words, first in _slices(batches):
            before = _before(m.core_classes[_places(words, m.core)], end)
            at = _places(words, m.head)
            held = at < len(m.head)
            at = np.where(held, at, 0)
            sums = [np.where(held, x, 0) for x in (
                (m.head_counts[at] > 0).astype(np.int64), m.base_score(m.head_counts[at]), m.score(m.head_counts[at], m.head_classes[at], before))]
            known, base, score = (np.add.reduceat(x, first[:-1]) for x in sums)
            yield pa.RecordBatch.from_arrays(
                [part.column("print"), part.column("doc_id"), pa.array(np.ones(len(known), np.int64)), pa.array(np.diff(first)), *map(pa.array, (known, base, score))],
                names=["print", "doc_id", "texts", "n_tokens", "n_known", "base_score", "score"])

    return run


def _find_tail(model: dict):
    """The other words, with their text and what stood before them."""

    def run(batches):
        m = ClassModel(None, **model)
        end = int(m.core_classes[_places(np.array([END]), m.core)[0]])
        for part, words, first in _slices(batches):
            before = _before(m.core_classes[_places(words, m.core)], end)
            tail = np.flatnonzero(_places(words, m.head) == len(m.head))
            text = np.repeat(part.column("print").to_numpy(), np.diff(first))
            yield _batch(print=text[tail], word=words[tail].view(np.int64), before=before[tail].astype(np.int32))

    return run


def _score_tail(model: dict):
    def run(batches):
        m = ClassModel(None, **model)
        for batch in batches:
            counts, classes, before = (batch.column(c).to_numpy() for c in ("n", "cls", "before"))
            yield _batch(print=batch.column("print").to_numpy(), known=(counts > 0).astype(np.int64), base=m.base_score(counts), score=m.score(counts, classes, before))

    return run


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row of ``docs (doc_id, text)``.

    Tokens are the words and one end; ``n_known`` counts those seen in training. Both scores are log10
    probabilities of the whole text: ``base_score`` from word counts alone, ``score`` from the classes. A null
    text is empty, that is, an end only. Rows are scored one by one, whether their ids are null, repeated or neither; other columns
    are ignored."""
    arrays = {k: v for k, v in vars(model).items() if k != "vocabulary"}
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(F.xxhash64(doc_id, "text").alias("print"), doc_id.alias("doc_id"), "text")
    head = texts.mapInArrow(_score_head(arrays), SCORES)
    tail = texts.select("print", "text").mapInArrow(_find_tail(arrays), "print long, word long, before int").join(model.vocabulary, "word", "left")
    tail = tail.select("print", "before", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("cls", F.lit(0)).alias("cls"))
    nothing = F.lit(0).cast("long")
    tail = tail.mapInArrow(_score_tail(arrays), "print long, known long, base double, score double").select(
        "print", F.lit(None).cast("long").alias("doc_id"), nothing.alias("texts"), nothing.alias("n_tokens"), F.col("known").alias("n_known"), F.col("base").alias("base_score"), "score")
    # Equal rows have one print: their sums are shared out again.
    total = head.union(tail).groupBy("print").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("texts", "n_tokens", "n_known", "base_score", "score")])
    return total.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("texts")))).select(
        "doc_id", *[(F.col(c) / F.col("texts")).cast("long").alias(c) for c in ("n_tokens", "n_known")], *[(F.col(c) / F.col("texts")).alias(c) for c in ("base_score", "score")])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from six sevenths of them; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents")
    model = fit_class_model(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
