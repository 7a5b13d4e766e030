"""Byte-level BPE: encoding texts to token ids and decoding them, in batched numpy rounds.

A vocabulary file (the JSON format of the ``tokenizers`` library) is read once on the driver and
broadcast; its size does not depend on the data. Texts are cut at white space into pieces. Pieces
not seen before are encoded together: their symbols lie in one flat array, and each round looks up
all neighbouring pairs by binary search in the sorted merge table and joins, in every word, the pair
of the lowest rank. Each task keeps the pieces it has met, since most come again. Very long words are
merged one pair after the other, since every round would search all of them again.
"""

from __future__ import annotations

import json
import os
import re
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.words import text_bytes
from prepkit.sources.tables import read_table

# Distinct pieces that a task remembers before it starts anew.
REMEMBERED = 500_000
# Texts encoded at a time.
TEXTS = 500
# Bytes from which a word is encoded by itself.
LONG_WORD = 500

# Unicode white space, as a character class.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split of byte-level BPE: contractions, letters, digits and other signs, each with at most one
# space before it, and white space.
_SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
# Wider pieces, between whose ends the split above always cuts.
_PIECES = re.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_NO_RANK = np.int64(2**62)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 signs stand
    for themselves, the other bytes for the letters from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Vocabulary:
    """The tables of one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        value = {c: b for b, c in enumerate(letters)}
        self.byte_ids = np.array([ids[c] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        spelled = {i: bytes(value[c] for c in token) for token, i in ids.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.spelling = np.frombuffer(b"".join(table), np.uint8)
        self.length = np.array([len(x) for x in table], np.int64)
        self.start = np.cumsum(self.length) - self.length

    def ranks(self, key: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges."""
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], _NO_RANK)

    def encode_long_word(self, word: bytes) -> np.ndarray:
        """Token ids of one word whose rounds would each search all of it again: its pairs wait in
        order of rank and place, and a merge looks up only the two pairs that it makes."""
        symbol = self.byte_ids[np.frombuffer(word, np.uint8)]
        first = self.ranks(symbol[:-1] << 32 | symbol[1:])
        places = np.flatnonzero(first < _NO_RANK)
        waiting = np.sort(first[places] << 32 | places).tolist()
        rank = [*first.tolist(), _NO_RANK]
        symbol, after, before = symbol.tolist(), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        while waiting:
            lowest, at = divmod(heappop(waiting), 1 << 32)
            if rank[at] != lowest:
                continue  # one of the two has been merged since
            gone = after[at]
            symbol[at], symbol[gone], rank[gone] = int(self.merged[lowest]), -1, _NO_RANK
            after[at] = after[gone]
            if after[at] < len(word):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    rank[left] = self.rank_of.get(symbol[left] << 32 | symbol[right], _NO_RANK) if right < len(word) else _NO_RANK
                    if rank[left] < _NO_RANK:
                        heappush(waiting, rank[left] << 32 | left)
        return np.array([s for s in symbol if s >= 0], np.int64)

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each (non-empty) word, all words merged together round by round; very long ones apart."""
        out: list = [self.encode_long_word(w) if len(w) > LONG_WORD else None for w in words]
        name = np.array([i for i, x in enumerate(out) if x is None], np.int64)
        words = [words[i] for i in name.tolist()]
        size = np.array([len(w) for w in words], np.int64)
        symbol = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        while len(name):
            begin = np.cumsum(size) - size
            key = np.append(symbol[:-1] << 32 | symbol[1:], -1)
            key[begin + size - 1] = -1  # a word's last symbol has no partner
            rank = self.ranks(key)
            lowest = np.minimum.reduceat(rank, begin)
            join = (rank == np.repeat(lowest, size)) & (rank < _NO_RANK)
            # In a run like "aaa" pairs overlap; every second one counts, from the left.
            spot = np.flatnonzero(join)
            fresh = np.ones(len(spot), bool)
            fresh[1:] = spot[1:] != spot[:-1] + 1
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(spot)), 0))
            spot = spot[(np.arange(len(spot)) - run) % 2 == 0]
            symbol[spot] = self.merged[rank[spot]]
            stay = np.ones(len(symbol), bool)
            stay[spot + 1] = False
            done = lowest == _NO_RANK
            for i in np.flatnonzero(done).tolist():
                out[name[i]] = symbol[begin[i] : begin[i] + size[i]].copy()
            size_left = np.add.reduceat(stay.astype(np.int64), begin)[~done]
            symbol = symbol[stay & np.repeat(~done, size)]
            size, name = size_left, name[~done]
        return out


class Encoder:
    """Encodes texts with one vocabulary, remembering the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        self.code = {t: n for n, t in enumerate(self.vocabulary.special)}
        self.ids = np.array(list(self.vocabulary.special.values()), np.int32)
        self.size = np.ones(len(self.code), np.int64)

    def pieces(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return _PIECES.findall(text)
        return [p for n, part in enumerate(self.special.split(text)) for p in ([part] if n % 2 else _PIECES.findall(part))]

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces and append them to the tables."""
        new = list(pieces)
        split = [[w.encode() for w in _SPLIT.findall(p)] for p in new]
        words = list({w for ws in split for w in ws})
        ids = dict(zip(words, self.vocabulary.encode_words(words)))
        self.code.update((p, len(self.size) + n) for n, p in enumerate(new))
        self.size = np.append(self.size, [sum(len(ids[w]) for w in ws) for ws in split])
        self.ids = np.concatenate([self.ids, *(ids[w].astype(np.int32) for ws in split for w in ws)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids end to end, and the n + 1 offsets of the texts in them."""
        if len(self.code) > REMEMBERED:
            self.forget()
        pieces = [self.pieces(t) for t in texts]
        if new := set().union(*pieces) - self.code.keys():
            self.learn(new)
        code = np.fromiter((self.code[p] for ps in pieces for p in ps), np.int64, sum(map(len, pieces)))
        size = self.size[code]
        first = (np.cumsum(self.size) - self.size)[code]
        end = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(first - end[:-1], size) + np.arange(end[-1])]
        return ids, end[np.append(0, np.cumsum([len(p) for p in pieces])).astype(np.int64)]


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])


def _encode(shared):
    def run(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                ids, offsets = encoder.encode([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))], names=["doc_id", "token_ids"])

    return run


def spell(vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts that token ids stand for; ids outside the vocabulary stand for nothing, and bytes
    that are no UTF-8 for U+FFFD."""
    known = (ids >= 0) & (ids < len(vocabulary.length))
    ids = np.where(known, ids, 0)
    length = np.where(known, vocabulary.length[ids], 0)
    end = np.append(0, np.cumsum(length))
    data = vocabulary.spelling[np.repeat(vocabulary.start[ids] - end[:-1], length) + np.arange(end[-1])]
    ends = end[offsets]
    texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())])
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([data[i:j].tobytes().decode("utf-8", "replace") for i, j in zip(ends[:-1], ends[1:])], pa.large_string())
    return texts.cast(pa.string())


def _decode(shared):
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                lists = part["token_ids"]
                size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ids = lists.flatten().fill_null(-1).to_numpy()
                yield _with_column(part, "decoded", spell(shared.value, ids, np.append(0, np.cumsum(size)).astype(np.int64)))

    return run


def encode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``(doc_id, token_ids)`` for every row of ``docs (doc_id, text)``: the whole text's tokens.

    Strings of special tokens in a text become those tokens. Null and empty texts have no tokens
    (an empty array). Rows are encoded one by one, so repeated or null ids change nothing; other
    columns are ignored. ``vocabulary_file`` is read on the driver only."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_file))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).mapInArrow(_encode(shared), "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """``tokens (doc_id, token_ids)`` with the text they stand for as ``decoded``, special tokens
    included. A null array gives an empty text; ids outside the vocabulary are skipped."""
    shared = tokens.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_file))
    return tokens.select("doc_id", "token_ids").mapInArrow(_decode(shared), "doc_id long, token_ids array<int>, decoded string")


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token counts, and digests of ids and text."""
    file = default_vocabulary()
    both = decode(encode(read_table(spark, data_dir, "documents"), file), file)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
