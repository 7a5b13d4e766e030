"""Personal data in texts: patterns, and a random field that carries their labels to repeats.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their usual form. The same
number often comes again in a form that no pattern can accept by itself: "+1 (499) 555-6503" and
later "499 555 6503" or "555-6503". So the number-like tokens of a text form a conditional random field. Each
token has potentials from its own shape, one from its neighbour, and one from every token that
ends in the same digits, however far away (a skip edge). Addresses join the field where the part before
their @ comes again by itself. Messages are passed until the beliefs settle; a token
joins the entity of its twin if its belief says so. What patterns found stays as it is.

The potentials are log-odds of counts over all documents, in tables whose size is bounded by the
features, not the data.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Labels of the random field: nothing, or one of KINDS.
LABELS = ("none", *KINDS)
# Belief from which a token without a pattern's support is taken as personal data.
BELIEF = 0.9
# Fewest digits that make two tokens the same number.
SAME_DIGITS = 7
MESSAGE_ROUNDS = 10

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits starts a match at its first digit or nowhere, hence the look-behind.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9])+")
_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right: every second digit from the right counts double."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long words cost nothing."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append((start, domain.end()))
                free = domain.end()
        at = text.find("@", at + 1)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, stop, index in KINDS)`` of everything the patterns accept, by start, then kind."""
    found = [(a, b, 0) for a, b in emails(text)]
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d):
            found.append((m.start(), m.end(), 2))
    if "+" in text:
        found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=itemgetter(0, 2))


def endings(digits: str) -> list[str]:
    """Every ending of a number that is long enough to stand for it."""
    return [digits[-k:] for k in range(SAME_DIGITS, len(digits) + 1)]


def cut_at_spaces(text: str, start: int, stop: int, known: set[str]) -> list[tuple[int, int]]:
    """The parts of a run of digits: those between spaces that together make a ``known`` number, and
    what lies around them. Without such a part, the run stays whole: "499 555 6503 24" has two."""
    groups = [(start + m.start(), start + m.end(), _NOT_DIGIT.sub("", m[0])) for m in re.finditer(r"[^\x20]*[0-9][^\x20]*", text[start:stop])]
    most = max(map(len, known))
    out, rest, i = [], 0, 0
    while i < len(groups):
        digits, found = "", None
        for j in range(i, len(groups)):
            digits += groups[j][2]
            if len(digits) > most:
                break
            if digits in known:
                found = j
        if found is None:
            i += 1
            continue
        if rest < i:
            out.append((groups[rest][0], groups[i - 1][1]))
        out.append((groups[i][0], groups[found][1]))
        rest = i = found + 1
    if rest < len(groups):
        out.append((groups[rest][0], groups[-1][1]))
    return out if len(out) > 1 else [(start, stop)]


def number_tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str, int]]:
    """Number-like tokens as ``(start, stop, digits, shape, label)``; the label is what patterns say."""
    out = []
    numbers = [s for s in spans if s[2]]
    known = {e for a, b, k in numbers if k > 1 for e in endings(_NOT_DIGIT.sub("", text[a:b]))}
    at = 0
    for m in _NUMBER.finditer(text):
        while at < len(numbers) and numbers[at][1] <= m.start():
            at += 1
        label = numbers[at][2] + 1 if at < len(numbers) and numbers[at][0] < m.end() else 0
        whole = label or not known or " " not in m[0] or _NOT_DIGIT.sub("", m[0])[-10:] in known
        for start, stop in [m.span()] if whole else cut_at_spaces(text, *m.span(), known):
            written = text[start:stop]
            digits = _NOT_DIGIT.sub("", written)
            if len(digits) < SAME_DIGITS:
                continue
            marks = (" " if len(digits) < len(written) else "") + ("+" if written[0] == "+" else "")
            valid = "v" if 14 <= len(digits) <= 19 and luhn(digits) else ""
            out.append((start, stop, digits, f"{min(len(digits), 20)}{marks}{valid}", label))
    return out


def address_tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str, int]]:
    """Tokens, like those of :func:`number_tokens`, for addresses that are named again without their domain, and for these names.

    A plain word or number says too little, so a name has letters and something else. Upper and lower case are alike."""
    found = [(a, b, text[a:b].partition("@")[0].lower()) for a, b, kind in spans if kind == 0]
    names = {name for *_, name in found if not name.isalpha() and re.search("[a-z]", name)}
    if not names:
        return []
    again = []
    for m in _NAME.finditer(text):
        name = m[0].rstrip(".").lower()
        if name in names and text[m.end() : m.end() + 1] != "@" and text[max(0, m.start() - 1) : m.start()] != "@":
            again.append((m.start(), m.start() + len(name), name, "name", 0))
    repeated = {t[2] for t in again}
    return again + [(a, b, name, "name", 1) for a, b, name in found if name in repeated]


def field_tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str, int]]:
    """All tokens of the random field, by place."""
    return sorted(number_tokens(text, spans) + address_tokens(text, spans))


def twins(tokens: list[tuple]) -> list[tuple[int, int]]:
    """Skip edges: each token with the previous ones that end in its last ten digits, or in whose
    digits it ends itself. Only the nearest one of each length is linked, and chains of such edges
    connect all of a number's occurrences, so their count grows with the tokens. Names have to be equal."""
    ends: dict[str, int] = {}  # the last token with this ending
    whole: dict[str, int] = {}  # the last token that is no longer than this
    edges = []
    for n, token in enumerate(tokens):
        number = token[2].isdigit()
        key = token[2][-10:] if number else token[2]
        own = endings(key) if number else [key]
        edges += [(k, n) for k in sorted({ends.get(key), *map(whole.get, own)} - {None})]
        ends.update(dict.fromkeys(own, n))
        whole[key] = n
    return edges


def _count(batches):
    """How often each shape, pair of neighbours and pair of twins has which labels."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            text = text.as_py() or ""
            tokens = field_tokens(text, pattern_spans(text))
            counts.update(("shape", t[3], 0, t[4]) for t in tokens)
            counts.update(("next", "", a[4], b[4]) for a, b in zip(tokens, tokens[1:]))
            counts.update(("twin", "", tokens[a][4], tokens[b][4]) for a, b in twins(tokens))
    yield pa.RecordBatch.from_pylist(
        [{"feature": f, "shape": s, "a": a, "b": b, "n": n} for (f, s, a, b), n in counts.items()],
        pa.schema([("feature", pa.string()), ("shape", pa.string()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())]))


class Field:
    """Potentials of the random field, and the search for its beliefs."""

    def __init__(self, rows):
        size = len(LABELS)
        shapes: dict = defaultdict(lambda: np.ones(size))
        # Twins mostly agree, whatever few examples say: a prior of 100 pairs on the diagonal.
        pairs = {"next": np.ones((size, size)), "twin": np.ones((size, size)) + 100 * np.eye(size)}
        for r in rows:
            if r["feature"] == "shape":
                shapes[r["shape"]][r["b"]] += r["n"]
            else:
                pairs[r["feature"]][r["a"], r["b"]] += r["n"]
        # A shape says what a pattern decides anyway; damped, it leaves room for the twins.
        self.shapes = {s: (x / x.sum()) ** 0.25 for s, x in shapes.items()}
        self.next = (pairs["next"] / np.outer(pairs["next"].sum(1), pairs["next"].sum(0)) * pairs["next"].sum()) ** 0.25
        same = pairs["twin"] + pairs["twin"].T
        self.twin = same / same.sum(1, keepdims=True)
        self.twin[0, 1:] = self.twin[1:, 0] = self.twin[1:, 1:].min()  # an unlabelled twin is no counter-evidence

    def beliefs(self, tokens: list[tuple], edges: list[tuple[int, int]]) -> np.ndarray:
        """Loopy message passing over neighbours and twins; tokens with a pattern's label keep it."""
        own = np.array([np.eye(len(LABELS))[t[4]] if t[4] else self.shapes.get(t[3], np.ones(len(LABELS))) for t in tokens])
        links = [(a, a + 1, self.next) for a in range(len(tokens) - 1)] + [(a, b, self.twin) for a, b in edges]
        ends = np.array([(a, b) for a, b, _ in links] + [(b, a) for a, b, _ in links])
        tables = np.array([m for *_, m in links] + [m.T for *_, m in links])
        back = np.roll(np.arange(len(ends)), len(links))
        sent = np.ones((len(ends), len(LABELS)))
        for _ in range(MESSAGE_ROUNDS):
            total = np.log(own + 1e-12)
            np.add.at(total, ends[:, 1], np.log(sent))
            to_send = total[ends[:, 0]] - np.log(sent[back])
            to_send = np.exp(to_send - to_send.max(axis=1, keepdims=True))
            new = np.einsum("ki,kij->kj", to_send, tables) + 1e-12
            sent = 0.5 * sent + 0.5 * new / new.sum(axis=1, keepdims=True)
        total = np.log(own + 1e-12)
        np.add.at(total, ends[:, 1], np.log(sent))
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)

    def more_spans(self, text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Tokens without a pattern's label that the field takes for a repeat of personal data."""
        if all(s[2] == 1 for s in spans):
            return []
        tokens = field_tokens(text, spans)
        edges = twins(tokens)
        if not any(bool(tokens[a][4]) != bool(tokens[b][4]) for a, b in edges):
            return []
        linked = {n for e in edges for n in e}
        belief = self.beliefs(tokens, edges)
        return [(t[0], t[1], int(b[1:].argmax())) for n, (t, b) in enumerate(zip(tokens, belief)) if not t[4] and n in linked and b[1:].max() >= BELIEF]


def _label(shared):
    def run(batches):
        field = shared.value
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string()), ("pattern", pa.bool_())]))
        for batch in batches:
            found = []
            for text in batch["text"]:
                text = text.as_py() or ""
                spans = pattern_spans(text)
                every = sorted([(*s, True) for s in spans] + [(*s, False) for s in field.more_spans(text, spans)], key=itemgetter(0, 2, 1))
                found.append([{"start": a, "stop": b, "kind": KINDS[k], "pattern": p} for a, b, k, p in every])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "spans"])

    return run


_SPANS = "array<struct<start: int, stop: int, kind: string, pattern: boolean>>"


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs``, with all its columns, and ``spans``: the personal data in ``text``, ordered by place.

    ``start`` and ``stop`` count code points; ``pattern`` tells a pattern's find from the random
    field's. Null and empty texts have none. Rows are judged one by one, so repeated and null ids
    change nothing. A column already named ``spans`` is replaced."""
    docs = docs.drop("spans")
    counts = docs.select("text").mapInArrow(_count, "feature string, shape string, a long, b long, n long")
    rows = counts.groupBy("feature", "shape", "a", "b").agg(F.sum("n").alias("n")).collect()  # bounded by shapes and labels
    field = docs.sparkSession.sparkContext.broadcast(Field(rows))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_label(field), f"{schema}, spans {_SPANS}")


def redact(found: DataFrame) -> DataFrame:
    """The result of :func:`personal_data` with each span in ``text`` replaced by its kind, as in
    ``<phone>``; overlapping spans become one. ``spans`` is dropped."""
    text, spans = F.col("text"), F.col("spans")
    step = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("upto")),
        lambda a, s: F.when(s["start"] < a["upto"], F.struct(a["done"].alias("done"), F.greatest(a["upto"], s["stop"]).alias("upto"))).otherwise(
            F.struct(F.concat(a["done"], F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit("<"), s["kind"], F.lit(">")).alias("done"),
                     s["stop"].alias("upto"))),
        lambda a: F.concat(a["done"], F.substring(text, a["upto"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size(spans) > 0, step).otherwise(text)).drop("spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the patterns' finds, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
