"""Quality rules for documents: repetition inside a text, and boilerplate lines across texts.

A line that stands in many documents of one host (menus, notices, footers) says little about any
of them. Such lines are found by counting, for each host and normalised line, the distinct
documents that hold it. They are removed, and a document that has little text left is rejected.

Copies must not count against each other: a good text copied a hundred times would otherwise turn
all its own lines into boilerplate and vanish altogether. So documents whose remaining lines are
equal, once the lines found on many documents are set aside, count as one. An edited line of a copy
begins or ends like the line it was made from and is set aside with it. Pages that share a menu
differ in what remains, however little that is. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.joins import lookup_join
from prepkit.operators.ordered import work_table
from prepkit.sources.tables import read_table

# What separates words, as regular expressions read it.
WHITE = r"[\x20\x09-\x0D]"
# Words in the windows whose repetition inside a text counts.
WINDOW = 8
# A document needs this many words.
MIN_WORDS = 20
# Words in repeated windows may make up this percentage.
MAX_REPEATED = 30
# Distinct documents of a host that hold a boilerplate line: this many at least, and this percentage of all. The lines
# that sites repeat stand on 4 % of a host's documents or more in the corpora measured, headings that authors share on 1 %.
MIN_DOCUMENTS = 20
MIN_PERCENT = 2
# Words at a line's beginning, or its end, by which an edited line is recognised.
EDGE = 3
# A document needs this percentage of its words outside boilerplate.
MIN_LEFT = 20


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null: none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE + "+"), "")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in windows of ``size`` words found twice or more in ``words``.

    Only texts with a repeated window need positions: their windows are sorted by fingerprint, so
    equal ones are neighbours, and the stretches they cover are added up."""

    def windows(hashed: Column) -> Column:
        # Element by element, since slicing copies the whole array each time.
        every = F.transform(hashed, lambda h, i: F.xxhash64(h, *[F.get(hashed, i + k) for k in range(1, size)]))
        return F.when(F.size(hashed) > size, F.slice(every, F.lit(1), F.size(hashed) - size + 1))

    def place(windows: Column) -> Column:
        return F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def repeated(placed: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(x["w"] == F.get(placed, k)["w"], F.lit(False))

        return F.sort_array(F.transform(F.filter(placed, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, k: F.least(F.coalesce(F.get(places, k + 1) - p, F.lit(size)), F.lit(size)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)

    def count(windows: Column) -> Column:
        found = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(found, let(let(place(windows), repeated), covered)).otherwise(F.lit(0).cast("long"))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text, ...)`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed``, the verdict on repetition and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("__words", words_of(F.col("text")))
        .withColumns({
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": repeated_words(F.col("__words")),
        })
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED} * n_words"))
    )


def _lines(docs: DataFrame) -> DataFrame:
    """``(print, host, lines)`` of every text: its lines with words as fingerprints, with
    those of their first and last words, their place and their number of words."""

    def normal(line: Column, place: Column) -> Column:
        # Without letters there is nothing to normalise, and rows of numbers would all be equal.
        letters = F.when(line.rlike(r"\p{L}"), F.trim(F.regexp_replace(line, r"[^\p{L}]+", " "))).otherwise(F.trim(line))
        return F.struct(letters.alias("line"), place.alias("place"), F.size(words_of(line)).alias("words"))

    def hashed(x: Column) -> Column:
        return F.struct(
            F.xxhash64(x["line"]).alias("line"), F.xxhash64(F.lit("first"), F.substring_index(x["line"], " ", EDGE)).alias("opening"),
            F.xxhash64(F.lit("last"), F.substring_index(x["line"], " ", -EDGE)).alias("ending"), x["place"].alias("place"), x["words"].alias("words"))

    lines = F.filter(F.transform(F.split(F.lower("text"), "\n"), normal), lambda x: x["words"] > 0)
    return docs.where("text is not null").select("print", F.xxhash64("source").alias("host"), F.transform(lines, hashed).alias("lines"))


def boilerplate(docs: DataFrame) -> DataFrame:
    """``(print, gone)`` for the texts of ``docs (print, text, source)`` that hold boilerplate;
    ``print`` is a fingerprint of both, and ``gone`` has the place of each such line and its number of words.

    Frequent lines are few, so texts look them up where they are read: a checked small table is broadcast,
    and only what was found is shuffled. Otherwise hot lines are salted (:func:`~prepkit.operators.joins.lookup_join`)."""
    texts = work_table(_lines(docs).dropDuplicates(["print"]), "lines")  # equal texts are judged once
    hosts = work_table(texts.groupBy("host").agg(F.count("*").alias("documents")), "hosts")

    def frequent(counts: DataFrame) -> DataFrame:
        """The lines of ``counts (host, line, n)`` that are on enough of their host's documents."""
        some = lookup_join(counts.where(f"n >= {MIN_DOCUMENTS}"), hosts, ["host"])
        return work_table(some.where(f"100 * n >= {MIN_PERCENT} * documents").select("host", "line"), "frequent-lines")

    own = F.array_distinct("lines.line")  # a line counts once for a document, however often it stands there
    many = frequent(texts.select("host", F.explode(own).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n")))
    every = texts.select("print", "host", F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)).alias("whole"), F.explode("lines").alias("x"))
    every = every.select("print", "host", "whole", "x.*")
    held = work_table(lookup_join(every, many, ["host", "line"], "inner"), "held-lines")

    # What remains of a text is the fingerprint of its lines without the frequent ones and their edited forms.
    edges = F.explode(F.array("opening", "ending")).alias("edge")
    known = work_table(held.select("host", edges).distinct(), "line-edges")
    remains = (
        lookup_join(every.select("print", "host", "whole", "line", edges), known, ["host", "edge"], "inner")
        .groupBy("print", "whole", "line").agg(F.count("*"))
        .groupBy("print", "whole").agg(F.bit_xor("line").alias("aside"))
        .select("print", F.col("whole").bitwiseXOR(F.col("aside")).alias("remains"))
    )
    # Pre-aggregated by what remains, so that a line in a third of all documents is no hot group.
    apart = held.select("print", "host", "line").join(remains, "print").groupBy("host", "line", "remains").agg(F.count("*"))
    found = frequent(apart.groupBy("host", "line").agg(F.count("*").alias("n")))
    return lookup_join(held, found, ["host", "line"], "inner").groupBy("print").agg(F.collect_set(F.struct("place", "words")).alias("gone"))


def _judged(docs: DataFrame) -> DataFrame:
    """``docs (print, text, source, row)`` with measures, verdict and the boilerplate found
    (``gone``); ``row`` is carried along."""
    words = F.aggregate("gone", F.lit(0).cast("long"), lambda a, x: a + x["words"])
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return text_measures(docs).join(boilerplate(docs), "print", "left").withColumn(
        "n_boilerplate_words", F.coalesce(words, F.lit(0).cast("long"))
    ).withColumn("kept", ~F.col("base_failed") & (100 * left >= MIN_LEFT * F.col("n_words")))


def _columns(docs: DataFrame, row: Column) -> DataFrame:
    source = F.coalesce("source", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text", source).alias("print"), "text", source.alias("source"), row.alias("row"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The measures of :func:`text_measures`, ``n_boilerplate_words`` and ``kept`` for every row of
    ``docs (doc_id, text, source)``, where ``source`` is the host.

    Lines are normalised by dropping case and everything but letters, if they have any. A null source
    counts as one host, a null text as empty (and rejected: it has too few words). Every row is judged
    by its own text, whether its id is null, repeated or neither. Other columns are ignored."""
    return _judged(_columns(docs, F.lit(True))).drop("row", "text", "source", "print", "gone", "__words")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, with all their columns; ``text`` is
    left without its boilerplate lines."""
    lines = F.split("row.text", "\n")
    # Lines are fetched one by one: looking up each place among those gone would be quadratic.
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone.place"))
    rest = let(lines, lambda x: F.array_join(F.transform(stay, lambda k: F.get(x, k)), "\n"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(rest)
    return _judged(_columns(docs, F.struct("*"))).where("kept").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
