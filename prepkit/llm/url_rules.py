"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and a path prefix, and holds for the host's subdomains too. With a host's labels
reversed ("www.example.net" becomes "net/example/www/"), all hosts under a rule have its key as a
prefix, so they fill one interval of the sorted keys. Pages and rules are dealt by key range; a rule
goes to every range that its interval touches, and a range that one busy host fills alone is shared
by several tasks. Each task sweeps its sorted rows once and keeps the rules whose interval is open
on a stack, the widest at the bottom.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys sampled per range to find even range borders.
SAMPLED = 50
# The verdict where no rule fits.
DEFAULT = "allow"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a slash, so that a domain's key begins all its subdomains' keys. No host holds a slash."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/")))


def _borders(keys: DataFrame, ranges: int) -> list[str]:
    """At most ``ranges - 1`` keys that cut the sorted keys into about equal parts, from a sample of bounded size."""
    rows = keys.count()
    if not rows:
        return []
    share = min(1.0, SAMPLED * ranges / rows)
    sample = sorted(r[0] for r in keys.sample(share, seed=1).limit(2 * SAMPLED * ranges).collect())
    return [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []


def _deal(borders: list[str], rules: bool):
    """Add the range that a row belongs to; a rule is repeated for each range its interval touches."""

    def run(batches):
        turn = 0
        for batch in batches:
            rows, places = [], []
            for n, key in enumerate(batch["key"].to_pylist()):
                low, high = bisect_left(borders, key), bisect_right(borders, key)
                if rules:
                    high = bisect_right(borders, key + "\U0010ffff")
                    rows += [n] * (high - low + 1)
                    places += range(low, high + 1)
                else:  # a key that fills several ranges alone is dealt over them in turn
                    turn += 1
                    rows.append(n)
                    places.append(low + turn % (high - low + 1))
            out = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(places, pa.int32())], names=[*batch.schema.names, "range"])

    return run


def _sweep(batches):
    """Rows in order of range, key and kind (rules first) to pages with their rule."""
    at, open_rules = None, []  # (key, [(path, rule, verdict), ...]) from the widest to the narrowest
    for batch in batches:
        ids, hosts, paths, rules, verdicts = [], [], [], [], []
        for place, key, is_page, page, host, path, rule, verdict in zip(*(c.to_pylist() for c in batch.columns)):
            if place != at:
                at, open_rules = place, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if not is_page:
                if not open_rules or open_rules[-1][0] != key:
                    open_rules.append((key, []))
                open_rules[-1][1].append((path, rule, verdict))
                continue
            fits = [(len(r), k, r, v) for k, under in open_rules for p, r, v in under if path.startswith(p)]
            _, _, rule, verdict = max(fits, default=(0, "", None, DEFAULT))
            for column, value in zip((ids, hosts, paths, rules, verdicts), (page, host, path, rule, verdict)):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *(pa.array(c, pa.string()) for c in (hosts, paths, rules, verdicts))],
            names=["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages (page_id, url)``.

    ``rules (host, path, verdict)`` hold for their host and its subdomains where the page's path
    begins with theirs. The longest fitting rule wins, written as host and path; of equally long ones, the one with the longer host. Without
    a fitting rule ``rule`` is null and the page allowed. A null URL, or one without ``://``, has
    an empty host and path, which no rule fits. Rules with a null host or verdict are ignored, a null path fits
    all. Repeated pages are each judged; other columns are ignored."""
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.lower(F.col("host")), F.coalesce("path", F.lit(""))
    rules = rules.where("host <> '' and verdict is not null").select(
        host_key(host).alias("key"), F.lit(False).alias("is_page"), F.lit(None).cast("long").alias("page_id"),
        host.alias("host"), path.alias("path"), F.concat(host, path).alias("rule"), F.col("verdict").cast("string").alias("verdict")).distinct()
    nothing = F.lit(None).cast("string")
    pages = pages.select(host_key(F.col("host")).alias("key"), F.lit(True).alias("is_page"), "page_id", "host", "path",
                         nothing.alias("rule"), nothing.alias("verdict"))
    borders = _borders(pages.select("key"), ranges)
    schema = "key string, is_page boolean, page_id long, host string, path string, rule string, verdict string, range int"
    dealt = pages.mapInArrow(_deal(borders, False), schema).union(rules.mapInArrow(_deal(borders, True), schema))
    return (
        dealt.repartition(ranges, "range")
        .sortWithinPartitions("range", "key", "is_page")
        .select("range", "key", "is_page", "page_id", "host", "path", "rule", "verdict")
        .mapInArrow(_sweep, "page_id long, host string, path string, rule string, verdict string")
    )
