"""Allow and block rules for urls, matched by one sorted sweep.

A rule names a host and the beginning of a path. Written backwards, label by
label, a host is a prefix of all its subdomains: ``example.org`` becomes
``org.example.``. In the order of these keys a rule covers one interval, and
intervals nest or lie apart. Urls and rules are sorted into ranges of keys, and
a task sweeps each range once while a stack holds the rules whose intervals are
open. Rules that reach over several ranges are copied into each of them. A hash
behind the key spreads a host with very many urls over several ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LAST = "\U0010ffff"
# Keys looked at for each range, to make ranges of about equal size.
SAMPLED = 100


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each with a dot behind it; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


class OpenRules:
    """Stack of the hosts that a sweep is inside of, each with its rules by path."""

    def __init__(self):
        self.hosts: list[tuple[str, dict[str, str], list[int]]] = []

    def move_to(self, key: str) -> None:
        while self.hosts and not key.startswith(self.hosts[-1][0]):
            self.hosts.pop()

    def add(self, key: str, path: str, verdict: str) -> None:
        self.move_to(key)
        if not self.hosts or self.hosts[-1][0] != key:
            self.hosts.append((key, {}, []))
        _, paths, lengths = self.hosts[-1]
        paths[path] = verdict
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)

    def longest(self, path: str) -> tuple[str, str, str] | None:
        """Host key, path and verdict of the longest open rule that ``path`` starts with."""
        best = None
        for key, paths, lengths in reversed(self.hosts):
            fit = next((n for n in lengths if path[:n] in paths and n <= len(path)), None)
            if fit is not None and (best is None or len(key) + fit > len(best[0]) + len(best[1])):
                best = key, path[:fit], paths[path[:fit]]
        return best


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, rules = None, OpenRules()
    for batch in batches:
        urls, found = [], []
        columns = (batch.column(i).to_pylist() for i in range(4))
        for i, (place, key, path, verdict) in enumerate(zip(*columns)):
            if place != current:
                current, rules = place, OpenRules()
            if verdict is not None:
                rules.add(key, path, verdict)
            else:
                rules.move_to(key)
                urls.append(i)
                found.append(rules.longest(path))
        names = [f and ".".join(reversed(f[0][:-1].split("."))) + f[1] for f in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(4).take(pa.array(urls, pa.int64())), pa.array(names, pa.string()),
             pa.array([f and f[2] for f in found], pa.string())], ["row", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """All rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the url's path starts with the rule's. The longest wins,
    counted in characters of host and path, then the one with the longer host;
    of two verdicts for the same host and path, the later by name. ``rule`` is
    its host and path, null where none fits, and then the verdict is
    ``default``. A null url has an empty host and path. Columns of ``pages``
    with these names are replaced, and rules with a null are ignored.
    """
    spark = pages.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")}).drop("rule", "verdict")
    hashed = [c for c, kind in pages.dtypes if "map<" not in kind and "variant" not in kind]
    salt = F.xxhash64(*hashed)
    keyed = pages.select(F.concat(host_key(F.col("host")), F.lit("\0"), F.hex(salt)).alias("key"), "path",
                         salt.alias("salt"), F.struct(*pages.columns).alias("row"))
    every = max(1, pages.count() // (SAMPLED * n))
    sample = sorted(r[0] for r in keyed.filter(F.pmod("salt", F.lit(every)) == 0).select("key").collect())
    borders = [sample[i * len(sample) // n] for i in range(1, n)] if sample else []

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(borders, k) for k in keys.to_pylist()], pa.int32())

    key = host_key(F.translate("host", UPPER, LOWER))
    reach = F.explode(F.sequence(range_of("key"), range_of(F.concat("key", F.lit(_LAST)))))
    copied = rules.dropna(subset=["host", "path", "verdict"]).select(key.alias("key"), "path", "verdict") \
        .select(reach.alias("place"), "key", "path", "verdict")
    urls = keyed.select(range_of("key").alias("place"), "key", "path", F.lit(None).cast("string").alias("verdict"), "row")
    both = urls.unionByName(copied, allowMissingColumns=True).repartition("place") \
        .sortWithinPartitions("place", "key", "path", "verdict")
    kind = keyed.schema["row"].dataType.simpleString()
    return both.mapInArrow(_sweep, f"row {kind}, rule string, verdict string") \
        .select("row.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
