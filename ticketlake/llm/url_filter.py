"""URL lists as a cascade of Bloom filters.

The first level encodes the listed keys, the second the keys of the corpus
that the first lets through wrongly, the third the listed keys that the second
catches wrongly, and so on until a level makes no mistake.  As all keys that can
ever be asked for are known, membership is exact, and it is an expression over
a few bit tables: no join touches the pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

BITS_PER_KEY = 8
HASHES = 4
#: A level of this many keys takes about 16 MB in every task; longer lists are joined.
MAX_KEYS = 16_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Every ``domain/folder/`` that holds the page, the longest first, then by text.

    The domains are the host and those above it, the folders the starts of the
    path that end in a slash.  Only domains of up to ``labels`` names and folders of up to ``folders``
    slashes are given, so a long url costs no more than a short one.
    """
    names, steps = F.split(host, r"\."), F.split(path, "/", folders + 1)
    domains = F.transform(F.sequence(F.greatest(F.size(names) - labels + 1, F.lit(1)), F.size(names)),
                          lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    starts = F.when(F.size(steps) > 1, F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda i: F.concat(
        F.array_join(F.slice(steps, F.lit(1), i), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda f: F.concat(d, f))))
    ordered = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("size"), k.alias("key"))))
    return F.transform(ordered, lambda k: k["key"])


@dataclass(frozen=True)
class _Level:
    """One Bloom filter: ``words`` are its bits, 64 at a time."""

    seed: int
    bits: int
    words: str

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed * HASHES + i)), F.lit(self.bits)) for i in range(HASHES)]

    def has(self, key: Column) -> Column:
        # One expression tests all positions, so a plan holds the bits once for each use of the level.
        table = F.split(F.lit(self.words), ",").cast("array<long>")
        return F.forall(F.array(*self.positions(key)), lambda p: F.getbit(
            F.get(table, F.shiftright(p, 6).cast("int")), (p % 64).cast("int")) == 1)


def _encode(keys: DataFrame, seed: int, count: int) -> _Level:
    bits = 64 * -(-count * BITS_PER_KEY // 64)
    empty = _Level(seed, bits, "")
    rows = (keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("at"))
            .groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("value")))
    words = ["0"] * (bits // 64)
    for at, value in rows.collect():
        words[at] = str(value)
    return _Level(seed, bits, ",".join(words))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[_Level] | None:
    """The levels for two tables of distinct, non-null ``key`` s.

    Listed keys outside the universe are left out.  ``None`` if more than
    ``MAX_KEYS`` remain.
    """
    inside = universe.join(listed, "key", "left_semi").checkpoint()
    outside = universe.join(listed, "key", "left_anti")
    levels: list[_Level] = []
    while count := inside.count():
        if count > MAX_KEYS:
            return None
        levels.append(_encode(inside, len(levels), count))
        inside, outside = outside.where(levels[-1].has(F.col("key"))).checkpoint(), inside
    return levels


def in_cascade(levels: list[_Level], key: Column) -> Column:
    """Whether ``key``, which must be of the cascade's universe, is listed."""
    found = F.lit(False)
    for level in reversed(levels):
        found = level.has(key) & ~found
    return found


def with_membership(rows: DataFrame, key_col: str, listed: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``listed``: whether ``key_col`` is a ``key`` of ``listed``; null keys are not."""
    universe = rows.select(F.col(key_col).alias("key")).where("key is not null").distinct().checkpoint()
    listed = listed.where("key is not null").select("key").distinct()
    levels = build_cascade(listed, universe)
    if levels is None:
        return (rows.drop("listed").join(listed.select(F.col("key").alias(key_col), F.lit(True).alias("listed")), key_col, "left")
                .withColumn("listed", F.coalesce("listed", F.lit(False))))
    return rows.withColumn("listed", F.coalesce(in_cascade(levels, F.col(key_col)), F.lit(False)))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has a ``key`` (``domain/`` or ``domain/folder/``) and a ``verdict``
    for each.  A rule holds for its domain and those below, and for paths that
    start with its folder; the longest rule decides, of equally long ones the smaller text.  Without one, ``rule`` and
    ``verdict`` are null.  Null urls and urls without ``://`` have an empty host and
    path.  Of rules that share a key, the smaller verdict counts.  Columns of
    ``pages`` with these names are replaced.
    """
    parsed = (pages.drop("host", "path", "rule", "verdict")
              .withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}))
    rules = rules.where("key is not null").groupBy("key").agg(F.min("verdict").alias("verdict"))
    # Rules can't hold for more names or folders than they have.
    domain = F.substring_index("key", "/", 1)
    labels, folders = rules.agg(F.max(F.size(F.split(domain, r"\."))), F.max(F.size(F.split("key", "/")) - 1)).first()
    keys = url_keys(F.col("host"), F.col("path"), labels or 1, max(folders or 1, 1))
    universe = parsed.select("host", "path").select(F.explode(keys).alias("key")).distinct().checkpoint()
    kinds = sorted(r[0] for r in rules.select("verdict").distinct().collect())
    cascades = {kind: build_cascade(rules.where(F.col("verdict") == kind).select("key"), universe) for kind in kinds}
    if None in cascades.values():
        return _joined(parsed, keys, rules)
    of = lambda key: F.coalesce(*[F.when(in_cascade(levels, key), kind) for kind, levels in cascades.items()], F.lit(None))
    found = F.get(F.filter(F.transform(keys, lambda k: F.struct(k.alias("rule"), of(k).cast("string").alias("verdict"))),
                           lambda x: x["verdict"].isNotNull()), 0)
    return _with_rule(parsed.withColumn(_free_name(parsed), found), parsed.columns)


def _free_name(df: DataFrame) -> str:
    """A name longer than that of any column."""
    return "found" + max(df.columns, key=len)


def _with_rule(judged: DataFrame, columns: list[str]) -> DataFrame:
    found = F.col(judged.columns[-1])
    return judged.select(*columns, found["rule"].alias("rule"), found["verdict"].alias("verdict"))


def _joined(parsed: DataFrame, keys: Column, rules: DataFrame) -> DataFrame:
    """The same by a join, for lists too long for a filter in every task."""
    places = parsed.select("host", "path").distinct()
    found = (places.withColumn("key", F.explode(keys)).join(rules, "key").groupBy("host", "path")
             .agg(F.min(F.struct((-F.length("key")).alias("size"), F.col("key").alias("rule"), "verdict")).alias(_free_name(parsed))))
    return _with_rule(parsed.join(found, ["host", "path"], "left"), parsed.columns)
