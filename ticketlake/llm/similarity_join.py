"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets
of distinct word shingles.  No link between different texts is lost:

1. Shingles are ordered rare-first.  The order comes from a table of hashed
   shingle counts over all documents, of fixed size, so it can be sent to
   every task whatever the corpus.
2. Documents with the same set are represented by the smallest id.
3. Linked sets share a shingle among the first ``(1 - percent/100) * n + 1``
   of that order (prefix filter).  Pairs that share one must also fit in
   length, in the position of the shared shingle, and in a parity sketch of
   the whole sets, which never overstates how much two sets differ (suffix
   filter).
4. Each pair left is verified once on the full sets.

A large group of near copies shares its shingles, so joining it at once would
compare all its pairs.  The join therefore runs twice: first every document is
compared only with the one document of each shared shingle that has it
earliest in its order (the least altered copy), then only documents that are
not yet in the same component are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ticketlake.llm.components import connected_components
from ticketlake.llm.words import NON_SPACE, mix, returning_memory, text_parts, word_runs, words_of
from ticketlake.session import shared_folder

#: Counters of the shingle frequency table: 2 ** COUNTER_BITS.
COUNTER_BITS = 18
SKETCH_WORDS = 8
#: Sets of more shingles than this also get a sketch of FINE_WORDS words, as the short one fills up.
LONG_SET = 1000
FINE_WORDS = 128
#: Documents to verify are picked from the texts by a table of 2 ** FILTER_BITS flags.
FILTER_BITS = 22
#: A shared shingle held by more documents than this is joined in salted parts.
HOT_GROUP = 1000


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all rows and the row of each; shorter texts are one shingle."""
    words = words_of(texts, NON_SPACE)
    counts = np.diff(words.first)
    rows = words.rows()
    whole = word_runs(words.hashes, size)
    inside = rows[: len(whole)] == rows[size - 1:] if len(whole) else np.zeros(0, bool)
    hashes, owners = [whole[inside]], [rows[: len(whole)][inside]]
    for short in range(1, size):
        at = words.first[:-1][counts == short]
        if len(at):
            runs = word_runs(words.hashes, short)
            hashes.append(runs[at])
            owners.append(rows[at])
    return np.concatenate(hashes), np.concatenate(owners)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row; only some texts are worked on at a time, however large a batch is."""
    for part in text_parts(texts):
        hashes, owners = _shingles(part, size)
        order = np.argsort(owners, kind="stable")
        hashes, bounds = hashes[order], np.searchsorted(owners[order], np.arange(len(part) + 1))
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[low:high])


def _frequency_levels(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """How common each counter of shingles is: 0 up to twice the mean, then one
    more for each doubling."""
    shift = np.uint64(64 - COUNTER_BITS)

    def count(batches):
        totals = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for part in text_parts(batch.column(0)):
                hashes, _ = _shingles(part, size)
                totals += np.bincount((hashes >> shift).astype(np.int64), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["counter", "n"])

    found = (docs.select(text_col).mapInArrow(returning_memory(count), "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(1 << COUNTER_BITS, np.int64)
    totals[found["counter"].to_numpy()] = found["n"].to_numpy()
    mean = max(1.0, totals.mean())
    return np.maximum(0, np.log2(np.maximum(totals, 1) / mean)).astype(np.uint8)


def _signatures(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """One row per document: set size, set identity, rare-first prefix and parity sketch."""
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(docs, text_col, size))
    shift = np.uint64(64 - COUNTER_BITS)

    def sign(batches):
        for batch in batches:
            sizes, identity, prefix, sketch, fine = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                n = len(shingles)
                sizes.append(n)
                with np.errstate(over="ignore"):
                    identity.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(n)).sum(dtype=np.uint64)))
                rank = levels.value[(shingles >> shift).astype(np.int64)].astype(np.uint64)
                tokens = (rank << np.uint64(57)) | (mix(shingles) >> np.uint64(7))
                keep = n - -(-percent * n // 100) + 1 if n else 0
                tokens = np.sort(np.partition(tokens, keep - 1)[:keep]) if keep else tokens
                prefix.append(tokens.view(np.int64))
                sketch.append(parity_sketch(shingles, SKETCH_WORDS))
                fine.append(parity_sketch(shingles, FINE_WORDS if n > LONG_SET else 0))
            ids = np.array(identity, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids[:, 0]), pa.array(ids[:, 1]),
                 _lists(prefix), _lists(sketch), _lists(fine)],
                ["doc", "n", "set_a", "set_b", "prefix", "sketch", "fine"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        returning_memory(sign), f"doc {kind}, n long, set_a long, set_b long, prefix array<long>, sketch array<long>, fine array<long>")


def parity_sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """For each of ``64 * words`` buckets of shingles, whether it holds an odd number."""
    if not words:
        return np.zeros(0, np.int64)
    odd = np.bincount((shingles >> np.uint64(3)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def most_differing(percent: int) -> Column:
    """In how many shingles linked sets x and y can differ: a share of their summed sizes."""
    return F.floor((F.col("x.n") + F.col("y.n")) * (100 - percent) / F.lit(100 + percent))


def _sizes_fit(percent: int) -> Column:
    """Whether sets x and y that share a prefix shingle can link, by their sizes and the
    shingle's positions: all shingles before the first shared one differ."""
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & (F.col("x.pos") + F.col("y.pos") <= most_differing(percent)))


def _sketches_fit(percent: int) -> Column:
    """The same by their sketches: each bit that differs needs a differing shingle."""
    differ = sum(F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_WORDS))
    return differ <= most_differing(percent)


def _still_close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sketches, or for long sets finer sketches, differ too much."""
    for side, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(sets.select(F.col("doc").alias(side), F.struct("n", "sketch", "fine").alias(name)), side)
    bits = F.zip_with("x.fine", "y.fine", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    # Only of two long sets both finer sketches are there to compare.
    close = F.coalesce(differ <= most_differing(percent), F.lit(True))
    return pairs.where(_sketches_fit(percent) & close).select("a", "b")


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _apart(left: DataFrame, right: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Pairs of different components that agree in ``keys`` and may link."""
    same = [F.col(f"x.{key}") == F.col(f"y.{key}") for key in keys]
    return left.alias("x").join(right.alias("y"), [
        *same, F.col("x.doc") < F.col("y.doc"), F.col("x.component") != F.col("y.component"),
        _sizes_fit(percent), _sketches_fit(percent)]).select(*_pair("x.doc", "y.doc"))


def verified_pairs(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """The pairs that reach the threshold on their full shingle sets."""
    slot = lambda doc: F.pmod(F.xxhash64(doc), F.lit(1 << FILTER_BITS)).cast("int")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc")).select(slot("doc").alias("slot")).distinct().toArrow()
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[needed["slot"].to_numpy()] = True
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(flags))

    def collect(batches):
        flags = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(flags[batch.column(2).to_numpy()]))
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "shingles"])

    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    sets = (docs.where(F.col(id_col).isNotNull()).select(id_col, text_col, slot(id_col))
            .mapInArrow(returning_memory(collect), f"doc {kind}, shingles binary"))
    return (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(returning_memory(check), f"a {kind}, b {kind}"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, itself included.
    Texts that are null or have no word have no shingles and link with
    nothing.  Rows that share an id are one node, which has the links of all of
    them.  Rows with a null id get a null component.  Other columns are ignored.
    """
    shared_folder(docs.sparkSession)
    signed = _signatures(docs, id_col, text_col, shingle_words, percent).checkpoint()
    usable = signed.where("doc is not null and n > 0")
    sets = (usable.groupBy("set_a", "set_b").agg(F.min(F.struct("doc", "n", "sketch", "prefix", "fine")).alias("least"))
            .select("set_a", "set_b", "least.*").checkpoint())

    # Most prefix shingles have one holder: they go before anything else travels.
    entries = sets.select("doc", "n", F.posexplode("prefix").alias("pos", "token"))
    holders = entries.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = entries.join(holders, "token").checkpoint()

    least = shared.groupBy("token").agg(F.min(F.struct("pos", "doc", "n")).alias("y"))
    first = (shared.select("token", F.struct("doc", "n", "pos").alias("x")).join(least, "token")
             .where((F.col("x.doc") != F.col("y.doc")) & _sizes_fit(percent))
             .select(*_pair("x.doc", "y.doc")).distinct())
    first = _still_close(first, sets, percent).checkpoint()
    links = verified_pairs(first, docs, id_col, text_col, shingle_words, percent).checkpoint()
    joined = connected_components(links)

    parts = F.ceil(F.col("holders") / HOT_GROUP).cast("int")
    labels = (sets.select("doc", "sketch").join(joined.withColumnRenamed("node", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    labelled = shared.join(labels, "doc").withColumn("parts", parts)
    mixed = labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    labelled = labelled.join(mixed.where("low != high").select("token"), "token").drop("holders").checkpoint()
    # Both sides of the usual join are the same rows, so they are shuffled once.
    usual, hot = labelled.where("parts = 1"), labelled.where("parts > 1")
    left = hot.withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
    right = hot.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    second = (_apart(usual, usual, ["token"], percent).unionByName(_apart(left, right, ["token", "part"], percent))
              .distinct().join(first, ["a", "b"], "left_anti"))
    second = _still_close(second, sets, percent).checkpoint()
    links = links.unionByName(verified_pairs(second, docs, id_col, text_col, shingle_words, percent))

    copies = (usable.join(sets.select("set_a", "set_b", F.col("doc").alias("b")), ["set_a", "set_b"])
              .select(F.col("doc").alias("a"), "b").where("a != b"))
    found = connected_components(links.unionByName(copies))
    return (signed.select("doc", "n").join(found.withColumnRenamed("node", "doc"), "doc", "left")
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))
