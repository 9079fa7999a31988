"""Benchmark passages in training documents, found by winnowing.

Every text is reduced to fingerprints: of each ``window - gram_words + 1``
consecutive word k-grams, the one with the smallest hash.  A passage of
``window`` words that a document shares with a benchmark item then shares at
least one fingerprint.  Fingerprints of both sides are joined, and each hit is
extended word by word, which removes chance matches.  Items shorter than a
window count as one window: all document runs of their length are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ticketlake.llm.words import ALPHANUMERIC, Words, returning_memory, text_parts, word_runs, words_of

#: The filter over benchmark fingerprints has 2 ** FILTER_BITS bits, whatever the benchmark's size.
FILTER_BITS = 22
#: Texts are fingerprinted about so many bytes at a time.
_PART = 2 << 20
_FINGERPRINTS = "array<struct<gram: long, at: int, size: int, winnowed: boolean, before: array<long>, after: array<long>>>"


def _winnow(words: Words, window: int, gram_words: int) -> np.ndarray:
    """Positions of the k-grams with the smallest hash of some whole window."""
    grams = word_runs(words.hashes, gram_words)
    span = window - gram_words + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    rows = words.rows()
    starts = np.flatnonzero(rows[: len(rows) - window + 1] == rows[window - 1:])
    best, at = grams[starts], starts.copy()
    for i in range(1, span):
        other = grams[starts + i]
        less = other < best
        best = np.where(less, other, best)
        at[less] = starts[less] + i
    return np.unique(at)


def _fingerprints(texts: pa.Array, window: int, gram_words: int, short: list[int], whole: bool,
                  wanted: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array]:
    """Word counts and fingerprints of each row.

    ``short`` lists the lengths below a window to take as well: of every run, or
    with ``whole`` only of texts of just that length.  ``wanted`` is a table of
    flags by the top bits of a hash; other fingerprints are left out.
    """
    words = words_of(texts, ALPHANUMERIC)
    rows, counts = words.rows(), np.diff(words.first)
    found = []
    for size, winnowed in [(gram_words, True), *((n, False) for n in short)]:
        grams = word_runs(words.hashes, size)
        if winnowed:
            at = _winnow(words, window, gram_words)
        elif whole:
            at = words.first[:-1][counts == size]
        else:
            at = np.flatnonzero(rows[: len(grams)] == rows[len(rows) - len(grams):])
        gram = grams[at] ^ np.uint64(not winnowed)
        if wanted is not None:
            keep = wanted[(gram >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
            at, gram = at[keep], gram[keep]
        found.append((at, gram, np.full(len(at), size), np.full(len(at), winnowed)))
    at, gram, size, winnowed = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(at, kind="stable")
    at, gram, size, winnowed = at[order], gram[order], size[order], winnowed[order]
    row, reach = rows[at], (window - gram_words) * winnowed
    low, high = np.maximum(words.first[row], at - reach), np.minimum(words.first[row + 1], at + size + reach)
    signed = words.hashes.view(np.int64)
    before = [signed[a:b][::-1] for a, b in zip(low, at)]
    after = [signed[a:b] for a, b in zip(at + size, high)]
    items = pa.StructArray.from_arrays(
        [pa.array(gram.view(np.int64)), pa.array((at - words.first[row]).astype(np.int32)),
         pa.array(size.astype(np.int32)), pa.array(winnowed), pa.array(before, pa.list_(pa.int64())), pa.array(after, pa.list_(pa.int64()))],
        ["gram", "at", "size", "winnowed", "before", "after"])
    return counts, pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32), items)


def _fingerprint_rows(batch: pa.RecordBatch, *settings) -> Iterator[pa.RecordBatch]:
    """``key, n_words, fingerprints`` for rows of a key and a text; only some texts are worked on at a time, however large a batch is."""
    done = 0
    for part in text_parts(batch.column(1), _PART):
        counts, found = _fingerprints(part, *settings)
        yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(part)), pa.array(counts, pa.int64()), found],
                                         ["key", "n_words", "fingerprints"])
        done += len(part)


def _fingerprinted(texts: DataFrame, key: Column, text: Column, *settings, wanted=None) -> DataFrame:
    """``key, n_words, fingerprints`` for every row."""
    def run(batches):
        flags = None if wanted is None else np.unpackbits(np.frombuffer(wanted.value, np.uint8)).astype(bool)
        for batch in batches:
            yield from _fingerprint_rows(batch, *settings, flags)

    chosen = texts.select(key.alias("key"), text.alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(returning_memory(run), f"key {kind}, n_words long, fingerprints {_FINGERPRINTS}")


def _same(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays agree."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: F.when(x.eqNullSafe(y), 0).otherwise(1)), 1)
    return F.when(differ > 0, differ - 1).otherwise(F.size(a)).cast("int")


def _merged(spans: Column) -> Column:
    """Sorted word ranges with overlapping and touching ones joined."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))
    return F.aggregate(spans, F.array().cast("array<struct<start: int, end: int>>"), add)


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       window: int = 10, gram_words: int = 5) -> DataFrame:
    """``(id, n_words, n_hit, items, spans)`` for every document.

    ``spans`` are the word ranges ``[start, end)`` covered by a window of an
    item, merged and in order; ``n_hit`` is their total length and ``items`` the
    ids of the items found, sorted as strings.  Null texts have no words.
    Rows that agree in id and text count as one document; null ids are kept.
    """
    spark = docs.sparkSession
    lengths = _fingerprinted(items, F.col(item_col), F.col(item_text_col), window, gram_words, [], True)
    short = sorted(r[0] for r in lengths.where(f"n_words between 1 and {window - 1}").select("n_words").distinct().collect())
    known = (_fingerprinted(items, F.col(item_col), F.col(item_text_col), window, gram_words, short, True)
             .where("key is not null")
             .select(F.col("key").alias("item"), F.inline("fingerprints")).drop("at").distinct())
    bits = known.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).cast("int").alias("bit")).distinct().toArrow()
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[bits["bit"].to_numpy()] = True
    wanted = spark.sparkContext.broadcast(np.packbits(flags).tobytes())

    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    found = _fingerprinted(docs, key, F.col(text_col), window, gram_words, short, False, wanted=wanted)
    found = found.select("key.id", "key.digest", "n_words", F.explode_outer("fingerprints").alias("d"))
    # Documents without a fingerprint keep one row, under a key of their own that spreads them.
    found = found.withColumn("gram", F.coalesce("d.gram", F.xxhash64("id", "digest")))
    before, after = _same(F.col("d.before"), F.col("before")), _same(F.col("d.after"), F.col("after"))
    start, end = F.col("d.at") - before, F.col("d.at") + F.col("d.size") + after
    hit = (F.col("size") == F.col("d.size")) & ((end - start >= window) | ~F.col("winnowed"))
    hits = (found.join(known, "gram", "left")
            .select("id", "digest", "n_words", F.when(hit, F.struct(start.alias("start"), end.alias("end"))).alias("span"),
                    F.when(hit, F.col("item").cast("string")).alias("item")))
    return (hits.groupBy("id", "digest", "n_words")
            .agg(F.collect_set("span").alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
            .withColumn("spans", _merged(F.sort_array("spans")))
            .select(F.col("id").alias(id_col), "n_words",
                    F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
                    "items", "spans"))
