"""Near-duplicate documents by circulant MinHash, confirmed on the full word-shingle sets.

MinHash keeps, for each of many permutations of all shingles, the smallest place
of a set's shingles; two sets agree in a coordinate as often as their Jaccard
similarity says.  Here two permutations make all coordinates: the first one
scatters the shingles over a ring of slots, the second one orders the slots, and each
further coordinate turns it by one slot.  A shingle's places in all of them are
therefore neighbours in one array.

1. Documents with the same set are represented by the smallest id.
2. Coordinates are taken in bands of ``BAND``; sets that agree in a whole band are
   compared.  At a similarity of 0.8 two sets miss each other in all bands once in
   half a billion pairs.
3. One bit of every coordinate is kept as well, and a parity sketch of the whole
   set, which never overstates how much two sets differ.  Pairs that differ too much
   in either go before any text is read.
4. Each pair left is confirmed on both full sets.

All members of a large group of copies share their bands.  They are first compared
with the smallest id of each band only; after that, only sets that are not yet in the same
component are compared, and those that joined the smallest id never among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ticketlake.llm.components import connected_components
from ticketlake.llm.similarity_join import SKETCH_WORDS, most_differing, parity_sketch, shingle_sets, verified_pairs
from ticketlake.llm.words import mix, returning_memory
from ticketlake.session import shared_folder

#: Slots of the ring: 2 ** SLOT_BITS.
SLOT_BITS = 20
COORDINATES = 256
#: Coordinates of a band.
BAND = 5
#: Sets with a similarity of 0.8 differ in a tenth of their bits; a quarter is 8 standard deviations off.
MOST_BITS = COORDINATES // 4
#: Sets of a band that more sets share than this are compared in salted parts.
HOT_BAND = 1000
_CHUNK = 1 << 13


@cache
def _turned() -> np.ndarray:
    """For each slot, its places in the second permutation and in all turned ones."""
    order = np.random.default_rng(12).permutation(1 << SLOT_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((order, order[: COORDINATES - 1])), COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest place of any of ``shingles`` (64-bit hashes, one at least) for each coordinate."""
    slots = (mix(shingles + np.uint64(1)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    least = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for low in range(0, len(slots), _CHUNK):
        np.minimum(least, _turned()[slots[low: low + _CHUNK]].min(axis=0), out=least)
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    """A hash for each band, different for equal coordinates in different bands."""
    count = COORDINATES // BAND
    out = np.arange(1, count + 1, dtype=np.uint64)
    for column in least[: count * BAND].reshape(count, BAND).T.astype(np.uint64):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out.view(np.int64)


def _signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``doc, n, set_a, set_b, bits, sketch, bands``: size, identity and signatures of each row's set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, identity, bits, sketches, bands = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                sizes.append(len(shingles))
                identity.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)))
                least = signature(shingles) if len(shingles) else np.zeros(0, np.uint32)
                bits.append(np.packbits((least & 1).astype(np.uint8)).view(np.int64))
                sketches.append(parity_sketch(shingles, SKETCH_WORDS))
                bands.append(_bands(least) if len(shingles) else bits[-1])
            ids = np.array(identity, np.uint64).reshape(-1, 2).view(np.int64)
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids[:, 0]), pa.array(ids[:, 1]),
                 pa.array(bits, lists), pa.array(sketches, lists), pa.array(bands, lists)],
                ["doc", "n", "set_a", "set_b", "bits", "sketch", "bands"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        returning_memory(sign), f"doc {kind}, n long, set_a long, set_b long, bits array<long>, sketch array<long>, bands array<long>")


def _may_link(percent: int) -> Column:
    """Whether sets x and y can be linked, by their sizes, sketches and the bits of their signatures."""
    differ = lambda name, words: sum(
        F.bit_count(F.col(f"x.{name}")[i].bitwiseXOR(F.col(f"y.{name}")[i])) for i in range(words))
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & (differ("bits", COORDINATES // 64) <= MOST_BITS) & (differ("sketch", SKETCH_WORDS) <= most_differing(percent)))


def _with_first(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of the smallest id of a band and another one of it that may link."""
    facts = lambda side, name: sets.select(F.col("doc").alias(side), F.struct("n", "bits", "sketch").alias(name))
    pairs = shared.where("doc != first").select(F.col("first").alias("a"), F.col("doc").alias("b")).distinct()
    return pairs.join(facts("a", "x"), "a").join(facts("b", "y"), "b").where(_may_link(percent)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of word shingles; ``percent`` is 80
    or more.  ``component_id`` is the smallest id reachable over links, itself included.  Texts of fewer words
    are one shingle.  Texts that are null or have no word have none and link with nothing.  Rows that share an
    id are one node, which has the links of all of them.  Rows with a null id get a null component.  Other
    columns are ignored, and a table without rows gives none.
    """
    if percent < 80:
        raise ValueError("bands are made for a similarity of 80 percent or more")
    shared_folder(docs.sparkSession)
    signed = _signatures(docs, id_col, text_col, shingle_words).checkpoint()
    usable = signed.where("doc is not null and n > 0")
    sets = (usable.groupBy("set_a", "set_b").agg(F.min(F.struct("doc", "n", "bits", "sketch", "bands")).alias("least"))
            .select("set_a", "set_b", "least.*").checkpoint())
    entries = sets.select("doc", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("doc").alias("first"), F.count("*").alias("holders")).where("holders > 1")
    shared = entries.join(shared, "band").checkpoint()

    confirmed = lambda pairs: verified_pairs(pairs.checkpoint(), docs, id_col, text_col, shingle_words, percent)
    links = confirmed(_with_first(shared, sets, percent)).checkpoint()
    links = links.unionByName(confirmed(_apart(shared, sets, connected_components(links), percent)))

    copies = (usable.join(sets.select("set_a", "set_b", F.col("doc").alias("b")), ["set_a", "set_b"])
              .select(F.col("doc").alias("a"), "b").where("a != b"))
    found = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc")
    return signed.select("doc", "n").join(found, "doc", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def _apart(shared: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band, are in different components and may link."""
    labels = (sets.select("doc", "n", "bits", "sketch").join(components.withColumnRenamed("node", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    labelled = shared.join(labels, "doc")
    mixed = (labelled.groupBy("band").agg(F.min_by("component", "doc").alias("main"), F.min("component").alias("low"),
                                          F.max("component").alias("high")).where("low != high").select("band", "main"))
    labelled = (labelled.join(mixed, "band").withColumn("parts", F.ceil(F.col("holders") / HOT_BAND).cast("int"))
                .withColumn("loose", F.col("component") != F.col("main")).drop("first", "holders", "main").checkpoint())
    # Each pair has a member outside the first id's component; of two such members, the smaller one looks for the other.
    left = labelled.where("loose").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    right = labelled.withColumn("part", F.pmod(F.xxhash64("doc"), "parts").cast("int"))
    return left.alias("x").join(right.alias("y"), [
        F.col("x.band") == F.col("y.band"), F.col("x.part") == F.col("y.part"), F.col("x.component") != F.col("y.component"),
        ~F.col("y.loose") | (F.col("x.doc") < F.col("y.doc")), _may_link(percent)]).select(
            F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()
