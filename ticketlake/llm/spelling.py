"""Groups spelling variants of words, by products of letter-count matrices.

Two words are near when one inserted, deleted or replaced letter turns one into the
other.  Such words differ by at most 2 in the squared distance of their letter
counts, which for two blocks of words is one matrix product.  What is left
is compared letter by letter.

Only words that can be near share a block: one edit leaves either the first or the
second half of the shorter word as it is, so words are dealt by the halves that
they have as the shorter and as the longer word of a pair.  Halves that few words
have fill a block together; words of a frequent half are cut into parts, and each
two parts form a block.  Work so grows with the vocabulary, not with its square.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ticketlake.session import shared_folder

#: Letters a-z, then the accented Latin ones of both cases.
LETTERS = "a-zÀ-ÿ"
_COLUMNS = 26 + 0x100 - 0xC0
#: Characters of a text taken at once, and distinct words that a task counts before it passes them on.
_PART, _COUNTED = 1 << 20, 1 << 18
#: Words of a block.
BLOCK = 1024


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts that end between words."""
    gap, start = re.compile(f"[^{LETTERS}]"), 0
    while start < len(text):
        found = gap.search(text, start + _PART) if len(text) > start + _PART else None
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def _misspell(totals: Counter, words: Counter, doc_id: str, least_letters: int, every: int) -> None:
    """Take a letter from one in ``every`` of a document's ``words``, counted in ``totals``; the checksum of
    id and word says which word and letter."""
    start = zlib.crc32(f"{doc_id}:".encode())
    for word in [w for w in words if not zlib.crc32(w.encode(), start) % every]:
        at = zlib.crc32(word.encode(), start) % len(word)
        totals[word] -= words[word]
        if len(word) > least_letters:
            totals[word[:at] + word[at + 1:]] += words[word]


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = 5,
                least_count: int = 3, misspell_every: int | None = None) -> DataFrame:
    """``word, n`` for the words of all texts, in lower case as far as A-Z goes.

    Words have ``least_letters`` letters and occur ``least_count`` times at least.  With ``misspell_every``,
    one in so many words of a document first loses a letter, which makes test material with known variants.
    Null and empty texts have no words; a null id counts as an empty one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, totals = re.compile(f"[{LETTERS}]{{{least_letters},}}"), Counter()

        def passed_on():
            batch = pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"])
            totals.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # Bytes know no letters but A-Z and a-z.
                for part in _parts((text.as_py() or "").encode().lower().decode()):
                    words = run.findall(part)
                    totals.update(words)
                    if misspell_every:
                        _misspell(totals, Counter(words), doc_id, least_letters, misspell_every)
                if len(totals) > _COUNTED:
                    yield passed_on()
        yield passed_on()

    doc_id = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return (docs.select(doc_id, text_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _halves(words: DataFrame) -> DataFrame:
    """``word, n, half`` for each half that a word may share with a near one.

    A pair is joined by the length of its shorter word: a word takes part as the shorter and as the longer one.
    """
    short = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short")
    cut = F.floor(F.col("short") / 2).cast("int")
    first = F.substring("word", F.lit(1), cut)
    second = F.expr("right(word, short - cast(floor(short / 2) as int))")
    return (words.select("word", "n", short)
            .select("word", "n", F.explode(F.array(F.struct("short", F.lit(0).alias("end"), first.alias("text")),
                                                   F.struct("short", F.lit(1).alias("end"), second.alias("text")))).alias("half")))


def _dealt(words: DataFrame) -> DataFrame:
    """The rows of ``_halves`` by ``block``; ``side`` 1 and 2 are compared with each other only, 0 with all of its block."""
    halves = _halves(words)
    sizes = halves.groupBy("half").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    total = sizes.where(F.col("size") <= BLOCK).agg(F.sum("size")).first()[0] or 0
    shared = halves.join(sizes, "half")
    few = shared.where(F.col("size") <= BLOCK).select(
        "word", "n", "half", F.struct(F.pmod(F.xxhash64("half"), F.lit(total // BLOCK + 1)).alias("number"),
                                      F.lit(None).cast("string").alias("text"), F.lit(0).alias("low"), F.lit(0).alias("high")).alias("block"),
        F.lit(0).alias("side"))
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    many = shared.where(F.col("size") > BLOCK).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    many = many.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    side = F.when(low == high, 0).when(F.col("part") == low, 1).otherwise(2)
    many = many.select("word", "n", "half", F.struct((F.col("half.short") * 2 + F.col("half.end")).cast("long").alias("number"),
                                                     F.col("half.text").alias("text"), low.alias("low"), high.alias("high")).alias("block"),
                       side.alias("side"))
    return few.unionByName(many)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter, a row per word."""
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    columns = np.where(codes >= 0xC0, codes - 0xC0 + 26, codes - 97)
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(rows * _COLUMNS + columns, minlength=len(words) * _COLUMNS).reshape(-1, _COLUMNS).astype(np.float32)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def _near_in_block(table: pa.Table) -> pa.Table:
    """The near pairs of a block, both ways; each pair only where its halves belong, so once over all blocks."""
    table = table.sort_by("side")
    words, counts, sides = table["word"].to_pylist(), table["n"].to_pylist(), table["side"].to_numpy()
    halves = [tuple(h.values()) for h in table["half"].to_pylist()]
    letters = letter_counts(words)
    squares = np.einsum("ij,ij->i", letters, letters)
    # The rows of side 1 come first, and meet those of side 2.
    left, right = (np.flatnonzero(sides == 1), np.flatnonzero(sides == 2)) if sides[-1] else (np.arange(len(words)),) * 2
    pairs = []
    for low in range(0, len(left), BLOCK):
        rows = left[low: low + BLOCK]
        distances = squares[rows, None] + squares[right] - 2 * letters[rows] @ letters[right].T
        x, y = np.nonzero((distances > 0.5) & (distances < 2.5))
        for i, j in zip(rows[x].tolist(), right[y].tolist()):
            if halves[i] != halves[j] or (sides[i] == 0 and i > j):
                continue
            a, b, (short, end, _) = words[i], words[j], halves[i]
            # Pairs that share both halves are left to the first one.
            if min(len(a), len(b)) == short and not (end and a[: short // 2] == b[: short // 2]) and one_edit(a, b):
                pairs += [(a, counts[i], b, counts[j]), (b, counts[j], a, counts[i])]
    columns = zip(*pairs) if pairs else ((), (), (), ())
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n", "other", "other_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all near words of ``words`` (``word, n``; each word once), both ways."""
    return _dealt(words).groupBy("block").applyInArrow(_near_in_block, "word string, n long, other string, other_n long")


def group_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``; each word once).

    ``form`` is the near word that occurs most often, ties to the first in code-point order, if it occurs
    ``times`` as often as the word; else null.  ``root`` follows the forms to the last one, and is the word itself
    where there is none.  ``times`` is over 1, so forms never lead in a circle.  Words hold only letters of
    ``LETTERS`` without A-Z; null words are left out, and an empty table gives no rows.
    """
    shared_folder(words.sparkSession)
    words = words.where("word is not null").select("word", "n").checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form"))).alias("best"))
    fits = -F.col("best.minus") >= times * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.form")).alias("form"),
        F.when(fits, -F.col("best.minus")).alias("form_n")).checkpoint()
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form: each round follows twice as many steps as the one before."""
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not steps.where("moved").take(1):
            return steps.select("word", "root")
        steps = steps.select("word", "root")
