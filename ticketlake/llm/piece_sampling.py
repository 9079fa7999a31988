"""Several segmentations of a text into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice, and the pieces' weights a
distribution over its paths.  ``sample_pieces`` draws the paths with the highest
Gumbel-perturbed log-probabilities, which is sampling without replacement.

The search is best-first over sets of paths.  The paths that leave a known one
at a given node are one set; its best perturbed value can be drawn without
looking at the paths, from the set's total probability and the value of the set
it came from.  The set with the highest value holds the next path, which is then
drawn piece by piece.  The best value left after the last path gives each path's
probability of being in the sample.

Random numbers depend on the row's key and the place in its text only, so a row
gets the same segmentations wherever and however often it is computed.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from ticketlake.llm.words import BYTE_VALUES, mix, power_tables, returning_memory, text_bytes

#: Texts are segmented, and pieces joined, about so many bytes or pieces at a time.
_PART = 2 << 20
#: Paths that share a start of this log-probability are too rare ever to come next.
_NEVER = -100.0
#: Follows each word of a lattice; no text holds this byte.
_END = np.uint8(255)
#: How many bytes a letter has, by its first.
_LETTER_BYTES = np.repeat([1, 2, 3, 4], [192, 32, 16, 16])
_STEP, _SAMPLE = np.uint64(0xD1B54A32D192ED03), np.uint64(0x8CB92BA72F3D8DD7)


class Vocabulary(NamedTuple):
    """Pieces as a trie over bytes, where a space stands for the word mark.

    Each node has a number of its own, the first one ``root``, and its child by a byte is at the
    place of their sum.  There, ``parent`` is the node that the place belongs to, ``child`` the number of the
    child, and ``piece`` the id that ends at it, or -1.  ``single`` has the id of each lone byte.
    """

    root: int
    parent: np.ndarray
    child: np.ndarray
    piece: np.ndarray
    single: np.ndarray
    weight: np.ndarray
    text: list[bytes]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte fallback.

    Its scores are merge ranks, not probabilities, so a piece weighs the inverse
    of its rank.
    """
    model = SentencePieceProcessor(model_file=path)
    children: list[dict[int, int]] = [{}]
    piece, single, text = [-1], np.zeros(256, np.int32), [b""] * len(model)
    weight = np.full(len(model), -np.log(len(model)))
    for i in range(len(model)):
        if model.is_byte(i):
            text[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
            single[text[i][0]] = i
        elif not (model.is_control(i) or model.is_unknown(i)):
            text[i] = model.id_to_piece(i).replace("▁", " ").encode()
            weight[i] = -np.log(2.0 - model.get_score(i))
            node = 0
            for byte in text[i]:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece.append(-1)
                node = children[node][byte]
            piece[node] = i
    return Vocabulary(*_packed(children, piece), single, weight, text)


def _packed(children: list[dict[int, int]], piece: list[int]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number the nodes so that no two children share a place; nodes with many children choose first."""
    inner = sorted((n for n, below in enumerate(children) if below), key=lambda n: -len(children[n]))
    number, given, used, low, last = {}, set(), set(), 256, 0
    for node in inner:
        # Nodes with as many children start looking where the one before found its place.
        if len(children[node]) != last:
            low, last = 256, len(children[node])
        letters = list(children[node])
        while low in used or low - letters[0] in given or not used.isdisjoint([low - letters[0] + x for x in letters]):
            low += 1
        number[node] = low - letters[0]
        given.add(number[node])
        used.update(number[node] + x for x in letters)
    # Nodes without children share a number behind all others, where nothing belongs to it.
    size = max(given, default=0) + 256
    parent, child, ids = np.full(size + 256, -1), np.full(size + 256, size), np.full(size + 256, -1)
    for node in inner:
        for letter, below in children[node].items():
            at = number[node] + letter
            parent[at], child[at], ids[at] = number[node], number.get(below, size), piece[below]
    return number.get(0, size), parent, child, ids


class _Lattice:
    """The lattices of all distinct words of a batch, one after another, each with ``_END`` behind it.

    Nodes are rests of words, and words that end alike share most of them; ``node`` has that
    of each byte position.  Arcs are sorted by their start ``low``; each node has ``count``
    from ``first`` on.  ``onward`` is the first arc behind an arc, or -1 at a word's end, ``log_chance``
    the logarithm of an arc's share of all ways on from its start, ``upto`` the share of all arcs up to it.
    """

    def __init__(self, data: np.ndarray, left: np.ndarray, words: Vocabulary) -> None:
        """``left`` is each byte's distance from its word's end."""
        power, _ = power_tables(int(left.max()) + 1)
        terms = np.where(left > 0, BYTE_VALUES[data] * power[left], np.uint64(0))
        sums = terms.cumsum()
        place, self.node = _alike(mix(sums[np.arange(len(data)) + left] - sums + terms))
        start = place[((data[place] & 0xC0) != 0x80) & (left[place] > 0)]
        letters, covered, arcs = start, np.zeros(len(data), bool), []
        node = np.full(len(start), words.root)
        while len(start):
            at = node + data[start + len(arcs)]
            known = np.flatnonzero(words.parent[at] == node)
            start, at = start[known], at[known]
            node, piece = words.child[at], words.piece[at]
            found = np.flatnonzero(piece >= 0)
            arcs.append((start[found], piece[found]))
            if len(arcs) <= 4:
                covered[arcs[-1][0][_LETTER_BYTES[data[arcs[-1][0]]] == len(arcs)]] = True
        # Letters that are no piece are spelt byte by byte.
        lone = letters[~covered[letters]]
        lone = np.concatenate([lone[_LETTER_BYTES[data[lone]] > i] + i for i in range(4)])
        lone = place[np.unique(self.node[lone])]
        arcs = [(1, lone, words.single[data[lone]]), *((size, *found) for size, found in enumerate(arcs, 1))]

        self.count = np.zeros(len(place), np.int64)
        for _, low, _ in arcs:
            self.count[self.node[low]] += 1
        self.first = np.cumsum(self.count) - self.count
        free, total = self.first.copy(), int(self.count.sum())
        self.low, high, self.piece = np.repeat(np.arange(len(place)), self.count), np.empty(total, np.int64), np.empty(total, np.int32)
        for size, low, piece in arcs:
            node = self.node[low]
            at = free[node]
            high[at], self.piece[at] = self.node[low + size], piece
            free[node] = at + 1
        left = left[place]
        self.first[left == 0] = -1
        self.onward = self.first[high]

        weight = words.weight[self.piece]
        total = self._totals(left, high, weight)
        self.log_chance = np.minimum(0.0, weight + total[high] - total[self.low])
        self.upto = np.exp(self.log_chance).cumsum()
        last = np.flatnonzero(np.diff(self.low, append=-1))
        self.upto -= np.repeat(np.append(0.0, self.upto[last[:-1]]), np.diff(last, prepend=-1))
        self.upto[last] = 1.0

    def _totals(self, left: np.ndarray, high: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The logarithm of the weight of all ways from each node to its word's end, the nodes next to it first."""
        nodes = np.flatnonzero(self.count)
        levels = left[nodes]
        order = np.argsort(levels.astype(np.uint16) if levels.max(initial=0) < 1 << 16 else levels, kind="stable")
        nodes, levels = nodes[order], levels[order]
        count = self.count[nodes]
        first = np.cumsum(count) - count
        arcs = np.repeat(self.first[nodes] - first, count) + np.arange(len(high))
        high, weight, total = high[arcs], weight[arcs], np.zeros(len(left))
        level = np.append(np.flatnonzero(np.diff(levels, prepend=0)), len(levels)).tolist()
        for a, b in zip(level[:-1], level[1:]):
            begin, end = first[a], first[b - 1] + count[b - 1]
            score = weight[begin:end] + total[high[begin:end]]
            starts = first[a:b] - begin
            top = np.maximum.reduceat(score, starts)
            score -= np.repeat(top, count[a:b])
            total[nodes[a:b]] = top + np.log(np.add.reduceat(np.exp(score), starts))
        return total

    def walk(self, arc: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a way to the word's end from each node, given by its first arc: arcs in order, and how many each."""
        counts, taken, active = np.zeros(len(arc), np.int64), [], np.flatnonzero(arc >= 0)
        arc, seeds = arc[active], seeds[active]
        while len(active):
            chance = _uniform(seeds)
            later = np.flatnonzero(self.upto[arc] < chance)
            chance = chance[later]
            while len(later):
                arc[later] += 1
                more = np.flatnonzero(self.upto[arc[later]] < chance)
                later, chance = later[more], chance[more]
            taken.append((active, arc))
            counts[active] = len(taken)
            arc = self.onward[arc]
            more = np.flatnonzero(arc >= 0)
            active, arc, seeds = active[more], arc[more], seeds[more] + _STEP
        offsets = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.int64)
        for step, (who, arc) in enumerate(taken):
            out[offsets[who] + step] = arc
        return out, counts


def _alike(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal hashes alike: a place of each number, and the number of each place.

    Each hash has a slot, which the last one there keeps. The few others that lose theirs to a different hash stay alone.
    """
    bits, own = (2 * len(hashes)).bit_length(), np.arange(len(hashes))
    slot, last = hashes >> np.uint64(64 - bits), np.zeros(1 << bits, np.int64)
    last[slot] = own
    same = last[slot]
    same = np.where(hashes[same] == hashes, same, own)
    first = same == own
    return np.flatnonzero(first), (np.cumsum(first) - 1)[same]


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded."""
    return ((mix(seeds) >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def _words(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where words begin, which no piece crosses: at rows, runs of spaces and around control characters.

    Carriage returns are no such place: pieces can end in one.
    """
    control, space = (data < 32) & (data != 13), data == 32
    start = space | control
    start[1:] &= ~(space[1:] & space[:-1])
    start[1:] |= control[:-1]
    start[rows[rows < len(data)]] = True
    return np.flatnonzero(start)


class _Path(NamedTuple):
    """A segmentation's arcs, their words and logarithms of their chances, and its perturbed value."""

    arcs: np.ndarray
    words: np.ndarray
    logs: np.ndarray
    value: float


class _Samples(NamedTuple):
    """Segmentations of several rows, in order: how many each row has, and their pieces one after another."""

    rows: np.ndarray
    pieces: np.ndarray
    counts: np.ndarray
    log_prob: np.ndarray
    inclusion: np.ndarray


@np.errstate(over="ignore", divide="ignore")
def _segment(texts: pa.Array, seeds: np.ndarray, count: int, vocabulary: Vocabulary) -> _Samples:
    """Up to ``count`` segmentations of each row."""
    raw, offsets = text_bytes(texts)
    filled = np.diff(offsets) > 0
    data = np.insert(raw, offsets[:-1][filled], 32)
    rows = offsets + np.concatenate(([0], np.cumsum(filled)))
    if not len(data):
        none = np.zeros(len(texts))
        return _Samples(none.astype(np.int64) + 1, np.zeros(0, np.int32), none.astype(np.int64), none, none + 1)
    starts = _words(data, rows[:-1][filled])
    sizes = np.diff(np.append(starts, len(data)))
    power, inverse = power_tables(len(data))
    hashes = mix(np.add.reduceat(BYTE_VALUES[data] * power[: len(data)], starts) * inverse[starts]) ^ sizes.astype(np.uint64)
    distinct = pa.array(hashes).dictionary_encode()
    kind, example = distinct.indices.to_numpy().astype(np.int64), np.zeros(len(distinct.dictionary), np.int64)
    example[kind] = np.arange(len(kind))
    length = sizes[example] + 1
    begin = np.cumsum(length) - length
    place = np.arange(length.sum())
    left = np.repeat(begin + length - 1, length) - place
    own = np.append(data, _END)[place + np.repeat(starts[example] - begin, length)]
    own[begin + length - 1] = _END
    lattice = _Lattice(own, left, vocabulary)
    node = lattice.first[lattice.node[begin]][kind]
    first = np.searchsorted(starts, rows)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    word_seeds = mix(seeds[row] + (np.arange(len(starts)) - first[row]).astype(np.uint64) * _SAMPLE)

    paths: list[list[_Path]] = [[] for _ in range(len(texts))]
    queues: list[list] = [[] for _ in range(len(texts))]
    draws = [np.random.Generator(np.random.PCG64(s)) for s in seeds.tolist()]
    todo = [(r, int(first[r]), None, -float(np.log(draws[r].exponential()))) for r in np.flatnonzero(filled).tolist()]
    for sample in range(count):
        # Every text goes on from a word, the first one perhaps from inside.
        begins = np.array([word for _, word, _, _ in todo], np.int64)
        spans = first[[r + 1 for r, _, _, _ in todo]] - begins if todo else begins
        heads = np.concatenate(([0], np.cumsum(spans)))
        which = np.repeat(begins - heads[:-1], spans) + np.arange(heads[-1])
        at = node[which]
        for head, (_, _, before, _) in zip(heads.tolist(), todo):
            if before is not None:
                at[head] = lattice.onward[before.arcs[-1]]
        arcs, steps = lattice.walk(at, word_seeds[which] + np.uint64(sample) * _SAMPLE)
        word_of, logs = np.repeat(which, steps), lattice.log_chance[arcs]
        bounds = np.concatenate(([0], np.cumsum(steps)))[heads].tolist()
        for (r, _, before, value), low, high in zip(todo, bounds, bounds[1:]):
            path = _Path(arcs[low:high], word_of[low:high], logs[low:high], value)
            if before is not None:
                path = _Path(*(np.concatenate(both) for both in zip(before[:3], path[:3])), value)
            _branch(lattice, path, len(before.arcs) if before else 0, count, len(paths[r]), queues[r], draws[r])
            paths[r].append(path)
        todo = []
        if sample + 1 < count:
            todo = [_leave(lattice, r, paths[r], queues[r], draws[r]) for r in range(len(texts)) if queues[r]]
    return _results(lattice, paths, queues)


def _branch(lattice: _Lattice, path: _Path, start: int, count: int, index: int, queue: list, draw: np.random.Generator) -> None:
    """Queue the best sets of paths that leave ``path`` at its arcs from ``start`` on."""
    size = 128
    while True:
        reach = path.logs[: start + size].cumsum()
        if start + size >= len(path.logs) or reach[-1] - path.logs[start + size - 1] < _NEVER:
            break
        size *= 4
    draws = draw.standard_exponential(len(reach) - start)
    end = max(start + 128, int(np.searchsorted(-reach, -_NEVER)) + 1)
    logs, reach = path.logs[start: start + size][: end - start], reach[start:end]
    # The negative logarithm of each set's best value, were it not bounded by the path's own.
    losses = np.log(draws[: len(logs)] / np.abs(np.expm1(logs))) - (reach - logs)
    best = losses.argpartition(count)[:count].tolist() if len(losses) > count else range(len(losses))
    for at in best:
        loss, arc = float(losses[at]), int(path.arcs[start + at])
        if loss < math.inf and lattice.count[lattice.low[arc]] > 1:
            heapq.heappush(queue, (_log_sum(-path.value, loss), index, start + at, (arc,)))


def _leave(lattice: _Lattice, row: int, paths: list[_Path], queue: list, draw: np.random.Generator) -> tuple:
    """Take the best set of paths, draw the arc by which its best path leaves, and queue the rest."""
    value, index, at, used = heapq.heappop(queue)
    path = paths[index]
    node = lattice.low[path.arcs[at]]
    first, size = int(lattice.first[node]), int(lattice.count[node])
    shares = [(arc, math.exp(log)) for arc, log in enumerate(lattice.log_chance[first: first + size].tolist(), first) if arc not in used]
    total = sum(share for _, share in shares)
    drawn = draw.random() * total
    for arc, share in shares:
        drawn -= share
        if drawn < 0:
            break
    others = sum(share for other, share in shares if other != arc)
    if others > 0:
        rest = math.log(others) + float(path.logs[:at].sum())
        heapq.heappush(queue, (_log_sum(value, float(np.log(draw.exponential())) - rest), index, at, (*used, arc)))
    before = _Path(np.append(path.arcs[:at], arc), path.words[: at + 1], np.append(path.logs[:at], lattice.log_chance[arc]), -value)
    return row, int(path.words[at]), before, -value


def _log_sum(a: float, b: float) -> float:
    """The logarithm of the sum of two numbers given by theirs."""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _results(lattice: _Lattice, paths: list[list[_Path]], queues: list[list]) -> _Samples:
    nothing = _Path(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), 0.0)
    found = [(path, queue) for many, queue in zip(paths, queues) for path in many or [nothing]]
    chances = [float(path.logs.sum()) for path, _ in found]
    inside = [-math.expm1(-math.exp(min(700.0, chance + queue[0][0]))) if queue else 1.0 for chance, (_, queue) in zip(chances, found)]
    return _Samples(np.array([max(1, len(many)) for many in paths]), lattice.piece[np.concatenate([path.arcs for path, _ in found])],
                    np.array([len(path.arcs) for path, _ in found]), np.array(chances), np.array(inside))


def _speller(pieces: list[bytes]):
    """A function from piece ids and their number in each row to all bytes and where each row begins."""
    texts = pa.array(pieces, pa.large_binary())

    def spell(ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, list[int]]:
        found = texts.take(pa.array(ids))
        _, ends, data = found.buffers()
        bounds = np.concatenate(([0], np.cumsum(counts)))
        return (data.to_pybytes(), np.frombuffer(ends, np.int64)[bounds].tolist()) if len(found) else (b"", bounds.tolist())

    return spell


def _parts(lengths: pa.Array, size: int = _PART) -> list[tuple[int, int]]:
    """Ranges of rows that together hold about ``size`` elements each."""
    part = np.cumsum(pc.fill_null(lengths, 0).to_numpy().astype(np.int64)) // size
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-2))
    return list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))


def sample_pieces(docs: DataFrame, vocabulary: Vocabulary, key_cols: list[str], text_col: str = "text",
                  samples: int = 2, seed: int = 0, part_bytes: int = _PART) -> DataFrame:
    """``key_cols`` with ``sample`` (from 1), ``pieces``, ``log_prob``, ``inclusion`` and ``restored``.

    A row for each of up to ``samples`` distinct segmentations, fewer if a text has
    fewer.  ``log_prob`` is the natural logarithm of a segmentation's probability,
    ``inclusion`` the probability that the sample holds it, given the others, and
    ``restored`` says whether the pieces, decoded, spell the text again.
    A task works on ``part_bytes`` of text at a time; less takes less memory and somewhat longer.
    Null and empty texts have one segmentation without pieces.  Rows with the same
    keys and text get the same samples.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.select(*key_cols, F.xxhash64(F.lit(seed), *key_cols).alias("row_seed"), F.col(text_col).alias("row_text"))

    def encode(batches):
        spell = _speller(sent.value.text)
        for batch in batches:
            seeds = batch.column(len(key_cols)).to_numpy().view(np.uint64)
            texts = batch.column(len(key_cols) + 1)
            for low, high in _parts(pc.binary_length(texts), part_bytes):
                found = _segment(texts.slice(low, high - low), seeds[low:high], samples, sent.value)
                rows = np.repeat(np.arange(low, high), found.rows)
                number = np.arange(len(rows)) - np.repeat(np.cumsum(found.rows) - found.rows, found.rows) + 1
                bounds = np.concatenate(([0], np.cumsum(found.counts))).astype(np.int32)
                data, ends = spell(found.pieces, found.counts)
                whole = [(t.as_py() or "").encode() for t in texts.slice(low, high - low)]
                same = [data[a + 1:b] == whole[r - low] for r, a, b in zip(rows.tolist(), ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(rows)) for c in batch.columns[:len(key_cols)]), pa.array(number, pa.int32()),
                     pa.ListArray.from_arrays(bounds, pa.array(found.pieces)), pa.array(found.log_prob), pa.array(found.inclusion), pa.array(same)],
                    [*key_cols, "sample", "pieces", "log_prob", "inclusion", "restored"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*key_cols).schema)
    return kept.mapInArrow(
        returning_memory(encode), f"{fields}, sample int, pieces array<int>, log_prob double, inclusion double, restored boolean")


def join_pieces(encoded: DataFrame, vocabulary: Vocabulary, pieces_col: str = "pieces", out_col: str = "text") -> DataFrame:
    """``encoded`` with the text that its pieces spell in place of them; null stays null."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary.text)
    kept = [c for c in encoded.columns if c not in (pieces_col, out_col)]

    def decode(batches):
        spell = _speller(sent.value)
        for batch in batches:
            for low, high in _parts(pc.list_value_length(batch.column(len(kept)))):
                part = batch.slice(low, high - low)
                pieces = part.column(len(kept))
                data, bounds = spell(pieces.flatten().to_numpy(), pc.fill_null(pc.list_value_length(pieces), 0).to_numpy())
                texts = [data[a + 1:b].decode() if ok else None
                         for a, b, ok in zip(bounds, bounds[1:], pieces.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, out_col])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*kept).schema]
    return encoded.select(*kept, pieces_col).mapInArrow(decode, ", ".join([*fields, f"`{out_col}` string"]))
