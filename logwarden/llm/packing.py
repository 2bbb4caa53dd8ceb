"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. Pieces that fill a sequence are done; the others are packed by
length: the histogram of piece lengths (at most ``capacity`` numbers, whatever the
corpus) defines a configuration linear program, whose variables count the sequences
filled with one multiset of lengths. So that each length occurs often enough for a whole
number of sequences, neighbouring lengths form classes, in which every piece gets a place as long as the
longest. Multiplicative weights solve the program: classes that
are still short of places become more valuable, and a knapsack dynamic program finds
the most valuable filling. The solution is rounded to whole sequences; places left over are dropped.
The shortest pieces are kept back for the gaps, and what does not fit is packed best fit, longest
first. Spark then numbers the pieces of each length and hands every piece its place.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.batches import in_small_batches
from logwarden.llm.tokenizing import NOT_WHITE_SPACE, WordEncoder, ids_as_bytes
from logwarden.operators.materialize import materialize

#: Letters whose case folds the same way everywhere and that are not composed further.
LATIN_LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]+")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Words that the tokenizer encodes in one call; it holds far more about each token than its id.
WORDS_AT_ONCE = 5000
#: Pieces of one length are numbered in this many groups, so a common length spreads over tasks.
NUMBERING_GROUPS = 256
#: Classes of neighbouring lengths in the linear program, with about as many pieces each.
LENGTH_CLASSES = 128
#: Share of all tokens, in the shortest pieces, that is kept back for gaps.
GAP_SHARE = 0.03


class IdEncoder(WordEncoder):
    """Ids of words as bytes. Plain words are lower-cased already, so they skip the tokenizer's normalization."""

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file, ids_as_bytes)
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._plain = Tokenizer.from_file(tokenizer_file)
        words = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self._plain.normalizer, self._plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.Sequence(words)
        sample = "ab \u00e0b"
        self._by_letters &= self._plain.encode(sample, add_special_tokens=False).ids == self._ids([sample])[0]

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        ids = np.array(self._plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends, joined = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist(), ids.tobytes()
        return {w: joined[a:b] for w, a, b in zip(words, [0, *ends], ends, strict=False)}

    def learn(self, words: set[str]) -> dict[str, bytes]:
        new = words.difference(self._older)
        learned = {w: self._older[w] for w in words.difference(new)}
        # parallel lists of strings, as hundreds of thousands of small objects would keep the garbage collector busy
        plain, stems, marks, others = [], [], [], []
        for word in new:
            stem = word.rstrip(",.")
            if self._by_letters and stem.isalpha() and (stem.isascii() or LATIN_LETTERS.fullmatch(stem)):
                plain.append(word)
                stems.append(stem.lower())
                marks.append(word[len(stem) :])
            else:
                others.append(word)
        for at in range(0, len(others), WORDS_AT_ONCE):
            some = others[at : at + WORDS_AT_ONCE]
            learned.update(zip(some, map(self._measure, self._ids(some))))
        if plain:
            distinct, ids = list(set(stems)), {}
            for at in range(0, len(distinct), WORDS_AT_ONCE):
                ids.update(self._encode_letters(distinct[at : at + WORDS_AT_ONCE]))
            learned.update(zip(plain, map(add, map(ids.__getitem__, stems), map(self._marks, marks))))
        return learned


def _token_ids(encoder: IdEncoder, texts: pa.Array) -> Iterator[bytes]:
    """The ids of every text. Each distinct word of the batch is encoded once and its ids copied to where it stands."""
    texts = pc.fill_null(texts, "")
    apart = pc.invert(pc.match_substring_regex(texts, NOT_WHITE_SPACE)) if encoder.by_word else pc.equal(texts, "")
    lists = pc.utf8_split_whitespace(pc.if_else(apart, texts, ""))
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist
    # wide offsets, as the ids of a text may take four times its bytes
    known = pa.array(encoder.recall(distinct), pa.large_binary())
    in_order = known.take(words.indices)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(in_order).to_numpy())])[lists.offsets.to_numpy()].tolist()
    ids = in_order.buffers()[2] or pa.py_buffer(b"")
    for i, (split, start, end) in enumerate(zip(apart.to_pylist(), ends, ends[1:])):
        yield ids[start:end].to_pybytes() if split else encoder.whole(texts[i].as_py())


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut every ``capacity`` ids.

    A null text counts as empty and yields one piece holding only ``end_id``. Repeated
    rows yield repeated pieces. Only ``doc_id`` and ``text`` are read. ``ids_crc32`` is
    the CRC-32 of the piece's ids as little-endian 32-bit integers, so a packed
    sequence can be checked against its documents.
    """
    end = ids_as_bytes([end_id])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = IdEncoder(tokenizer_file)
        for batch in batches:
            rows = []
            for document, ids in enumerate(_token_ids(encoder, batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((document, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            document, piece, *others = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            columns = [batch["doc_id"].take(pa.array(document)), pa.array(piece, pa.int32()), *map(pa.array, others)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def _best_filling(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of lengths within ``capacity``, as a count per length, by dynamic programming."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for size in range(int(lengths[0]), capacity + 1):
        worth = best[size - lengths[: fitting[size]]] + values[: fitting[size]]
        pick = int(worth.argmax())
        if worth[pick] > best[size - 1]:
            best[size], taken[size] = worth[pick], pick
        else:
            best[size] = best[size - 1]
    filling = np.zeros(len(lengths), dtype=np.int64)
    size = capacity
    while size > 0:
        if taken[size] < 0:
            size -= 1
        else:
            filling[taken[size]] += 1
            size -= int(lengths[taken[size]])
    return filling


def _solve_program(lengths: np.ndarray, demand: np.ndarray, capacity: int, rounds: int) -> list[tuple[np.ndarray, float]]:
    """Fillings and how often to use each, by multiplicative weights on the covering program.

    Each round prices lengths by how far their places lag behind their pieces and adds some sequences of the filling
    that is worth most. It ends when every piece has a place.
    """
    cover = np.zeros(len(lengths))
    used: dict[bytes, float] = {}
    for _ in range(rounds):
        lag = cover / demand
        if lag.min() >= 1:
            break
        filling = _best_filling(lengths, np.exp(-8.0 * (lag - lag.min())) * lengths / (1 + lag), capacity)
        held = filling > 0
        amount = 0.25 * float(np.min(demand[held] / filling[held]))
        used[filling.tobytes()] = used.get(filling.tobytes(), 0.0) + amount
        cover += amount * filling
    return [(np.frombuffer(key, dtype=np.int64), amount) for key, amount in used.items()]


#: Pieces by index of their length, and how many sequences hold just these.
Filling = tuple[dict[int, int], int]


def _take(places: list[int], copies: int, members: list[np.ndarray], left: np.ndarray) -> list[Filling]:
    """Fill ``copies`` sequences with one piece per place, given as its class; the longest pieces left go first.

    ``members`` holds the indexes of each class's lengths. Places without a piece are dropped. Sequences with
    equal pieces are told together.
    """
    columns, borders = [], {0, copies}
    for place in places:
        column, at = [], 0
        for k in members[place][::-1]:
            if n := min(int(left[k]), copies - at):
                column.append((at, k))
                left[k] -= n
                at += n
                borders.add(at)
        columns.append([*column, (at, None)])
    made, cuts = [], sorted(borders)
    for start, end in zip(cuts, cuts[1:]):
        filling: dict[int, int] = {}
        for column in columns:
            k = next((k for at, k in reversed(column) if at <= start), None)
            if k is not None:
                filling[int(k)] = filling.get(int(k), 0) + 1
        if filling:
            made.append((filling, end - start))
    return made


def _best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int, started: list[Filling]) -> list[Filling]:
    """Put the pieces ``left`` into the gaps of ``started``, the smallest gap first, and then into new sequences.

    Each gap takes the longest piece that fits. Equal fillings are made in one step.
    """

    def space(filling: dict[int, int]) -> int:
        return capacity - sum(n * int(lengths[k]) for k, n in filling.items())

    done, waiting = [], sorted(started, key=lambda f: -space(f[0]))
    while waiting or left.any():
        filling, copies = waiting.pop() if waiting else ({}, int(left.sum()))
        gap = space(filling)
        fitting = np.flatnonzero(left[: np.searchsorted(lengths, gap, side="right")])
        if not len(fitting):
            done.append((filling, copies))
            continue
        longest = int(fitting[-1])
        n = min(gap // int(lengths[longest]), int(left[longest]))
        some = min(copies, int(left[longest]) // n)
        left[longest] -= n * some
        if filling and some < copies:
            waiting.append((filling, copies - some))
        waiting.append(({**filling, longest: filling.get(longest, 0) + n}, some))
    return done


@dataclass(frozen=True)
class PackingPlan:
    """Places for pieces, by length and number within the length.

    Run ``i`` serves pieces numbered from ``first[i]`` of length ``length[i]``: each
    sequence from ``sequence[i]`` on takes ``per_sequence[i]`` of them, side by side
    from token ``offset[i]``. ``n_by_program`` sequences were filled by the linear program.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int
    n_by_program: int

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and numbers within the length."""
        span = np.int64(1) << 44
        run = np.searchsorted(self.length * span + self.first, length * span + number, side="right") - 1
        copy, place = np.divmod(number - self.first[run], self.per_sequence[run])
        return self.sequence[run] + copy, self.offset[run] + place * length


def _by_program(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int) -> tuple[list[Filling], np.ndarray]:
    """Sequences that the linear program fills, and the pieces that it leaves."""
    left = counts.copy()
    tokens = np.cumsum(lengths * counts)
    first = int(np.searchsorted(tokens, GAP_SHARE * tokens[-1], side="right"))
    share = np.cumsum(counts[first:]) - counts[first:]
    classes = np.unique(share * LENGTH_CLASSES // counts[first:].sum(), return_inverse=True)[1]
    members = [first + np.flatnonzero(classes == c) for c in range(classes.max() + 1)]
    longest = np.array([lengths[m[-1]] for m in members])
    demand = np.array([counts[m].sum() for m in members], dtype=float)
    made: list[Filling] = []
    unplanned = demand.astype(np.int64)
    for filling, amount in sorted(_solve_program(longest, demand, capacity, rounds), key=lambda f: -f[1]):
        # whole sequences only, and none that would lack a piece
        held = np.flatnonzero(filling)
        copies = min(round(amount), int(np.min(unplanned[held] // filling[held])))
        if copies:
            unplanned -= copies * filling
            # the shortest place of each sequence is left open, for a piece that closes the gap best
            places = np.repeat(held, filling[held]).tolist()
            made += _take(places[1:] or places, copies, members, left)
    return made, left


def plan_packing(histogram: dict[int, int], capacity: int = 2048, rounds: int = 600) -> PackingPlan:
    """Pack ``histogram`` (pieces per length) into sequences of ``capacity`` tokens.

    Never uses more sequences than best fit alone would.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[int(n)] for n in lengths], dtype=np.int64)
    fillings: list[Filling] = []
    by_program = 0
    if len(lengths):
        started, left = _by_program(lengths, counts, capacity, rounds)
        made = _best_fit(lengths, left, capacity, started)
        fillings = _best_fit(lengths, counts.copy(), capacity, [])
        most = sum(n for _, n in fillings)
        full = [f for f in made if sum(n * lengths[k] for k, n in f[0].items()) == capacity]
        # sequences with gaps are packed anew, with more and more of the others until there are enough pieces to choose from
        tries = [made] + [[f for at, f in enumerate(full) if at % 8 < eighths] for eighths in (8, 7, 6, 5, 4, 3, 2, 1)]
        for kept in tries:
            rest = counts.copy()
            for filling, copies in kept:
                for k, n in filling.items():
                    rest[k] -= copies * n
            packed = kept + _best_fit(lengths, rest, capacity, [])
            if sum(n for _, n in packed) <= most:
                fillings, by_program = packed, sum(n for _, n in kept)
                break
    runs, served, sequence = [], np.zeros(len(lengths), dtype=np.int64), 0
    for filling, copies in fillings:
        offset = 0
        for k, n in filling.items():
            runs.append((lengths[k], served[k], sequence, n, offset))
            served[k] += copies * n
            offset += n * int(lengths[k])
        sequence += copies
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    return PackingPlan(*table.T, n_sequences=sequence, n_by_program=by_program)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; sequences are gapless from offset 0.

    ``pieces`` holds ``length`` (1 to ``capacity``) and any other columns, which are
    kept. An empty table stays empty. ``pieces`` should be a written table: it is read twice.
    """
    # a piece that fills a sequence needs no place within it, only a number that no other has
    alone = {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    full = pieces.where(F.col("length") == capacity).withColumns(alone)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS))
    grouped = pieces.where(F.col("length") < capacity).withColumn("_group", group)
    sizes = materialize(grouped.groupBy("length", "_group").agg(F.count("*").alias("_n")), "length-histogram")
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_packing(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_rank", F.row_number().over(within)).join(starts, ["length", "_group"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = (batch.pop("_before") + batch.pop("_rank") - 1).to_numpy("int64")
            sequence, offset = plan.places(batch["length"].to_numpy("int64"), number)
            yield batch.assign(sequence_id=sequence, offset=offset)

    kept = [f for f in pieces.schema.fields]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", sequence_id long, offset long"
    placed = numbered.select(*[f.name for f in kept], "_before", "_rank").mapInPandas(place, schema)
    return placed.unionByName(full)
