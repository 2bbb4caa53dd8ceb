"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Similar sets share one of their rarest shingles, so every set is entered under those in an
index, and only sets that meet in a list of the index are candidates. Most work in such a join goes into
lists of sets that resemble each other. It is skipped in three ways:

* Of each list, first one member, its leader, is compared with the others, then a few more are. What is known
  about the leader answers for the sets similar to it: the shingles that two sets have in common with the
  leader bound those that they share, from below and from above. Only pairs that these
  bounds leave open are compared themselves, and none that are linked through others already.
* Every set has a sketch, a few per cent of its size. Sketches bound from above what two sets have in common, and only
  pairs that they leave open are looked at whole.
* A list is kept in blocks of sets of similar size that hold the shingle at a similar position.
  Where it stands tells how much two sets can still share behind it, so whole pairs
  of blocks are skipped without looking at their members.

Copies of a set are entered once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.batches import in_small_batches
from logwarden.llm.components import connected_components
from logwarden.operators.materialize import materialize, temporary_tables

#: Bytes of a shingle's hash. Two sets of ``n`` and ``m`` shingles seem to share one more than they do with a chance of
#: ``n * m / 2**48``, one in a million for texts of 17,000 words.
_HASH_BYTES = 6
#: Shingles are counted in groups by the upper bits of their hashes, to order them by rarity.
_GROUP_BITS = 18
_LOWER_BITS = np.uint64(8 * _HASH_BYTES - _GROUP_BITS)
#: Sets of a block; longer lists have more blocks.
BLOCK_SETS = 512
#: Members of a list that are compared with all others before the rest are compared with each other.
LEADERS = 16
#: Entries of the index that are looked through at once, about 30 bytes each.
GROUP_ENTRIES = 1 << 19
_POSITION_STEPS = 4
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """The distinct word shingles of a text as sorted 48-bit hashes.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle has one, all its words; a text without words has none.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(shingle_words, len(words))
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = total * _MULTIPLIER + hashes[k : k + len(total)]
    total ^= total >> np.uint64(32)
    return np.unique(total * _MULTIPLIER >> np.uint64(64 - 8 * _HASH_BYTES))


def sketch(held: np.ndarray) -> bytes:
    """Whether an odd number of the shingles fall into each of two to four times as many places as there are shingles.

    A shingle that only one of two sets holds changes one place, so sets differ in at least as many
    shingles as their sketches differ in places.
    """
    places = max(64, 1 << (2 * len(held) - 1).bit_length()) if len(held) else 64
    odd = np.bincount((held & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def most_in_common(n: int, sketched: bytes, other_n: int, other: bytes) -> int:
    """The most shingles that two sets of these sizes and sketches can have in common."""
    one, two = sorted((np.frombuffer(sketched, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(two) > len(one):
        two = two[: len(two) // 2] ^ two[len(two) // 2 :]
    return min(n, other_n, (n + other_n - int(np.bitwise_count(one ^ two).sum())) // 2)


def _to_bytes(held: np.ndarray) -> bytes:
    return held.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()


def _from_bytes(content: bytes) -> np.ndarray:
    padded = np.zeros((len(content) // _HASH_BYTES, 8), dtype=np.uint8)
    padded[:, :_HASH_BYTES] = np.frombuffer(content, dtype=np.uint8).reshape(-1, _HASH_BYTES)
    return padded.view("<u8").ravel()


def _shingled(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``row`` (a number), ``n``, ``h1``, ``h2`` (a hash of the set), ``sketch`` and ``shingles`` of every document."""

    @F.pandas_udf("n long, h1 long, h2 long, sketch binary, shingles binary")
    def shingles(texts: pd.Series) -> pd.DataFrame:
        from xxhash import xxh3_128_digest

        rows = []
        for text in texts:
            held = shingle_set(text, shingle_words)
            content = _to_bytes(held)
            rows.append((len(held), *np.frombuffer(xxh3_128_digest(content), dtype="<i8").tolist(), sketch(held), content))
        return pd.DataFrame(rows, columns=["n", "h1", "h2", "sketch", "shingles"])

    made = in_small_batches(docs).select("doc_id", shingles("text").alias("made")).select("doc_id", "made.*")
    return materialize(made.withColumn("row", F.monotonically_increasing_id()), "document-shingles")


def _rarity(shingled: DataFrame) -> np.ndarray:
    """The rank of each group of shingles by how many all documents hold.

    A shingle that many documents share lifts its group above the others. The counts cover
    every document; only one number for each of the groups reaches the driver.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << _GROUP_BITS, dtype=np.int64)
        for batch in batches:
            held = _from_bytes(b"".join(batch["shingles"]))
            counts += np.bincount((held >> _LOWER_BITS).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"shingle_group": used, "n": counts[used]})

    counted = shingled.select("shingles").mapInPandas(tally, "shingle_group long, n long")
    totals = counted.groupBy("shingle_group").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << _GROUP_BITS, dtype=np.int64)
    counts[totals["shingle_group"].to_numpy("int64")] = totals["n"].to_numpy("int64")
    ranks = np.empty(len(counts), dtype=np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _common_enough(n: Column, other: Column, percent: int) -> Column:
    """The number of common shingles from which sets of these sizes are linked."""
    return F.ceil((n + other) * percent / (100 + percent) - 1e-9)


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether sets that meet in a list may be linked if the list's shingle is the rarest that they share.

    ``one`` and ``other`` stand before the names of the columns ``n`` and ``position`` of the two.
    """
    one_left, other_left = (F.col(f"{side}n") - F.col(f"{side}position") for side in (one, other))
    return F.least(one_left, other_left) >= _common_enough(F.col(f"{one}n"), F.col(f"{other}n"), percent)


def _lists(entered: DataFrame) -> DataFrame:
    """``token``, ``id``, ``n`` and ``position`` of all entries whose token several sets have.

    With each stand the number of ``members`` of its list and the ``leader``, the smallest set, with ``leader_n`` and ``leader_position``.
    ``entered`` holds ``id``, ``n`` and the sorted ``tokens`` of every set. Most tokens turn out to have
    one set only, so the entries are packed by the thousand and shuffled once.
    """
    n_groups = 1 + (entered.agg(F.sum(F.size("tokens"))).first()[0] or 0) // GROUP_ENTRIES

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            sizes = batch["tokens"].map(len).to_numpy("int64")
            tokens = np.concatenate(batch["tokens"].to_list())
            position = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            held = np.stack([np.repeat(batch["id"].to_numpy(), sizes), np.repeat(batch["n"].to_numpy(), sizes), position])
            part = tokens % n_groups
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            rows = []
            for number, chosen in zip(parts.tolist(), np.split(order, starts[1:])):
                # steps between ids are small and compress well
                steps = np.concatenate([np.diff(held[:1, chosen], prepend=0), held[1:, chosen]])
                rows.append((number, _to_bytes(tokens[chosen]), zlib.compress(steps.tobytes(), 1)))
            yield pd.DataFrame(rows, columns=["part", "tokens", "held"])

    def meet(packed: pd.DataFrame) -> pd.DataFrame:
        tokens = _from_bytes(b"".join(packed["tokens"])).view(np.int64)
        held = [np.frombuffer(zlib.decompress(one), dtype=np.int64).reshape(3, -1) for one in packed["held"]]
        ids = np.concatenate([np.cumsum(one[0]) for one in held])
        n, position = np.concatenate([one[1:] for one in held], axis=1)
        order = np.lexsort((ids, tokens))
        _, starts, sizes = np.unique(tokens[order], return_index=True, return_counts=True)
        several = np.repeat(sizes > 1, sizes)
        chosen, leader = order[several], np.repeat(order[starts], sizes)[several]
        columns = {"token": tokens[chosen], "members": np.repeat(sizes, sizes)[several]}
        for name, values in {"id": ids, "n": n, "position": position}.items():
            columns |= {name: values[chosen], "leader" if name == "id" else f"leader_{name}": values[leader]}
        return pd.DataFrame(columns)

    dealt = entered.select("id", "n", "tokens").mapInPandas(deal, "part long, tokens binary, held binary")
    found = "token long, members long, id long, n long, position int, leader long, leader_n long, leader_position int"
    return dealt.groupBy("part").applyInPandas(meet, found)


def _index(shingled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The lists of the index that hold several sets, as :func:`_lists` returns them.

    Two sets are linked only if they have one of these shingles in common: of a set's shingles, the rarest first, so
    many that fewer than ``percent`` of them are left. ``position`` counts the rarer ones.
    """
    ranks = _rarity(shingled)

    @F.pandas_udf("array<long>")
    def rarest(contents: pd.Series) -> pd.Series:
        chosen = []
        for content in contents:
            held = _from_bytes(content)
            # the rank takes the place of the group's number, so that tokens sort by rarity
            tokens = ranks[held >> _LOWER_BITS] << _LOWER_BITS | held & np.uint64((1 << int(_LOWER_BITS)) - 1)
            n = len(tokens) - -(-percent * len(tokens) // 100) + 1
            chosen.append(np.sort(tokens)[:n].view(np.int64))
        return pd.Series(chosen, dtype="object")

    entered = shingled.where("n > 0").select(F.col("row").alias("id"), "n", rarest("shingles").alias("tokens"))
    # of several documents with one set, the first stands for all
    copies = shingled.select("row", "h1", "h2").join(sets.select("id", "h1", "h2"), ["h1", "h2"]).where("row > id")
    with temporary_tables(shingled.sparkSession) as keep:
        copies = keep(copies.select(F.col("row").alias("id")), "copied-sets")
        entered = keep(entered.join(copies, "id", "left_anti"), "index-entries")
        return materialize(_lists(entered), "index-lists")


def _side_by_side(pairs: DataFrame, shingled: DataFrame, column: str, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``pairs`` of sets ``a`` and ``b`` with the sizes and a column of both. ``keep`` writes what is read twice."""
    wanted = keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    held = keep(shingled.select(F.col("row").alias("id"), "n", column).join(wanted, "id", "left_semi"), "compared-sets")
    one, other = (held.select(*[F.col(c).alias(f"{c}_{side}") for c in held.columns]) for side in "ab")
    return pairs.join(one, F.col("a") == F.col("id_a")).join(other, F.col("b") == F.col("id_b")).drop("id_a", "id_b")


def _compare(pairs: DataFrame, shingled: DataFrame, percent: int) -> DataFrame:
    """``pairs`` of sets ``a`` and ``b`` with the ``least`` and the ``most`` shingles they have in common, as a written table.

    The two are equal unless the sketches alone show that the sets are not linked.
    """

    @F.pandas_udf("long")
    def most(n: pd.Series, sketched: pd.Series, other_n: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([most_in_common(*both) for both in zip(n, sketched, other_n, other)], dtype="int64")

    @F.pandas_udf("long")
    def common(one: pd.Series, other: pd.Series) -> pd.Series:
        held = (map(_from_bytes, both) for both in zip(one, other))
        return pd.Series([len(np.intersect1d(*both, assume_unique=True)) for both in held], dtype="int64")

    with temporary_tables(shingled.sparkSession) as keep:
        sketched = _side_by_side(keep(pairs, "compared-pairs"), shingled, "sketch", keep)
        bounded = sketched.select("a", "b", "n_a", "n_b", most("n_a", "sketch_a", "n_b", "sketch_b").alias("most"))
        bounded = keep(bounded.withColumn("open", _similar(F.col("most"), percent)), "bounded-pairs")
        whole = _side_by_side(bounded.where("open").select("a", "b"), shingled, "shingles", keep)
        whole = whole.select("a", "b", "n_a", "n_b", common("shingles_a", "shingles_b").alias("least"))
        apart = bounded.where("not open").select("a", "b", "n_a", "n_b", F.lit(0).cast("long").alias("least"), "most")
        return materialize(whole.withColumn("most", F.col("least")).union(apart), "compared")


def _similar(common: Column, percent: int) -> Column:
    """Whether sets of ``n_a`` and ``n_b`` shingles are linked by so many ``common`` ones."""
    return 100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)


def _linked(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where(_similar(F.col("least"), percent)).select("a", "b")


def _open_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different groups that may be linked, judged by what is known of their lists' leaders.

    ``lists`` holds ``token``, ``id``, ``n``, ``position``, ``group`` and the ``least`` and the ``most`` shingles in common
    with the leader, which has ``leader_n`` (null if they were not compared). Returns ``a``, ``b`` and ``sure``, whether the bounds alone link them.
    """
    size_step = F.floor(F.log("n") / -math.log(percent / 100) + 1e-9)
    place = F.floor(_POSITION_STEPS * F.col("position") * 100 / (F.col("n") * (100 - percent) + 100))
    shelf = ["token", "size_step", "place"]
    entries = materialize(lists.withColumns({"size_step": size_step, "place": place}), "open-lists")
    parts = entries.groupBy(*shelf).agg(
        F.ceil(F.count("*") / BLOCK_SETS).alias("parts"),
        F.min("n").alias("least"),
        F.max(F.col("n") - F.col("position")).alias("behind"),
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = entries.join(parts.select(*shelf, "parts"), shelf).withColumn("block", F.struct("size_step", "place", part))
    dealt = dealt.select("token", "block", "id", "n", "position", "group", "least", "most", "leader_n")
    each_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    blocks = parts.select(*shelf, each_part, "least", "behind").select(
        "token", F.struct("size_step", "place", "part").alias("block"), "least", "behind"
    )
    a, b = blocks.alias("a"), blocks.alias("b")
    near = (F.col("a.token") == F.col("b.token")) & (F.col("a.block") <= F.col("b.block"))
    near &= F.abs(F.col("a.block.size_step") - F.col("b.block.size_step")) <= 1
    near &= F.least("a.behind", "b.behind") >= _common_enough(F.col("a.least"), F.col("b.least"), percent)
    cells = a.join(b, near).select("a.token", F.col("a.block").alias("block"), F.col("b.block").alias("partner"))

    x, y = dealt.join(cells, ["token", "block"]).alias("x"), dealt.alias("y")
    enough = _common_enough(F.col("x.n"), F.col("y.n"), percent)
    # null, and so of no use, if one of them was not compared with the leader
    with_leader = F.when(F.col("x.most").isNotNull() & F.col("y.most").isNotNull(), F.least("x.most", "y.most"))
    without = F.least(F.col("x.n") - F.col("x.least"), F.col("y.n") - F.col("y.least"))
    meet = (F.col("x.token") == F.col("y.token")) & (F.col("x.partner") == F.col("y.block"))
    meet &= (F.col("x.group") != F.col("y.group")) & ((F.col("x.block") < F.col("x.partner")) | (F.col("x.id") < F.col("y.id")))
    meet &= _may_link("x.", "y.", percent) & F.coalesce(with_leader + without >= enough, F.lit(True))
    sure = F.coalesce(F.col("x.least") + F.col("y.least") - F.col("x.leader_n") >= enough, F.lit(False))
    ends = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]
    return x.join(y, meet).select(*ends, sure.alias("sure")).groupBy("a", "b").agg(F.max("sure").alias("sure"))


def _labels(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``group`` of every set: the smallest set that ``links`` lead to."""
    components = connected_components(links)
    labelled = sets.select("id").join(components, F.col("id") == F.col("node"), "left")
    return materialize(labelled.select("id", F.coalesce("component", "id").alias("group")), "set-groups")


def _pairs_with_further_leaders(lists: DataFrame, leaders: int, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of the second to last of a list's first ``leaders`` members and those after them, unless in one group already."""
    first = Window.partitionBy("token").orderBy("id")
    x = lists.withColumn("place", F.row_number().over(first)).where(F.col("place") <= leaders).where("place > 1").alias("x")
    y = lists.alias("y")
    meet = (F.col("x.token") == F.col("y.token")) & (F.col("x.group") != F.col("y.group")) & (F.col("x.id") < F.col("y.id"))
    return x.join(y, meet & _may_link("x.", "y.", percent)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _still_mixed(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """``lists`` with the ``group`` of every set, without those whose members are all in one."""
    labelled = materialize(lists.drop("group").join(labels, "id"), "labelled-lists")
    mixed = labelled.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return materialize(labelled.join(mixed.select("token"), "token", "left_semi"), "mixed-lists")


def _group_sets(shingled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    lists = _index(shingled, sets, percent)
    with_leader = lists.where("leader < id").where(_may_link("leader_", "", percent))
    compared = _compare(with_leader.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), shingled, percent)
    links = _linked(compared, percent)
    # all pairs with the leader are settled, and with them most lists, which have one other member
    lists = lists.where("members > 2").select("token", "members", "leader", "id", "n", "position")
    lists = _still_mixed(lists, _labels(sets, links))

    further = _compare(_pairs_with_further_leaders(lists, LEADERS, percent), shingled, percent)
    links = links.union(_linked(further, percent))
    labels = _labels(sets, links)
    # so are all pairs with these leaders
    led = F.row_number().over(Window.partitionBy("token").orderBy("id"))
    lists = lists.where(F.col("members") > LEADERS + 1).withColumn("place", led).where(F.col("place") > LEADERS).drop("place")
    lists = _still_mixed(lists, labels)

    known = compared.select(F.col("a").alias("leader"), F.col("b").alias("id"), F.col("n_a").alias("leader_n"), "least", "most")
    pairs = materialize(_open_pairs(lists.join(known, ["leader", "id"], "left"), percent), "open-pairs")
    rest = _linked(_compare(pairs.where("not sure").select("a", "b"), shingled, percent), percent)
    rest = materialize(pairs.where("sure").select("a", "b").union(rest), "last-links")
    return labels if rest.isEmpty() else _labels(sets, links.union(rest))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the group of documents that links of at least ``percent`` similarity lead to.

    Reads ``doc_id`` (long) and ``text``. Two documents are linked if their sets of word shingles
    (:func:`shingle_set`) have a Jaccard similarity of ``percent`` or more. Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable. Null, empty and
    blank texts are linked with nothing. Repeated rows fall into one group; a row with a null ``doc_id`` takes part
    but never names a group.
    """
    shingled = _shingled(docs, shingle_words)
    sets = shingled.where("n > 0").groupBy("h1", "h2").agg(F.min("row").alias("id"), F.min("doc_id").alias("first_id"))
    sets = materialize(sets, "distinct-sets")
    grouped = sets.join(_group_sets(shingled, sets, percent), "id")
    names = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = materialize(grouped.join(names, "group").select("h1", "h2", "component_id"), "named-sets")
    return shingled.join(named, ["h1", "h2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
