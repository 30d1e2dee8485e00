"""Exact Jaccard self-join of texts on word shingles, by universe partitioning.

Every shingle hash falls into one of ``m`` segments of the hash range. Two sets whose Jaccard
similarity reaches the threshold differ in at most ``H`` shingles, and each of those spoils one
segment at most; so at least ``m - H`` segments are equal in both. Each set therefore publishes
its ``H + 1`` most telling segments (those with the most shingles, an order that depends on a
segment's content only): of all equal segments the most telling one is among them on both sides,
so no similar pair is missed. Small sets may publish every segment together with all versions
that lack one shingle, which needs only half the segments.

``m`` and ``H`` depend on the set size, so sizes are cut into bands; a set also publishes for the
next band when a partner may lie there. The cheaper layout of a band is chosen by expected
published rows and chance matches (:func:`allocate`). Sets that share a published segment are
compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import ship_package
from .components import connected_components
from .storage import stored
from .words import as_lists, distinct, find_words, mix, over_texts, shingles, text_bytes

BAND_GROWTH = 1.5
#: Assumed chance that an unrelated text also holds a given shingle (licence lines, boilerplate).
COMMON = 0.02
#: Rounds go on while they link one in this many of the pairs they compare.
FRUITFUL = 20
#: Pairs are not formed anew under a key if both texts have one of so many keys just before it.
EARLIER_KEYS = 8
PARITY_BITS = 512
PARITY = [f"p{i}" for i in range(PARITY_BITS // 64)]


@dataclass(frozen=True)
class Layout:
    """How sets of one size band publish their segments."""

    segments: int
    neighbours: bool  # also publish each segment without one of its shingles


def most_different(size: int, partner: int, threshold: int) -> int:
    """Largest symmetric difference of two sets of these sizes at ``threshold`` per cent."""
    return (100 - threshold) * (size + partner) // (100 + threshold)


def band_starts(largest: int) -> np.ndarray:
    """First set size of every band up to the one that holds ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(int(starts[-1] * BAND_GROWTH) + 1)
    return np.array(starts)


def chance_match(mean: float, dropped: float) -> float:
    """Chance that two unrelated sets agree in a segment holding ``mean`` shingles on average,
    when the emptiest ``dropped`` share of segments is not published."""
    total, seen, out = 0.0, 0.0, 0.0
    p = math.exp(-mean)
    for k in range(int(mean * 4) + 12):
        used = min(p, max(0.0, seen + p - dropped))
        total, out, seen = total + used, out + used * COMMON ** k, seen + p
        p *= mean / (k + 1)
    return out / max(total, 1e-12)


@cache
def allocate(low: int, high: int, documents: int, threshold: int) -> Layout:
    """The layout with the least expected work for sets of ``low`` to ``high`` shingles."""
    need = most_different(high, high, threshold) + 1
    size = (low + high) / 2
    halves = math.ceil(need / 2)
    options = [(halves + size + documents * halves * chance_match(size / halves, 0), Layout(halves, True))]
    for spread in (1, 1.25, 1.5, 2):
        m = math.ceil(need * spread)
        options.append((need + documents * need * chance_match(size / m, 1 - need / m), Layout(m, False)))
    return min(options, key=lambda x: x[0])[1]


def published(hashes: np.ndarray, first: np.ndarray, documents: int, threshold: int):
    """Keys published by each set (sorted distinct hashes, flat): set index and key."""
    sizes = np.diff(first)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = band_starts(int(sizes.max()) * 2)
    own = np.searchsorted(starts, sizes, side="right") - 1
    out = []
    for shift in (0, 1):  # its own band, then the next one if a larger partner may be there
        band = own + shift
        fits = sizes > 0
        if shift:
            fits &= sizes * 100 >= starts[band] * threshold
        for k in np.unique(band[fits]).tolist():
            which = np.flatnonzero(fits & (band == k))
            layout = allocate(int(starts[k]), int(starts[k + 1]) - 1, documents, threshold)
            out.append(_publish(hashes, first, which, k, int(starts[k + 1]) - 1, layout, threshold))
    return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out])


def _publish(hashes, first, which, band, largest, layout, threshold):
    sizes = np.diff(first)[which]
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(which)), sizes)
    mine = hashes[np.arange(ends[-1]) + np.repeat(first[which] - (ends - sizes), sizes)]
    m = layout.segments
    segment = ((mine >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
    cell = owner * m + segment.astype(np.int64)  # ascending, as hashes are sorted in each set
    begins = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    inner = mix(mine)
    content = np.add.reduceat(inner, begins)
    count = np.diff(np.concatenate([begins, [len(cell)]]))
    salt = mix(cell[begins].astype(np.uint64) % np.uint64(m) + np.uint64((band + 1) << 32))
    if layout.neighbours:
        empty = np.setdiff1d(np.arange(len(which) * m), cell[begins], assume_unique=True)
        lacking = np.repeat(content + salt, count) - inner
        void = mix(empty.astype(np.uint64) % np.uint64(m) + np.uint64((band + 1) << 32))
        return (which[np.concatenate([owner[begins], owner, empty // m])],
                mix(np.concatenate([content + salt, lacking, void])))
    # The H + 1 fullest segments; empty ones come last, so they are needed only by sparse sets.
    partner = np.minimum(largest, sizes * 100 // threshold)
    need = (100 - threshold) * (sizes + partner) // (100 + threshold) + 1
    key, holder = mix(content + salt), owner[begins]
    order = np.lexsort((key, -count, holder))
    per_set = np.bincount(holder, minlength=len(which))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(per_set) - per_set, per_set)
    chosen = order[rank < need[holder[order]]]
    ids, keys = [which[holder[chosen]]], [key[chosen]]
    for i in np.flatnonzero(per_set < need).tolist():  # too few filled segments: add empty ones
        filled = cell[begins][holder == i] - i * m
        free = np.setdiff1d(np.arange(m), filled, assume_unique=True)
        salts = mix(free.astype(np.uint64) + np.uint64((band + 1) << 32))
        void = np.sort(mix(salts))[:need[i] - per_set[i]]
        ids.append(np.full(len(void), which[i]))
        keys.append(void)
    return np.concatenate(ids), np.concatenate(keys)


def parity_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """512 bits per set, each the parity of the shingles that fall on it, as eight 64-bit words.

    A shingle that only one of two sets has flips one bit, so the sets differ in at least as many
    shingles as their bits do.
    """
    sets = len(first) - 1
    cell = np.repeat(np.arange(sets), np.diff(first)) * PARITY_BITS + (hashes & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    odd = (np.bincount(cell, minlength=sets * PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(sets, PARITY_BITS // 64)


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id``, ``size``, ``total`` (equal for equal sets), parity words ``p0`` to ``p7`` and ``shingles``
    (distinct hashes) of every text."""
    names = ["id", "size", "total", *PARITY, "shingles"]

    def work(batch):
        hashes, first = distinct(*shingles(find_words(*text_bytes(batch.column("text"))), words))
        parity = parity_words(hashes, first)
        total = np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])[first]).view(np.int64)
        return pa.record_batch([batch.column("id"), pa.array(np.diff(first)), pa.array(total), *(pa.array(c) for c in parity.T.copy()),
                                as_lists(hashes, first)], names=names)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(over_texts(work), f"id long, size long, total long, {' long, '.join(PARITY)} long, shingles array<long>"))


def published_keys(docs: DataFrame, id_col: str, text_col: str, words: int, threshold: int) -> DataFrame:
    """``id``, ``key``: what every text publishes for the join."""
    documents = max(1, docs.count())
    magnitude = 10 ** len(str(documents))  # few distinct values, as layouts are worked out for each

    def work(batch):
        hashes, first = distinct(*shingles(find_words(*text_bytes(batch.column("text"))), words))
        owner, keys = published(hashes, first, magnitude, threshold)
        return pa.record_batch([batch.column("id").take(pa.array(owner)), pa.array(keys.view(np.int64))],
                               names=["id", "key"])
    return (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(over_texts(work), "id long, key long"))


def similar(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose shingle sets reach the threshold, by exact count.

    ``a`` is the smaller id. Sets that are in no pair stay out of the shuffle.
    """
    pairs = small_side(pairs.select("a", "b"))
    # Few texts are an ``a`` of many pairs: the sets of all ``b`` are sent to them.
    left = (sets.join(small_side(pairs.select(F.col("a").alias("id")).distinct()), "id", "left_semi")
            .select(F.col("id").alias("a"), F.col("shingles").alias("s")))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("t")).join(pairs, "b")
    shared = F.size(F.array_intersect("s", "t"))
    return (right.join(left, "a")
            .where(shared * (100 + threshold) >= (F.size("s") + F.size("t")) * threshold)
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, threshold: int = 80) -> DataFrame:
    """Groups of texts linked by a similarity of ``threshold`` per cent or more: ``node``, ``component``.

    No group's pairs are listed. Each round compares the texts under a key with one of them only, at
    first that of the smallest id and then another one by chance; as a text has many keys, it soon
    meets most of its group. When rounds link few texts more, those that still share a key with
    another group are compared with its members under that key.
    """
    ship_package(docs.sparkSession)
    shared = _shared_keys(published_keys(docs, id_col, text_col, words, threshold))
    pairs = stored(shared.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias(id_col)).distinct()
    sets = stored(shingle_sets(docs.join(small_side(wanted), id_col), id_col, text_col, words), "shingle-sets")
    if not sets.groupBy("id").count().where("count > 1").isEmpty():
        sets = stored(sets.dropDuplicates(["id"]), "shingle-sets")
    sizes = small_side(sets.drop("shingles"), 200_000)
    near = pairs.join(_named(sizes, "x"), F.col("x.id") == F.col("a")).join(_named(sizes, "y"), F.col("y.id") == F.col("b"))
    equal = reduce(and_, (F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("size", "total", *PARITY)))
    near = stored(near.where(may_reach(threshold)).select("a", "b", equal.alias("equal")), "near-pairs")
    links = stored(similar(near.where("NOT equal"), sets, threshold).unionByName(near.where("equal").select("a", "b")), "links")
    groups = stored(connected_components(links, "a", "b"), "groups")
    members = shared.select("key", "id").unionByName(shared.select("key", F.col("hub").alias("id")).distinct())
    turn, found = 0, True
    while found:
        turn += 1
        members = _mixed(members.select("key", "id"), groups, sizes)
        near = stored(_with_one(members, turn, threshold), "near-pairs")
        links = stored(similar(near, sets, threshold), "links")
        found = links.count() * FRUITFUL > near.count()
        groups = _joined(groups, links)
    members = _mixed(members.select("key", "id"), groups, sizes)
    rest = stored(_plausible_pairs(members, threshold), "pairs")
    tries = 1
    while not rest.isEmpty():
        # A text is first compared with few members of another group: one link makes the rest needless.
        rest = rest.withColumn("turn", F.row_number().over(Window.partitionBy("a", "other").orderBy("b")))
        rest = stored(rest, "pairs")
        groups = _joined(groups, similar(rest.where(F.col("turn") <= tries), sets, threshold))
        rest = stored(_apart(rest.where(F.col("turn") > tries).select("a", "b"), groups), "pairs")
        tries *= 16
    return groups


def _shared_keys(keys: DataFrame) -> DataFrame:
    """Keys that several texts publish: ``key``, the smallest id under it as ``hub``, each other ``id``.

    Of all keys with the same texts one is kept, as the others lead to no other pairs.
    """
    # A running minimum needs no buffer: rows of a key stream past in the order of their ids.
    so_far = (Window.partitionBy("key").orderBy("id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shared = stored(keys.withColumn("hub", F.min("id").over(so_far)).where("hub != id"), "shared-keys")
    texts = shared.groupBy("key", "hub").agg(F.bit_xor(F.xxhash64("id")).alias("ids"), F.count("*").alias("n"))
    first = texts.groupBy("hub", "ids", "n").agg(F.min("key").alias("key")).select("key")
    return stored(shared.join(first, "key", "left_semi"), "shared-keys")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links."""
    known = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return stored(connected_components(links.unionByName(known), "a", "b"), "groups")


def _mixed(members: DataFrame, groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Texts under keys that still hold several groups, with their group as ``part`` and their sizes."""
    part = small_side(groups.select(F.col("node").alias("id"), F.col("component").alias("part")))
    rows = members.join(part, "id", "left").withColumn("part", F.coalesce("part", "id"))
    mixed = rows.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return stored(rows.join(mixed.select("key"), "key", "left_semi").join(sizes, "id"), "members")


def _with_one(members: DataFrame, turn: int, threshold: int) -> DataFrame:
    """Pair one text under each key, another one each turn, with those of other groups: ``a``, ``b``."""
    chosen = members.groupBy("key").agg(F.min(F.struct(F.xxhash64("id", F.lit(turn), "key"), "id", "part", "size", *PARITY)).alias("y"))
    return (members.alias("x").join(chosen.select("key", "y.*").alias("y"), "key")
            .where((F.col("x.part") != F.col("y.part")) & may_reach(threshold))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def _named(rows: DataFrame, name: str) -> DataFrame:
    return rows.select("*").alias(name)


def may_reach(threshold: int) -> Column:
    """Do the sizes and parity words of the sets ``x`` and ``y`` allow them to reach the threshold?"""
    differ = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITY), F.lit(0))
    return differ * (100 + threshold) <= (F.col("x.size") + F.col("y.size")) * (100 - threshold)


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose texts are in different groups, with the second one's group as ``other``."""
    for side, part in (("a", "mine"), ("b", "other")):
        pairs = (pairs.join(groups.select(F.col("node").alias(side), F.col("component").alias(part)), side, "left")
                 .withColumn(part, F.coalesce(part, side)))
    return pairs.where("mine != other").select("a", "b", "other")


def _plausible_pairs(members: DataFrame, threshold: int) -> DataFrame:
    """Pairs under a common key that are in different groups and may reach the threshold by their
    sizes and parity words: ``a``, ``b`` and the group of ``b``, ``other``.

    Texts that share many keys are paired under few of them: a key is passed over if both texts have
    another one shortly before it. The first key they share is never passed over.
    """
    before = Window.partitionBy("id").orderBy("key").rowsBetween(-EARLIER_KEYS, -1)
    members = stored(members.withColumn("earlier", F.collect_list("key").over(before)), "members")
    a, b = members.alias("x"), members.alias("y")
    return (a.join(b, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id"))
                   & (F.col("x.part") != F.col("y.part")) & may_reach(threshold)
                   & ~F.arrays_overlap("x.earlier", "y.earlier"))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("y.part").alias("other")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, threshold: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between texts whose word
    shingle sets have a Jaccard similarity of ``threshold`` per cent or more. Texts without words
    (null ones too) have no shingles and are linked with nothing. Rows that repeat an id count as
    one text, that of any of them, when linked; a null id is linked with nothing. Further columns
    of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    groups = near_duplicate_groups(docs, id_col, text_col, words, threshold)

    def count(batch):
        _, first = distinct(*shingles(find_words(*text_bytes(batch.column("text"))), words))
        return pa.record_batch([batch.column("id"), pa.array(np.diff(first))], names=["id", "n_shingles"])
    sizes = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .mapInArrow(over_texts(count), "id long, n_shingles long"))
    return (sizes.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  threshold: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each linked group the row with the smallest id stays.

    Of rows that share an id one stays; rows without an id or without words all stay.
    """
    copies = near_duplicate_groups(docs, id_col, text_col, words, threshold).where("node != component")
    kept = docs.join(small_side(copies.select(F.col("node").alias(id_col))), id_col, "left_anti")
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti").unionByName(
        kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col]))
