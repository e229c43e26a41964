"""Exact join of documents whose sets of word shingles are similar (Jaccard 3/4 or more).

1. Every distinct set is indexed under the signatures of ``segments``; sets that share one form
   a run.
2. In each run all sets are compared with a few of them, the centres, so that a group of copies
   of any size takes a few comparisons per copy.  A set similar to its first centre joins it.
3. Centres and single sets that meet in a run, but are not yet connected by links, are compared
   with each other.  Where two
   centres are near, the triangle inequality of the Jaccard distance tells which of their
   members have to be compared as well.
4. Runs of very many sets come from passages that unlike documents share.  They are left out
   where a set has enough other signatures.  The remaining sets are joined by their rarest
   shingles instead, of which similar sets must share one.

Sets are compared in full, so the result has every link and no other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlift.llm.segments import signatures, weights
from cartlift.llm.shingles import mix, shingle_set
from cartlift.llm.tables import map_texts, plain_names, releasing, saved
from cartlift.session import ship_package

BUCKET_BYTES = 8 << 20  # text whose signatures one bucket gathers
LEAST_BUCKETS = 64
TURNS = 4  # centres that a set is compared with at most
CROWD = 16  # groups in a run from which it counts as crowded
FILTER_BITS = 1 << 24  # size of the filter that spares most documents a join
PACK_SHINGLES = 1 << 20  # indexed at a time


def _set_key(shingles: np.ndarray) -> int:
    """Identifies a set: equal sets have equal keys."""
    total = shingles.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total, 3).view(np.int64)[0])


def _sizes_and_keys():
    def compute(texts: list) -> list[list]:
        sets = [shingle_set(t) for t in texts]
        return [[len(s) for s in sets], [_set_key(s) if len(s) else None for s in sets]]

    return compute


def _contents():
    return lambda texts: [[shingle_set(t).tobytes() for t in texts]]


def _index(docs: DataFrame, buckets: int, text: str) -> DataFrame:
    """Signatures of all distinct sets, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def pack(keys: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            sizes, keys = np.array([len(s) for s in sets], np.int32), np.array(keys, np.int64)
            for later in (0, 1):
                bands, spare, found, owner = signatures(sets, later)
                bucket = (found % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket * len(sets) + owner, kind="stable")
                found, owner, bucket = (found[order] >> np.uint64(32)).astype(np.uint32).view(np.int32), owner[order], bucket[order]
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
                    if i < j:
                        own, times = np.unique(owner[i:j], return_counts=True)
                        lists = [keys[own], sizes[own], bands[own].astype(np.int32), spare[own].astype(np.int32), times.astype(np.int32), found[i:j]]
                        yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *[pa.array([x]) for x in lists]], names=names)

        for batch in batches:
            keys, sets, held = [], [], 0
            for t in batch.column(0).to_pylist():
                shingles = shingle_set(t)
                if len(shingles) and (key := _set_key(shingles)) not in seen:
                    seen.add(key)
                    keys.append(key)
                    sets.append(shingles)
                    held += len(shingles)
                    if held > PACK_SHINGLES:
                        yield from pack(keys, sets)
                        keys, sets, held = [], [], 0
            if sets:
                yield from pack(keys, sets)

    names = ["bucket", "keys", "sizes", "bands", "spare", "times", "found"]
    return docs.select(F.col(text).cast("binary")).mapInArrow(
        releasing(run),
        "bucket int, keys array<bigint>, sizes array<int>, bands array<int>, spare array<int>, times array<int>, found array<int>",
    )


def _runs_of_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Members of every signature's run; runs with the same members count as one, ``times``."""
    times = np.concatenate(rows["times"].to_numpy())
    keys, sizes, bands, spare = (np.concatenate(rows[c].to_numpy()) for c in ("keys", "sizes", "bands", "spare"))
    entry = np.repeat(np.arange(len(keys)), times)
    found = np.concatenate(rows["found"].to_numpy())
    order = np.lexsort((keys[entry], found))
    found, entry = found[order], entry[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (keys[entry[1:]] != keys[entry[:-1]]) | (bands[entry[1:]] != bands[entry[:-1]])
    found, entry = found[fresh], entry[fresh]
    run = np.cumsum(np.append(True, found[1:] != found[:-1])) - 1
    members = np.bincount(run)
    # A set without spare stays, though it be alone: the rarest shingles have to join it.
    keep = (members[run] > 1) | (spare[entry] <= 0)
    run, entry = run[keep], entry[keep]
    name = np.zeros(len(members), np.uint64)
    np.add.at(name, run, mix(keys[entry].view(np.uint64) + bands[entry].astype(np.uint64), 5))
    out = pd.DataFrame({"run": name[run].view(np.int64), "key": keys[entry], "size": sizes[entry], "band": bands[entry], "spare": spare[entry]})
    return out.groupby(["run", "key", "band"], as_index=False).agg(size=("size", "first"), spare=("spare", "first"), times=("size", "size"))


def in_filter(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Adds ``_maybe``: false only where ``key`` is certainly not among ``ids``.

    The filter has a fixed number of bits, so it may be sent to every executor; the more ids
    there are, the more rows only a join can tell apart.
    """

    def place(column: str) -> list:
        bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
        return [F.floor(bit / 60).cast("int").alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(60)).cast("int")).alias("_bit")]

    words = ids.select(*place(key)).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (
        rows.select("*", *place(key))
        .join(F.broadcast(words), "_word", "left")
        .withColumn("_maybe", F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False)))
        .drop("_word", "_bit", "_bits")
    )


def _fetch(docs: DataFrame, members: DataFrame, keys: DataFrame, text: str) -> DataFrame:
    """Shingle sets (``key``, ``content``) of ``keys``, computed again from one document each."""
    chosen = saved(members.join(keys.select("key").distinct(), "key").groupBy("key").agg(F.min("_row").alias("_row")), "join-chosen")
    texts = in_filter(docs.select("_row", text), chosen, "_row").where("_maybe")
    found = map_texts(texts, _contents, "content binary", ["_row"], text)
    return saved(found.join(chosen, "_row").select("key", "content"), "join-sets")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds the Jaccard ``distance`` and ``linked`` to pairs of keys ``a`` and ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, distance = [], []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                both = np.concatenate((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                union = len(both) - common
                linked.append(100 * common >= 75 * union)
                distance.append(1 - common / union)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(distance), pa.array(linked)], names=["a", "b", "distance", "linked"]
            )

    first = pairs.select("a", "b").join(sets.select(F.col("key").alias("a"), F.col("content").alias("x")), "a")
    whole = first.join(sets.select(F.col("key").alias("b"), F.col("content").alias("y")), "b")
    return saved(whole.select("a", "b", "x", "y").mapInArrow(releasing(run), "a long, b long, distance double, linked boolean"), "join-compared")


def components(edges: DataFrame) -> DataFrame:
    """Smallest key (``root``) that each ``key`` of the undirected edges ``a``-``b`` reaches."""
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "join-edges")
    labels = saved(both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("root")).withColumn("root", F.least("key", "root")), "join-labels")
    while True:
        near = both.join(labels, both["b"] == labels["key"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near, labels["key"] == near["a"]).select("key", F.least("root", "near").alias("low"), F.col("root").alias("old"))
        hop = labels.select(F.col("key").alias("low"), F.col("root").alias("far"))
        moved = saved(lower.join(hop, "low", "left").select("key", F.least("low", "far").alias("root"), "old"), "join-labels")
        labels = moved.select("key", "root")
        if moved.where("root <> old").isEmpty():
            return labels


def _centre_pairs(runs: DataFrame) -> DataFrame:
    """Pairs of a set ``a`` and a centre ``b``, several for each set (``turn``).

    A run's first centre is the set that meets the most others over all its runs: of edited copies,
    that is the one nearest to what they were copied from, and so near to all of them, while two
    copies can be too far apart for a link.  Every other turn picks another centre for each run.  A
    set takes the one it shares most signatures with, if those can suffice for a link.
    """
    met = runs.groupBy("run").agg(F.sum("times").alias("met"))
    known = runs.join(met, "run").groupBy("key").agg(F.sum(F.col("met") * F.col("times")).alias("known"))
    picks = [F.max_by("key", F.struct("known", "key")), *[F.min_by("key", F.xxhash64("key", F.lit(turn))) for turn in range(1, TURNS)]]
    centres = runs.join(known, "key").groupBy("run").agg(F.array(*picks).alias("centres"))
    shared = (
        runs.join(centres, "run")
        .select("*", F.posexplode("centres").alias("turn", "centre"))
        .where("key <> centre")
        .groupBy("key", "band", "turn", "centre")
        .agg(F.sum("times").alias("shared"), F.first("spare").alias("spare"), F.first("weight").alias("weight"))
        .where("shared * weight >= spare")
    )
    best = F.max_by("centre", F.struct("shared", F.xxhash64("centre", "turn")))
    return shared.groupBy(F.col("key").alias("a"), "turn").agg(best.alias("b"))


def _group_pairs(grouped: DataFrame, crowded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of groups that meet in runs without a crowd, often enough for a link of members;
    and the sets for which such runs do not suffice."""
    marked = grouped.join(crowded, "run", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    state = saved(
        marked.groupBy("key", "band").agg(
            F.first("group").alias("group"),
            F.first("part").alias("part"),
            (F.first("spare") - F.sum(F.when(F.col("crowded"), F.col("times") * F.col("weight")).otherwise(0))).alias("need"),
        ),
        "join-need",
    )
    needs = state.where("need > 0").groupBy("group", "band").agg(F.min("need").alias("need"))
    quiet = marked.where("not crowded").groupBy("run", "band", "group").agg(F.max("times").alias("times"), F.first("weight").alias("weight"), F.first("part").alias("part"))
    quiet = quiet.join(needs, ["group", "band"], "left")
    other = quiet.select("run", "band", F.col("group").alias("b"), F.col("need").alias("need_b"), F.col("part").alias("part_b"))
    pairs = (
        quiet.withColumnRenamed("group", "a")
        .join(other, ["run", "band"])
        .where("a < b and part <> part_b")
        .groupBy("a", "b", "band")
        .agg(F.sum(F.col("times") * F.col("weight")).alias("shared"), F.first(F.least("need", "need_b")).alias("need"))
        .where("shared >= need")
    )
    return pairs.select("a", "b").distinct(), state.where("need <= 0").select("key", "group", "part").distinct()


def _rare_pairs(short: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of groups whose members share one of their rarest shingles.

    Linked sets share at least 3/7 of their sizes' sum.  So a set shares all but a quarter of
    its shingles with a linked one, and all but a seventh if it is the smaller of the two: that
    many and one more, whichever they are, hold a shared one if both choose by the same order.
    Of the first one that they share, what follows in either set must make up the rest.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, group, part, content in zip(*(batch.column(i).to_pylist() for i in range(4))):
                shingles = np.frombuffer(content, np.int64)
                n = len(shingles)
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(np.full(n, x)) for x in (key, group, part, n)], pa.array(shingles)],
                    names=["key", "group", "part", "size", "shingle"],
                )

    rows = (
        short.join(sets, "key")
        .select("key", "group", "part", "content")
        .mapInArrow(releasing(split), "key long, group long, part long, size long, shingle long")
    )
    often = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    # A shingle of one set alone is the rarest there is; it takes a place but joins nothing.
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.coalesce("often", F.lit(1)), "shingle"))
    first = (
        rows.join(often, "shingle", "left")
        .withColumn("rank", rank)
        .where("rank <= floor(size / 4) + 1 and often > 1")
        .groupBy("shingle", "group")
        .agg(
            F.first("part").alias("part"),
            F.min("size").alias("least"),
            F.max(F.col("size") - F.col("rank") + 1).alias("rest"),
            F.max(F.expr("rank <= floor(size / 7) + 1")).alias("early"),
        )
    )
    other = first.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("group", "part", "least", "rest")])
    enough = "part <> part_b and 7 * least(rest, rest_b) >= 3 * (least + least_b)"
    pairs = first.where("early").join(other, "shingle").where(enough)
    return pairs.select(F.least("group", "group_b").alias("a"), F.greatest("group", "group_b").alias("b")).distinct()


def _differences(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """What each set ``key`` has and the set ``centre`` has not, or the other way round, an
    ``element`` each; with the sizes of both sets and of the ``difference``.

    A set of the smaller group (``guest``) that is linked with the centre has a single row.
    """
    names = ["centre", "key", "guest", "base", "size", "difference", "linked", "element"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts, elements = [], [np.empty(0, np.int64)]
            for centre, key, guest, x, y in zip(*(c.to_pylist() for c in batch.columns)):
                x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
                apart = np.setxor1d(x, y, assume_unique=True)
                linked = guest and 7 * len(apart) <= len(x) + len(y)
                elements.append(apart[:1] if linked and len(apart) else np.zeros(1, np.int64) if linked else apart)
                facts.append((centre, key, guest, len(y), len(x), len(apart), linked))
            owner = np.repeat(np.arange(len(facts)), [len(e) for e in elements[1:]])
            columns = [np.array(c)[owner] for c in zip(*facts)] or [np.empty(0)] * 7
            if len(owner):
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.concatenate(elements))], names=names)

    whole = rows.join(sets.select("key", F.col("content").alias("x")), "key").join(sets.select(F.col("key").alias("centre"), F.col("content").alias("y")), "centre")
    schema = "centre long, key long, guest boolean, base long, size long, difference long, linked boolean, element long"
    return saved(whole.select("centre", "key", "guest", "x", "y").mapInArrow(releasing(run), schema), "join-differences")


def _member_links(near: DataFrame, own: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of groups whose centres are ``near`` but not linked.

    Edited copies share nearly all their content, so it tells little about which of them are
    linked.  Their differences from a centre do: sets of sizes s and t that differ from it in d and
    e elements are linked if they have at least (d + e - (s + t) / 7) / 2 of these in common.  For a
    set that is not linked with the centre, this is over half of the other one's differences.  The
    members of the larger group are therefore joined by the rarest half of theirs.
    """
    count = own.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        near = near.join(count.select(F.col("group").alias(side), F.col("n").alias(f"n{side}")), side, "left")
    smaller = F.coalesce("na", F.lit(1)) <= F.coalesce("nb", F.lit(1))
    turned = near.select(
        F.when(smaller, F.col("a")).otherwise(F.col("b")).alias("small"),
        F.when(smaller, F.col("b")).otherwise(F.col("a")).alias("centre"),
        "distance",
        F.coalesce(F.when(smaller, F.col("rb")).otherwise(F.col("ra")), F.lit(0.0)).alias("radius"),
    )
    side = own.select("key", F.col("group").alias("of"), F.col("distance").alias("off"))
    reach = F.col("distance") <= 0.25 + F.coalesce("off", F.lit(0.0)) + F.col("radius") + 1e-9
    guests = turned.join(side, F.col("small") == F.col("of"), "left").where(reach).select("centre", F.coalesce("key", "small").alias("key"), F.lit(True).alias("guest"))
    hosts = turned.select("centre").distinct().join(side, F.col("centre") == F.col("of")).where("key <> centre").select("centre", "key", F.lit(False).alias("guest"))
    apart = _differences(guests.distinct().union(hosts), sets)

    often = apart.groupBy("centre", "element").agg(F.count(F.lit(1)).alias("often"))
    place = F.row_number().over(Window.partitionBy("centre", "key", "guest").orderBy("often", "element"))
    ranked = apart.where("not linked").join(often, ["centre", "element"]).withColumn("rest", F.col("difference") - place + 1)
    theirs = ranked.where("not guest and 2 * rest >= difference + (base - size) / 7").select(
        "centre", "element", *[F.col(c).alias(f"{c}_b") for c in ("key", "size", "difference", "rest")]
    )
    enough = F.expr("14 * least(rest, rest_b) >= 7 * (difference + difference_b) - (size + size_b)")
    ours = ranked.where("guest").select("centre", "element", "key", "size", "difference", "rest")
    same = (ours["centre"] == theirs["centre"]) & (ours["element"] == theirs["element"])
    pairs = ours.join(theirs, same & enough).select(F.col("key").alias("a"), F.col("key_b").alias("b")).distinct()
    linked = _compare(pairs, sets).where("linked").select("a", "b")
    return linked.union(apart.where("linked").select(F.col("key").alias("a"), F.col("centre").alias("b")))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, written so that it stays the same.

    It tells rows apart whose keys are null or repeat.
    """
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "join-documents")


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (least key reachable by links) of every row.

    Links join documents whose sets of five-word shingles have a Jaccard similarity of 3/4 or
    more.  A text of fewer words is one shingle; one without words, or null, links with nothing.
    """
    linked = _link_rows(_numbered(docs.select(key, text)), key, text)
    return linked.select(F.col("_id").alias(key), "n_shingles", F.coalesce("first._id", "_id").alias("component_id"))


def _link_rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``_row``, ``_id`` (the key), ``n_shingles`` and ``first`` of every numbered row: the key and
    number of the first row reachable by links, by key (null last) and then by number."""
    spark = docs.sparkSession
    ship_package(spark)
    members = saved(map_texts(docs.withColumn("_id", F.col(key)), _sizes_and_keys, "n_shingles long, key long", ["_row", "_id"], text), "join-members")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, math.ceil(total / BUCKET_BYTES))
    band_weights = F.array(*[F.lit(int(w)) for w in weights(np.arange(60))])
    runs = (
        _index(docs, buckets, text)
        .groupBy("bucket")
        .applyInPandas(_runs_of_bucket, "run long, key long, band int, size int, spare int, times long")
    )
    runs = saved(
        runs.groupBy("run", "key", "band")
        .agg(F.first("spare").alias("spare"), F.sum("times").alias("times"))
        .withColumn("weight", F.get(band_weights, F.col("band"))),
        "join-runs",
    )

    to_centre = saved(_centre_pairs(runs), "join-centres")
    sets = _fetch(docs, members, to_centre.select(F.col("a").alias("key")).union(to_centre.select("b")), text)
    linked = _compare(to_centre.select("a", "b").distinct(), sets).where("linked")
    first = linked.join(to_centre.where("turn = 0"), ["a", "b"])
    # A centre that joined another one keeps its link, but leads no group.
    leading = first.join(first.select(F.col("a").alias("b")), "b", "left_anti")
    led = saved(leading.select(F.col("a").alias("key"), F.col("b").alias("group"), "distance"), "join-groups")
    grouped = saved(
        runs.join(led, "key", "left")
        .join(components(linked), "key", "left")
        .withColumns({"group": F.coalesce("group", "key"), "part": F.coalesce("root", "key")}),
        "join-grouped",
    )
    # All sets of a run connected: nothing is left to find there.
    crowd = (F.count_distinct("group") > CROWD) & (F.min("part") < F.max("part"))
    crowds = grouped.groupBy("run").agg(crowd.alias("crowded"))
    pairs, short = _group_pairs(grouped, crowds)
    pairs, short = saved(pairs, "join-pairs"), saved(short, "join-short")
    more = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(short.select("key")).union(short.select("group"))
    sets_2 = _fetch(docs, members, more, text)
    between = _compare(pairs.union(_rare_pairs(short, sets_2)).distinct(), sets_2)

    found = linked.select("a", "b").union(between.where("linked").select("a", "b"))
    parts = components(found)
    part = lambda n: parts.select(F.col("key").alias(n), F.col("root").alias(f"part_{n}"))
    radius = led.groupBy("group").agg(F.max("distance").alias("radius"))
    near = (
        between.where("not linked")
        .join(part("a"), "a", "left")
        .join(part("b"), "b", "left")
        .where("coalesce(part_a, a) <> coalesce(part_b, b)")
        .join(radius.select(F.col("group").alias("a"), F.col("radius").alias("ra")), "a", "left")
        .join(radius.select(F.col("group").alias("b"), F.col("radius").alias("rb")), "b", "left")
        .where("distance <= 0.25 + coalesce(ra, 0) + coalesce(rb, 0) + 1e-9 and (ra is not null or rb is not null)")
    )
    own = led.select("key", "group", "distance").union(led.select("group", "group", F.lit(0.0)).distinct())

    between_members = _member_links(near, own, sets.union(sets_2).dropDuplicates(["key"]))

    roots = components(found.union(between_members))
    first = F.min(F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_row")).alias("first")
    firsts = members.where("key is not null").groupBy("key").agg(first)
    rooted = firsts.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = rooted.select("key", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root").select("key", "first")
    return members.join(named, "key", "left").select("_row", "_id", "n_shingles", "first")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The first document, by ``key``, of each group that links connect.

    Of rows with the same key, or none, one counts as the first too.
    """
    plain, names = plain_names(docs)
    rows = _numbered(plain)
    dropped = saved(_link_rows(rows, names[key], names[text]).where("first._row <> _row").select("_row"), "join-dropped")
    judged = in_filter(rows, dropped, "_row")
    unsure = judged.where("_maybe").join(dropped, "_row", "left_anti")
    return judged.where("not _maybe").unionByName(unsure).select(*plain.columns).toDF(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
