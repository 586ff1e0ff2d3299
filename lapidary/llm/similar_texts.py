"""Group documents whose sets of word shingles are nearly equal (Jaccard similarity)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.anchors import key_filter, may_hold, repeated_filter, whole_groups
from lapidary.llm.components import LINK, connected_components
from lapidary.llm.hashing import blocks, byte_values, mix, run_hashes, text_bytes, words
from lapidary.session import scratch_path
from lapidary.sources.tables import read_table

LONG_LIST = 4096  # so many sets are compared with as many others in one task
SAMPLE_SETS = 32  # how many sets of a long list are read to learn what is common in it
SCAN_COST = 4  # reading an inverted list costs about as much as emitting this many subsets


class SizeAwareKeys:
    """Keys such that two different sets with a similarity of ``percent`` or more share at least one.

    Light sets emit hashes of their large subsets: such a pair has its intersection as a common subset,
    and a light set lacks at most one element of it. Heavy sets have too many subsets. They are dealt
    into cells by hash, and each cell's content names an inverted list: a pair differs in fewer
    elements than there are cells, so some cell is the same in both. A common passage alone seldom
    fills a whole cell, so unrelated texts that quote it rarely meet in a list.
    """

    def __init__(self, percent: int):
        self.percent = percent

    def size_class(self, n: np.ndarray | int) -> np.ndarray:
        """Sizes of a similar pair lie in the same class or in neighbouring ones."""
        return np.floor(np.log(n) / (math.log(100 / self.percent) * (1 + 1e-9))).astype(np.int64)

    def cells(self, size_class: int) -> tuple[int, int]:
        """(cells, spare ones) for pairs whose smaller set is of this class."""
        largest = math.ceil((100 / self.percent) ** ((size_class + 1) * (1 + 1e-9)))
        differing = (100 - self.percent) * largest // self.percent
        spare = 2 + differing // 64
        return differing + 1 + spare, spare

    def subsets(self, n: int) -> float:
        missing = (100 - self.percent) * n // 100
        return sum(math.comb(n, i) for i in range(missing + 1)) if missing < 2 else math.inf

    @cached_property
    def boundary(self) -> int:
        """The largest light size: up to here subsets cost less than lists."""
        n = 1
        while self.subsets(n + 1) <= SCAN_COST * sum(self.cells(int(self.size_class(n + 1)) - i)[0] for i in (0, 1)):
            n += 1
        return n

    def of_set(self, shingles: np.ndarray) -> np.ndarray:
        """The keys of one set, given as sorted distinct hashes."""
        n, found = len(shingles), []
        if n <= self.boundary:
            whole = np.add.reduce(shingles)
            found.append(mix(np.array([whole], dtype=np.uint64)))
            if (100 - self.percent) * n >= 100:
                found.append(mix(whole - shingles))
        if 100 * n > self.percent * self.boundary:
            own = int(self.size_class(n))
            for size_class in (own, own - 1):
                cells, spare = self.cells(size_class)
                cell = ((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
                begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
                filled = cell[begins]
                salt = np.uint64((size_class + 2) << 40)
                found.append(mix(np.add.reduceat(shingles, begins) ^ mix(filled + salt)))
                if cells - len(filled) > spare:  # so many empty cells that all the equal ones may be empty
                    empty = np.setdiff1d(np.arange(cells, dtype=np.uint64), filled)
                    found.append(mix(mix(empty + salt) + np.uint64(1)))
        return np.concatenate(found)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``length`` words as sorted hashes, A to Z in lower case.

    A shorter text with a word is one run; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, first = words(data, offsets)
    values = run_hashes(byte_values(data), starts, ends)
    at = np.arange(max(0, len(values) - length + 1))
    runs = run_hashes(values, at, at + length)
    found = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= length:
            found.append(np.unique(runs[begin:end - length + 1]))
        else:
            found.append(run_hashes(values[begin:end], np.array([0]), np.array([end - begin]))[:end - begin])
    return found


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return mix(np.array([np.add.reduce(mix(x)) for x in sets], dtype=np.uint64)).view(np.int64)


def _similar(percent: int) -> Column:
    """Whether two sets, of_a and of_b, have a similarity of ``percent`` or more, element by element."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    return 100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)


def sketch(shingles: np.ndarray) -> bytes:
    """One byte for each of 2**k cells that the set is dealt into, at least one for two elements.

    A byte joins its cell's elements by exclusive or, so halving the cells is joining neighbours, and two
    sketches of one length differ in no more places than the sets differ in elements.
    """
    cells = max(64, 1 << (len(shingles) - 1).bit_length() >> 1)
    cell = (shingles >> np.uint64(64 - cells.bit_length() + 1)).astype(np.int64)
    begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    found = np.zeros(cells, dtype=np.uint8)
    found[cell[begins]] = np.bitwise_xor.reduceat((shingles & np.uint64(255)).astype(np.uint8), begins)
    return found.tobytes()


def may_be_similar(size_a: int, sketch_a: bytes, size_b: int, sketch_b: bytes, percent: int) -> bool:
    """Whether the sketches leave it open that two sets are similar."""
    cells = min(len(sketch_a), len(sketch_b))
    one, two = (np.bitwise_xor.reduce(np.frombuffer(x, dtype=np.uint8).reshape(cells, -1), axis=1)
                for x in (sketch_a, sketch_b))
    return (100 + percent) * int((one != two).sum()) <= (100 - percent) * (size_a + size_b)


def rare_shingles(shingles: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles, rare ones first, by which a set meets all similar ones; and how many of them it leads with.

    All sets order their shingles alike. Two similar sets then have one of these in common, and the smaller
    set leads with it (either does if they are equally large), since so few of its shingles are missing
    in the other. Sets that share a template but have enough text of their own lead with none of the template.
    """
    n = len(shingles)
    ordered = np.concatenate([shingles[~common], shingles[common]])
    return ordered[:n + 1 + -percent * n // 100], n + 1 + -2 * percent * n // (100 + percent)


def _close_members(components: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int,
                   leads: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(member, members of other components that may be similar) within one list.

    With ``leads``, those members are compared with all the others, and nothing else is.
    """
    cells = min(map(len, sketches))
    table = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, dtype=np.uint8).reshape(cells, -1), axis=1)
                      for x in sketches])
    if leads is not None:
        rest = np.flatnonzero(~leads)
        for i in np.flatnonzero(leads).tolist():
            others = rest[(components[rest] != components[i]) & (sizes[rest] >= sizes[i])]
            apart = (table[others] != table[i]).sum(axis=1)
            yield i, others[(100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])]
        return
    labels, which, members = np.unique(components, return_inverse=True, return_counts=True)
    place = np.empty(len(labels), dtype=np.int64)
    place[np.argsort(members, kind="stable")] = np.arange(len(labels))
    place = place[which]
    for i in np.flatnonzero(place < len(labels) - 1).tolist():  # the largest component is met by the others
        others = np.flatnonzero(place > place[i])
        apart = (table[others] != table[i]).sum(axis=1)
        yield i, others[(100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])]


def _rare_lists(crowd: DataFrame, percent: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Lists (key, set_id, component, leads) in which all similar sets of ``crowd`` from different components meet.

    Each list has at most about ``LONG_LIST`` leading sets and as many others; a longer one is cut into blocks
    of both, and every block of one side meets every block of the other.
    """
    spark = crowd.sparkSession
    sample = F.pmod(F.xxhash64("set_id"), F.lit(max(1, LONG_LIST // SAMPLE_SETS))) == 0
    common = spark.sparkContext.broadcast(key_filter(
        crowd.where(sample).select(F.explode("shingles").alias("key")).groupBy("key").agg(F.count("*").alias("n"))
        .where(F.col("n") >= SAMPLE_SETS // 4)))

    def rare(shared: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, leads, rows = [], [], []
                for row, values in enumerate(batch.column("shingles")):
                    shingles = values.values.to_numpy().view(np.uint64)
                    found, first = rare_shingles(shingles, may_hold(common.value, shingles), percent)
                    leading = np.arange(len(found)) < first
                    if shared is not None:
                        left = may_hold(shared.value, found)
                        found, leading = found[left], leading[left]
                    keys.append(found.view(np.int64))
                    leads.append(leading)
                    rows.append(np.full(len(found), row))
                if rows:
                    of = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys)), batch.column("set_id").take(of),
                         batch.column("component").take(of), pa.array(np.concatenate(leads))],
                        names=["key", "set_id", "component", "leads"])
        return emit

    schema = "key long, set_id long, component long, leads boolean"
    shared = spark.sparkContext.broadcast(repeated_filter(crowd.mapInArrow(rare(None), schema).select("key")))
    lists = stored(crowd.mapInArrow(rare(shared), schema), "rare-lists")

    # The largest component of a list needs no comparison with itself: its leading sets meet the other sets
    # only (side 1), while the leading sets of the others meet all (side 0).
    own = lists.groupBy("key", "component").agg(F.count("*").alias("n"), F.count_if("leads").alias("leading"))
    sums = (own.groupBy("key").agg(F.sum("n").alias("n"), F.sum("leading").alias("leading"),
                                   F.max(F.struct("n", "leading", "component")).alias("most"))
            .where("leading > 0 and n > most.n").withColumnsRenamed({"n": "all_n", "leading": "all_leading"}))
    inside = F.col("component") == F.col("most.component")

    def blocks_of(n: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(n / LONG_LIST)).cast("int")

    leading = [F.col("all_leading") - F.col("most.leading"), F.col("most.leading")]
    others = [F.col("all_n"), F.col("all_n") - F.col("most.n")]
    sides = []
    for side in (0, 1):
        for leads, wanted in ((True, F.col("leads") & (inside == F.lit(side == 1))),
                              (False, F.lit(True) if side == 0 else ~inside)):
            mine, theirs = (leading, others) if leads else (others, leading)
            sides.append(F.when(wanted & (leading[side] > 0) & (others[side] > 0), F.struct(
                F.lit(side).alias("side"), F.lit(leads).alias("leads"), blocks_of(mine[side]).alias("mine"),
                blocks_of(theirs[side]).alias("theirs"))))
    block = F.pmod(F.xxhash64("set_id"), F.col("as.mine")).cast("int")
    return (lists.join(sums, "key").select("key", "set_id", "component", F.explode(F.array_compact(F.array(*sides))).alias("as"))
            .select("*", F.explode(F.sequence(F.lit(0), F.col("as.theirs") - 1)).alias("other"))
            .select(F.xxhash64("key", "as.side", F.when(F.col("as.leads"), block).otherwise(F.col("other")),
                               F.when(F.col("as.leads"), F.col("other")).otherwise(block)).alias("key"),
                    "set_id", "component", F.col("as.leads").alias("leads")))


def group_similar(docs: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """Link the rows of ``docs`` (doc_id, text) that share at least ``percent`` % of their shingles.

    A shingle is ``length`` consecutive words, and similarity is the size of the intersection over that
    of the union. Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links,
    one row per input row. A text without words has no shingles and stays alone. Null ids take part,
    but never name a component unless it has no other id. Other columns are ignored.
    """
    spark, keys = docs.sparkSession, SizeAwareKeys(percent)

    def stored(found: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        found.write.parquet(path)
        return spark.read.schema(found.schema).parquet(path)

    def all_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = [keys.of_set(x) for x in shingle_sets(block.column(0), length) if len(x)]
            if found:  # 48 bits tell keys apart well enough for a filter, and travel in less space
                short = np.concatenate(found) & np.uint64((1 << 48) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(short.view(np.int64))], names=["key"])

    shared = spark.sparkContext.broadcast(repeated_filter(docs.select("text").mapInArrow(all_keys, "key long")))

    def lists_of(arrays: list[np.ndarray]) -> pa.Array:
        cuts = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(arrays).view(np.int64)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(block.column("text"), length)
            own = [keys.of_set(x) if len(x) else x for x in sets]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(_set_ids(sets)), pa.array([len(x) for x in sets], pa.int64()),
                 lists_of([x[may_hold(shared.value, x)] for x in own])],
                names=["doc_id", "set_id", "n_shingles", "keys"])

    read = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        candidates, "doc_id long, set_id long, n_shingles long, keys array<long>"), "keys")

    # Equal sets are one node. A list is a key with the sets that have it; those with one set link nothing,
    # and of lists with the same sets one is enough.
    members = read.select("set_id", F.explode("keys").alias("key")).distinct()
    several = (members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("set_id").alias("who"),
                                          F.bit_xor(F.xxhash64("set_id")).alias("check"))
               .where("n > 1").groupBy("n", "who", "check").agg(F.min("key").alias("key")).select("key", "n"))
    lists = stored(members.join(several, "key"), "lists")

    def among(ids: DataFrame, names: list[str], columns: Callable[[np.ndarray, list[np.ndarray]], list]) -> DataFrame:
        """set_id and more columns for the sets in ``ids``, made from the texts once more."""
        ids = ids.select("set_id").distinct()
        wanted = spark.sparkContext.broadcast(key_filter(ids.select(F.col("set_id").alias("key"))))

        def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text"):
                sets = shingle_sets(block.column("text"), length)
                set_ids = _set_ids(sets)
                found = np.flatnonzero(may_hold(wanted.value, set_ids.view(np.uint64)))
                if len(found):
                    yield pa.RecordBatch.from_arrays(columns(set_ids[found], [sets[i] for i in found]),
                                                     names=[name.split()[0] for name in names])

        return (docs.select("text").mapInArrow(contents, ", ".join(names)).dropDuplicates(["set_id"])
                .join(ids, "set_id", "left_semi"))

    def shingles_of(ids: DataFrame) -> DataFrame:
        return among(ids, ["set_id long", "shingles array<long>"],
                     lambda set_ids, sets: [pa.array(set_ids), lists_of(sets)])

    def similar_pairs(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that are similar by their shingles."""
        if pairs.isEmpty():
            return pairs
        ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), f"{name}-ids")
        sets = stored(shingles_of(ids), f"{name}-sets")
        one, two = (sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
        return pairs.join(one, "a").join(two, "b").where(_similar(percent)).select("a", "b")

    # Each set is first compared with one other. Every list names the member that meets most others, and a set
    # takes the one that most of its lists name: among near copies that is the text they come from.
    met = lists.groupBy("set_id").agg(F.sum("n").alias("met"))
    named = lists.join(met, "set_id").groupBy("key").agg(F.max(F.struct("met", "set_id")).alias("hub"))
    hub_of = stored(lists.join(named, "key").where("hub.set_id != set_id").groupBy("set_id", "hub")
                    .agg(F.count("*").alias("lists")).groupBy("set_id").agg(F.max(F.struct("lists", "hub")).alias("most"))
                    .select("set_id", F.col("most.hub.set_id").alias("hub")), "hubs")

    # Only sketches travel until a pair has passed by them, which every similar one does.
    sketched = stored(among(lists, ["set_id long", "size long", "sketch binary"], lambda set_ids, sets: [
        pa.array(set_ids), pa.array([len(x) for x in sets], pa.int64()), pa.array(map(sketch, sets), pa.binary())]),
        "sketches")

    def near_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [zip(batch.column(f"size_{side}").to_pylist(), batch.column(f"sketch_{side}").to_pylist(), strict=True)
                     for side in "ab"]
            near = pa.array([may_be_similar(*one, *two, percent) for one, two in zip(*sides, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    one, two = (sketched.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"),
                                F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    near = (hub_of.select(F.greatest("set_id", "hub").alias("a"), F.least("set_id", "hub").alias("b")).distinct()
            .join(one, "a").join(two, "b")
            .mapInArrow(near_hub, LINK))
    links = stored(similar_pairs(stored(near, "near-hubs"), "hub"), "links")
    components = connected_components(links)

    # What is left are members of one list in different components. Their sketches are compared list by
    # list, which can't rule out a similar pair, and the few pairs that pass are compared exactly.
    labelled = (lists.join(components, lists.set_id == components.node, "left")
                .select("key", "n", "set_id", F.coalesce("component", "set_id").alias("component")))
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    long = stored(labelled.where(F.col("n") > LONG_LIST).groupBy("key", "component").agg(F.count("*").alias("n"))
                  .groupBy("key").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
                  .where((F.col("n") - F.col("most")) * F.col("n") > LONG_LIST ** 2).select("key"), "long-lists")

    def close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "key", "sketch"):
            key, ids, components, sizes = (batch.column(name).to_numpy()
                                           for name in ("key", "set_id", "component", "size"))
            cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1])).tolist()
            for begin, end in zip(cuts, [*cuts[1:], len(key)], strict=True):
                leads = (batch.column("leads").to_numpy(zero_copy_only=False)[begin:end]
                         if "leads" in batch.schema.names else None)
                found = _close_members(components[begin:end], sizes[begin:end],
                                       batch.column("sketch").slice(begin, end - begin).to_pylist(), percent, leads)
                for i, others in found:
                    if len(others):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), ids[begin + i])),
                                                          pa.array(ids[begin + others])], names=["a", "b"])

    def close(rows: DataFrame) -> DataFrame:
        return (rows.join(sketched, "set_id").repartition("key").sortWithinPartitions("key")
                .mapInArrow(close_pairs, LINK))

    # A list that is long and mixed comes from a template that its texts share. Its sets meet again in the
    # lists of their rare shingles, which are short unless the texts really are near one another.
    near = labelled.drop("n").join(mixed, "key", "left_semi")
    if long.isEmpty():
        near = close(near)
    else:
        crowded = stored(labelled.join(long, "key", "left_semi").select("set_id", "component").distinct(), "crowded")
        crowd = stored(crowded.join(shingles_of(crowded), "set_id"), "crowd")
        near = close(near.join(long, "key", "left_anti")).union(close(_rare_lists(crowd, percent, stored)))

    pairs = stored(near.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    components = connected_components(links.union(similar_pairs(pairs, "pair")))

    grouped = (read.select("doc_id", "set_id", "n_shingles").join(components, F.col("set_id") == F.col("node"), "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")))
    named = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.where("n_shingles > 0").join(named, "component").select("doc_id", "n_shingles", "component_id")
            .union(grouped.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return group_similar(read_table(spark, tables_dir, "documents"))
