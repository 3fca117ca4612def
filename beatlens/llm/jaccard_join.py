"""Link documents whose sets of word shingles overlap enough (Jaccard), exactly.

1. Equal sets become one node, so copies cost one row each.
2. Two sets that link share one of the first shingles of each in any common
   order. The order puts frequent shingles last, so that a passage that many
   documents share rarely brings them together. A long set is dealt into parts
   by its shingles: of two sets that link, some part differs by no more than its
   share of the difference, so these parts share one of their first shingles.
3. Sets that share such a shingle meet in tasks; large groups are dealt over
   several tasks, twice and in different ways. A task builds inverted lists of its
   sets and answers for each set a T-occurrence query with DivideSkip: short
   lists are merged and counted, long lists only probed for sets that can still
   reach the required overlap. Sets already known to be connected are skipped,
   so a large family of near copies takes about one link per member.
4. Sets that share a first shingle but are not yet connected are compared by the
   sketches of the part that holds it, in groups of bounded size. Pairs that may
   link are then compared by the sketches of all parts, and those left in full.
   First each component only tries its nearest one by a few shingles, which joins
   what is left of large families; then all pairs that are still open are tried.
   Every link between two components is found, so components are exact.

A sketch holds, for each of 512 classes of shingles, whether a part has an odd
number of them. Two sketches never differ in more bits than their parts do in
shingles, so a large difference proves that two parts differ by as much. Parts
have a bounded size, so sketches tell long documents apart as well as short ones.

Sets are told apart by 64-bit hashes of their shingles and compared by 48 bits of these.

Odd input: a NULL or empty text, or one without words, has an empty set and is
linked with nothing. A row with a NULL id is linked with nothing and has a NULL
component. Repeated rows belong to one component. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlens.llm.text_arrays import Texts, mixed, shingles, slices, words
from beatlens.operators.components import connected_components
from beatlens.sources.tables import broadcast_if_bounded, fresh_dir, read_table

SHINGLE_WORDS = 4
PERCENT = 85
# How many of the most frequent shingles are known to the order. It affects speed, never the result.
FREQUENT_SHINGLES = 1 << 17
GROUP_SETS = 1000
TASK_SHINGLES = 1 << 19
BROADCAST_ROWS = 500_000
SKETCH_BITS = 512
WORDS = SKETCH_BITS // 64
# Sets of twice as many shingles or more are dealt into 2, 4, 8, ... parts of one to two times this size.
PART_SHINGLES = 256
MAX_HALVINGS = 15
# By how many shingles a set looks for the nearest other component.
NEAREST_SHINGLES = 4


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text with fewer words is one shingle."""
    found = words(texts, fold_case=True)
    values, at = shingles(found, size)
    bounds = np.searchsorted(at, found.offsets)
    counts = np.diff(found.offsets)
    sets = []
    for row in range(len(texts)):
        own = values[bounds[row] : bounds[row + 1]]
        if 0 < counts[row] < size:
            value = np.array([counts[row]], np.uint64)
            for word in found.hashes[found.offsets[row] : found.offsets[row + 1]]:
                value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + word)
            own = value
        sets.append(np.unique(own))
    return sets


def set_id(own: np.ndarray) -> int:
    """A signed 64-bit digest of a set."""
    value = mixed(mixed(own ^ np.uint64(0xA0761D6478BD642F)).sum(keepdims=True) + np.uint64(len(own)))
    return int(value.astype(np.int64)[0])


def halvings(n: int) -> int:
    """A set of ``n`` shingles is dealt into 2 to this power parts."""
    return min(MAX_HALVINGS, max(1, n // PART_SHINGLES).bit_length() - 1)


def first_in_parts(own: np.ndarray, level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each part of a set, in the common order, and the sketches of the parts.

    A set is also dealt into the fewer parts that the smallest sets have that it may link with. A shingle
    stands as its ``level``, the number of halvings and 53 bits of its hash, whose lowest ones tell the part.
    Part ``p`` of ``2**k`` is number ``2**k + p``, and sketches come in this order.
    """
    n = len(own)
    least = least_overlap(n, percent)
    firsts, bits = [], []
    for k in range(halvings(least), halvings(n) + 1):
        parts = 1 << k
        part = (own >> np.uint64(11) & np.uint64(parts - 1)).astype(np.int64)
        odd = np.bincount(part * SKETCH_BITS + (own & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=parts * SKETCH_BITS) & 1
        bits.append(np.packbits(odd.astype(np.uint8)).view("<i8"))
        key = level << np.uint64(57) | np.uint64(k << 53) | own >> np.uint64(11)
        if k == 0:
            firsts.append(np.sort(key)[: n - least + 1])
            continue
        # A part of this many shingles or fewer may link without sharing any, so such parts share a mark.
        length = n * (100 - percent) // (percent * parts) + 1
        small = np.flatnonzero(np.bincount(part, minlength=parts) < length)
        key = np.concatenate([key, np.uint64(62 << 57 | k << 53) | small.astype(np.uint64)])
        part = np.concatenate([part, small])
        order = np.lexsort((key, part))
        begins = np.searchsorted(part[order], np.arange(parts))
        firsts.append(key[order][np.arange(len(key)) - begins[part[order]] < length])
    return np.concatenate(firsts).astype(np.int64), np.concatenate(bits)


def packed(own: np.ndarray) -> bytes:
    """Six bytes of each shingle, enough to compare two sets."""
    return own.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(own: pa.BinaryScalar) -> np.ndarray:
    six = np.frombuffer(own.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (0, 2))).reshape(-1).view("<u8")


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and a level from 1 to 60 that grows with their frequency."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                sets = shingle_sets(part, size)
                value, n = np.unique(np.concatenate(sets), return_counts=True)
                keep = n >= max(4, len(sets) // 250)
                yield pa.RecordBatch.from_arrays([pa.array(value[keep].astype(np.int64)), pa.array(n[keep])], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(often, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    value, n = top["shingle"].to_numpy().astype(np.uint64), top["n"].to_numpy()
    order = np.argsort(value)
    return value[order], np.minimum(60, 1 + 2 * np.log2(np.maximum(n[order], 1))).astype(np.uint64)


def least_overlap(n: np.ndarray | int, percent: int):
    """Shingles that a set of ``n`` shares with any set it links with."""
    return -(-n * percent // 100)


def prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], size: int, percent: int) -> DataFrame:
    """Per document its set (``node``, ``n_shingles``), the first shingles of its parts in the common order, and their sketches."""
    value, level = frequent

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                nodes, sizes, firsts, sketches = [], [], [], []
                for own in shingle_sets(part, size):
                    n = len(own)
                    own_level = np.zeros(n, np.uint64)
                    if n and len(value):
                        at = np.minimum(np.searchsorted(value, own), len(value) - 1)
                        own_level = np.where(value[at] == own, level[at], np.uint64(0))
                    found, bits = first_in_parts(own, own_level, percent) if n else (np.zeros(0, np.int64),) * 2
                    nodes.append(set_id(own) if n else None)
                    sizes.append(n)
                    firsts.append(found)
                    sketches.append(bits)
                ids = batch.column(0).slice(part.first_row, len(part))
                lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]).astype(np.int32)), pa.array(np.concatenate(x))) for x in (firsts, sketches)]
                first_part = pa.array([1 << halvings(least_overlap(n, percent)) for n in sizes], pa.int64())
                columns = [ids, pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), *lists, first_part]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n_shingles", "firsts", "sketches", "first_part"])

    return docs.select("doc_id", "text").mapInArrow(first, "doc_id bigint, node bigint, n_shingles bigint, firsts array<bigint>, sketches array<bigint>, first_part bigint")


def links_within(nodes: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets of a task which links among them connect."""
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat = flat[order]
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    lists = np.flatnonzero(new)
    list_sizes = np.diff(lists, append=len(flat))
    del flat  # large, as are the other arrays with an entry per shingle
    list_of_sorted = np.cumsum(new, dtype=np.int32) - np.int32(1)
    list_of = np.empty_like(list_of_sorted)
    list_of[order] = list_of_sorted
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    keys = list_of_sorted * np.int64(len(sets)) + holders  # ascending: a list's holders are in order
    del list_of_sorted
    begins = np.concatenate([[0], np.cumsum(sizes)])
    group, links = np.arange(len(sets)), []
    for x in range(len(sets)):
        own = list_of[begins[x] : begins[x + 1]]
        own = own[np.argsort(list_sizes[own], kind="stable")]
        needed = int(least_overlap(len(own), percent))
        shared = own[list_sizes[own] > 1]
        if len(shared) < needed:
            continue
        # The longest lists are probed; any set with enough overlap is in the others at least once.
        n_long = min(needed - 1, int(np.count_nonzero(list_sizes[own] > 8)))
        short, long = own[: len(own) - n_long], own[len(own) - n_long :]
        span = list_sizes[short]
        at = np.repeat(lists[short] - (np.cumsum(span) - span), span) + np.arange(int(span.sum()))
        count = np.bincount(holders[at], minlength=len(sets))
        fits = (100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x])) & (group != group[x])
        others = np.flatnonzero((count >= max(1, needed - n_long)) & fits)
        for begin in range(0, len(others), 64):
            some = others[begin : begin + 64]
            some = some[group[some] != group[x]]
            if not len(some):
                continue
            probe = long[None, :] * np.int64(len(sets)) + some[:, None]
            hit = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
            overlap = count[some] + (keys[hit] == probe).sum(axis=1)
            for y in some[100 * overlap >= percent * (sizes[some] + sizes[x] - overlap)]:
                if group[y] != group[x]:
                    links.append((int(nodes[x]), int(nodes[y])))
                    group[group == group[y]] = group[x]
    return links


def task_links(sets: DataFrame, percent: int) -> DataFrame:
    """Search the sets of each partition, some at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[int] = []
        held: list[np.ndarray] = []
        waiting = 0

        def found() -> pa.RecordBatch:
            links = links_within(np.array(nodes), held, percent)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for node, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                nodes.append(node)
                held.append(unpacked(own))
                waiting += len(held[-1])
                if waiting > TASK_SHINGLES:
                    yield found()
                    nodes, held, waiting = [], [], 0
        if held:
            yield found()

    return sets.select("node", "shingles").mapInArrow(search, "a bigint, b bigint")


def alike_pairs(open_: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """Pairs of nodes with one ``meeting`` and shingle, of different components, whose sizes and sketches allow a link.

    With ``nearest``, each component of a meeting gives only the pair whose sketches differ least.
    Rows come sorted by ``meeting``; whole groups are compared, many at a time: each row with the next, then with the one after it, and so on.
    """
    def compare(rows: pa.Table) -> pa.RecordBatch:
        column = {c: rows[c].to_numpy() for c in rows.column_names if c != "sketch"}
        bits = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
        found = [np.zeros((3, 0), np.int64)]
        active, step = np.arange(len(rows)), 0
        while len(active):
            step += 1
            active = active[active + step < len(rows)]
            active = active[column["meeting"][active] == column["meeting"][active + step]]
            a, b = active, active + step
            n, m = column["n_shingles"][a], column["n_shingles"][b]
            # In a group of two blocks, rows of one block don't meet.
            meet = (column["same_block"][a] & column["same_block"][b]) | (column["block"][a] != column["block"][b])
            meet &= (column["shingle"][a] == column["shingle"][b]) & (column["component"][a] != column["component"][b]) & ~(column["passive"][a] & column["passive"][b])
            meet &= 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
            a, b = a[meet], b[meet]
            differing = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
            parts = 1 << (column["shingle"][a] >> 53 & 15)
            alike = differing * parts * (100 + percent) <= (n[meet] + m[meet]) * (100 - percent)
            found.append(np.stack([a[alike], b[alike], differing[alike]]))
        a, b, differing = np.concatenate(found, axis=1)
        if nearest:
            one, pair = np.concatenate([a, b]), np.tile(np.arange(len(a)), 2)
            order = np.lexsort((differing[pair], column["component"][one], column["meeting"][one]))
            group = np.stack([column["meeting"][one], column["component"][one]])[:, order]
            best = np.unique(pair[order][np.append(True, (group[:, 1:] != group[:, :-1]).any(axis=0))[: len(order)]])
            a, b = a[best], b[best]
        # Two sets often meet by several shingles.
        a, b = np.unique(np.sort(column["node"][np.stack([a, b])], axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            keys = table["meeting"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield compare(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None and len(held):
            yield compare(held)

    return open_.mapInArrow(whole_groups, "a bigint, b bigint")


def sketches_allow(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sketches, over all parts that both sets are dealt into, differ by no more than a link allows."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            n_a, n_b, first_a, first_b = (batch.column(c).to_pylist() for c in range(2, 6))
            for n, m, p, q, one, two in zip(n_a, n_b, first_a, first_b, batch.column(6), batch.column(7), strict=True):
                parts = 1 << halvings(min(n, m))
                x, y = (own.values.to_numpy().view(np.uint64)[(parts - first) * WORDS :][: parts * WORDS] for first, own in ((p, one), (q, two)))
                keep.append(int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) * (100 + percent) <= (n + m) * (100 - percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sketches.select(*(F.col(c).alias(alias) for c, alias in (("node", name), ("n_shingles", f"n_{name}"), ("first_part", f"first_{name}"), ("sketches", f"sketches_{name}"))))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "n_a", "n_b", "first_a", "first_b", "sketches_a", "sketches_b").mapInArrow(compare, "a bigint, b bigint")


def links_between(entries: DataFrame, components: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """Links between sets of different components; with ``nearest`` only some of them.

    Of the components that share a shingle the largest stays passive: a link
    between two components has an end in another one.
    """
    labelled = entries.join(components, "node", "left").select("shingle", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    per_component = labelled.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = per_component.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("k"), F.sum("n").alias("n")).where("k > 1")
    largest = largest.select("shingle", F.col("top.component").alias("largest"), F.ceil(F.col("n") / GROUP_SETS).alias("blocks"))
    # Sets that share a frequent shingle are dealt into blocks, and each pair of blocks meets in a group of its own.
    open_ = labelled.join(largest, "shingle").join(sketches.select("node", "first_part", "sketches"), "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    part = F.expr("shiftleft(1L, int(shiftright(shingle, 53) & 15))")
    part = part + F.col("shingle").bitwiseAND(part - 1)
    open_ = open_.withColumn("sketch", F.slice("sketches", ((part - F.col("first_part")) * WORDS + 1).cast("int"), F.lit(WORDS)))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    open_ = open_.select("*", other).select(
        F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"), "shingle", (F.col("block") == F.col("other")).alias("same_block"),
        "block", "node", "n_shingles", "component", (F.col("component") == F.col("largest")).alias("passive"), "sketch",
    )
    pairs = alike_pairs(open_.repartition("meeting").sortWithinPartitions("meeting"), percent, nearest)
    possible = sketches_allow(pairs.distinct(), sketches, percent)
    folder = fresh_dir(sets.sparkSession, "possible-links")
    possible.write.parquet(folder)
    possible = sets.sparkSession.read.schema(possible.schema).parquet(folder)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                x, y = unpacked(one), unpacked(two)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    # Only sets that are in a pair are moved.
    possible = broadcast_if_bounded(possible, BROADCAST_ROWS)
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")).join(possible, "a")
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")).join(possible, "b")
    return first.join(second, ["a", "b"]).select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links reach from each document."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, name)
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    first = stored(prefixes(docs, frequent_shingles(docs, size), size, percent), "first-shingles")
    one = F.min(F.struct("doc_id", "n_shingles", "firsts", "sketches", "first_part")).alias("one")
    nodes = first.where("doc_id is not null and node is not null").groupBy("node").agg(one)
    nodes = stored(nodes.select("node", "one.*"), "sets")

    # First shingles that a set shares with another one whose size allows a link: by size, the next smaller or larger is such a one.
    entries = nodes.select("node", "n_shingles", F.explode("firsts").alias("shingle"))
    of_shingle = Window.partitionBy("shingle")
    by_size = of_shingle.orderBy("n_shingles")
    around = {"sharing": F.count("*").over(of_shingle), "smaller": F.lag("n_shingles").over(by_size), "larger": F.lead("n_shingles").over(by_size)}
    n = F.col("n_shingles")
    entries = entries.withColumns(around).where((100 * F.col("smaller") >= percent * n) | (100 * n >= percent * F.col("larger"))).drop("smaller", "larger")
    entries = stored(entries, "shared-shingles")
    sketches = nodes.select("node", "n_shingles", "first_part", "sketches")
    nodes = nodes.drop("firsts", "first_part", "sketches")

    # Each such set meets others that share its first shared shingle. Groups that take several tasks are
    # dealt a second time, in another way, which connects the tasks.
    size_of = F.struct("shingle", "sharing")
    meet = entries.groupBy("node").agg(F.min(size_of).alias("one"), F.max(size_of).alias("two"))
    wanted = nodes.join(meet, "node").select("doc_id", F.col("node").alias("wanted"), "one", "two")
    wanted = broadcast_if_bounded(stored(wanted, "wanted-sets"), BROADCAST_ROWS)

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part, size)
                rows = batch.slice(part.first_row, len(part)).select([0, 2, 3])
                same = pa.array([len(s) > 0 and set_id(s) == w for s, w in zip(sets, rows.column(0).to_pylist(), strict=True)], pa.bool_())
                columns = [*rows.columns, pa.array([packed(s) for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["node", "one", "two", "shingles"]).filter(same)

    meeting = "struct<shingle: bigint, sharing: bigint>"
    texts = docs.join(wanted, "doc_id").select("wanted", "text", "one", "two")
    sets = stored(texts.mapInArrow(with_sets, f"node bigint, one {meeting}, two {meeting}, shingles binary"), "shingle-sets")

    def dealt(which: str, turn: int) -> DataFrame:
        groups = F.ceil(F.col(f"{which}.sharing") / F.lit(GROUP_SETS))
        return sets.withColumns({"key": F.col(f"{which}.shingle"), "part": F.pmod(F.xxhash64("node", F.lit(turn)), groups)})

    again = dealt("two", 2).where(F.greatest("one.sharing", "two.sharing") > GROUP_SETS)
    together = dealt("one", 1).union(again).select("node", "shingles", "key", "part").repartition("key", "part").sortWithinPartitions("key", "part")
    near = stored(task_links(together, percent), "links")
    components = stored(connected_components(near, "a", "b"), "components")
    few = entries.groupBy("node", "n_shingles").agg(F.slice(F.array_sort(F.collect_list("shingle")), 1, NEAREST_SHINGLES).alias("few"))
    few = few.select("node", "n_shingles", F.explode("few").alias("shingle"))
    for some, nearest in ((few, True), (entries, False)):
        more = stored(links_between(some, components, sketches, sets, percent, nearest), "links")
        if not more.isEmpty():
            near = near.union(more)
            components = stored(connected_components(near, "a", "b"), "components")

    labelled = nodes.join(components, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = labelled.join(smallest, "component").select("node", "component_id")
    result = first.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node")).join(of_node, "node", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal texts in the ``documents`` table."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
