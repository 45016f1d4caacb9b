"""An exact Jaccard join of documents by their word shingles, in metric space.

The Jaccard distance obeys the triangle inequality, which lets pivots divide a
set of documents: each goes to the region of its nearest pivot, and those near
a boundary, by twice the allowed distance, are copied across it, to the earlier
region.  Two linked documents then always meet in a region.  Regions are divided again until they
fit one task, which goes on in the same way until few documents are left to compare.

Unrelated texts share nothing, so all of them are equally far from every pivot
and pivots alone would divide nothing.  Documents are therefore first brought
together in groups of relatives.  The shingles of a text are split into so many
classes that two linked texts must agree on some classes completely; a document
that agrees with others on too few classes has no partner and drops out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import flat, mixed, run_hashes, small, whole_groups
from marketlake.llm.components import connected_components
from marketlake.llm.text import ascii_lower, stored, text_of, words

SHINGLE = 5
# Two documents link if they share at least this many hundredths of their shingles.
PERCENT = 80
# A region with more shingles than this is divided by pivots.
REGION_SHINGLES = 1_000_000
PIVOTS = 8
MAX_DIVISIONS = 6
# Within a task, pivots divide regions of more documents than this.
CELL = 16
# Words of 64 bits in the table that marks the texts with partners: 16 million bits.
MARKED_SLOTS = 1 << 18


def _word_hashes(text: Column) -> Column:
    return F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w))


def _shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles row by row, sorted, and where each row starts and ends."""
    values, edges = flat(column)
    lengths = np.diff(edges)
    row = np.repeat(np.arange(len(lengths)), lengths)
    hashes = run_hashes(values, shingle)
    inside = np.flatnonzero(row[: len(hashes)] == row[shingle - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    owner, found = row[inside], hashes[inside]
    # A shorter text is one shingle as a whole.
    short = np.flatnonzero((lengths > 0) & (lengths < shingle))
    if len(short):
        whole = [run_hashes(values[edges[i] : edges[i + 1]], int(lengths[i]))[0] ^ np.uint64(lengths[i]) for i in short]
        owner, found = np.append(owner, short), np.append(found, np.array(whole, np.uint64))
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    keep = np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))[: len(found)]
    owner, found = owner[keep], found[keep]
    return found, np.searchsorted(owner, np.arange(len(lengths) + 1))


def size_bands(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """(smallest size, classes, classes that linked texts agree on) for bands of growing set size.

    Linked sets of which the smaller has n elements differ in at most
    n * (100 - percent) / percent.  Where that is none, they are equal, and
    equal sets are joined before; such sizes have no band.
    """
    bands, low = [], -(-percent // (100 - percent)) if percent < 100 else largest + 1
    while low <= largest:
        high = low + low // 2 + 1
        differing = (high - 1) * (100 - percent) // percent
        bands.append((low, differing + 1 + differing // 6, 1 + differing // 6))
        low = high
    return bands


SIGNED = "doc_id long, version long, n long, a long, b long, bands array<struct<need:int,signatures:array<long>>>"


def _signatures(shingle: int, percent: int):
    """(doc_id, version, hashes) -> set size, a 128-bit name of the set, and its class signatures.

    A set has signatures in every size band from that of its smallest possible
    partner to its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets, edges = _shingle_sets(batch.column("hashes"), shingle)
            n = np.diff(edges)
            bands = size_bands(percent, int(n.max(initial=0)))
            lows = np.array([b[0] for b in bands], np.int64)
            spread, other = mixed(sets), mixed(sets ^ np.uint64(0x5BF03635))
            a, b, found = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64), []
            for i, size in enumerate(n):
                part = slice(edges[i], edges[i + 1])
                a[i], b[i] = spread[part].sum().view(np.int64), other[part].sum().view(np.int64)
                own = np.searchsorted(lows, size, "right") - 1
                least = np.searchsorted(lows, -(-size * percent // 100), "right") - 1
                mine = []
                for band in range(max(int(least), 0), int(own) + 1):
                    _, classes, need = bands[band]
                    where = (spread[part] % np.uint64(classes)).astype(np.int64)
                    total = np.zeros(classes, np.uint64)
                    np.add.at(total, where, other[part])
                    filled = np.bincount(where, minlength=classes) > 0
                    need -= classes - int(filled.sum())
                    names = mixed(total + mixed(np.arange(classes, dtype=np.uint64) + np.uint64(band << 32)))
                    # Agreeing on an empty class is agreeing as well, but such classes only
                    # have to be compared for the rare set in which many are empty.
                    mine.append({"need": max(need, 1), "signatures": (names[filled] if need > 0 else names).view(np.int64)})
                found.append(mine)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "version": batch.column("version"),
                    "n": n.astype(np.int64),
                    "a": a,
                    "b": b,
                    "bands": pa.array(found, pa.list_(pa.struct([("need", pa.int32()), ("signatures", pa.list_(pa.int64()))]))),
                }
            )

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets, edges = _shingle_sets(batch.column("hashes"), shingle)
            lists = pa.LargeListArray.from_arrays(edges, sets.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"region": batch.column("region"), "doc_id": batch.column("doc_id"), "shingles": lists})

    return run


def _linked(shared: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size + sizes - shared)


def compared(sets: np.ndarray, edges: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others, from the shingles that they share."""
    n = np.diff(edges)
    root, left = np.full(len(n), -1), len(n)
    rows = np.repeat(np.arange(len(n)), n)
    order = np.argsort(sets, kind="stable")
    keys, owner = sets[order], rows[order]
    for first in range(len(n)):
        if root[first] >= 0:
            continue
        root[first], left, queue = first, left - 1, [first]
        while queue and left:
            at = queue.pop()
            own = sets[edges[at] : edges[at + 1]]
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            counts = high - low
            spots = np.repeat(high - counts.cumsum(), counts) + np.arange(counts.sum())
            shared = np.bincount(owner[spots], minlength=len(n))
            near = np.flatnonzero((root < 0) & _linked(shared, n[at], n, percent))
            root[near], left = first, left - len(near)
            queue.extend(near.tolist())
            if len(near):
                # Only documents without a root are still looked for.
                open_ = root[owner] < 0
                if open_.sum() * 2 < len(open_):
                    keys, owner = keys[open_], owner[open_]
    return root


def _shared(sets: np.ndarray, edges: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    """How many shingles each set has in common with ``pivot``; none of them is empty."""
    at = np.minimum(np.searchsorted(pivot, sets), len(pivot) - 1)
    return np.add.reduceat((pivot[at] == sets).astype(np.int64), edges[:-1])


def region_roots(sets: np.ndarray, edges: np.ndarray, percent: int, pivots: int = PIVOTS, cell: int = CELL) -> np.ndarray:
    """For each set of a region the first one that it is linked with, directly or through others.

    Pivots divide a region of more than ``cell`` sets in the same way as they
    divide those that are too large for one task: by nearest pivot, with copies
    across the boundaries.  Cells are divided again until they are small, or so
    much alike that pivots do not tell them apart.
    """
    n, root = np.diff(edges), np.arange(len(edges) - 1)
    reach = 2 * (1 - percent / 100) + 1e-9

    def first(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def link(a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = first(x), first(y)
            root[max(x, y)] = min(x, y)

    waiting = [root.copy()]
    while waiting:
        rows = waiting.pop()
        values = np.concatenate([sets[edges[i] : edges[i + 1]] for i in rows.tolist()]) if len(rows) < len(n) else sets
        cuts = np.append(0, np.cumsum(n[rows]))
        if len(rows) > cell:
            distances = []
            for i in rows[np.linspace(0, len(rows) - 1, pivots).astype(int)].tolist():
                shared = _shared(values, cuts, sets[edges[i] : edges[i + 1]])
                linked = _linked(shared, n[i], n[rows], percent)
                link(rows[linked], np.full(int(linked.sum()), i))
                if linked.all():
                    break
                distances.append(1 - shared / (n[i] + n[rows] - shared))
            else:
                # The pivot before all others shares nothing with any set.
                near = np.array([np.ones(len(rows)), *distances])
                home, number = near.argmin(axis=0), np.arange(pivots + 1)[:, None]
                cells = np.unique((number == home) | ((number < home) & (near <= near.min(axis=0) + reach)), axis=0)
                if cells.sum(axis=1).max() <= 0.8 * len(rows) and cells.sum() <= 3 * len(rows):
                    waiting += [rows[c] for c in cells if c.sum() > 1]
                    continue
            if linked.all():
                continue
        link(rows, rows[compared(values, cuts, percent)])
    return np.array([first(i) for i in range(len(n))], np.int64)


def _joined(percent: int):
    """(region, doc_id, shingles), sorted by both -> (a, b): each linked document with the smallest that it reaches in its region."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "region"):
            sets, edges = flat(table.column("shingles"))
            region, ids = table.column("region").to_numpy(), table.column("doc_id").to_numpy()
            cuts = np.flatnonzero(np.append(True, region[1:] != region[:-1])).tolist() + [len(region)]
            links = []
            for low, high in zip(cuts, cuts[1:]):
                root = region_roots(sets[edges[low] : edges[high]], edges[low : high + 1] - edges[low], percent)
                links.append(np.stack([ids[low:high], ids[low:high][root]]))
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_pydict({"a": a[a != b], "b": b[a != b]})

    return run


def _related(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups of sets that may be linked: (doc_id, region); ``doc_id`` is the set's number."""
    # Most signatures belong to one set only.  They are by far the most rows, so they
    # move just once, each with 64 of the 128 bits that name its set.
    rows = signed.select("a", F.inline("bands")).select("a", "need", F.explode("signatures").alias("signature"))
    same = Window.partitionBy("signature")
    several = rows.withColumn("least", F.min("a").over(same)).withColumn("most", F.max("a").over(same)).filter("least != most")
    named = stored(several.select("a", "need", "signature").distinct(), "shared-signatures")
    met = stored(named.join(classes.select("a", F.col("number").alias("doc_id")), "a").select("doc_id", "need", "signature"), "met-signatures")
    enough = met.groupBy("doc_id", "need").agg(F.count(F.lit(1)).alias("n")).filter("n >= need").select("doc_id").distinct()
    met = stored(met.join(enough, "doc_id").select("doc_id", "signature"), "partners")
    # Written, so that the join can split a signature that very many sets have.
    hubs = stored(met.groupBy("signature").agg(F.min("doc_id").alias("hub")), "signature-hubs")
    edges = met.join(hubs, "signature").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).select(F.col("id").alias("doc_id"), F.col("component").alias("region"))


def _likely(rows: DataFrame, wanted: DataFrame, column: str = "version") -> DataFrame:
    """``rows`` without most of those whose hash in ``column`` is not among the ``wanted`` ones; no wanted row is lost.

    The hashes are marked in a table of bits of bounded size, which every task
    gets, so that the others' texts need not be moved for a join.
    """
    slot = F.pmod(F.col(column), F.lit(MARKED_SLOTS))
    bit = F.pmod(F.shiftrightunsigned(column, 32), F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = wanted.select(slot.alias("slot_"), one.alias("mark_")).groupBy("slot_").agg(F.bit_or("mark_").alias("marks_"))
    return rows.join(F.broadcast(marks), slot == F.col("slot_")).filter(F.getbit("marks_", bit) == 1).select(*rows.columns)


def _divided(large: DataFrame, percent: int, limit: int, pivots: int, last: bool) -> tuple[DataFrame, DataFrame]:
    """Divides regions by pivots: (links to pivots, documents of the new regions with ``whole`` set where they are final).

    A region that pivots hardly divide, as all its documents are alike, is cut
    into blocks instead, and every two blocks form a region.
    """
    # Written, as are the finished regions below, so that joins can split the rows of a very large region.
    sizes = stored(large.groupBy("region").agg(F.sum(F.size("shingles")).alias("weight"), F.count(F.lit(1)).alias("docs")), "region-sizes")
    order = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("doc_id", "region"), "doc_id"))
    chosen = stored(
        large.withColumn("pivot", order)
        .filter(F.col("pivot") <= pivots)
        .select("region", "pivot", F.col("doc_id").alias("pivot_id"), F.size("shingles").alias("pivot_n"), F.col("shingles").alias("of_pivot")),
        "pivots",
    )
    shingles = large.select("region", "row", "doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    met = shingles.join(chosen.select("region", "pivot", "pivot_id", "pivot_n", F.explode("of_pivot").alias("shingle")), ["region", "shingle"])
    shared = met.groupBy("region", "row", "doc_id", "n", "pivot", "pivot_id", "pivot_n").agg(F.count(F.lit(1)).alias("shared"))
    union = F.col("n") + F.col("pivot_n") - F.col("shared")
    near = stored(
        shared.select("region", "row", "doc_id", "pivot", "pivot_id", (1 - F.col("shared") / union).alias("distance"), (100 * F.col("shared") >= percent * union).alias("linked")),
        "pivot-distances",
    )
    links = near.filter("linked AND doc_id != pivot_id").select(F.col("doc_id").alias("a"), F.col("pivot_id").alias("b"))
    # A region is finished once one pivot is linked with all of it.
    reached = near.filter("linked").groupBy("region", "pivot").agg(F.count(F.lit(1)).alias("n")).join(sizes, "region")
    finished = stored(reached.filter("n = docs").select("region").distinct(), "finished-regions")
    open_ = large.join(finished, "region", "left_anti")

    known = near.groupBy("region", "row").agg(F.map_from_entries(F.collect_list(F.struct("pivot", "distance"))).alias("known"))
    reach = 2 * (1 - percent / 100) + 1e-9
    distance = F.transform(F.sequence(F.lit(1), F.least(F.lit(pivots), F.col("docs")).cast("int")), lambda p: F.coalesce(F.get(F.array(F.try_element_at(F.col("known"), p)), F.lit(0)), F.lit(1.0)))
    placed = open_.join(known, ["region", "row"], "left").join(sizes, "region").withColumn("distances", distance)
    # The pivot before all others shares nothing with any document.  Of two linked documents in different
    # regions one is copied, to the earlier region, so documents far from every pivot need no copies.
    distances = F.concat(F.array(F.lit(1.0)), "distances")
    least = F.array_min("distances_")
    home = F.array_position("distances_", least) - 1
    cells = F.filter(F.transform("distances_", lambda d, i: F.when((i == home) | ((i < home) & (d <= least + reach)), i)), F.isnotnull)
    placed = stored(placed.withColumn("distances_", distances).select("region", "row", "doc_id", "shingles", "weight", cells.alias("cells")), "placed")
    per_cell = placed.select("region", "weight", F.size("shingles").alias("n"), F.explode("cells").alias("cell")).groupBy("region", "weight", "cell").agg(F.sum("n").alias("n"))
    judged = per_cell.groupBy("region", "weight").agg(F.sum("n").alias("copied"), F.max("n").alias("largest"))
    divided = (F.col("copied") <= 3 * F.col("weight")) & (F.col("largest") <= 0.8 * F.col("weight")) & F.lit(not last)
    marked = placed.join(stored(judged.select("region", divided.alias("divided")), "divisions"), "region")

    by_pivot = marked.filter("divided").select("region", "row", "doc_id", "shingles", F.explode("cells").alias("cell"), F.lit(False).alias("whole"))
    blocks = F.ceil(2 * F.col("weight") / limit).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    by_block = marked.filter("NOT divided").select("region", "row", "doc_id", "shingles", F.explode(pairs).alias("cell"), F.lit(True).alias("whole"))
    parts = by_pivot.unionByName(by_block).select(F.xxhash64("region", "cell", "whole").alias("region"), "row", "doc_id", "shingles", "whole")
    return links, stored(parts, "regions")


def jaccard_components(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
    region_shingles: int = REGION_SHINGLES,
    pivots: int = PIVOTS,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id that a document reaches over links,
    its own included.  Words are compared with A-Z lower-cased.  A text of fewer
    words than a shingle is one shingle; a text without words, or NULL, has
    none and is linked with nothing.  Each row is judged by its own text, also
    where several have the same id; one without an id has links only to equal texts.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), text_of(text).alias("text"))
    worded = texts.withColumn("version", F.xxhash64("text"))
    hashed = worded.select("doc_id", "version", _word_hashes(F.col("text")).alias("hashes"))
    signed = stored(hashed.mapInArrow(_signatures(shingle, percent), SIGNED), "signatures")
    # Equal sets are one from here on.  They have numbers of their own, as rows with the same id can have different texts.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "version"))
    classes = signed.filter("n > 0").groupBy("a", "b").agg(least.alias("row")).select("a", "b", F.col("row.doc_id").alias("first"), F.col("row.version").alias("of"))
    classes = stored(classes.withColumn("number", F.monotonically_increasing_id()), "equal-sets")
    regions = stored(_related(signed, classes), "relatives")
    placed = stored(regions.join(classes, regions["doc_id"] == classes["number"]).select("number", "region", F.col("first").alias("doc_id"), F.col("of").alias("version")), "placed-sets")

    sets = _likely(worded, placed).join(placed, ["doc_id", "version"]).select("region", F.col("number").alias("doc_id"), _word_hashes(F.col("text")).alias("hashes"))
    # Rows are numbered, as equal ones can occur more than once.
    numbered = sets.mapInArrow(_sets(shingle), "region long, doc_id long, shingles array<long>").withColumn("row", F.monotonically_increasing_id())
    parts = stored(numbered, "region-sets").withColumn("whole", F.lit(False))
    links = None
    for division in range(MAX_DIVISIONS + 1):
        weight = parts.groupBy("region").agg(F.sum(F.size("shingles")).alias("weight"), F.max("whole").alias("final"))
        large = stored(weight.filter(F.col("weight") > region_shingles).filter("NOT final").select("region"), "large-regions")
        small = parts.join(large, "region", "left_anti").repartition("region").sortWithinPartitions("region", "doc_id")
        found = stored(small.select("region", "doc_id", "shingles").mapInArrow(_joined(percent), "a long, b long"), "links")
        links = found if links is None else links.unionByName(found)
        if large.isEmpty():
            break
        to_pivots, parts = _divided(parts.join(large, "region"), percent, region_shingles, pivots, division == MAX_DIVISIONS - 1)
        links = links.unionByName(to_pivots)
    # Without a division, every region held all that its documents are linked with.
    whole = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    whole = whole.unionByName(whole.select(F.col("component").alias("id"), "component")).distinct()
    components = stored(whole if division == 0 else connected_components(links), "components")
    linked = classes.join(components, classes["number"] == components["id"]).select("a", "b", "first", "component")
    smallest = stored(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component-names")
    others = classes.join(components, classes["number"] == components["id"], "left_anti").select("a", "b", F.col("first").alias("component_id"))
    named = linked.join(smallest, "component").select("a", "b", "component_id").unionByName(others)
    return signed.join(stored(named, "named-sets"), ["a", "b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
