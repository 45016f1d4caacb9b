"""Finding benchmark items that documents repeat.

A document is cut into windows as long as an item wherever one of the item's
five-word shingles occurs in it.  Windows and items get 64-bit SimHash
fingerprints of their words.  Fingerprints are compared by twelve blocks: two
that differ in at most eleven bits agree on one block at least, so no pair
within that distance is missed.  Those pairs are then checked exactly, by the
weight of the shingles that they share.

Where a document quotes most of an item and then goes on differently, the
fingerprints can differ in more bits.  A window is therefore also checked
against the items whose shingles it was cut for, at any distance, unless the
whole document has too few of an item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import bind, free_name, stored, text_of

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 11
# A benchmark with more shingles than this is joined instead of being sent to every executor.
MAX_SENT_SHINGLES = 1_000_000


# Scripts that put no spaces between words: each of their characters is a word.  In order: Thai and Lao,
# Burmese, Khmer, Japanese syllables, and Chinese characters in four ranges.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
BETWEEN = r"[^\p{L}\p{N}]+"


def _word_hashes(text: Column) -> Column:
    """Hashes of the words, which are runs of letters and digits in any case."""

    def split(lower: Column) -> Column:
        # Looking around each character is slow, so only texts with such scripts are split that way.
        return F.when(lower.rlike(UNSPACED), F.split(lower, rf"{BETWEEN}|(?<={UNSPACED})|(?={UNSPACED})")).otherwise(F.split(lower, BETWEEN))

    return F.transform(F.array_remove(bind(F.lower(text), split), ""), lambda w: F.xxhash64(w))


def _shingles(hashes: Column) -> Column:
    """Shingle hashes in order; none for fewer than five words."""

    def all_of(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - SHINGLE)
        shingles = F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(SHINGLE))))
        return F.when(F.size(h) >= SHINGLE, shingles).otherwise(F.array().cast("array<bigint>"))

    return bind(hashes, all_of)


def simhash(hashes: Column) -> Column:
    """A bit is set where it is set in more than half of the word hashes."""

    def voted(h: Column) -> Column:
        def vote(bit: Column) -> Column:
            ones = F.size(F.filter(h, lambda x: F.getbit(x, bit) == 1))
            return F.when(ones * 2 > F.size(h), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))

        return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), vote), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

    return bind(hashes, voted)


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into one block more than the radius: [{block, value}]."""
    edges = [round(64 * i / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(
        *(
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1).alias("value"),
            )
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
        )
    )


def _shared_weight(one: Column, other: Column) -> Column:
    """Shared weight of two lists of shingles over that of the heavier; a shingle weighs as often as it occurs."""

    def times(x: Column, where: Column) -> Column:
        return F.size(F.filter(where, lambda y: y == x))

    shared = F.aggregate(
        F.array_intersect(one, other), F.lit(0), lambda total, x: total + F.least(times(x, one), times(x, other))
    )
    return shared / F.greatest(F.size(one), F.size(other))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """The items that a document repeats: (doc_id, item_id, position, n_words, distance, similarity).

    One row per document and item, for the best window: its first word
    (from 0), its length, the differing fingerprint bits and the share of
    shingle weight.  Case and punctuation do not matter.  Items of fewer than
    five words are too short to tell from ordinary text and match nothing, as do
    NULL and empty texts.
    """
    items = stored(
        benchmark.select(F.col(item).alias("item_id"), _word_hashes(text_of("text")).alias("words"))
        .filter(F.size("words") >= SHINGLE)
        .select(
            F.monotonically_increasing_id().alias("number"),
            "item_id",
            "words",
            F.size("words").alias("n_words"),
            _shingles(F.col("words")).alias("shingles"),
        ),
        "benchmark-items",
    )
    anchors = stored(items.select("number", "n_words", F.posexplode("shingles").alias("offset", "shingle")), "benchmark-shingles")
    sent = F.broadcast(anchors) if anchors.count() <= MAX_SENT_SHINGLES else anchors

    hashed = docs.select(F.col(key).alias("doc_id"), _word_hashes(text_of(text)).alias("words"))
    met = (
        hashed.select("doc_id", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
        .join(sent, "shingle")
        .groupBy("doc_id", "number", "n_words")
        .agg(
            F.collect_set(F.greatest(F.col("at") - F.col("offset"), F.lit(0))).alias("positions"),
            F.size(F.collect_set("at")).alias("shared"),
        )
    )
    # No window shares more of an item than the whole document does.
    enough = F.col("shared") / (F.col("n_words") - SHINGLE + 1) >= similarity
    starts = (
        met.select("doc_id", "n_words", F.when(enough, F.col("number")).alias("number"), F.explode("positions").alias("position"))
        .groupBy("doc_id", "position", "n_words")
        .agg(F.collect_set("number").alias("numbers"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("position", "n_words", "numbers")).alias("starts"))
    )
    windows = hashed.join(starts, "doc_id").select("doc_id", "words", F.explode("starts").alias("s"))
    windows = windows.select(
        "doc_id", "s.position", "s.n_words", "s.numbers", F.slice("words", F.col("s.position") + 1, F.col("s.n_words")).alias("words")
    )
    windows = stored(windows.withColumn("fingerprint", simhash(F.col("words"))), "item-sized-windows")

    marked = items.withColumn("fingerprint", simhash(F.col("words")))
    left = windows.select("*", F.inline(_blocks(F.col("fingerprint"))))
    right = marked.select(
        "item_id", "n_words", "shingles", F.col("fingerprint").alias("item_fingerprint"), F.inline(_blocks(F.col("fingerprint")))
    )
    differing = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    pair = ["doc_id", "item_id", "position", "n_words", "words", "shingles", F.bit_count(differing).alias("distance")]
    near = left.join(right, ["n_words", "block", "value"]).select(*pair).filter(F.col("distance") <= RADIUS)
    quoted = marked.select("number", "item_id", "shingles", F.col("fingerprint").alias("item_fingerprint"))
    far = windows.withColumn("number", F.explode("numbers")).join(quoted, "number").select(*pair).filter(F.col("distance") > RADIUS)
    checked = near.unionByName(far).withColumn("similarity", _shared_weight(_shingles(F.col("words")), F.col("shingles"))).filter(
        F.col("similarity") >= similarity
    )
    best = F.max_by(F.struct("position", "n_words", "distance", "similarity"), F.struct("similarity", -F.col("position")))
    return checked.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item; all columns stay."""
    found = free_name(docs, "_doc")
    matches = benchmark_matches(docs, benchmark, key, text).select(F.col("doc_id").alias(found)).distinct()
    return docs.join(matches, docs[key] == matches[found], "left_anti")
