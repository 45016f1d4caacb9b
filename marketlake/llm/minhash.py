"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once.  The top bits of the hash choose one of
128 bins and every bin keeps its smallest hash.  An empty bin borrows from a
full one that is picked by a random order of its own, the same for every
document, so that two documents borrow alike.  Only the lowest four bits of each
bin are stored, packed as hexadecimal text; the likeness of two fingerprints
corrects for bits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.text import bind, text_of, words

BIN_BITS = 7
BINS = 1 << BIN_BITS
SHINGLE = 5
LOW = 0xF


def shingle_hashes(text: Column, shingle: int = SHINGLE) -> Column:
    """A hash for every run of ``shingle`` words; a shorter text is one run, an empty one has none."""

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (shingle - 1), F.lit(1)))
        return F.when(F.size(hashes) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, shingle)))).otherwise(
            F.array().cast("array<bigint>")
        )

    return bind(F.transform(words(text), lambda w: F.xxhash64(w)), runs)


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The packed fingerprint: 128 hexadecimal digits, or an empty string for a text without words (or NULL)."""

    def minima(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(ordered, i - 1))))

    def filled(full: Column) -> Column:
        def borrow(b: Column) -> Column:
            def ranked(shift: Column) -> Column:
                # Bins that borrow the same hash keep other bits of it, or very short texts would agree by chance.
                low = lambda m: F.call_function("shiftright", m, shift).bitwiseAND(LOW)
                return F.array_min(F.transform(full, lambda m: F.xxhash64(_bin(m), b).bitwiseAND(~LOW).bitwiseOR(low(m))))

            chosen = bind((F.pmod(b, F.lit(13)) * 4).cast("int"), ranked)
            return F.shiftleft(b, 64 - BIN_BITS).bitwiseOR(chosen.bitwiseAND(LOW))

        bins = F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long"))
        empty = F.array_except(bins, F.transform(full, _bin))
        return F.sort_array(F.concat(full, F.transform(empty, borrow)))

    def packed(bins: Column) -> Column:
        return F.array_join(F.transform(bins, lambda m: F.substring(F.lit("0123456789abcdef"), m.bitwiseAND(LOW) + 1, F.lit(1))), "")

    hashes = shingle_hashes(text_of(text), shingle)
    return bind(
        F.sort_array(hashes), lambda s: F.when(F.size(s) == 0, "").otherwise(packed(bind(minima(s), filled)))
    )


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints.

    Two empty texts are alike (1), an empty and another one are not (0).
    """
    same = F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), lambda x: x)
    agreeing = F.size(same) / F.lit(float(BINS))
    chance = 1.0 / (LOW + 1)
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(
        F.greatest(F.lit(0.0), (agreeing - chance) / (1.0 - chance))
    )
