"""Document fingerprints by one-permutation MinHash, in DataFrame functions alone.

Every run of five words is hashed once.  The hash's highest bits name a bin and each bin keeps
its least hash.  An empty bin borrows from a full one that it picks at random; equal sets pick alike
(optimal densification).  A fingerprint packs the four lowest bits of each bin, one hexadecimal digit a bin;
they are drawn by bin, so that a hash in many bins does not match another one in all of them at once.
Different values share their low bits by chance in one of 16 cases, which ``likeness`` corrects for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_BITS = 8
BINS = 1 << BIN_BITS
_PROBES = 12
_REST = 64 - BIN_BITS
_LOW = (1 << _REST) - 1


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", words: int = 5) -> DataFrame:
    """Adds the fingerprint of column ``text`` as a string of 256 hexadecimal digits.

    Equal texts have equal fingerprints.  A text of fewer words is one run of all it has; null counts as empty.
    """
    # The last possible value of each bin stands for "empty" and sorts behind all its hashes.
    ends = f"transform(sequence({-BINS // 2}, {BINS // 2 - 1}), b -> shiftleft(CAST(b AS BIGINT), {_REST}) + {_LOW}L)"
    probes = ", ".join(f"get(__bins, pmod(hash(i, {probe}), {BINS}))" for probe in range(_PROBES))
    behind = ", ".join(f"get(__hashed, i + {n})" for n in range(words))
    steps = {
        "__words": rf"filter(split(coalesce(`{text}`, ''), '[\\x20\\x09-\\x0D]+'), w -> w != '')",
        "__hashed": "if(size(__words) > 0, transform(__words, w -> xxhash64(w)), array(0L))",
        "__hashes": f"transform(slice(__hashed, 1, greatest(size(__hashed) - {words - 1}, 1)), (h, i) -> xxhash64({behind}))",
        "__sorted": f"sort_array(concat(__hashes, {ends}))",
        "__least": f"filter(__sorted, (h, i) -> i = 0 OR shiftright(h, {_REST}) != shiftright(get(__sorted, i - 1), {_REST}))",
        "__bins": f"transform(__least, h -> if(h & {_LOW}L = {_LOW}L, NULL, h))",
        "__full": "filter(__bins, h -> h IS NOT NULL)",
        "__drawn": f"transform(__bins, (h, i) -> coalesce(h, {probes}, "
        f"array_min(transform(__full, f -> struct(xxhash64(i, shiftright(f, {_REST})) AS turn, f AS h))).h))",
    }
    out = docs.drop(name)
    kept = out.columns
    for step, expression in steps.items():
        out = out.withColumn(step, F.expr(expression))
    return out.select(*(f"`{c}`" for c in kept), F.expr("lower(array_join(transform(__drawn, (h, i) -> hex(xxhash64(h, i) & 15)), ''))").alias(name))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimates the Jaccard similarity of two texts' word runs from their fingerprints; 0 to 1."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda x: x)) / F.lit(float(BINS))
    return F.greatest(F.lit(0.0), (same - 1 / 16) / (1 - 1 / 16))
