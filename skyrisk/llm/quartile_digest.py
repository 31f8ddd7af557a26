"""Document fingerprints by quartile buckets of hashed byte triplets.

Triplets from a sliding window of bytes are hashed into buckets. The digest keeps, for
each bucket, only the quartile its count falls in, together with the text's length on a
logarithmic scale. Small edits move few buckets by one quartile, so digests of similar
texts differ little; the difference score is bounded and maps to a likeness from 0 to 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 256
#: Pairs of distances that, with the window's first byte, make up its triplets.
TRIPLETS = ((1, 2), (1, 3), (2, 3))


def digest(text: str) -> str:
    """Hex of the length byte and two bits for each bucket; equal texts have equal digests.

    A text too short for a triplet, the empty text included, has every bucket in the
    lowest quartile, and only the length byte tells such texts apart.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    n = len(raw) - 3
    counts = np.zeros(BUCKETS, np.int64)
    for salt, (i, j) in enumerate(TRIPLETS):
        if n > 0:
            mixed = (raw[:n] | raw[i : i + n] << 8 | raw[j : j + n] << 16 | np.uint32(salt << 24)) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> 15
            counts += np.bincount((mixed * np.uint32(0x85EBCA77)) >> 24, minlength=BUCKETS)
    quartile = (counts[:, None] > np.quantile(counts, (0.25, 0.5, 0.75))).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = quartile[:, 0] | quartile[:, 1] << 2 | quartile[:, 2] << 4 | quartile[:, 3] << 6
    return bytes([min(255, round(12 * np.log2(len(raw) + 1)))]).hex() + packed.tobytes().hex()


def buckets(value: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(value[2:]), np.uint8)
    return np.stack([packed >> s & 3 for s in (0, 2, 4, 6)], 1).ravel().astype(np.int16)


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 as quartiles and lengths differ.

    Each bucket adds the square of its quartile steps. Unrelated buckets average 2.5, so
    the score is scaled to reach 0 there. Length adds up to a tenth.
    """
    steps = buckets(a) - buckets(b)
    apart = float((steps * steps).mean()) / 2.5
    length = min(abs(int(a[:2], 16) - int(b[:2], 16)) / 120, 1.0)
    return max(0.0, 1.0 - min(1.0, apart) - 0.1 * length)


def compare(ahead: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document with its edited text and its successor; see ``edit_report``."""
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    last = None  # slice, doc_id, text and digest of the document that still waits for its successor
    for batch in ahead:
        out = []
        for part, again, key, text in zip(*[c.to_pylist() if i < 3 else c for i, c in enumerate(batch.columns)]):
            text = text.as_py() or ""
            if last is None and again or last is not None and again and last[0] != part:
                continue
            own = digest(text)
            if last is not None and last[0] == part:
                _, before, whole, print_ = last
                half = len(whole) // 2
                edited = whole[: len(whole) - half] + text[:half]
                changed = digest(edited)
                out.append((before, len(whole), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), print_, changed, likeness(print_, changed), likeness(print_, own)))
            last = None if again else (part, key, text, own)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def edit_report(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """How far digests follow an edit, for every document and its whole text.

    The edited text is the document with its last half (rounded down, in code points)
    replaced by as much of the next document's start, in ascending ``doc_id``; after the
    last document comes the first. Returns ``doc_id``, ``n_chars``, ``edited`` (SHA-256 of
    the edited text), both digests, and the likeness of the document's digest to that of
    the edited text and of the next document.

    Documents are cut into slices of consecutive ids, and the first document of each
    slice is also sent to the slice before, so neighbours meet without one global sort.
    A NULL text counts as empty. Rows that repeat a ``doc_id`` are neighbours in order of
    their text, and rows without one come last.
    """
    spark: SparkSession = docs.sparkSession
    slices = slices or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = [i / slices for i in range(slices)]
    edges = rows.agg(F.percentile_approx("place", cuts, 10 * slices).alias("cuts"), F.min("place").alias("least")).first()
    starts = np.unique(np.array([*(edges["cuts"] or []), *([] if edges["least"] is None else [edges["least"]])], np.int64))
    count = max(1, len(starts))

    @F.arrow_udf("array<int>")
    def parts(place: pa.Array) -> pa.Array:
        """The slice of each row, and for a slice's first document also the slice before."""
        ids = place.to_numpy(zero_copy_only=False)
        at = np.searchsorted(starts, ids, side="right") - 1
        return pa.array([[i, -1 - (i - 1) % count] if first else [i] for i, first in zip(at.tolist(), (starts[at] == ids).tolist())], pa.list_(pa.int32()))

    dealt = rows.withColumn("to", F.explode(parts("place"))).select(
        F.when(F.col("to") < 0, -1 - F.col("to")).otherwise(F.col("to")).alias("part"), (F.col("to") < 0).alias("again"), "place", "doc_id", "text"
    )
    ordered = dealt.repartition("part").sortWithinPartitions("part", "again", "place", "text").select("part", "again", "doc_id", "text")
    return ordered.mapInArrow(compare, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
