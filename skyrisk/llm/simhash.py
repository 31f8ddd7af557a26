"""SimHash fingerprints and the groups they form within a maximum bit distance.

Candidate search by deletion-variant signatures. A 64-bit fingerprint is cut into three
segments; two fingerprints that differ in at most four bits differ in at most one bit of
some segment. Each fingerprint is therefore indexed under every segment with one bit
blanked out, equal keys are brought together, and the whole distance is then checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrisk.llm.common import stored, text_function
from skyrisk.llm.components import connected_components

SEGMENTS = ((0, 21), (21, 42), (42, 64))
#: With three segments, up to this distance one of them differs in at most one bit.
MOST_BITS = 5


def fingerprinter(shingle: int = 4) -> Callable[[str], tuple[int]]:
    """A function from a text to its fingerprint as a signed 64-bit integer."""

    def fingerprint(text: str) -> tuple[int]:
        words = text.encode("utf-8", "replace").lower().split()
        if not words:
            return (0,)
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        width = min(shingle, len(words))
        starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts, ends[width - 1 :].tolist())), np.uint64, len(starts))
        counts = np.zeros(64, np.int64)
        for part in range(0, len(hashes), 65536):
            octets = hashes[part : part + 65536].view(np.uint8).reshape(-1, 8)
            counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
        bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
        return (int(bits.view(np.int64)[0]),)

    return fingerprint


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``fp``: one fingerprint for each whole text.

    A-Z are lower-cased, words are runs without ASCII white space, and each shingle of
    ``shingle`` words, repeats included, votes with its XXH64. A shorter text is one
    shingle; a text without words, or NULL, has fingerprint zero.
    """
    return docs.select(key, text_function(lambda: fingerprinter(shingle), "fp long")(text)["fp"].alias("fp"))


def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under its 64 keys: bit number and that bit's segment without the bit."""
    for batch in batches:
        fps = batch.column(0).to_numpy()
        for start in range(0, len(fps), 4096):
            own = fps[start : start + 4096]
            keys = []
            for low, high in SEGMENTS:
                segment = (own.view(np.uint64) >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
                for bit in range(high - low):
                    keys.append((segment & ~np.uint64(1 << bit)).astype(np.int64) | (low + bit) << 22)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys), pa.int32()), pa.array(np.tile(own, 64))], ["key", "fp"])


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed value it would count the absolute value's bits


def forest(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join exactly the fingerprints connected within ``distance`` bits.

    Each found fingerprint is compared with those not yet reached only, so a dense group
    costs about one pass over it and yields fewer links than members.
    """
    links, rest = [], np.unique(fps)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        root = int(reached[0])
        while reached and len(rest):
            near = differing_bits(rest, reached.pop()) <= distance
            if near.any():
                links += [(root, int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def linker(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds links among rows of equal key; expects each task's rows sorted by key."""

    def within(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        a, b = [], []
        # Most keys hold two to eight fingerprints: compare all of those at once, by how far apart they stand.
        small = np.repeat(sizes <= 8, sizes)
        for apart in range(1, 8):
            i = np.flatnonzero((keys[apart:] == keys[:-apart]) & small[apart:])
            i = i[differing_bits(fps[i], fps[i + apart]) <= distance]
            a.append(fps[i])
            b.append(fps[i + apart])
        for k in np.flatnonzero(sizes > 8):
            links = np.array(forest(fps[starts[k] : starts[k] + sizes[k]], distance), np.int64).reshape(-1, 2)
            a.append(links[:, 0])
            b.append(links[:, 1])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_keys, open_fps = [], []
        for batch in batches:
            keys, fps = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if last or (open_keys and open_keys[-1][-1] != keys[-1]):
                yield within(np.concatenate([*open_keys, keys[:last]]), np.concatenate([*open_fps, fps[:last]]))
                open_keys, open_fps = [], []
            open_keys.append(keys[last:])
            open_fps.append(fps[last:])
        if open_keys:
            yield within(np.concatenate(open_keys), np.concatenate(open_fps))

    return link


def near_groups(prints: DataFrame, distance: int = 4, key: str = "doc_id") -> DataFrame:
    """``key``, ``fp`` and ``component_id``, the smallest key reachable over near fingerprints.

    Documents of equal fingerprint are one node, so copies add nothing to the search,
    and a hot key of the index yields a spanning forest, never all its pairs. A NULL key
    is never a ``component_id``; a group of NULL keys only has NULL. Repeated rows are
    returned as often as they came.
    """
    if not 0 <= distance <= MOST_BITS:
        raise ValueError(f"the index finds distances from 0 to {MOST_BITS}")
    first = prints.groupBy("fp").agg(F.min(key).alias("first"))
    indexed = first.select("fp").mapInArrow(variants, "key int, fp long").repartition("key").sortWithinPartitions("key")
    groups = connected_components(indexed.mapInArrow(linker(distance), "a long, b long"))
    joined = first.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    least = stored(joined.groupBy("component").agg(F.min("first").alias("component_id")), "components")
    return prints.join(joined.join(least, "component").select("fp", "component_id"), "fp").select(key, "fp", "component_id")


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document, from its whole text."""
    return near_groups(stored(fingerprints(docs, shingle), "fingerprints"), distance)


def keep_one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the smallest ``doc_id``.

    Of rows that repeat this ``doc_id`` one stays, the first by its text. Rows without a
    ``doc_id`` cannot be told apart and all stay. Columns and their types are unchanged.
    """
    groups = simhash_groups(docs.select("doc_id", "text"), shingle, distance)
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    order = Window.partitionBy("doc_id").orderBy("text")
    place = "_place_in_group"
    found = docs.filter("doc_id is not null").join(kept, "doc_id", "left_semi").withColumn(place, F.row_number().over(order))
    return found.filter(F.col(place) == 1).drop(place).select(*docs.columns).union(docs.filter("doc_id is null"))
