"""The prefix trie of conversations, found by hashing blocks of turns before single turns.

Each conversation is cut into blocks of a fixed number of turns. A block is known by the
digests of the whole conversation up to its start and up to its end, so equal digests mean
equal prefixes. Conversations are grouped by these blocks first: all copies of a block,
however many, become one row. Single turns are compared only below a start from which
different blocks go on, to find the turn at which they part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrisk.llm.common import WORD, stored

BLOCK_TURNS = 4
ROOT = b""
BLOCK_SCHEMA = "conv_id bigint, depth bigint, start binary, end binary, last boolean, paths array<binary>, words array<bigint>"
SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(), "depth": pa.int64(), "start": pa.binary(), "end": pa.binary(), "last": pa.bool_(),
        "paths": pa.list_(pa.binary()), "words": pa.list_(pa.int64()),
    }
)


def turn_keys(turns: DataFrame) -> DataFrame:
    """Per row of ``conv_id``, ``turn``, ``role`` and ``text``: a digest of role and text, and the text's words.

    A NULL role or text counts as empty. Digests are all the trie needs, so texts are never shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.char_length(role), role, text), 256), 1, 32))
    return turns.select("conv_id", "turn", digest.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))


def turn_blocks(keys: DataFrame) -> DataFrame:
    """The blocks of every conversation, with the prefix digest after each of their turns.

    A conversation without turns has one empty block. ``last`` marks the block it ends with.
    """
    turn = F.when(F.col("key").isNotNull(), F.struct("turn", "key", "words"))
    whole = keys.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, keys, words in zip(*(c.to_pylist() for c in batch.columns)):
                path = ROOT
                for first in range(0, max(len(keys), 1), BLOCK_TURNS):
                    start, paths = path, []
                    for key in keys[first : first + BLOCK_TURNS]:
                        path = sha256(path + key).digest()[:16]
                        paths.append(path)
                    rows.append((conv, first, start, path, first + BLOCK_TURNS >= len(keys), paths, words[first : first + BLOCK_TURNS]))
            yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, r)) for r in rows], SCHEMA)

    return whole.select("conv_id", "turns.key", "turns.words").mapInArrow(cut, BLOCK_SCHEMA)


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """One row per distinct prefix: ``path``, its ``parent`` path, ``depth``, smallest member, members, words of its last turn."""
    of_block = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "paths", "words")]]
    distinct = stored(blocks.filter(F.size("paths") > 0).groupBy("start", "end").agg(*of_block), "turn-blocks")
    going_on = distinct.groupBy("start").agg((F.count("*") > 1).alias("parts"))
    turn = F.posexplode(F.arrays_zip("paths", "words", F.concat(F.array("start"), F.slice("paths", 1, BLOCK_TURNS - 1)).alias("parents")))
    turns = distinct.join(going_on, "start").select("conv_id", "n_convs", "depth", "parts", turn.alias("i", "turn")).select(
        F.col("turn.paths").alias("path"), F.col("turn.parents").alias("parent"), (F.col("depth") + F.col("i") + 1).alias("depth"),
        "conv_id", "n_convs", F.col("turn.words").alias("words"), "parts",
    ).filter("path is not null")
    parted = turns.filter("parts").groupBy("path", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    root = blocks.filter("depth = 0").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("path"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("bigint").alias("words"),
    )
    return root.unionByName(turns.filter("not parts").drop("parts")).unionByName(parted)


def ending_ids(blocks: DataFrame) -> DataFrame:
    """Per path at which conversations end: the SHA-256 of their ids, ascending, joined by commas.

    The ids pass through one after another; none of a large group of copies are held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids = None, None
        for batch in batches:
            paths, found = [], []
            for path, conv in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()):
                if path != at:
                    if ids is not None:
                        paths.append(at), found.append(ids.hexdigest())
                    at, ids = path, sha256(str(conv).encode())
                else:
                    ids.update(b",%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.binary()), pa.array(found, pa.string())], ["path", "ends_sha256"])
        if ids is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.binary()), pa.array([ids.hexdigest()])], ["path", "ends_sha256"])

    ends = blocks.filter("last").select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    return ends.mapInArrow(digest, "path binary, ends_sha256 string")


def subtree_sums(nodes: DataFrame, sums: list[str], depth: int) -> DataFrame:
    """``path`` with each of ``sums`` added up over the node's whole subtree.

    In each step every node passes what it has gathered to the ancestor twice as far up as
    in the step before, so the number of steps is logarithmic in the trie's ``depth``.
    """
    state = nodes.select("path", F.col("parent").alias("up"), *sums)
    reach = 1
    while reach <= depth:
        sent = state.filter("up is not null").groupBy("up").agg(*[F.sum(c).alias(f"_{c}") for c in sums]).withColumnRenamed("up", "path")
        gathered = state.join(sent, "path", "left").select("path", "up", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums])
        further = state.select(F.col("path").alias("up"), F.col("up").alias("_further"))
        state = stored(gathered.join(further, "up", "left").select("path", F.col("_further").alias("up"), *sums), "subtree-sums")
        reach *= 2
    return state.select("path", *sums)


def prefix_trie(keys: DataFrame) -> DataFrame:
    """Every distinct prefix of the conversations in ``keys`` (see ``turn_keys``), the empty one included.

    Turns follow each other by ``turn``, NULL first, then ``key``. A row with a NULL ``key``
    only says that its conversation exists, which matters for one without turns. Rows without a
    ``conv_id`` are ignored, and no conversations give an empty result. ``saved_tokens`` are the
    words that need not be processed again if each shared prefix of the subtree is processed once.
    """
    blocks = stored(turn_blocks(keys), "conversation-blocks")
    nodes = stored(trie_nodes(blocks), "trie-nodes")
    children = nodes.filter("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "path")
    own = stored(
        nodes.join(children, "path", "left").fillna(0, ["n_children"]).withColumns(
            {"n_leaves": (F.col("n_children") == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
        ),
        "trie-nodes",
    )
    deepest = own.agg(F.max("depth")).first()[0] or 0
    below = subtree_sums(own, ["n_leaves", "saved_tokens"], deepest)
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = own.drop("n_leaves", "saved_tokens").join(below, "path").join(ending_ids(blocks), "path", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
