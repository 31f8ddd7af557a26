"""SentencePiece encoding and decoding through a table of distinct chunks.

A vocabulary whose pieces never hold a white-space marker after another character
cannot merge across the start of a marked word. Each distinct marked word is therefore
segmented once per task, and a text's ids are its words' ids joined by position. Words
repeat far more often than texts, so most of the work becomes table look-ups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrisk.llm.common import text_function

MARKER = "▁"
CHUNK = re.compile(" +[^ ]*")


def model_bytes(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The tokenizer model ``name`` in ``folder`` (by default the one in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def chunk_codec(model: bytes, table_size: int = 150_000) -> Callable[[str], tuple[bytes, str]]:
    """A function from a text to (packed ids, decoded text), equal to the library's own.

    The ids hold the begin and end ids and are packed as little-endian unsigned 32-bit
    integers. The table of distinct chunks starts anew beyond ``table_size`` entries,
    which bounds memory and changes no result.
    """
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(MARKER in sp.id_to_piece(i).lstrip(MARKER) for i in range(sp.get_piece_size())):
        raise ValueError("the vocabulary has pieces that cross white-space markers")
    pack = lambda ids: np.asarray(ids, "<u4").tobytes()
    begin, end, lone = pack([sp.bos_id()]), pack([sp.eos_id()]), sp.piece_to_id(MARKER)
    table: dict[str, tuple[bytes, str]] = {}

    def encode(text: str) -> tuple[bytes, str]:
        if not text:
            return begin + end, ""
        chunks = CHUNK.findall(" " + text.replace(MARKER, " "))
        if len(table) > table_size:
            table.clear()
        # The library puts one marker before each text it is given, so a chunk goes without its first.
        new = [c for c in set(chunks) if c not in table]
        coded = [ids if c != " " else [lone] for c, ids in zip(new, sp.encode([c[1:] for c in new], num_threads=1))]
        for chunk, ids, back in zip(new, coded, sp.decode(coded, num_threads=1) if new else ()):
            table[chunk] = pack(ids), " " + back
        found = [table[c] for c in chunks]
        return begin + b"".join([ids for ids, _ in found]) + end, "".join([t for _, t in found])[1:]

    return encode


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (string).

    Whole texts are encoded with begin and end ids, without sampling; NULL counts as
    empty and yields just those two ids. Columns of ``docs`` named like the new ones are
    replaced. Rows are mapped in place: nothing is shuffled, so repeated rows, ties and
    a hot source need no care, and a lost executor's texts are simply encoded again.
    """
    codec = text_function(lambda: chunk_codec(model), "ids binary, decoded string")
    kept = [c for c in docs.columns if c.lower() not in ("ids", "decoded")]
    coded = docs.select(*[F.col(f"`{c}`") for c in kept], codec(F.col(text)).alias("_coded"))
    return coded.select(*[F.col(f"`{c}`") for c in kept], "_coded.ids", "_coded.decoded")
