"""Byte-pair encoding and decoding of whole texts.

A pair of neighbouring bytes that no vocabulary token contains can never end up
inside one token, so a text can be cut there for certain. The fragments between
such cuts are encoded independently and their ids joined; being short and
frequent, most of them are looked up instead of encoded.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.fragments import FragmentEncoder, byte_letters
from postpulse.llm.shared import Shared

#: Fragments that a worker remembers. More would save little time: it shares its memory
#: with the JVM, which also holds the arrays of ids.
KEPT_FRAGMENTS = 250_000
_ASCII_SPACE = b"\t\n\x0b\x0c\r "
#: White space outside ASCII, whose last byte can also end a letter.
_WIDE_SPACE = [chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token, by id, added tokens included."""
    tokenizer, letters = json.loads(definition), byte_letters()
    known = {i: bytes(letters[c] for c in token) for token, i in tokenizer["model"]["vocab"].items()}
    known |= {x["id"]: x["content"].encode() for x in tokenizer["added_tokens"]}
    return [known.get(i, b"") for i in range(max(known, default=-1) + 1)]


class CertainCuts:
    """Finds the positions where a text can be cut without changing its ids.

    A cut needs a byte pair that no token contains, and must leave the splitting
    into words as it is: it follows an ASCII letter or digit, or parts any other
    visible character from ASCII white space. Runs of white space, which are
    split by looking ahead, stay whole.
    """

    def __init__(self, tokens: list[bytes]):
        joined = np.zeros((256, 256), bool)
        for token in tokens:
            pairs = np.frombuffer(token, np.uint8)
            joined[pairs[:-1], pairs[1:]] = True
        code = np.arange(256)
        alnum = np.isin(code, np.frombuffer(b"0123456789" + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)), np.uint8))
        space = np.isin(code, np.frombuffer(_ASCII_SPACE, np.uint8))
        visible = (code > 0x20) & (code != 0x7F)
        self.usual = (~joined & (alnum[:, None] | visible[:, None] & space[None, :])).ravel()
        self.narrow = (~joined & (alnum[:, None] | (visible & (code < 0x80))[:, None] & space[None, :])).ravel()
        self.wide = [c.encode() for c in _WIDE_SPACE]

    def __call__(self, text: bytes) -> list[bytes]:
        codes = np.frombuffer(text, np.uint8)
        pairs = codes[:-1].astype(np.uint16) << 8 | codes[1:]
        ascii_only = self.narrow if any(w in text for w in self.wide) else self.usual
        ends = (np.flatnonzero(ascii_only[pairs]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)], strict=True)]


def _encoder(definition: str) -> FragmentEncoder:
    return FragmentEncoder(definition, CertainCuts(token_bytes(definition)), KEPT_FRAGMENTS)


def encode(docs: DataFrame, definition: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the column ``into``, an array of the token ids of the whole ``text``.

    ``definition`` is the JSON of a byte-level BPE tokenizer. The ids equal those
    the tokenizers library gives for the text without added special tokens; a
    special token's own string in a text becomes that token. A null text counts
    as empty and gives an empty array. A column already called ``into`` is replaced.
    """
    encoder = Shared(docs.sparkSession, definition, _encoder)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        packed = list(encoder.get().encode(x.as_py() for x in texts))
        ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int64)
        flat = np.frombuffer(b"".join(packed), "<i4")
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))

    return docs.withColumn(into, ids(F.col(text).cast("binary")))


def decode(docs: DataFrame, definition: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the column ``into``, the text that the token ids in ``ids`` stand for.

    Special tokens appear as their strings, ids outside the vocabulary give
    nothing, and bytes that aren't UTF-8 give U+FFFD. Null ids count as none.
    """
    vocabulary = Shared(docs.sparkSession, definition, lambda d: pa.array([*token_bytes(d), b""], pa.large_binary()))

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        tokens = vocabulary.get()
        nothing = len(tokens) - 1
        out = []
        for x in lists:
            ids = pc.fill_null(x.values, nothing).to_numpy() if x.is_valid else np.zeros(0, np.int32)
            joined = tokens.take(pa.array(np.where((ids >= 0) & (ids < nothing), ids, nothing)))
            out.append(joined_bytes(joined).decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return docs.withColumn(into, texts(F.col(ids)))


def joined_bytes(tokens: pa.LargeBinaryArray) -> bytes:
    """All values of a freshly made array, joined."""
    _, offsets, data = tokens.buffers()
    return data.to_pybytes()[: int(np.frombuffer(offsets, np.int64)[len(tokens)])] if data else b""
