"""SentencePiece encoding and decoding of whole texts.

Byte-pair merging has one result for a text, and a list of pieces is that result
exactly if each two neighbours come out again when merged by themselves. So a text
is encoded without merging it as a whole: the longest piece that fits is tried at
each position; a piece that doesn't go with the one before gives way to a shorter
one, or the search steps back. Positions that turned out to be no boundary are
marked in a bitfield and not tried again.

Texts are cut at spaces and at characters that no piece contains, which no piece
can reach across; a worker looks up fragments that it has met before.
"""

from __future__ import annotations

import codecs
import re
from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.bpe import joined_bytes
from postpulse.llm.shared import Shared

SPACE = "▁"  # stands for a space in the vocabulary
KEPT_FRAGMENTS = 400_000
KEPT_CHARS = 32
KEPT_PAIRS = 800_000

codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class PieceVocabulary:
    """The pieces of a byte-pair model with byte fallback.

    ``model`` is the content of its file. Texts are taken as they are, so the model
    must not normalise them beyond the space it puts before each text.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        if p.encode("a  b ", out_type=str) and p.decode(p.encode("Å  ﬁ ")) != "Å  ﬁ ":
            raise ValueError("models that normalise texts are not supported")
        ids = range(p.get_piece_size())
        self.end = p.eos_id()
        self.control = frozenset(i for i in ids if p.is_control(i))
        self.bytes = {int(p.id_to_piece(i)[1:-1], 16): i for i in ids if p.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no piece for each byte")
        special = {*self.control, *self.bytes.values(), p.unk_id()}
        self.ids = {p.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}

    def surfaces(self) -> list[bytes]:
        """What each id stands for in a decoded text, as bytes."""
        out = [b""] * self.processor.get_piece_size()
        for piece, i in self.ids.items():
            out[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            out[i] = bytes([byte])
        out[self.processor.unk_id()] = self.processor.decode([self.processor.unk_id()]).encode()
        return out


class PieceEncoder:
    """Encodes texts as the model's own library does."""

    def __init__(self, model: bytes):
        self.vocabulary = PieceVocabulary(model)
        pieces = self.vocabulary.ids
        self.packed = {piece: array("i", [i]).tobytes() for piece, i in pieces.items()}
        for letter in set("".join(pieces)).difference(pieces):  # it can be part of pieces without being one
            self.packed[letter] = self._bytes_of(letter)
        self.matcher = ahocorasick.Automaton()
        for piece in self.packed:
            self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.most = max(map(len, self.packed))
        self.shorter = {
            piece: next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.packed), None) for piece in self.packed
        }
        # A piece holds a space only at its start, or nothing else.
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("models with pieces of several words are not supported")
        self.fragments = self._fragment_pattern("".join(pieces), {pair for piece in pieces for pair in pairwise(piece)}).findall
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}  # those known before, of which the frequent ones come back
        self.pairs: dict[tuple[str, str], bool] = {}

    @staticmethod
    def _fragment_pattern(letters: str, pairs: set[tuple[str, str]]) -> re.Pattern:
        """Cuts before each space that follows something else, around control characters
        that no piece contains, and between a plain letter and a mark if no piece has both."""
        marks = set("!\"#$%&()*+,-./:;<=>?@[]^_`{|}~") - {b for a, b in pairs if a.isascii() and a.isalpha()}
        mark = re.escape("".join(sorted(marks))) or "\0"
        alone = re.escape("".join(c for c in map(chr, range(0x20)) if c not in letters)) or "\0"
        return re.compile(f"[{alone}]| *[^ {alone}](?:[^ {alone}{mark}]|(?<![A-Za-z])[{mark}])*| +")

    def encode(self, text: str | None) -> bytes:
        """Ids of the text and the end id, as little-endian 32-bit integers."""
        end = array("i", [self.vocabulary.end]).tobytes()
        if not text:
            return end
        known, fragments = self.known, self.fragments(" " + text.replace(SPACE, " "))
        for fragment in set(fragments).difference(known):
            known[fragment] = self.before.get(fragment) or self._encode_fragment(fragment.replace(" ", SPACE))
        out = b"".join(map(known.__getitem__, fragments)) + end
        if len(known) > KEPT_FRAGMENTS:
            self.before, self.known = known, {}
        elif len(text) > KEPT_CHARS:
            for fragment in filter(lambda f: len(f) > KEPT_CHARS, fragments):
                known.pop(fragment, None)
        return out

    def _bytes_of(self, letter: str) -> bytes:
        return array("i", [self.vocabulary.bytes[b] for b in letter.encode()]).tobytes()

    def _encode_fragment(self, text: str) -> bytes:
        out, at = b"", 0
        while True:
            pieces = self.split(text, at)
            out += b"".join(map(self.packed.__getitem__, pieces))
            at += sum(map(len, pieces))
            if at == len(text):
                return out
            out += self._bytes_of(text[at])
            at += 1

    def split(self, text: str, begin: int = 0) -> list[str]:
        """The pieces of a text from ``begin`` on, up to the first character that isn't in the vocabulary."""
        longest, shorter, pairs, size = self.matcher.iter_long, self.shorter, self.pairs, len(text)
        found: list[str] = []
        failed = None
        at, before = begin, ""
        while at < size:
            stop = at + self.most
            last, piece = next(longest(text, at, stop if stop < size else size), (-2, ""))
            if last - len(piece) + 1 != at:
                break
            while True:
                fits = pairs.get((before, piece))
                if fits or fits is None and self.fits(before, piece):
                    stop = at + len(piece) - begin
                    if failed is None or not failed[stop >> 3] >> (stop & 7) & 1:
                        break
                piece = shorter[piece]
                while piece is None:  # no piece leads on from here
                    if not found:
                        raise ValueError("the model's merge order gives no consistent pieces")
                    failed = failed or bytearray((size - begin >> 3) + 1)
                    failed[at - begin >> 3] |= 1 << (at - begin & 7)
                    before = found.pop()
                    at -= len(before)
                    piece = shorter[before]
                    before = found[-1] if found else ""
            found.append(piece)
            at += len(piece)
            before = piece
        return found

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives these two pieces again."""
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) > KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = self.merge(left + right) == [x for x in pair if x]
        return known

    def merge(self, text: str) -> list[str]:
        """Merges neighbours in a short text, always those of the best piece, the
        first of equals, until none are left."""
        parts, score, none = list(text), self.vocabulary.scores.get, float("-inf")
        scores = [score(a + b, none) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], none)
        return parts


def encode(docs: DataFrame, model: bytes, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """Add the column ``into``, an array of the ids of the whole ``text`` and the end id.

    ``model`` is the content of a SentencePiece file of the byte-pair type with byte
    fallback. The ids equal those its library gives without sampling. A null or
    empty text has the end id only. A column already called ``into`` is replaced.
    """
    encoder = Shared(docs.sparkSession, model, PieceEncoder)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        packed = [encoder.get().encode(x.as_py()) for x in texts]
        ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int64)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return docs.withColumn(into, ids(F.col(text)))


class PieceDecoder:
    """Turns ids into text."""

    def __init__(self, model: bytes):
        vocabulary = PieceVocabulary(model)
        self.surfaces = pa.array([*vocabulary.surfaces(), b""], pa.large_binary())
        self.control = np.zeros(len(self.surfaces), bool)
        self.control[list(vocabulary.control)] = True
        self.spaced = {i for piece, i in vocabulary.ids.items() if piece.startswith(SPACE)}

    def decode(self, ids: np.ndarray) -> str:
        ids = ids[(ids >= 0) & (ids < len(self.surfaces) - 1)]
        control = self.control[ids]
        if control[:-1].any():  # bytes don't join across a control id
            texts = [self._text(part[~self.control[part]]) for part in np.split(ids, np.flatnonzero(control))]
            text = "".join(texts)
        else:
            text = self._text(ids)
        real = np.flatnonzero(~control[:64]) if not control[:64].all() else np.flatnonzero(~control)
        return text[1:] if len(real) and int(ids[real[0]]) in self.spaced else text

    def _text(self, ids: np.ndarray) -> str:
        return joined_bytes(self.surfaces.take(pa.array(ids))).decode("utf-8", "each-byte")


def decode(docs: DataFrame, model: bytes, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the column ``into``, the text that the ids in ``ids`` stand for, without the
    space before its first word.

    Control ids, null ids and those outside the vocabulary give nothing, and each byte
    that isn't UTF-8 gives U+FFFD. Null or no ids give an empty text. A column already
    called ``into`` is replaced.
    """
    decoder = Shared(docs.sparkSession, model, PieceDecoder)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int32)
        ids = (pc.fill_null(x.values, -1).to_numpy() if x.is_valid else none for x in lists)
        return pa.array([decoder.get().decode(x) for x in ids], pa.string())

    return docs.withColumn(into, texts(F.col(ids)))
