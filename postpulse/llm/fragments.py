"""Token ids of texts, put together from fragments that a worker remembers.

Words repeat, so a worker encodes each distinct fragment once with the tokenizer
library and then looks it up. Its memory is bounded: texts are taken in groups,
the known fragments are forgotten when there are too many, and long ones are not
kept beyond their group.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

KEPT_FRAGMENTS = 700_000
KEPT_BYTES = 48
GROUP_BYTES = 2 << 20
_MARKS = b".,;:!?"


class FragmentEncoder:
    """Encodes texts with the tokenizer that ``definition`` (its JSON) describes.

    ``cut`` splits a text into fragments that the tokenizer treats independently
    of their neighbours, so that joining their ids gives the text's ids. Beyond ``kept``
    known fragments, it forgets them before the next group of texts.
    """

    def __init__(self, definition: str, cut: Callable[[bytes], list[bytes]], kept: int = KEPT_FRAGMENTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = cut
        self.kept = kept
        self.letters = {b: c for c, b in byte_letters().items()}  # what stands for each byte
        self.space = self.letters[0x20]
        self.lower_case = "Lowercase" in json.dumps(json.loads(definition)["normalizer"])
        self.known: dict[bytes, bytes] = {}
        self.words: dict[bytes, bytes] = {}  # runs of letters only: marks join no letter, but may join each other
        self.marks: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        group, size = [], 0
        for text in texts:
            group.append(self.cut(text) if text else [])
            size += len(text or b"")
            if size >= GROUP_BYTES:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[bytes]]) -> Iterator[bytes]:
        known = self.known
        if len(known) > self.kept:
            known.clear()
            self.words.clear()
        new = set().union(*group).difference(known)
        other = []
        for fragment in new:
            packed = self._encode_word(fragment)
            if packed is None:
                other.append(fragment)
            else:
                known[fragment] = packed
        known.update(zip(other, self._encode_any(other), strict=True))
        for fragments in group:
            yield b"".join(map(known.__getitem__, fragments))
        for fragment in new:
            if len(fragment) > KEPT_BYTES:
                del known[fragment]

    def _encode_any(self, fragments: list[bytes]) -> list[bytes]:
        texts = [f.decode("utf-8", "replace") for f in fragments]
        return [_packed(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_word(self, fragment: bytes) -> bytes | None:
        """Ids of a run of letters, with a space before or marks after it.

        Such a run is one word to the tokenizer, so its merge rules can be applied
        straight away; None stands for anything else. Letters from U+0300 on are
        left to the full tokenizer, as they can join with their neighbours.
        """
        word = fragment.rstrip(_MARKS)
        if (packed := self.words.get(word)) is None:
            text = word.decode("utf-8", "replace")
            if self.lower_case:
                text = text.lower()
            if not text.removeprefix(" ").isalpha() or not text.isascii() and max(text) >= "\u0300":
                return None
            if text.isascii():
                text = text.replace(" ", self.space)
            else:
                text = text.encode().decode("latin-1").translate(self.letters)
            packed = array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
            if len(word) <= KEPT_BYTES:
                self.words[word] = packed
        if len(word) == len(fragment):
            return packed
        marks = fragment[len(word):]
        if marks not in self.marks:
            if len(self.marks) > self.kept:
                self.marks.clear()
            self.marks[marks] = self._encode_any([marks])[0]
        return packed + self.marks[marks]


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: visible Latin-1 characters for themselves, the rest from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
