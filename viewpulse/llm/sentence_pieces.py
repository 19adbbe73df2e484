"""SentencePiece encoding that keeps track of the source text, and decoding.

Text is normalised first. A model's compiled character map is a trie of source sequences with their
replacements; at each place the longest sequence that matches is replaced, and everything else is copied.
Every normalised character remembers the byte of the source where it came from. The library splits the normalised
text, and each of its pieces is projected to the bytes of the original text that it stands for.

Models must have byte fallback; others are refused. Ids and spans equal those that the sentencepiece library gives
for the original text, without begin and end ids.

Defined results for odd input: NULL and empty text have no pieces and decode to empty text; every character of
a text is encoded, however long it is; NULL ids decode to NULL; repeated rows give equal results, an empty table
an empty one. Columns named like the results are replaced, all others pass through.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import sized_groups

WORD_START = "▁"  # stands for a space

UNKNOWN_TEXT = " ⁇ ".encode()  # what the unknown piece decodes to

# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class ModelError(ValueError):
    """A model file that can't be read, or of a kind that is not supported."""


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        kind = key & 7
        if kind == 0:
            value = number()
        elif kind == 2:
            size = number()
            value = message[at:at + size]
            at += size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            value = struct.unpack_from("<d" if kind == 1 else "<f", message, at)[0]
            at += size
        else:
            raise ModelError("not a SentencePiece model")
        yield key >> 3, value


class CharacterMap:
    """The compiled character map: longest source sequence at a place, and its replacement.

    The map starts with the size of a double-array trie over bytes; the trie's values are places in the
    zero-terminated replacements that follow it.
    """

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]
        first = bytes(b for b in range(256) if self.units and self._child(self._base(0, 0), b) is not None)
        self.possible = re.compile(b"[" + re.escape(first) + b"]") if first else None

    def _base(self, node: int, unit_at: int) -> int:
        unit = self.units[unit_at]
        return node ^ ((unit >> 10) << (8 if unit & 512 else 0))

    def _child(self, base: int, byte: int) -> int | None:
        at = base ^ byte
        return at if at < len(self.units) and self.units[at] & 0x800000FF == byte else None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """End of the longest sequence of the map that text has at start, and its replacement."""
        found, base = None, self._base(0, 0)
        for at in range(start, len(text)):
            node = self._child(base, text[at])
            if node is None:
                break
            base = self._base(node, node)
            if self.units[node] & 256:
                value = self.units[base] & 0x7FFFFFFF
                found = at + 1, self.replacements[value:self.replacements.index(b"\0", value)]
        return found


class Normaliser:
    """Normalised text and, for each of its characters and its end, the byte of the source it starts at."""

    def __init__(self, spec: bytes) -> None:
        values = dict(_fields(spec))
        self.map = CharacterMap(values.get(2, b""))
        self.dummy_prefix = bool(values.get(3, 1))
        self.single_spaces = bool(values.get(4, 1))
        self.mark_spaces = bool(values.get(5, 1))

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        source = text.encode("utf-8", "replace")
        normal, origin = self._replaced(source)
        raw = np.frombuffer(normal, np.uint8)
        first = np.flatnonzero((raw & 0xC0) != 0x80)
        origin, chars = np.append(origin[first], len(source)), normal.decode("utf-8")
        if self.single_spaces:
            space = raw[first] == 32
            kept = ~(space & np.append(True, space[:-1]))
            if kept.any() and space[np.flatnonzero(kept)[-1]]:  # the space before the end
                kept[np.flatnonzero(kept)[-1]] = False
            places = np.flatnonzero(kept)
            end = places[-1] + 1 if len(places) else 0
            origin = np.append(origin[places], origin[end])
            chars = "".join(itertools.compress(chars, kept.tolist()))
        if self.dummy_prefix and chars:
            origin, chars = np.append(origin[:1], origin), " " + chars
        return chars.replace(" ", WORD_START) if self.mark_spaces else chars, origin

    def _replaced(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """source with its sequences replaced, and the place in source behind every byte."""
        if self.map.possible is None:
            return source, np.arange(len(source))
        parts, origins, done = [], [], 0
        for match in self.map.possible.finditer(source):
            at = match.start()
            found = self.map.longest(source, at) if at >= done else None
            if found:
                end, replacement = found
                parts += source[done:at], replacement
                origins += np.arange(done, at), np.full(len(replacement), at)
                done = end
        parts.append(source[done:])
        origins.append(np.arange(done, len(source)))
        return b"".join(parts), np.concatenate(origins)


#: Normaliser settings that leave a text as it is: no map, no prefix, no change of spaces. Appended to a model
#: file, they take the place of its own.
AS_IS = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"


class PieceModel:
    """A model's normaliser, and its pieces for normalised text."""

    def __init__(self, model: bytes) -> None:
        parts: dict[int, list] = {1: [], 3: [b""]}
        for number, value in _fields(model):
            parts.setdefault(number, []).append(value)
        pieces = [{2: 0.0, 3: NORMAL} | dict(_fields(piece)) for piece in parts[1]]
        self.kinds = np.array([piece[3] for piece in pieces])
        if BYTE not in self.kinds:
            raise ModelError("only models with byte fallback are supported")
        self.normalise = Normaliser(parts[3][-1])
        self.split = sentencepiece.SentencePieceProcessor(model_proto=model + AS_IS).encode
        names = [piece[1].decode("utf-8") for piece in pieces]
        self.surfaces = [self._surface(name, kind) for name, kind in zip(names, self.kinds)]
        self.lengths = np.array([0 if kind == BYTE else len(name) for name, kind in zip(names, self.kinds)])
        # The byte that a piece stands for; 0 for all others.
        self.bytes = np.array([s[0] if kind == BYTE else 0 for s, kind in zip(self.surfaces, self.kinds)])

    @staticmethod
    def _surface(name: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(name[1:-1], 16)])
        return {CONTROL: b"", UNKNOWN: UNKNOWN_TEXT}.get(int(kind), name.replace(WORD_START, " ").encode("utf-8"))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text's pieces, and the first byte and the end of the source that each covers.

        Of the bytes of a character without a piece, the last one covers it.
        """
        normal, origin = self.normalise(text or "")
        ids = self.split(normal, return_type="numpy").astype(np.int32)
        inner = (self.bytes[ids] & 0xC0) == 0x80  # bytes within a character
        last = (self.kinds[ids] == BYTE) & ~np.append(inner[1:], False)
        edges = np.append(0, np.cumsum(self.lengths[ids] + last))
        places = origin[edges].astype(np.int32)
        return ids, places[:-1], places[1:]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids. Bytes that form no character become U+FFFD each."""
        ids = [i for i in np.asarray(ids).tolist() if self.kinds[i] != CONTROL]
        text = b"".join([self.surfaces[i] for i in ids])
        if ids and self.kinds[ids[0]] == NORMAL and text.startswith(b" ") and self.normalise.dummy_prefix:
            text = text[1:]
        return text.decode("utf-8", "each-byte")


_FIELDS = ["ids", "starts", "ends", "decoded"]


@functools.lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceModel:
    """The model, read once per Python worker."""
    codecs.register_error("each-byte", lambda error: ("�", error.start + 1))
    return PieceModel(model)


def read_model(path: str) -> bytes:
    """The content of a model file, checked to be of a supported kind."""
    with open(path, "rb") as file:
        model = file.read()
    _loaded(model)
    return model


def encode_text(text: Column, model: bytes) -> Column:
    """A struct of ids, starts, ends and decoded: the pieces of text, the bytes of its UTF-8 form that each covers, and
    the text that the ids stand for.

    One Python worker does both directions, and returns its results in parts of bounded size.
    """
    @F.arrow_udf("ids array<int>, starts array<int>, ends array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _loaded(model)
        for batch in batches:
            if not len(batch):
                yield pa.StructArray.from_arrays([*[pa.array([], pa.list_(pa.int32()))] * 3, pa.array([], pa.string())], _FIELDS)
            for texts in sized_groups((text.as_py() for text in batch), lambda text: len(text or "")):
                found = [pieces.encode(text) for text in texts]
                edges = np.cumsum([0, *(len(ids) for ids, _, _ in found)], dtype=np.int32)
                lists = [pa.ListArray.from_arrays(edges, np.concatenate(parts)) for parts in zip(*found)]
                decoded = pa.array([pieces.decode(ids) for ids, _, _ in found], pa.string())
                yield pa.StructArray.from_arrays([*lists, decoded], _FIELDS)

    return encode(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text that an array of ids stands for."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _loaded(model)
        for batch in batches:
            yield pa.array([pieces.decode(own.values.to_numpy()) if own.is_valid else None for own in batch], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """docs with ids, starts, ends and decoded: the pieces of each text, their bytes in it, and the ids' text."""
    encoded = docs.withColumn("_pieces", encode_text(F.col(text), read_model(model_file)))
    return encoded.withColumns({name: F.col("_pieces")[name] for name in _FIELDS}).drop("_pieces")
