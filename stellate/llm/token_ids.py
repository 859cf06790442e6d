"""Token ids of whole texts, with each distinct piece of text encoded once.

Invented and natural text repeats its words, and the tokenizer never joins
characters across white space or between an ASCII letter and ASCII
punctuation.  A block is therefore cut at those places, only pieces that the
worker has not met before go through the tokenizers library, and the ids of a
text are put together from its pieces.  A text in which the cuts could matter (a
special token's marks, combining or non-Latin characters) is encoded whole.  So is every
text if the tokenizer normalises or splits in another way.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from stellate.llm.texts import ranges

_SPACE, _LETTER, _DIGIT, _SIGN, _QUOTE = range(5)
_MOST_PIECES = 400_000
_MOST_IDS = 4_000_000

# The settings of a tokenizer under which texts may be cut.
_NORMALIZERS = [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def may_be_cut(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer lower-cases texts and splits them at white space, digits and signs."""
    rules = json.loads(tokenizer.to_str())
    splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (rules["normalizer"] or {}).get("normalizers") == _NORMALIZERS and rules["model"]["type"] == "BPE"
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["pattern"] == {"Regex": _SPLIT} and splits[0]["behavior"] == "Removed" and splits[0]["invert"]
        and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"])


def _classes() -> np.ndarray:
    kind = np.full(256, _SIGN, np.uint8)
    kind[0x80:] = _LETTER
    for b in range(128):
        if chr(b).isalpha():
            kind[b] = _LETTER
        elif chr(b).isdigit():
            kind[b] = _DIGIT
    kind[[9, 10, 11, 12, 13, 32]] = _SPACE
    kind[ord("'")] = _QUOTE
    return kind


class TextEncoder:
    """Encodes blocks of texts; fast for a tokenizer whose texts ``may_be_cut``.

    ``end_id`` follows every text.  With ``plain``, a special token's name in a
    text is ordinary text.
    """

    def __init__(self, path: str, end_id: int, plain: bool = False) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.cuts = may_be_cut(self.tokenizer)
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.end_id = end_id
        self.kind = _classes()
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = array("I", [self.end_id])
        self.starts = array("q", [0, 1])

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before; each takes the next slot."""
        tokenize, ids, starts = self.model.tokenize, self.ids, self.starts
        for slot, piece in enumerate(pieces, len(starts) - 1):
            if not self.cuts:
                ids.extend(self.tokenizer.encode(piece, add_special_tokens=False).ids)
            elif piece.isascii() and piece.isalpha():
                ids.extend([token.id for token in tokenize(piece)])
            elif piece.isalpha() and piece.islower() and max(piece) < "ɐ":
                ids.extend([token.id for token in tokenize(self.as_bytes(piece)[0][0])])
            else:
                ids.extend(self.tokenizer.encode(piece, add_special_tokens=False).ids)
            self.slots[piece] = slot
            starts.append(len(ids))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower-cased bytes and the places where pieces begin."""
        if not self.cuts:
            return data, np.unique(offsets[:-1][offsets[:-1] < len(data)])
        kind = self.kind[data]
        cut = np.ones(len(data), bool)
        a, b = kind[:-1], kind[1:]
        cut[1:] = ((a != b) | (b == _DIGIT)) & (a != _QUOTE) & (b != _QUOTE)
        low = self.lower[data]
        # Beyond Latin letters (lead bytes C3 to C9, without the signs at C3 97 and C3 B7), or "<|".
        # The letter at C4 B0 becomes two characters in lower case, the second a combining one.
        odd = (data > 0xC9) | (data == 0xC2)
        odd[:-1] |= (data[:-1] == 0x3C) & (data[1:] == 0x7C)
        odd[:-1] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
        odd[:-1] |= (data[:-1] == 0xC4) & (data[1:] == 0xB0)
        for i in np.unique(np.searchsorted(offsets, np.flatnonzero(odd), "right") - 1):
            cut[offsets[i]:offsets[i + 1]] = False
            low[offsets[i]:offsets[i + 1]] = data[offsets[i]:offsets[i + 1]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return low, np.flatnonzero(cut)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts of a block, and where each text's ids begin (one more entry: the end)."""
        if len(self.slots) > _MOST_PIECES or len(self.ids) > _MOST_IDS:
            self._forget()
        slots, firsts = np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        if len(data):
            low, begins = self._cuts(data, offsets)
            places = np.append(begins, len(data))
            pieces = pa.Array.from_buffers(
                pa.large_string(), len(begins), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(low)]
            ).dictionary_encode()
            distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            self._learn([p for p in distinct if p not in self.slots])
            known = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
            slots = known[pieces.indices.to_numpy()]
            firsts = np.searchsorted(begins, offsets)
        slots = np.insert(slots, firsts[1:], 0)  # slot 0 holds the end id
        starts, ids = np.array(self.starts), np.array(self.ids, np.uint32)
        lengths = (starts[1:] - starts[:-1])[slots]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return ids[ranges(starts[slots], lengths)], ends[firsts + np.arange(len(firsts))]


@lru_cache(2)
def encoder(path: str, end_id: int, plain: bool = False) -> TextEncoder:
    """The worker's encoder for a tokenizer file; its pieces serve later tasks too."""
    return TextEncoder(path, end_id, plain)
