"""Token ids by a saved tokenizer, working out each distinct word once.

Corpora repeat their words, so a text is cut at white space, which this kind of
tokenizer never merges across, and only words not met before are encoded.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Characters with Unicode's White_Space property.
_SPACE = "\\t-\\r\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# A word; white space has no tokens.
WORD = f"[^{_SPACE}]+"

# Control characters at which Arrow's split cuts although they are no white space.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")

# Steps of a normalizer that does no more than lower-case ASCII words.
_LOWERING = [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"},
]

# Words whose ids a task remembers before it starts afresh.
REMEMBERED = 800_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    encoder = ByteLevel(add_prefix_space=False, use_regex=False)
    # Every byte that UTF-8 can hold occurs in one of these characters.
    letters: dict[int, str] = {}
    for code in (*range(0x800), *range(0x800, 0xD800, 0x40), *range(0xE000, 0x110000, 0x1000)):
        raw = chr(code).encode()
        if not letters.keys() >= set(raw):
            letters.update(zip(raw, encoder.pre_tokenize_str(chr(code))[0][0]))
    return letters


class WordTokenizer:
    """A ``tokenizers`` byte-level BPE that drops white space, with a memory of words.

    The saved tokenizer's own normalizer, split pattern and model are applied one
    after the other to new words only, which spares the library's bookkeeping of
    offsets.  New words are normalized and split together, as a call for each
    would take longer than its work.  Strings of special tokens count as ordinary text.
    """

    def __init__(self, saved: str):
        self.tokenizer = Tokenizer.from_str(saved)
        self.tokenizer.encode_special_tokens = True
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.model = self.tokenizer.model
        settings = json.loads(saved)
        self.lowers = settings["normalizer"].get("normalizers") == _LOWERING
        steps = settings["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        # The pieces of words with a space between them, and those spaces.
        self.pieces = regex.compile(f"{pattern}| ").findall
        self.letters = _byte_letters()
        self.words = re.compile(WORD).findall
        self.known: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {" ": b""}

    def _split(self, texts: list[str]) -> pa.ListArray:
        if any(c in t for t in texts for c in _SEPARATORS):
            return pa.array([self.words(t) for t in texts], pa.list_(pa.string()))
        return pc.utf8_split_whitespace(pa.array(texts, pa.string()))

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _normal(self, words: list[str]) -> list[str]:
        rest = [w for w in words if not (self.lowers and w.isascii())]
        normal = iter(self.normalize(" ".join(rest)).split(" "))
        return [w.lower() if self.lowers and w.isascii() else next(normal) for w in words]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        plain, texts = [], []
        for word, normal in zip(words, self._normal(words), strict=True):
            if normal.isprintable():
                plain.append(word)
                texts.append(normal)
            else:
                # Whether an unassigned character is a letter depends on a library's Unicode version.
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                self.known[word] = array("I", ids).tobytes()
        # A space ends each word.
        pieces = self.pieces(" ".join([*texts, ""]))
        for piece in set(pieces) - self.known_pieces.keys():
            self.known_pieces[piece] = self._piece(piece)
        ids = [self.known_pieces[p] for p in pieces]
        stops = list(accumulate(map(len, ids)))
        ends = [stop for piece, stop in zip(pieces, stops) if piece == " "]
        packed = b"".join(ids)
        self.known.update((w, packed[a:b]) for w, a, b in zip(plain, [0, *ends], ends, strict=False))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.known_pieces = {" ": b""}
        words = self._split(texts)
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        # Ids of the distinct words one after the other, from which each text takes its own.
        ids = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        at = found.indices.to_numpy()
        lengths = sizes[at]
        stops = np.concatenate(([0], np.cumsum(lengths)))
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - stops[:-1], lengths) + np.arange(stops[-1])
        packed = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        bounds = (4 * stops[words.offsets.to_numpy()]).tolist()
        return [packed[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(saved: str) -> WordTokenizer:
    """The tokenizer of this process; it keeps its memory from task to task."""
    return WordTokenizer(saved)
