"""Token ids of whole texts.

Byte-level vocabularies are encoded by tiktoken, whose ids are those of the
tokenizers library at a sixth of its time. So are lower-case vocabularies whose
words end in a mark of their own, each different word of a batch once.

Other vocabularies are encoded with a memory for the pieces that recur. The split patterns of the tokenizers end a token where a word meets white space
or a mark, so a text's ids are those of its words, each with the white space
before it, and of the marks between them. Most words of a corpus have been seen
before.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: Pieces that each Python worker remembers, some 200 bytes each.
REMEMBERED = 1_000_000
#: A word up to white space or a mark, marks up to white space, or else all up to white space.
_PIECES = re.compile(
    r"[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ \n.,;:!?]|\Z)|(?<=[A-Za-zÀ-ÖØ-öø-ÿ])[.,;:!?]+(?=[ \n]|\Z)|[ \n]*[^ \n]+|[ \n]+"
)
#: White space other than space and line feed can run on across pieces, so texts with it are encoded whole.
_OTHER_SPACE = re.compile(r"[^\S \n]|[\x85​﻿]")


class _TextEncoder:
    """An encoder of single texts."""

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        raise NotImplementedError

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a column; null counts as empty."""
        return [self.encode(text or "") for text in texts.to_pylist()]


class PieceEncoder(_TextEncoder):
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) + len(pieces) > REMEMBERED:
            self.known.clear()
        for piece, found in zip(pieces, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if _OTHER_SPACE.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = _PIECES.findall(text)
        try:
            return b"".join([self.known[p] for p in pieces])
        except KeyError:
            self._learn([p for p in dict.fromkeys(pieces) if p not in self.known])
        return b"".join([self.known[p] if p in self.known else self._single(p) for p in pieces])

    def _single(self, piece: str) -> bytes:
        self._learn([piece])
        return self.known[piece]


_BYTE_LEVEL_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
#: How byte-level tokenizers split a text before they merge its bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def byte_level_encoding(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoding of a byte-level file of the tokenizers library, without its special tokens, and the bytes of every id."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {token["content"] for token in saved["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(map(letters.__getitem__, t)): k for t, k in saved["model"]["vocab"].items() if t not in special}
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        by_id[k] = token
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}), by_id


class ByteLevelEncoder(_TextEncoder):
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.encoding, _ = byte_level_encoding(path)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The steps before the merges in a lower-case vocabulary with marked word ends.
_MARKED_WORDS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": _WORD_SPLIT}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}
_WORD_END = "</w>"
#: Characters that every Unicode version and library composes, lowers and classes alike.
_PLAIN = r"^[\t\n\r -~\x{A1}-\x{AC}\x{AE}-\x{12F}\x{131}-\x{148}\x{14A}-\x{17E}\x{2010}-\x{2027}\x{410}-\x{44F}\x{4E00}-\x{9FA5}]*$"


class MarkedWordEncoder(_TextEncoder):
    """Encodes each different word of a batch once.

    No word holds a space, so a space after each stands for the mark of its end.
    Texts with rare characters or special tokens go to the tokenizers library.
    """

    def __init__(self, path: str, saved: dict):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token["content"] for token in saved["added_tokens"]]
        letters = _byte_letters()
        ranks = {}
        for token, k in saved["model"]["vocab"].items():
            if token not in self.special:
                marked = token.endswith(_WORD_END)
                ranks[bytes(map(letters.__getitem__, token.removesuffix(_WORD_END))) + b" " * marked] = k
        self.last = np.zeros(max(ranks.values()) + 1, bool)
        self.last[[k for token, k in ranks.items() if len(token) > 1 and token.endswith(b" ")]] = True
        self.encoding = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _plain(self, texts: pa.Array) -> np.ndarray:
        plain = pc.match_substring_regex(texts, _PLAIN)
        for token in self.special:
            plain = pc.and_not(plain, pc.match_substring(texts, token))
        return plain.to_numpy(zero_copy_only=False)

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        plain = self._plain(texts)
        spaced = pc.replace_substring_regex(pc.utf8_lower(texts.filter(pa.array(plain))), r"[\t\n\r]", " ")
        words = pc.split_pattern(pc.replace_substring_regex(spaced, _WORD_SPLIT, r"\0 "), " ")
        coded = words.flatten().dictionary_encode()
        ids, sizes = self._words(coded.dictionary)
        at = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        starts = np.cumsum(sizes) - sizes
        found = ids[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes[at])]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
        quick = (found[a:b].tobytes() for a, b in zip(bounds, bounds[1:]))
        return [next(quick) if known else self.encode(text.as_py()) for known, text in zip(plain, texts)]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words one after the other, and how many each has; the empty word has none."""
        ids = self.encoding.encode_to_numpy("".join(f"{word} " for word in words.to_pylist() if word))
        sizes = np.zeros(len(words), np.int64)
        sizes[pc.binary_length(words).to_numpy() > 0] = np.diff(np.flatnonzero(self.last[ids]) + 1, prepend=0)
        return ids.astype("<u4"), sizes


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteLevelEncoder | MarkedWordEncoder | PieceEncoder:
    """The encoder of a tokenizer file; a Python worker builds it once."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    if saved["pre_tokenizer"] == _BYTE_LEVEL_SPLIT:
        return ByteLevelEncoder(path)
    marked = saved["model"].get("end_of_word_suffix") == _WORD_END and all(saved[k] == v for k, v in _MARKED_WORDS.items())
    return MarkedWordEncoder(path, saved) if marked else PieceEncoder(path)
