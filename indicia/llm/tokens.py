"""Token ids of many texts at once, with the byte span of every token.

The vocabulary's split pattern never joins the end of a word with the white space after it.  A text is
therefore encoded piece by piece (white space and the word that follows), and each distinct piece
only once.  The ids equal those of the whole text encoded in one go.
"""

from __future__ import annotations

import base64
import functools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from indicia.llm.words import span_hashes, words_of

_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space beyond ASCII: it may end a word here, and then belongs with the blanks that follow.
_WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_SLOT_BITS = 21


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the byte-level BPE in the folder TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


@functools.lru_cache(maxsize=1)
def encoder_for(vocabulary: bytes) -> TokenEncoder:
    """The encoder of a Python worker, kept from task to task with the pieces it knows."""
    return TokenEncoder(vocabulary)


class TokenEncoder:
    """Encodes texts with a vocabulary of byte sequences, one line each: base64 text, a space, the id.

    end_of_text: the first free id.  lengths: bytes of each id's token.
    """

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._encoding = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = max(ranks.values()) + 1
        self.lengths = np.zeros(self.end_of_text + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        """Known pieces: a slot holds one piece's fingerprint and number; piece i has the tokens
        _flat[_begin[i]:_begin[i + 1]]."""
        self._keys = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
        self._numbers = np.zeros(1 << _SLOT_BITS, dtype=np.int64)
        self._flat = np.empty(0, dtype=np.int32)
        self._begin = np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): the tokens of text i are ids[first[i]:first[i + 1]]; null counts as empty."""
        texts = texts.fill_null("")
        w = words_of(texts)
        cuts = np.sort(np.concatenate([w.bounds, w.ends]), kind="stable")
        cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
        starts, ends = cuts[:-1], cuts[1:]
        number = self._number(w.data, starts, ends)
        n = np.diff(self._begin)[number]
        total = np.concatenate([[0], np.cumsum(n)])
        ids = self._flat[np.arange(total[-1]) + np.repeat(self._begin[number] - total[:-1], n)]
        first = total[np.searchsorted(starts, w.bounds)]
        wide = np.flatnonzero(pc.match_substring_regex(texts, _WIDE_SPACE).to_numpy(zero_copy_only=False))
        if len(wide):
            parts = np.split(ids, first[1:-1])
            for i in wide:
                parts[i] = np.array(self._encoding.encode_ordinary(texts[int(i)].as_py()), dtype=np.int32)
            ids, first = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return ids, first

    def _number(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each piece; pieces not met before are encoded."""
        if len(self._begin) > 1 << _SLOT_BITS:
            self._forget()
        hashes = span_hashes(data, starts, ends)
        slot = hashes >> np.uint64(64 - _SLOT_BITS)
        number = self._numbers[slot]
        new = np.flatnonzero((self._keys[slot] != hashes) | (len(self._begin) == 1))
        if len(new):
            keys, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            spans = zip(starts[new[at]].tolist(), ends[new[at]].tolist())
            whole = data.tobytes()
            tokens = [self._encoding.encode_ordinary(whole[a:b].decode()) for a, b in spans]
            added = len(self._begin) - 1 + np.arange(len(keys))
            sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
            self._flat = np.concatenate([self._flat, np.array([x for t in tokens for x in t], dtype=np.int32)])
            self._begin = np.concatenate([self._begin, self._begin[-1] + np.cumsum(sizes)])
            self._keys[keys >> np.uint64(64 - _SLOT_BITS)] = keys
            self._numbers[keys >> np.uint64(64 - _SLOT_BITS)] = added
            number[new] = added[which]
        return number
