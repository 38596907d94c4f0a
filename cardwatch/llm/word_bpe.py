"""Token ids of a lower-casing word-level BPE vocabulary, for whole corpora.

The ``tokenizers`` library defines the ids but is slow on corpora full of
rare words, so texts of usual characters are merged by ``tiktoken``.  The
two choose merges differently: one joins listed pairs of tokens, the other
any neighbours that together spell a token.  For most tokens both ways are
the same; a text that comes out with one of the others, or holds unusual
characters, is left to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

_LETTERS = "a-z\xdf-\xf6\xf8-\xff"
_SPACE = r" \t\n\r\x0b\x0c"
_PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_SPACE}{_LETTERS}0-9]+"
_UNUSUAL = re.compile(rf"[^{_SPACE}\x21-\x7e\xc0-\xd6\xd8-\xf6\xf8-\xff–—‘’“”…]").search
_SUFFIX, _END = "</w>", "\0"  # what marks the end of a word in the vocabulary, and in the text to merge


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _bytes_by_symbol() -> dict[str, int]:
    """The character that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _ambiguous(pairs: list[tuple[str, str]]) -> set[str]:
    """Tokens that joining any neighbours which spell a token builds otherwise than the listed pairs do.

    What happens inside a token while it forms does not depend on the text
    around it, so it is enough to look at each token by itself.
    """
    rank = {a + b: i for i, (a, b) in enumerate(pairs)}
    listed, unsure = set(pairs), set()
    for token in rank:
        whole = token.removesuffix(_SUFFIX)
        parts = [*whole[:-1], whole[-1] + token[len(whole):]]
        while len(parts) > 1:
            order = [rank.get(a + b, len(rank)) for a, b in zip(parts, parts[1:])]
            at = order.index(min(order))
            if (parts[at], parts[at + 1]) not in listed:
                unsure.add(token)
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return unsure


class WordEncoder:
    """Ids of texts by a vocabulary file's content, without special tokens."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        model = json.loads(vocabulary)["model"]
        ids, symbols = model["vocab"], _bytes_by_symbol()
        pairs = [tuple(p.split(" ")) if isinstance(p, str) else tuple(p) for p in model["merges"]]

        def raw(token: str) -> bytes:
            whole = token.removesuffix(_SUFFIX)
            return bytes(symbols[s] for s in whole) + (_END.encode() if len(whole) < len(token) else b"")

        # Word ends join their byte first; then come the tokens in the order of the merges.
        ordered = [s + _SUFFIX for s in symbols] + [a + b for a, b in pairs] + list(symbols)
        self.ids = np.array([ids[t] for t in ordered], np.uint32)
        self.merger = tiktoken.Encoding("words", pat_str=rf"[^{_SPACE}\x00]+\x00", special_tokens={},
                                        mergeable_ranks={raw(t): i for i, t in enumerate(ordered)})
        unsure = _ambiguous(pairs)
        self.unsure = np.array([t in unsure for t in ordered]) if unsure else None

    def __reduce__(self):
        return WordEncoder, (self.vocabulary,)

    def exact(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every whole text."""
        plain = ["" if _UNUSUAL(t) else t.lower() for t in texts]
        marked = pc.replace_substring_regex(pa.array(plain, pa.large_string()), _PIECES, rf"\0{_END}").to_pylist()
        out = []
        for text, usual, words in zip(texts, plain, marked):
            found = np.array(self.merger.encode_ordinary(words), np.int64) if words else None
            if (text and not usual) or (found is not None and self.unsure is not None and self.unsure[found].any()):
                out.append(self.exact(text))
            else:
                out.append(self.ids[:0] if found is None else self.ids[found])
        return out
