"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them, at several times its speed.

A byte-pair vocabulary in the order of its merges is all that ``tiktoken`` needs, which merges
faster.  Vocabularies whose pieces mark the end of a word fit as well: words are written
with a space after each, and the space stands for the mark.

Both libraries agree on characters whose class, case and normal form no version of Unicode has
changed.  Texts with any other character, or with the string of a special token, go to ``tokenizers``.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How byte-level models cut a text before merging.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for models with word ends, which drop white space and take digits one by one.
WORD_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
WORD_END = "</w>"
#: Latin letters, punctuation, kana and common ideographs; any other character counts as unusual.
UNUSUAL = (
    r"[^\t\n\r -~\x{a1}-\x{12f}\x{131}-\x{24f}\x{2010}-\x{2027}\x{2030}-\x{205e}\x{3001}-\x{3029}"
    r"\x{3041}-\x{3096}\x{30a1}-\x{30ff}\x{4e00}-\x{9fa5}\x{ff01}-\x{ff9f}]"
)
#: Byte-level vocabularies spell bytes that aren't visible Latin-1 characters with characters from 256 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(256 + n): b for n, b in enumerate(_HIDDEN)}
#: Characters whose words are separated at a time.
STRETCH = 1 << 20

SPACE, LETTER, NUMBER, OTHER = range(4)


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of every character that isn't unusual."""
    kinds = np.full(1 << 16, OTHER, np.uint8)
    for code in range(1 << 16):
        kinds[code] = {"L": LETTER, "N": NUMBER, "Z": SPACE}.get(unicodedata.category(chr(code))[0], OTHER)
    kinds[[ord(c) for c in "\t\n\r"]] = SPACE
    return kinds


def separate_words(text: str) -> str:
    """The pieces that :data:`WORD_LEVEL` finds in a text of usual characters, each with a space after it."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = _kinds()[codes]
    first = np.ones(len(codes) + 1, bool)  # of a piece, or of white space
    first[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    # An apostrophe that begins a piece takes these endings with it.
    mark = np.flatnonzero((codes[:-1] == ord("'")) & first[:-2] & (kind[1:] == LETTER))
    next_, after = codes[mark + 1], np.append(codes, 0)[mark + 2]
    short = np.isin(next_, [ord(c) for c in "stmd"])
    long = np.zeros(len(mark), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (next_ == ord(a)) & (after == ord(b))
    for at, length in ((mark[short], 2), (mark[long], 3)):
        first[at + 1] = False
        first[at + length] = True
    seen = kind != SPACE
    size = seen.astype(np.int64) + (first[1:] & seen)
    place = np.cumsum(size) - size
    words = np.full(int(size.sum()), ord(" "), np.uint32)
    words[place[seen]] = codes[seen]
    return words.tobytes().decode("utf-32-le")


def _stretches(text: str):
    """Parts of a long text that end at a space."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + STRETCH) + 1 or len(text)
        yield text[start:end]
        start = end


class TextEncoder:
    """Encodes with the tokenizer described by ``spec``, the text of its file; adds no tokens."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        settings = json.loads(spec)
        model, before = settings["model"], settings["pre_tokenizer"] or {}
        special = {token["content"] for token in settings["added_tokens"]}
        self.apart = "|".join([UNUSUAL, *("".join(f"\\x{{{ord(c):x}}}" for c in s) for s in special if s)])
        steps = before.get("pretokenizers", [])
        self.word_ends = model.get("end_of_word_suffix") == WORD_END and any(
            step.get("pattern", {}).get("Regex") == WORD_LEVEL for step in steps
        )
        byte_level = before.get("type") == "ByteLevel" and before.get("use_regex") and not settings["normalizer"]
        self.fast = None
        if self.word_ends or byte_level and not model.get("end_of_word_suffix"):
            ranks = {}
            for token, rank in model["vocab"].items():
                if token not in special:
                    bare = token.removesuffix(WORD_END) if self.word_ends else token
                    ranks[bytes(BYTE_OF[c] for c in bare) + b" " * (bare != token)] = rank
            pattern = "[^ ]+ " if self.word_ends else BYTE_LEVEL
            self.fast = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _fast_ids(self, text: str) -> np.ndarray:
        if not self.word_ends:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        parts = [self.fast.encode_to_numpy(separate_words(part), disallowed_special=()) for part in _stretches(text)]
        return np.concatenate(parts) if len(parts) != 1 else parts[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of every text; a null text counts as an empty one."""
        texts = pc.fill_null(texts, "")
        apart = np.asarray(pc.match_substring_regex(texts, self.apart)) | (self.fast is None)
        ids = [np.zeros(0, np.uint32)] * len(texts)
        rest = np.flatnonzero(apart)
        encoded = self.tokenizer.encode_batch_fast(texts.take(pa.array(rest)).to_pylist(), add_special_tokens=False)
        for at, found in zip(rest, encoded):
            ids[at] = np.array(found.ids, np.uint32)
        lower = pc.utf8_lower(texts) if self.word_ends else texts
        for at in np.flatnonzero(~apart & (np.asarray(pc.binary_length(texts)) > 0)):
            ids[at] = self._fast_ids(lower[int(at)].as_py())
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(x) for x in ids], np.int64)


@functools.lru_cache(maxsize=1)
def encoder(spec: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file's text; kept between tasks."""
    return TextEncoder(spec)
