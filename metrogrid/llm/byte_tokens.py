"""Token ids of a byte-level BPE vocabulary, from the JSON file that describes it."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts may hold runs that the split by pattern can't take.
_LONG = 200_000


def byte_of_character() -> dict[str, int]:
    """The byte that each character of the vocabulary's entries stands for:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """``ids`` of texts, as the ``tokenizers`` library gives them.

    The vocabulary's merges are in the order of its ids, so ``tiktoken`` finds the
    same ids several times faster.  Very long texts, and texts with the string of
    a special token unless ``plain`` takes it as ordinary text, go the other way.
    """

    def __init__(self, spec: str, plain: bool = False):
        self.spec, self.plain = spec, plain
        content = json.loads(spec)
        added = {t["content"] for t in content["added_tokens"]}
        self.special = [] if plain else sorted(added)
        of = byte_of_character()
        self.pieces = {i: bytes(map(of.__getitem__, k))
                       for k, i in content["model"]["vocab"].items() if k not in added}
        self.fast = tiktoken.Encoding("bytes", pat_str=_PATTERN, special_tokens={}, mergeable_ranks={
            v: i for i, v in self.pieces.items()})

    @cached_property
    def slow(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.spec)
        tokenizer.encode_special_tokens = self.plain
        return tokenizer

    def ids(self, text: str) -> list[int]:
        if len(text) > _LONG or any(s in text for s in self.special):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def byte_tokenizer(spec: str, plain: bool = False) -> ByteTokenizer:
    """One for each Python worker, kept between its tasks."""
    return ByteTokenizer(spec, plain)
