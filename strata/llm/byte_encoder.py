"""Exact and fast encoding with a byte-level tokenizer file of the ``tokenizers`` library.

The merges run in ``tiktoken``, which takes a fraction of the time for the same ids. It gets the vocabulary of the
tokenizer file itself.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: How a byte-level tokenizer splits texts.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranks(tokenizer_file: str) -> dict[bytes, int]:
    """Each token's bytes and id. Ids must follow the order in which the tokenizer merges."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = json.load(file)
    vocabulary, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
    merged = [vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in merges]
    if merged != sorted(merged) or sorted(ByteLevel.alphabet()) != sorted(filter(lambda t: vocabulary[t] < 256, vocabulary)):
        raise ValueError(f"{tokenizer_file} is no byte-level tokenizer with ids in the order of its merges")
    pieces = ByteLevel(add_prefix_space=False, use_regex=False)
    as_bytes = {pieces.pre_tokenize_str(char)[0][0]: char.encode() for char in map(chr, range(128))}
    # The other bytes stand for themselves where they can be printed, and for the next free characters where not.
    printed = {*range(0xA1, 0xAD), *range(0xAE, 0x100)}
    as_bytes |= {chr(byte): bytes([byte]) for byte in printed}
    spare = [char for char in sorted(ByteLevel.alphabet()) if char not in as_bytes]
    as_bytes |= dict(zip(spare, (bytes([byte]) for byte in range(128, 256) if byte not in printed), strict=True))
    special = {token["content"] for token in tokenizer["added_tokens"]}
    return {b"".join(map(as_bytes.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}


class ByteEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.has_special = re.compile(special or r"(?!)").search
        self.ordinary = tiktoken.Encoding("ordinary", pat_str=SPLITS, mergeable_ranks=_ranks(tokenizer_file), special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian 32-bit integers; a null text counts as empty."""
        text = text or ""
        if self.has_special(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.ordinary.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_file: str) -> ByteEncoder:
    """One encoder per worker process and file."""
    return ByteEncoder(tokenizer_file)
