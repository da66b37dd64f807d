"""The vocabulary of a byte-level BPE tokenizer."""

from __future__ import annotations

import base64
import hashlib
import os
from dataclasses import dataclass
from pathlib import Path

import regex

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenizes text into independently encoded words: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes mapped to their ranks, which are also the token ids. All 256 single-byte tokens are required.

    As in standard tokenizers, a match of ``pattern`` must not contain a non-whitespace character followed by a space.
    """

    name: str
    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                f"{self.name} lacks single bytes, so it cannot encode every text"
            )
        if any(
            regex.search(r"\S ", word)
            for word in regex.findall(self.pattern, "a b  1 2 . , 's \n")
        ):
            raise ValueError(f"The pattern of {self.name} doesn't end words at spaces")

    @classmethod
    def read(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local file with a base64 token and its rank on each line, by default from ``$TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            rank_file.stem,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )

    @property
    def version(self) -> str:
        """The name plus a content hash, which keeps counts from a modified vocabulary separate."""
        content = repr((self.pattern, sorted(self.ranks.items())))
        return f"{self.name}@{hashlib.sha256(content.encode()).hexdigest()[:12]}"
