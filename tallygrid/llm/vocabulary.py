"""Load byte-level BPE vocabularies from public tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

# GPT-2 pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which are also the token ids, and the pattern that splits text into pre-tokens.

    The pattern must match at every position and must not use lookbehind.
    """

    ranks: dict[bytes, int]
    pattern: str = GPT2_PATTERN

    @classmethod
    def from_ranks_file(
        cls, path: str | Path, pattern: str = GPT2_PATTERN
    ) -> Vocabulary:
        """Load a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_tokenizer_file(cls, path: str | Path) -> Vocabulary:
        """Load a plain byte-level BPE saved by the ``tokenizers`` library, excluding its special tokens."""
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        if (
            tokenizer["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE that takes its text unchanged"
            )
        merged_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(f"the ids of {path} are not in the order of its merges")
        special_ids = {token["id"] for token in tokenizer["added_tokens"]}
        byte_decoder = _unicode_to_bytes()
        tokens = (
            (bytes(map(byte_decoder.get, token)), rank)
            for token, rank in model["vocab"].items()
            if rank not in special_ids
        )
        return cls(dict(tokens))

    def tokens(self) -> list[bytes]:
        """Return the token bytes indexed by id, with empty bytes for unused ids."""
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tokens


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def _unicode_to_bytes() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }
