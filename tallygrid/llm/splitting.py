"""Split text into pre-tokens consistently with tiktoken's Unicode tables.

The ``regex`` module may support a newer Unicode version. It would then treat a newly added letter as part
of a word, whereas tiktoken sees an unassigned code point and ends the word, so the token ids would differ.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import regex
import tiktoken

# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED = chr(0xFFFF)


def pre_tokenise(pattern: regex.Pattern, text: str) -> list[str]:
    """Split ``text`` into the matches of ``pattern``, which must cover the entire text."""
    masked = mask_unknown_characters(text)
    pre_tokens = pattern.findall(masked)
    if masked == text:
        return pre_tokens
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, pre_tokens), initial=0))
    ]


def mask_unknown_characters(text: str) -> str:
    """Replace each character missing from tiktoken's Unicode tables with an unassigned code point."""
    return text if text.isascii() else _build_masker()(text)


@cache
def _build_masker() -> Callable[[str], str]:
    code_points = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    assigned = regex.sub(r"\p{Cn}+", "", code_points)
    # An encoding with only single-byte tokens round-trips whatever its pattern matches and drops the rest.
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=single_bytes, special_tokens={}
    )
    unknown_chars = set(probe.decode(probe.encode_ordinary(assigned)))
    # A character class with many ranges outside the BMP is slow to search, so match all supplementary planes.
    bmp_chars = "".join(
        sorted(character for character in unknown_chars if character < _UNASSIGNED)
    )
    candidate_pattern = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")
    return partial(
        candidate_pattern.sub,
        lambda match: _UNASSIGNED if match[0] in unknown_chars else match[0],
    )
