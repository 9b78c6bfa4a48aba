"""Encode text as token ids using a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The byte-level pre-tokenization regex, and the bytes that map to themselves in a byte-level vocabulary.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# A byte-level token never spans the boundary between a word and the following space.
TOKEN_BOUNDARY_PATTERN = re.compile(r"(?<=\S) ")
PART_CHARS = 1 << 16
LONG_RUN_CHARS = 1_000


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``. Executors don't need the file.

    Plain byte-level BPE vocabularies use ``tiktoken``, which returns the same ids about seven times faster. Chunks
    with very long words (slow in ``tiktoken``) or whitespace runs (which make it fail) fall back to ``tokenizers``.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text, without truncation."""
        if self._ranked is None:
            return self._encode_generally(text)
        encoded_chunks = (
            (
                self._encode_generally(chunk)
                if _has_long_run(chunk)
                else self._ranked.encode_to_numpy(chunk, allowed_special="all")
            )
            for chunk in _split_at_token_boundaries(text)
        )
        return np.concatenate(list(encoded_chunks))

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids,
            dtype=TOKEN_ID_DTYPE,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding | None:
        definition = json.loads(self.definition)
        if not _is_ranked_byte_bpe(definition):
            return None
        non_printable_bytes = [
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        ]
        codepoint_to_byte = {
            0x100 + i: byte for i, byte in enumerate(non_printable_bytes)
        }
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        vocabulary = definition["model"]["vocab"].items()
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary
            if token not in added_tokens
        }
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )


def _is_ranked_byte_bpe(definition: dict) -> bool:
    """Return whether a tokenizer is byte-level BPE with no extra options and token ids in merge order."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    if (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
        model.get("type"),
    ) != ("ByteLevel", True, "BPE"):
        return False
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer["add_prefix_space"],
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in definition["added_tokens"]
            for name in ("lstrip", "rstrip", "single_word")
        ),
        *(" " in token["content"] for token in definition["added_tokens"]),
    ]
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    return not any(unsupported_options) and merge_ids == list(
        range(256, 256 + len(merge_ids))
    )


def _split_at_token_boundaries(text: str) -> Iterator[str]:
    """Split a long text into chunks to bound tokenizer memory, without changing the resulting token ids."""
    start = 0
    while boundary := TOKEN_BOUNDARY_PATTERN.search(text, start + PART_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _has_long_run(text: str) -> bool:
    windows = (
        text[start : start + LONG_RUN_CHARS]
        for start in range(0, len(text) - LONG_RUN_CHARS, LONG_RUN_CHARS)
    )
    return any(" " not in window or window.isspace() for window in windows)
