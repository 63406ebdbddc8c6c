"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file, along with its pre-tokenization rules."""

from __future__ import annotations

import json
import re
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matinee.llm.kernels.arrays import lengths_to_bounds
from matinee.llm.kernels.columns import unpack
from matinee.llm.kernels.pair_index import MergeRules

# Supported tokenizer pipeline steps, as serialized in the JSON file. None of them looks across a boundary from
# `find_chunk_bounds`, and at most they lowercase a `_PLAIN_WORD_PATTERN` match or strip its leading space.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPACE_DROPPING_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPACE_PRESERVING_PRETOKENIZERS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]

# An optional leading space followed by ASCII or Latin-1 letters.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CHAR = [
    (
        chr(256 + _UNPRINTABLE_BYTES.index(byte))
        if byte in _UNPRINTABLE_BYTES
        else chr(byte)
    )
    for byte in range(256)
]
_CODE_POINT_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(_BYTE_TO_CHAR)
}


class Vocabulary:
    """BPE lookup tables, loaded once and shipped to tasks. ``tokenizers`` is used only for its Unicode handling."""

    def __init__(self, path: str):
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        tokenizer = Tokenizer.from_str(spec_json)
        _validate_tokenizer_spec(spec)
        token_ids = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self.merges = MergeRules(
            [
                (token_ids[left], token_ids[right], token_ids[left + right])
                for left, right in pairs
            ]
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._drops_spaces = (
            _flatten_steps(spec["pre_tokenizer"]) == _SPACE_DROPPING_PRETOKENIZERS
        )
        self._lowers = {"type": "Lowercase"} in _flatten_steps(spec["normalizer"])
        self._inner_ids = np.array(
            [token_ids[character] for character in _BYTE_TO_CHAR], np.int32
        )
        self._final_ids = np.array(
            [token_ids[character + suffix] for character in _BYTE_TO_CHAR], np.int32
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")

        bytes_by_id = {
            id_: _token_to_bytes(token) if spec["decoder"] else token.encode()
            for token, id_ in token_ids.items()
        }
        bytes_by_id |= {id_: token.encode() for token, id_ in self._added.items()}
        self.spellings = pa.array(
            [bytes_by_id.get(id_) for id_ in range(max(bytes_by_id) + 1)], pa.binary()
        )
        self.separator = b"" if spec["decoder"] else b" "

    def spell_out(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize chunks, returning one token per byte, the word bounds, and each chunk's range of word indices."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = pc.utf8_ltrim(
            chunks.filter(is_plain), " " if self._drops_spaces else ""
        )
        plain_words = (
            pc.utf8_lower(plain_words) if self._lowers else plain_words
        ).cast(pa.binary())
        split_chunks = [
            self._words(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        other_words = [word for words in split_chunks for word in words]
        added_tokens = {
            index: word
            for index, word in enumerate(other_words, len(plain_words))
            if isinstance(word, int)
        }
        other_bytes = pa.array(
            [b"?" if isinstance(word, int) else word for word in other_words],
            pa.binary(),
        )

        data, bounds = unpack(pa.concat_arrays([plain_words, other_bytes]))
        tokens = self._inner_ids[data]
        tokens[bounds[1:] - 1] = self._final_ids[data[bounds[1:] - 1]]
        tokens[bounds[list(added_tokens)]] = list(added_tokens.values())
        word_offsets = lengths_to_bounds(
            [1] * len(plain_words) + list(map(len, split_chunks))
        )
        positions = np.where(
            is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
        )
        return tokens, bounds, word_offsets[[positions - 1, positions]]

    def _words(self, chunk: str) -> list[bytes | int]:
        """Split a chunk into words. Added tokens, such as the end-of-text token, are returned as their ids."""
        words: list[bytes | int] = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                words.append(self._added[part])
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


def find_chunk_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the bounds of chunks that can be encoded independently and repeat far more often than whole texts.

    A chunk ends at the end of its text, before a space with a visible ASCII character on either side, before and after
    a line break with one on both sides, and between an ASCII letter and a following period or comma.
    """
    is_visible = data - ord("!") < 94
    is_letter = (data | 32) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    line_breaks = 1 + np.flatnonzero(
        (data[1:-1] == ord("\n")) & is_visible[:-2] & is_visible[2:]
    )
    is_boundary[line_breaks] = is_boundary[line_breaks + 1] = is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _flatten_steps(step: dict[str, Any] | None) -> list[dict[str, Any]]:
    return (
        []
        if step is None
        else step.get("normalizers") or step.get("pretokenizers") or [step]
    )


def _validate_tokenizer_spec(spec: dict[str, Any]) -> None:
    model = spec["model"]
    pretokenizers = _flatten_steps(spec["pre_tokenizer"])
    normalizers = _flatten_steps(spec["normalizer"])
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "model": model["type"] != "BPE" or any(map(model.get, model_options)),
        "pre-tokenizer": pretokenizers
        not in (_SPACE_DROPPING_PRETOKENIZERS, _SPACE_PRESERVING_PRETOKENIZERS),
        "normalizer": any(
            pretokenizers == _SPACE_PRESERVING_PRETOKENIZERS
            or step not in _SUPPORTED_NORMALIZERS
            for step in normalizers
        ),
        "decoder": any(
            step["type"] != "ByteLevel" for step in _flatten_steps(spec["decoder"])
        ),
        "added tokens": any(
            re.search(r"[\s.,]", t["content"]) or any(map(t.get, token_flags))
            for t in spec["added_tokens"]
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"unsupported in this tokenizer: {', '.join(component for component in unsupported if unsupported[component])}"
        )
