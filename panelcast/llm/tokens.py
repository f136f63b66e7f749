"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
import string
import struct
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panelcast.llm.word_cache import WordCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are serialized as packed little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Tokenizer pipeline that lowercases, drops whitespace and splits letters from punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_SPLIT_PATTERN},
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

# Punctuation that never merges with a preceding letter, and letters the pipeline maps individually.
_PUNCTUATION = '!"#$%&()*+,./:;?-'
_PLAIN_WORD_PATTERN = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+)([{_PUNCTUATION}]*)")

Encoder = Callable[[pa.BinaryArray], list[bytes]]


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise FileNotFoundError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(directory) / name


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\|\w+\|>", t["content"]) for t in definition["added_tokens"]
        )
    )


def _lowercase_if_safe(text: bytes) -> bytes:
    """Lowercase ASCII letters, unless that could form a special token or change NFC composition."""
    return text if b"\xcc" in text or b"\xcd" in text or b"<|" in text else text.lower()


def _build_wordwise_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that produces the same ids as ``tokenizer``, several times faster.

    Frequent words are cached. On a cache miss, a plain word is passed directly to the tokenizer's
    model, bypassing the offset-tracking steps, which cost more than the model itself.
    """
    letters = filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(ord("џ") + 1)))
    byte_level_map = {
        ord(x): tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in letters
    }
    tokenize = tokenizer.model.tokenize
    boundary_table = np.zeros((256, 256), bool)
    boundary_table[:, list(string.whitespace.encode())] = True
    boundary_table[
        np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))
    ] = True

    def encode_word(raw_word: bytes) -> bytes:
        word = raw_word.lstrip()
        if word.isalpha() and word.islower():
            return _pack_ids([token.id for token in tokenize(word.decode())])
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not plain_match:
            return _encode_full_text(tokenizer, word)
        stem, punctuation = plain_match.groups()
        if punctuation or not stem.islower():
            return cache[f" {stem.lower()}".encode()] + cache[punctuation.encode()]
        return _pack_ids(
            [token.id for token in tokenize(stem.translate(byte_level_map))]
        )

    cache = WordCache(encode_word)
    return lambda texts: cache.encode(
        list(map(_lowercase_if_safe, texts.to_pylist())), boundary_table
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the encoder, built once per Python worker so that its tasks share the word cache."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_wordwise(json.loads(definition)):
        return _build_wordwise_encoder(tokenizer)
    return lambda texts: [
        _encode_full_text(tokenizer, text) for text in texts.to_pylist()
    ]


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and its end-of-document token id.

    The definition is serialized with the tasks, so executors do not need a copy of the file.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, path: str | Path, end_id: int) -> "Encoding":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def __reduce__(self):
        return type(self), (self.definition, self.end_id)

    @cached_property
    def _encode_texts(self) -> Encoder:
        return _get_encoder(self.definition)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Encode each UTF-8 text and append ``end_id``. No other special tokens are added."""
        packed_end_id = _pack_ids([self.end_id])
        return [ids + packed_end_id for ids in self._encode_texts(texts)]
