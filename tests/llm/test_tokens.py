"""Tests that the fast encoder matches the reference tokenizer and that its cache is bounded."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm.jobs import WORD_VOCABULARY, word_encoding
from panelcast.llm.tokens import TOKENIZER_DIR_ENV_VAR, Encoding, vocabulary_path
from panelcast.llm.word_cache import WordCache
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids


def encode_texts(encoding: Encoding, texts: list[str | None]) -> list[list[int]]:
    batch = pa.array([text or "" for text in texts], pa.binary())
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoding.encode(batch)]


@pytest.fixture(scope="module")
def both():
    encoding = word_encoding(end_id=7)
    return encoding, Tokenizer.from_str(encoding.definition)


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_matches_reference_tokenizer_on_edge_cases(name):
    encoding = Encoding.load(vocabulary_path(name), end_id=7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"J{c}b {c}. a{c} a.{c}" for c in map(chr, range(0x3000))),
    ]
    expected = [[*ids, 7] for ids in reference_token_ids(texts, name)]
    assert encode_texts(encoding, texts) == expected


@settings(max_examples=500, deadline=None)
@given(
    text=st.text(
        st.sampled_from("aAsStJÉßЁяΣ'.,!<|>-1 \ń̌") | st.characters(codec="utf-8")
    )
)
def test_matches_reference_tokenizer_on_arbitrary_text(both, text):
    encoding, tokenizer = both
    assert (
        encode_texts(encoding, [text])[0][:-1]
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_cache_is_bounded_and_retains_earliest_entries():
    cache = WordCache(str.upper, size=10)
    assert [cache[f"w{n}"] for n in range(100)] == [f"W{n}" for n in range(100)]
    assert cache["x" * 1000] == "X" * 1000
    assert len(cache) <= 10 and "w0" in cache and "x" * 1000 not in cache


def test_unset_tokenizer_dir_error_mentions_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(FileNotFoundError, match=TOKENIZER_DIR_ENV_VAR):
        vocabulary_path(WORD_VOCABULARY)
