"""Shared test corpora and helpers. All text is synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.jobs import WORD_VOCABULARY
from panelcast.llm.tokens import vocabulary_path
from panelcast.runtime import create_local_df


def make_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 8) for _ in range(num_words))
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two  WORDS",
    "It's Ünï, ΟΔΟΣ İx J̌ é ß ²1!? Привет, 世界 \U0001f600\xa0no\x85break\x1c\x00",
    "a<|endoftext|>b <|ENDOFTEXT|> word.' 'S don't stop",
    "x" * 5000,
    "again and " * 40 + "\n\nagain\nagain\n",
    make_text(0, 70_000),
]

# The edge-case texts with sequential IDs, plus a duplicate row, a duplicate ID and two null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, make_text(1, 60)),
    (None, make_text(2, 60)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add ``names`` and other columns that may clash with internal ones, each set to its name."""
    all_names = [*names, "_fields", "_row", "key", "VALUE", "count", "a.b"]
    return df.select("*", *(F.lit(name).alias(name) for name in all_names))


def reference_token_ids(
    texts: Iterable[str | None], name: str = WORD_VOCABULARY
) -> list[list[int]]:
    """Encode each full text with the tokenizers library to get the expected token IDs."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def find_connected_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
