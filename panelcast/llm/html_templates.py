"""Main-text extraction from web pages by per-host template inference (Arasu and Garcia-Molina, 2003).

A token is an element or text block, identified by its location in the page. Its occurrence vector
holds its count in each page of the host. Tokens with the same vector come from the same part of the
template and form an equivalence class. Valid classes nest to form the template; the remaining text
fills its slots, and the slot with most of that text is the article.

Vectors are never collected. Each is reduced to an order-independent hash, and classes are nested
per page, so a host may have any number of pages and layouts.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_rows, utf8_bytes
from panelcast.llm.columns import with_lookup_value, unique_column_name
from panelcast.llm.html_page import ROOT_TOKEN, parse_page
from panelcast.llm.html_slots import (
    DOMINANT_TEXT_RATIO,
    extract_main_text,
    extract_page_tokens,
)
from panelcast.llm.urls import extract_host
from panelcast.operators.joins import broadcast_if_small, join_lookup
from panelcast.runtime import materialize

_TOKENS_TYPE = pa.list_(
    pa.struct(
        {
            "token": pa.int64(),
            "parent": pa.int64(),
            "depth": pa.int32(),
            "is_text": pa.bool_(),
            "times": pa.int64(),
            "weight": pa.int64(),
        }
    )
)
_TEMPLATE_TYPE = pa.list_(
    pa.struct(
        {
            "token": pa.int64(),
            "class_id": pa.int64(),
            "outer_class_id": pa.int64(),
            "is_text": pa.bool_(),
            "free": pa.int64(),
        }
    )
)
_FLAG_COLUMNS = ("is_text", "leads_to_article", "leads_in_layout")


def nest_classes(frequent: list[dict]) -> list[dict]:
    """Assign a page's frequent tokens to nested equivalence classes, returning the root first.

    A class is valid if it is rooted at an element that contains all its other members. Text whose
    vector matches no ancestor, such as a passage quoted by several articles, has no valid class
    and is treated as slot content. A token's class depends only on its ancestors, so it is
    consistent across pages. ``free`` is the amount of non-template text under the token.
    """
    assigned = {}
    for token in sorted(frequent, key=lambda token: token["depth"]):
        parent_class_id = class_id = (
            assigned[token["parent"]]["class_id"] if token["depth"] else None
        )
        while class_id is not None and assigned[class_id]["vector"] != token["vector"]:
            class_id = assigned[class_id]["outer_class_id"]
        if class_id is not None:
            token.update(
                class_id=class_id, outer_class_id=assigned[class_id]["outer_class_id"]
            )
        elif token["is_text"]:
            continue
        else:
            token.update(class_id=token["token"], outer_class_id=parent_class_id)
        assigned[token["token"]] = token | {
            "fixed": token["weight"] if token["is_text"] else 0
        }

    _, *descendants = assigned.values()
    for token in reversed(descendants):
        assigned[token["parent"]]["fixed"] += token["fixed"]
    return [
        token | {"free": token["weight"] - token["fixed"]}
        for token in assigned.values()
    ]


def _extract_tokens(html: bytes) -> list[tuple]:
    return extract_page_tokens(parse_page(html))


def _extract_text(html: bytes, *flagged: Iterable[int] | None) -> str:
    return extract_main_text(
        parse_page(html), *(set(tokens or ()) for tokens in flagged)
    )


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Materialize each page's ``host``, ``digest`` and ``tokens``."""
    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), "html"
    ).dropna()
    tokenized = map_rows(
        pages_with_host, "tokens", _TOKENS_TYPE, _extract_tokens, utf8_bytes("html")
    )
    return materialize(
        tokenized.select("host", F.xxhash64("html").alias("digest"), "tokens")
    )


@dataclass(frozen=True)
class TemplateExtractor:
    """Extracts articles from pages with ``url`` and ``html`` columns.

    A token is frequent if it occurs in at least ``min_pages`` of its host's pages, regardless of
    host size. Pages with identical tokens count once. For text tokens, pages with identical text
    also count once, so that a duplicated article is not mistaken for part of the template.
    """

    min_pages: int = 3

    def templates(self, pages: DataFrame) -> DataFrame:
        """Return one row per host and template token, with its class and enclosing class.

        ``leads_to_article`` flags elements containing most of the host's non-template text.
        ``leads_in_layout`` applies the same test to only the pages where the element occurs.
        """
        return self._templates(_tokenize_pages(pages))

    def _templates(self, tokenized: DataFrame) -> DataFrame:
        text_tokens = F.filter("tokens", lambda token: token["is_text"])["token"]
        tokens = materialize(
            tokenized.select("host", "tokens")
            .distinct()
            .withColumns(
                {"page": F.xxhash64("tokens"), "wording": F.xxhash64(text_tokens)}
            )
        ).select("host", "page", "wording", F.inline("tokens"))
        distinct_text_count = F.count_distinct(
            F.when(F.col("is_text"), F.col("wording"))
        )
        frequent = materialize(
            tokens.groupBy("host", "token", "is_text")
            .agg(
                F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
                F.when(F.col("is_text"), distinct_text_count)
                .otherwise(F.count("*"))
                .alias("pages"),
            )
            .filter(F.col("pages") >= self.min_pages)
        )
        token_struct = F.struct(
            "token", "parent", "depth", "is_text", "weight", "vector"
        )
        frequent_by_page = (
            tokens.join(broadcast_if_small(frequent), ["host", "token", "is_text"])
            .groupBy("host", "page")
            .agg(F.collect_list(token_struct).alias("frequent"))
        )
        template_tokens = materialize(
            map_rows(
                frequent_by_page,
                "placed",
                _TEMPLATE_TYPE,
                nest_classes,
                F.col("frequent"),
            )
            .select(
                "host",
                F.col("placed")[0]["free"].alias("page_free"),
                F.inline("placed"),
            )
            .groupBy("host", "token", "class_id", "outer_class_id", "is_text")
            .agg(F.sum("free").alias("free"), F.sum("page_free").alias("layout_free"))
        )
        free_weight = F.col("free")
        roots = template_tokens.filter(F.col("token") == ROOT_TOKEN).select(
            "host", free_weight.alias("host_free")
        )
        return (
            join_lookup(template_tokens, roots, ["host"])
            .withColumn(
                "leads_to_article",
                free_weight > DOMINANT_TEXT_RATIO * F.col("host_free"),
            )
            .withColumn(
                "leads_in_layout",
                free_weight > DOMINANT_TEXT_RATIO * F.col("layout_free"),
            )
            .drop("free", "host_free", "layout_free")
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the article's blocks in page order, joined by spaces.

        Excludes the template, the other slots, and anything marked up as a menu, header, footer,
        sidebar, notice, advert, form, script or comment. Pages with no host, or whose host has too
        few pages, fall back to their own markup and text distribution.
        Null, empty and textless pages yield an empty string.
        """
        tokenized = _tokenize_pages(pages)
        flagged = materialize(
            self._templates(tokenized).filter(" OR ".join(_FLAG_COLUMNS))
        )
        token_sets = (
            F.collect_set(F.when(F.col(flag), F.col("token"))).alias(flag)
            for flag in _FLAG_COLUMNS
        )
        flagged_by_page = materialize(
            tokenized.select("host", "digest", F.explode("tokens.token").alias("token"))
            .join(broadcast_if_small(flagged), ["host", "token"])
            .groupBy(F.struct("host", "digest").alias("key"))
            .agg(F.struct(*token_sets).alias("value"))
        )
        # On a digest collision, pages share token sets, but these still contain only their host's tokens.
        join_key = F.struct(
            extract_host(F.col("url")).alias("host"), F.xxhash64("html").alias("digest")
        )
        template_col = unique_column_name(pages, "template")
        joined = with_lookup_value(
            pages, join_key, broadcast_if_small(flagged_by_page), template_col
        )
        tokens = (F.col(template_col)[flag] for flag in _FLAG_COLUMNS)
        return map_rows(
            joined, "text", pa.string(), _extract_text, utf8_bytes("html"), *tokens
        ).drop(template_col)
