"""Extract the main text of pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* is its count on each page of a host. Tokens with the same vector form an
*equivalence class*, generated by the same part of the template. A class is valid if it is frequent, is consistently
ordered across pages, and nests within its enclosing elements. The valid classes form the template, all other text
fills its slots, and the article is the part of the template whose slots contain most of that text. Tag and class
names only weight that choice, and never penalize an element that contains the article.

Vectors are compared by an aggregated hash and never materialized, so even a skewed host with a third of all pages is
distributed across all tasks. Only its frequent tokens, at most twice as many as on its average page, go to one task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.llm.frames import (
    broadcast_if_small,
    materialize_with_cleanup,
    materialize,
)
from riskloom.llm.hosts import extract_host
from riskloom.llm.html_tokens import CONTENT_PART_TAGS, ROOT_TOKEN, tokenize_page
from riskloom.llm.texts import map_texts
from riskloom.operators.skew import skew_join

_PARSED_PAGE_SCHEMA = (
    "blocks array<struct<token: bigint, parent: bigint, tag: string, place: int, hinted_at: int, text: string>>, "
    "regions array<struct<token: bigint, tag: string, place: int, end: int, weight: bigint>>, "
    "counts array<struct<token: bigint, parent: bigint, tag: string, count: int, weight: bigint, kin: int, "
    "is_hinted: boolean>>"
)
_TEMPLATE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "article": pa.int64(),
        "headlines": pa.list_(pa.int64()),
        "fixed": pa.list_(pa.int64()),
    }
)
# The article search descends into an element if it has more than this fraction of its parent's slot text.
_DOMINANT_SHARE = 0.6
# Weights in that fraction for repeated records (such as comments and teasers) and for likely boilerplate.
_RECORD_WEIGHT, _FURNITURE_WEIGHT = 0.2, 0.02
# If more than this fraction of an article recurs on other pages, treat it as duplicate content, not template text.
_MAX_FIXED_SHARE = 1 / 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's article text without boilerplate, as newline-separated blocks.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``has_template``. Character references are decoded and
    whitespace within a block is collapsed. A token is frequent if it appears on at least half of its host's pages;
    duplicate pages count once. Fixed template text is dropped, except for headings and prose that precede a slot.
    A page with no host, or that does not match its host's template, falls back to its largest ``article`` or ``main``
    element (the first on a tie), and then to all text not flagged as boilerplate. Null or empty HTML yields empty text.
    """
    spark = pages.sparkSession
    parsed_type = to_arrow_type(DataType.fromDDL(_PARSED_PAGE_SCHEMA))
    parsed_col = map_texts(
        lambda batch: pa.array(map(_parse_page, batch.decoded()), parsed_type),
        _PARSED_PAGE_SCHEMA,
        "html",
    )
    parsed = pages.select(
        "page_id", "url", F.xxhash64("html").alias("page"), parsed_col.alias("tokens")
    )
    parsed = materialize(
        parsed.select(
            "page_id", "url", extract_host("url").alias("host"), "page", "tokens.*"
        )
    )
    templates = materialize_with_cleanup(spark, lambda: infer_templates(parsed))
    return (
        skew_join(parsed.drop("counts"), templates, "host", spread_by="page_id")
        .withColumn(
            "fitting",
            F.filter("regions", lambda region: region["token"] == F.col("article")),
        )
        .withColumn(
            "chosen",
            F.when(F.size("fitting") > 0, F.col("fitting")).otherwise(
                _largest_semantic_region()
            ),
        )
        .withColumn("inside", F.filter("blocks", _is_in_article))
        .withColumn(
            "slots",
            F.filter("inside", lambda block: ~_contains_token("fixed", block["token"])),
        )
        .withColumns(
            {
                "first_slot": F.array_min("slots.place"),
                "last_slot": F.array_max("slots.place"),
            }
        )
        .withColumn(
            "is_copied",
            _total_text_bytes("slots")
            < (1 - _MAX_FIXED_SHARE) * _total_text_bytes("inside"),
        )
        .withColumn("text", F.array_join(F.filter("inside", _is_content)["text"], "\n"))
        .selectExpr(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) as n_chars",
            "size(fitting) > 0 as has_template",
        )
    )


def infer_templates(parsed_pages: DataFrame) -> DataFrame:
    """Infer each ``host``'s template: its ``article`` element, ``headlines`` and ``fixed`` text blocks."""
    pages = (
        parsed_pages.where("host is not null")
        .select("host", "page", "counts")
        .dropDuplicates(["host", "page"])
    )
    pages = materialize(pages)
    occurrences = pages.select(
        "host", "page", F.posexplode("counts").alias("rank", "own")
    ).select(
        "host", "page", "rank", "own.*", F.xxhash64("host", "own.token").alias("role")
    )
    frequent_tokens = materialize(
        _find_frequent_tokens(occurrences, pages.groupBy("host").count())
    )
    valid_tokens = frequent_tokens.join(
        _find_ordered_classes(occurrences, frequent_tokens), "class", "left_semi"
    )
    schema = "host string, article bigint, headlines array<bigint>, fixed array<bigint>"
    return valid_tokens.groupBy("host").applyInArrow(_build_host_template, schema)


def _parse_page(html: str) -> tuple[list, list, list]:
    """Parse a page into text blocks, candidate article regions, and token counts in order of first occurrence."""
    tokens = tokenize_page(html)
    blocks = []
    regions = []
    counts = {}
    for position, node in enumerate(tokens):
        if node.text:
            parent_tag = counts[node.parent][2] if node.parent != ROOT_TOKEN else None
            blocks.append(
                (
                    node.token,
                    node.parent,
                    parent_tag,
                    position,
                    node.hinted_at,
                    node.text,
                )
            )
        elif node.tag not in CONTENT_PART_TAGS:
            regions.append(
                (
                    node.token,
                    node.tag,
                    position,
                    node.end,
                    node.weight if node.hinted_at is None else 0,
                )
            )
        count, weight = counts[node.token][3:5] if node.token in counts else (0, 0)
        counts[node.token] = (
            *node[:3],
            count + 1,
            weight + node.weight,
            node.kin,
            node.hinted_at == position,
        )
    return blocks, regions, list(counts.values())


def _find_frequent_tokens(
    occurrences: DataFrame, host_page_counts: DataFrame
) -> DataFrame:
    """Return each host's frequent tokens, with the hash of their occurrence vector as ``class``.

    Text tokens must also appear on more than one page.
    """
    token_stats = occurrences.groupBy("host", "role", "token", "parent", "tag").agg(
        F.count("*").alias("support"),
        F.sum("count").alias("total"),
        F.sum("weight").alias("weight"),
        (F.min("kin") < F.max("kin")).alias("kin_varies"),
        (2 * F.count_if("is_hinted") > F.count("*")).alias("is_hinted"),
        F.bit_xor(F.xxhash64("host", "page", "count")).alias("class"),
    )
    return (
        token_stats.where(F.col("tag").isNotNull() | (F.col("support") > 1))
        .join(host_page_counts, "host")
        .where("2 * support >= count")
        .drop("count")
    )


def _find_ordered_classes(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return the classes whose tokens first occur in the same order on a majority of their pages."""
    token_order = F.sort_array(F.collect_list(F.struct("rank", "role")))["role"]
    return (
        occurrences.join(
            broadcast_if_small(frequent_tokens.select("role", "class")), "role"
        )
        .groupBy("class", "page")
        .agg(F.xxhash64(token_order).alias("order"))
        .groupBy("class", "order")
        .count()
        .groupBy("class")
        .agg((2 * F.max("count") > F.sum("count")).alias("is_ordered"))
        .where("is_ordered")
    )


def _build_host_template(tokens: pa.Table) -> pa.Table:
    """Build one host's template from its token tree. Text is fixed if it shares a class with an ancestor element.

    Text that is only frequent, such as a line quoted by many articles, has its own class and remains a slot.
    """
    children = defaultdict(list)
    for token in tokens.sort_by("token").to_pylist():
        children[token["parent"]].append(token)
    elements, fixed_blocks = [], []
    stack = [(token, frozenset()) for token in children[ROOT_TOKEN]]
    while stack:
        token, ancestor_classes = stack.pop()
        if token["tag"]:
            elements.append(token)
            classes = (
                ancestor_classes
                if token["class"] in ancestor_classes
                else ancestor_classes | {token["class"]}
            )
            stack += [(child, classes) for child in children[token["token"]]]
        elif token["class"] in ancestor_classes:
            fixed_blocks.append(token)
    headlines = [element["token"] for element in elements if element["tag"] == "h1"]
    template = {
        "host": tokens["host"][0].as_py(),
        "article": _find_article_element(elements, fixed_blocks),
        "headlines": headlines,
    }
    return pa.Table.from_pylist(
        [template | {"fixed": [token["token"] for token in fixed_blocks]}],
        _TEMPLATE_SCHEMA,
    )


def _find_article_element(
    elements: Sequence[dict], fixed_blocks: Sequence[dict]
) -> int | None:
    """Return the deepest non-repeating element on the path from the root that contains most of the slot text.

    An ``article`` element with slot text is returned as soon as the search reaches it. The search only descends
    into likely boilerplate if that element also contains most of the total text, including fixed text.
    """

    def is_repeated(element: dict) -> bool:
        return element["total"] > 1.5 * element["support"]

    scores = Counter({element["token"]: element["weight"] for element in elements})
    children = defaultdict(list)
    scores[ROOT_TOKEN] = sum(
        element["weight"] for element in elements if element["parent"] == ROOT_TOKEN
    )
    total_weights = scores.copy()
    for token in fixed_blocks:
        scores[token["parent"]] -= token["weight"]
    for element in reversed(elements):
        is_record = (is_repeated(element) or element["kin_varies"]) and element[
            "tag"
        ] not in CONTENT_PART_TAGS
        factor = (
            _FURNITURE_WEIGHT
            if element["is_hinted"]
            else _RECORD_WEIGHT if is_record else 1
        )
        score = factor * scores[element["token"]]
        scores[element["parent"]] -= element["weight"] - score
        is_semantic_article = element["tag"] == "article" and score > 0 and factor == 1
        children[element["parent"]].append((is_semantic_article, score, element))

    article, current = None, ROOT_TOKEN
    while children[current]:
        is_semantic_article, score, child = max(
            children[current], key=lambda entry: entry[:2]
        )
        if is_semantic_article:
            return child["token"]
        is_boilerplate = (
            child["is_hinted"]
            and child["weight"] <= _DOMINANT_SHARE * total_weights[current]
        )
        if (
            child["tag"] in CONTENT_PART_TAGS
            or is_boilerplate
            or score <= _DOMINANT_SHARE * scores[current]
        ):
            break
        current = child["token"]
        article = article if is_repeated(child) else current
    return article


def _largest_semantic_region() -> Column:
    """Return an array of at most one region: the ``article`` with the most text, falling back to ``main``."""
    candidates = F.filter(
        "regions",
        lambda region: region["tag"].isin("article", "main") & (region["weight"] > 0),
    )
    ranked = F.transform(
        candidates,
        lambda region: F.struct(
            region["tag"], -region["weight"], region.alias("region")
        ),
    )
    return F.slice(F.sort_array(ranked)["region"], 1, 1)


def _is_in_article(block: Column) -> Column:
    """Check whether a block belongs to the article. Only boilerplate hints from within the article exclude it."""

    def contains_block(region: Column) -> Column:
        is_boilerplate = F.coalesce(block["hinted_at"] > region["place"], F.lit(False))
        return (
            block["place"].between(region["place"], region["end"] - 1) & ~is_boilerplate
        )

    is_fallback_or_headline = (F.size("chosen") == 0) | _contains_token(
        "headlines", block["parent"]
    )
    return F.exists("chosen", contains_block) | (
        is_fallback_or_headline & block["hinted_at"].isNull()
    )


def _is_content(block: Column) -> Column:
    is_prose = block["tag"].isin(*sorted(CONTENT_PART_TAGS)) & (
        block["place"] > F.col("first_slot")
    )
    precedes_slot = (block["tag"].rlike("^h[1-6]$") | is_prose) & (
        block["place"] < F.col("last_slot")
    )
    return (
        F.col("is_copied") | ~_contains_token("fixed", block["token"]) | precedes_slot
    )


def _total_text_bytes(blocks_col: str) -> Column:
    return F.aggregate(
        blocks_col,
        F.lit(0).cast("bigint"),
        lambda acc, block: acc + F.octet_length(block["text"]),
    )


def _contains_token(tokens: str, token: Column) -> Column:
    return F.coalesce(F.array_contains(tokens, token), F.lit(False))
