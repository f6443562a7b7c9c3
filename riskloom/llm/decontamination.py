"""Finding benchmark items inside documents by MinHash containment search, with built-in functions only.

Jaccard similarity cannot see a short item in a long document, so the search is for containment: the share of an
item's shingles that the document has. Items are partitioned by size, and each partition's sketch length follows
from its upper bound (after Zhu et al., 2016). A sketch is an item's least shingle hashes. A document that may
lack ``m`` of the item's shingles lacks at most ``m`` of them, so the search misses nothing, however long the
document is. Candidates are then verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    broadcast_if_small,
    document_key,
    materialize_with_cleanup,
    materialize,
    without,
)
from riskloom.operators.frames import union_all
from riskloom.operators.skew import skew_join

# Sketches are this much longer than the misses allowed, so that one common phrase makes no candidate.
_EXTRA_HASHES = 3
# A document's candidate items are verified in bundles of at most this many shingles, plus one item's.
BUNDLE_SHINGLES = 2**17
# Kana and Han characters, which are written without spaces.
_CJK_CHAR_PATTERN = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"


def find_contamination(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The pairs of a document and an item of which it holds at least ``threshold`` of the distinct shingles.

    ``items`` has ``item_id`` and ``text``. A shingle is ``width`` words; words are runs of letters and digits
    in lower case, so punctuation and layout hide nothing, and each kana or Han character is a word. An item with
    fewer words is one shingle of its own length; each such length takes one more pass over the documents. Texts of
    any length count whole, and those that are null or have no word match nothing.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (the item's), ``n_shared`` and ``containment``. Clean
    documents have no row, a repeated row of either table counts once, and null ids are passed on.
    """
    return _find_matches(docs, items, width, threshold).drop("key", "item")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The documents in which ``find_contamination`` finds nothing, with all their columns."""
    return without(docs, _find_matches(docs, items, width, threshold))


def _find_matches(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    texts = docs.select("doc_id", document_key(), "text")

    def search() -> DataFrame:
        worded = items.select("item_id", "text").distinct()
        worded = materialize(
            worded.select(
                "item_id", F.xxhash64("item_id", "text").alias("item"), _split_words()
            )
        )
        own_width = F.least(F.size("words"), F.lit(width))
        widths = [
            own for (own,) in worded.select(own_width).distinct().collect() if own
        ] or [width]
        return union_all(
            of_width(worded.filter(own_width == own), own) for own in sorted(widths)
        )

    def of_width(worded: DataFrame, own: int) -> DataFrame:
        sketched = materialize(_sketch_items(worded, own, threshold))
        return _verify_candidates(
            texts,
            sketched,
            materialize(_find_candidate_pairs(texts, sketched, own)),
            own,
        )

    return materialize_with_cleanup(docs.sparkSession, search)


def _sketch_items(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Each item's shingles, the ``needed`` number of them, its size ``partition`` and its ``sketch``."""

    def needed(size: Column) -> Column:
        return F.ceil(size * F.lit(threshold).cast("decimal(7, 6)")).cast("int")

    upper_bound = F.pow(2, "partition").cast("int")
    hashes = F.transform(
        _word_windows(width),
        lambda window: F.xxhash64(*(window[str(at)] for at in range(width))),
    )
    return (
        items.withColumn("shingles", F.array_distinct(_shingles(width)))
        .withColumns(
            {
                "needed": needed(F.size("shingles")),
                "partition": F.ceil(F.log2(F.size("shingles"))),
            }
        )
        .withColumn("length", upper_bound - needed(upper_bound) + _EXTRA_HASHES)
        .withColumn(
            "sketch",
            F.slice(F.sort_array(F.array_distinct(hashes)), 1, F.col("length")),
        )
        .drop("words", "length")
    )


def _find_candidate_pairs(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """The pairs of ``key`` and ``item`` where the document has enough of the item's sketch."""
    min_hits = F.size("sketch") - (F.size("shingles") - F.col("needed"))
    index = materialize(
        items.select(
            "item",
            "needed",
            min_hits.alias("min_hits"),
            F.explode("sketch").alias("hash"),
        )
    )
    probes = (
        texts.select("key", _split_words())
        .withColumn("size", F.size("words") - width + 1)
        .select(
            "key",
            "size",
            _max_sketch_hash(items).alias("ceiling"),
            F.inline(_word_windows(width)),
        )
        .select(
            "key", "size", "ceiling", F.xxhash64(*map(str, range(width))).alias("hash")
        )
        .filter("hash <= ceiling")
    )
    return (
        probes.join(broadcast_if_small(index), "hash")
        .filter("size >= needed")
        .groupBy("key", "item", "min_hits")
        .agg(F.size(F.collect_set("hash")).alias("hits"))
        .filter("hits >= min_hits")
        .select("key", "item")
    )


def _max_sketch_hash(items: DataFrame) -> Column:
    """The greatest hash in the sketches of the partitions that a document of ``size`` shingles can hold.

    The hashes up to it are the document's own sketch. Sizes are 32-bit, so there are at most 32 partitions.
    """
    partitions = (
        items.groupBy("partition")
        .agg(F.min("needed"), F.max(F.array_max("sketch")))
        .collect()
    )
    ceilings = [
        F.when(F.col("size") >= needed, F.lit(ceiling))
        for _, needed, ceiling in partitions
    ]
    return F.array_max(F.array(F.lit(-(2**63)), *ceilings))


def _verify_candidates(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Count the shingles that candidates truly share. A document is split once for each bundle of its items."""
    counts = F.transform(
        "items",
        lambda item: item.withField(
            "n_shingles", F.size(item["shingles"]).cast("bigint")
        )
        .withField(
            "n_shared",
            F.size(F.array_intersect("present", item["shingles"])).cast("bigint"),
        )
        .dropFields("shingles"),
    )
    return (
        texts.join(broadcast_if_small(candidates.select("key")), "key", "left_semi")
        .dropDuplicates(["key"])
        .join(_bundles(items, candidates), "key")
        .select("doc_id", "key", "items", _split_words())
        .withColumn(
            "present", F.array_intersect(_shingles(width), F.flatten("items.shingles"))
        )
        .select("doc_id", "key", F.inline(counts))
        .filter("n_shared >= needed")
        .select("key", "item", "doc_id", "item_id", "n_shingles", "n_shared")
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    )


def _bundles(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each ``key`` with lists of its candidate ``items``, so that a copy of a whole benchmark makes no huge row."""
    fields = ["item", "item_id", "needed", "shingles"]
    so_far = (
        Window.partitionBy("key")
        .orderBy("item")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        skew_join(
            candidates, items.select(fields), "item", spread_by="key", how="inner"
        )
        .withColumn(
            "bundle", F.floor(F.sum(F.size("shingles")).over(so_far) / BUNDLE_SHINGLES)
        )
        .groupBy("key", "bundle")
        .agg(F.collect_list(F.struct(fields)).alias("items"))
    )


def _split_words() -> Column:
    text = F.lower(
        F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    )
    text = F.regexp_replace(text, _CJK_CHAR_PATTERN, " $0 ")
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}\p{M}]+"), "").alias("words")


def _word_windows(width: int) -> Column:
    """Every ``width`` successive ``words``, as structs whose fields are named by number."""
    count = F.greatest(F.size("words") - width + 1, F.lit(0))
    return F.arrays_zip(
        *(F.slice("words", at + 1, count).alias(str(at)) for at in range(width))
    )


def _shingles(width: int) -> Column:
    return F.transform(
        _word_windows(width),
        lambda window: F.concat_ws(" ", *(window[str(at)] for at in range(width))),
    )
