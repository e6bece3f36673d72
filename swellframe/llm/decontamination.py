"""Benchmark decontamination using MinHash containment search over size partitions.

A short benchmark item has near-zero Jaccard similarity with a long document that contains it, so fixed-length
signatures would miss it. Following Zhu, Nargesian, Pu and Miller, "LSH Ensemble" (2016), documents are partitioned by
size and the search is tuned to each partition's upper bound. Signatures are bottom-k MinHash: a set's smallest hashes,
sorted. The probe depth also depends on the item's size. Probes exclude shingles with a high document frequency, such
as a question stem, since every document containing them would become a candidate.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from swellframe.functions.sql import pushdown_barrier, let, literal
from swellframe.llm.corpus import (
    DOCUMENT_KEY,
    TEXT,
    select_keyed_rows,
    select_keyed_texts,
    repartition_small_input,
)
from swellframe.llm.scaling import (
    BitmapFilter,
    join_salted_groups,
    add_salt,
    aggregate_salted,
    stored,
    materialize_with_aggregates,
)
from swellframe.operators.aggregate import grouped

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
_UNSPACED = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}]"
)
_WORDS = f"regexp_extract_all(regexp_replace(lower(text), {literal(_UNSPACED)}, ' $0 '), {literal(_WORD)}, 0)"

# SQL templates for a shingle's text and hash. Each gives the same result for a word array as for separate arguments.
_JOINED = "concat_ws(' ', {})"
_HASHED = "xxhash64({})"

# Ratio between the upper bounds of adjacent size partitions.
_PARTITION_RATIO = 2 ** (1 / 8)

# A shingle is considered common if its document frequency exceeds this threshold.
_RARE_DOCUMENTS = 8

# Warn if an item matches more than this fraction of the corpus and more than `_RARE_DOCUMENTS` documents.
_SUSPICIOUS_SHARE = 0.05


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs where the document contains at least ``min_containment`` of the item.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. A shingle is
    ``shingle_words`` consecutive words. ``containment`` is ``n_shared`` divided by ``n_shingles``, the item's distinct
    shingle count, and is computed exactly on the words. There are no false positives, and the false negative
    probability per pair is below ``miss_rate``. An item that matches much of the corpus is probably just a common
    phrase and triggers a warning.

    An item shorter than ``shingle_words`` is a single shingle and matches documents that contain all its words
    consecutively. Null texts and texts without words match nothing, and long texts are not truncated. Duplicate rows
    produce one pair, and null ids are preserved. Other columns are ignored. If either input is empty, so is the result.
    """
    leaks = _compute_leaks(
        documents, benchmark, min_containment, shingle_words, miss_rate
    )
    return leaks.selectExpr(
        "doc_id",
        "item_id",
        "n_shared",
        "n_shingles",
        "n_shared / n_shingles AS containment",
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Drop the rows of ``documents`` that `find_leaks` matches to a benchmark item, preserving all columns."""
    leak_keys = _compute_leaks(
        documents, benchmark, min_containment, shingle_words, miss_rate
    ).select(*DOCUMENT_KEY)
    rows = select_keyed_rows(documents)
    bitmap = BitmapFilter(leak_keys, "_id")
    return (
        bitmap.held_back(rows)
        .unionByName(bitmap.passing(rows).join(leak_keys, DOCUMENT_KEY, "left_anti"))
        .select("_columns.*")
    )


def leaks_per_item(leaks: DataFrame) -> DataFrame:
    """Count documents per ``item_id`` in the output of `find_leaks`, sorted by ``n_documents`` descending."""
    return grouped(leaks, ["item_id"], {"n_documents": "count(1)"}).orderBy(
        desc("n_documents"), "item_id"
    )


def _compute_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    if not (0 < min_containment <= 1 and 0 <= miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "Containment must be in (0, 1], the miss rate in [0, 1), and a shingle needs a word"
        )
    items = (
        benchmark.selectExpr("item_id", f"{TEXT} AS text")
        .distinct()
        .selectExpr(
            "monotonically_increasing_id() AS _item",
            "item_id",
            f"least(size({_WORDS}), {shingle_words}) AS _length",
            pushdown_barrier(
                _shingles=_item_shingles_sql(_JOINED, shingle_words),
                _hashes=f"sort_array({_item_shingles_sql(_HASHED, shingle_words)})",
            ),
        )
    )
    min_shared_sql = f"greatest(int(ceil(size(_shingles) * {literal(float(min_containment))} - 1e-9)), 1) AS _needed"
    items = items.where("size(_shingles) > 0").selectExpr(
        "*", min_shared_sql, "bigint(size(_shingles)) AS n_shingles"
    )
    items, aggregates = materialize_with_aggregates(
        items, lengths="collect_set(_length)"
    )
    lengths = sorted(aggregates["lengths"] or [shingle_words])
    texts = select_keyed_texts(
        repartition_small_input(documents.select("doc_id", "text"))
    )
    candidates = stored(_find_candidate_pairs(texts, items, lengths, miss_rate))
    leaks = stored(_verified(candidates, texts, items, lengths))
    _warn_on_common_phrases(leaks, documents)
    return leaks


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, lengths: Sequence[int], miss_rate: float
) -> DataFrame:
    """Return the distinct (`DOCUMENT_KEY`, ``_item``) pairs whose signatures share a hash.

    If a document with at most u hashes shares s with an item, the smallest shared hash falls outside the document's
    first k with probability below (1 - k / u) ** s. This bound sets the probe depth for each item and size partition.
    """
    item_hashes = items.selectExpr(
        "_item", "_needed", "n_shingles", "explode(_hashes) AS _hash"
    )
    upper_bound_sql = f"pow({_PARTITION_RATIO}D, ceil(log({_PARTITION_RATIO}D, size(_hashes) + 1))) AS _bound"
    doc_hashes = (
        texts.selectExpr(
            *DOCUMENT_KEY,
            pushdown_barrier(
                _hashes=f"sort_array({_document_shingles_sql(_HASHED, lengths)})"
            ),
        )
        .selectExpr(*DOCUMENT_KEY, "_hashes", upper_bound_sql)
        .selectExpr(*DOCUMENT_KEY, "_bound", "posexplode(_hashes) AS (_depth, _hash)")
    )
    # Hashes that appear in no item are never probed, so filter them out before materializing.
    doc_hashes = stored(BitmapFilter(item_hashes, "_hash").passing(doc_hashes))
    probes = _probes(
        item_hashes, grouped(doc_hashes, ["_hash"], {"_n_documents": "count(1)"})
    )
    depth_sql = f"ceil(_bound * (1 - pow({literal(float(miss_rate))}, 1 / _n_certain)))"
    return (
        _joined(doc_hashes, probes, "_hash")
        .where(f"_depth < {depth_sql}")
        .select(*DOCUMENT_KEY, "_item")
        .distinct()
    )


def _probes(item_hashes: DataFrame, doc_frequencies: DataFrame) -> DataFrame:
    """Return each ``_item``'s signature and ``_n_certain``, the minimum number of its remaining hashes in any leak.

    For an item with m shingles, of which a leak must share s, up to s - 1 common shingles are dropped, most frequent
    first. If c are dropped, a leak shares at least s - c of the rest, and the smallest shared hash is among the item's
    m - s + 1 smallest remaining hashes.
    """
    with_frequency = item_hashes.join(
        doc_frequencies.where(f"_n_documents > {_RARE_DOCUMENTS}"), "_hash", "left"
    )
    # Rehash to break ties: ordering by the hash itself would leave the remaining hashes non-uniformly distributed.
    rank_sql = "row_number() OVER (PARTITION BY _item ORDER BY _n_documents DESC, xxhash64(_hash))"
    remaining = with_frequency.selectExpr(
        "*", f"_n_documents IS NULL OR {rank_sql} >= _needed AS _remains"
    ).where("_remains")
    ranked = remaining.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY _item ORDER BY _hash) AS _place",
        "greatest(_needed - n_shingles + count(1) OVER (PARTITION BY _item), 1) AS _n_certain",
    )
    return ranked.where("_place <= n_shingles - _needed + 1").select(
        "_hash", "_item", "_n_certain"
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return the candidate pairs with enough exact shingle matches. Items are compared only with their candidates."""
    candidate_docs = (
        BitmapFilter(candidates, "_id")
        .passing(texts)
        .join(candidates, DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
    )
    doc_shingles = candidate_docs.selectExpr(
        *DOCUMENT_KEY,
        "doc_id",
        f"explode({_document_shingles_sql(_JOINED, lengths)}) AS _shingle",
    )
    doc_shingles = BitmapFilter(
        items.selectExpr("explode(_shingles) AS _shingle"), "_shingle"
    ).passing(doc_shingles)
    pair_columns = [*DOCUMENT_KEY, "_item", "item_id", "_needed", "n_shingles"]
    item_shingles = _joined(candidates, items, "_item").selectExpr(
        *pair_columns, "explode(_shingles) AS _shingle"
    )
    shared = item_shingles.join(doc_shingles.hint("merge"), [*DOCUMENT_KEY, "_shingle"])
    return grouped(shared, [*pair_columns, "doc_id"], {"n_shared": "count(1)"}).where(
        "n_shared >= _needed"
    )


def _joined(doc_rows: DataFrame, item_rows: DataFrame, key: str) -> DataFrame:
    """Join on a potentially skewed key, salting the document side to spread hot keys across tasks."""
    salted = add_salt(doc_rows, *DOCUMENT_KEY)
    return join_salted_groups(
        salted,
        aggregate_salted(salted, [key], {}).join(item_rows, key).hint("merge"),
        [key],
    ).drop("_salt")


def _warn_on_common_phrases(leaks: DataFrame, documents: DataFrame) -> None:
    item_id, n_matches = leaks_per_item(leaks).first() or (None, 0)
    if n_matches > _RARE_DOCUMENTS and n_matches > _SUSPICIOUS_SHARE * (
        n_documents := documents.count()
    ):
        message = f"Item {item_id} is in {n_matches} of {n_documents} documents"
        warnings.warn(
            f"{message} and may be a mere phrase; see leaks_per_item", stacklevel=4
        )


def _item_shingles_sql(template: str, n_words: int) -> str:
    """Build SQL applying ``template`` to each distinct shingle of ``text``. A short text counts as one shingle."""
    single_shingle_sql = f"array({template.format('words')})"
    shingles_sql = _distinct_shingles_sql(template, n_words)
    return let(
        f"IF(size(words) > 0 AND size(words) < {n_words}, {single_shingle_sql}, {shingles_sql})",
        words=_WORDS,
    )


def _document_shingles_sql(template: str, lengths: Sequence[int]) -> str:
    """Build SQL applying ``template`` to each distinct shingle of ``text``, for all the items' shingle ``lengths``."""
    return let(
        f"concat({', '.join(_distinct_shingles_sql(template, n) for n in lengths)})",
        words=_WORDS,
    )


def _distinct_shingles_sql(template: str, n_words: int) -> str:
    shingle_sql = template.format(
        ", ".join(f"words[start + {offset}]" for offset in range(n_words))
    )
    shingles_sql = f"array_distinct(transform(sequence(0, size(words) - {n_words}), start -> {shingle_sql}))"
    return f"IF(size(words) < {n_words}, array(), {shingles_sql})"
