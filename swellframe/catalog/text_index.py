"""A persistent n-gram index for substring search over the id, name, description and tags of catalog entries.

A query word contains no whitespace, so it occurs in an entry if and only if it occurs in one of the entry's *terms*
(lowercase, whitespace-delimited tokens). The index therefore has two levels of posting lists: *grams* (8-character
n-grams) map to terms, and terms map to entries. Entries are numbered in id order and grouped into *blocks* of 64, so
each posting is a bitmask. Posting lists are intersected in *slices* of many blocks, and a task returns only the match
count and the first matches for each slice.

The index is a list of *segments*, each an immutable directory. A catalog update appends a segment that contains the
changed entries and tombstones for their previous versions (the ``retired`` table).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from swellframe.catalog.search import SEARCH_COLUMNS
from swellframe.errors import QueryError
from swellframe.functions.sql import literal, is_in, quote, quote_all
from swellframe.limits import POSTINGS_PER_SLICE, PUSHED_KEYS, SEARCHES_PER_TASK
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import (
    join_summary,
    row_bytes_expr,
    with_join_hint,
    union_all,
    weighed,
)
from swellframe.session import (
    checkpoint_frame,
    measured,
    register_pickle_by_value,
    run_concurrently,
)

register_pickle_by_value(__name__)

_BLOCK_SIZE = 64
_BLOCK_AND_SLOT = (
    f"_number DIV {_BLOCK_SIZE} AS block",
    f"int(_number % {_BLOCK_SIZE}) AS slot",
)

# Much shorter n-grams are not selective enough for numbered ids: each would match a fixed fraction of all terms.
_NGRAM_SIZE = 8

# Maximum number of words whose unpacked bitmasks are cached per task.
_MAX_UNPACKED_WORDS = 4096

_WHITESPACE_PATTERN = literal(r"[\p{IsWhite_Space}\x1c-\x1f]+")

# Per-segment tables. Each file is sorted by its first column so that lookups can skip Parquet pages.
_TABLE_SCHEMAS = {
    "slots": "datasource_id string, segment int, block bigint, slot int",
    "postings": "term_key bigint, term string, segment int, block bigint, mask bigint",
    "grams": "gram string, term_key bigint",
    "retired": "segment int, block bigint, mask bigint",
}
_BLOCK_KEYS = ["segment", "block"]


def tokenize(text: str) -> str:
    """Split text on whitespace into sorted, distinct, lowercase tokens. Null yields an empty array."""
    return f"sort_array(array_distinct(array_remove(split(lower(coalesce({text}, '')), {_WHITESPACE_PATTERN}), '')))"


@dataclass(frozen=True)
class TextIndex:
    """A text index made up of ``segments`` under ``folder``. The caller persists the segment names with the catalog."""

    spark: SparkSession
    folder: str
    segments: Sequence[str] = ()

    def rebuilt(self, catalog: DataFrame) -> TextIndex:
        """Rebuild the index from the full catalog as a single new segment."""
        return replace(self, segments=())._with_segment(catalog, None)

    def updated(self, catalog: DataFrame, changed_ids: DataFrame) -> TextIndex:
        """Incrementally reindex ``changed_ids``, treating ids missing from ``catalog`` as deletes.

        The text of unchanged entries is neither read nor rewritten.
        """
        distinct_ids = weighed(changed_ids.select("datasource_id").distinct())
        stale_slots = self._read("slots").join(
            distinct_ids, "datasource_id", "left_semi"
        )
        tombstones = grouped(
            stale_slots, _BLOCK_KEYS, {"mask": "bit_or(shiftleft(1L, slot))"}
        )
        return self._with_segment(
            catalog.join(distinct_ids, "datasource_id", "left_semi"), tombstones
        )

    def search(self, queries: DataFrame, text_col: str, limit: int) -> DataFrame:
        """Run each row's query from ``text_col``, adding ``n_matches`` and up to ``limit`` ids as ``first_ids``.

        An entry matches if it contains every query word, ignoring case. Empty queries are dropped, and queries with
        the same words are evaluated only once.
        """
        if limit < 0:
            raise QueryError("The limit of a search cannot be negative")
        tokenized = queries.selectExpr(
            "*", f"{tokenize(quote(text_col))} AS _words"
        ).where("size(_words) > 0")
        tokenized = checkpoint_frame(
            tokenized.selectExpr(
                "*", "unhex(sha2(concat_ws(' ', _words), 224)) AS _search"
            )
        )
        distinct_queries, metrics = measured(
            grouped(tokenized, ["_search", "_words"], {}), n_searches="count(1)"
        )
        n_batches = math.ceil(
            (metrics["n_searches"] or 1) / SEARCHES_PER_TASK.of(queries)
        )
        batches = distinct_queries.selectExpr(
            "*", f"pmod(hash(_search), {n_batches}) AS _batch"
        )
        postings = self._postings_of(
            distinct_queries.selectExpr("explode(_words) AS word").distinct()
        )
        pages = self._first_pages(
            checkpoint_frame(_intersect_postings(batches, postings, limit)), limit
        )
        passthrough_cols = quote_all(
            name for name in queries.columns if name not in pages.columns
        )
        return join_summary(tokenized, pages, ["_search"]).selectExpr(
            *passthrough_cols,
            "coalesce(n_matches, 0) AS n_matches",
            "coalesce(first_ids, array()) AS first_ids",
        )

    def _with_segment(
        self, entries: DataFrame, tombstones: DataFrame | None
    ) -> TextIndex:
        segment_name = uuid.uuid4().hex
        text_expr = f"concat_ws(' ', {', '.join(SEARCH_COLUMNS)}, tags)"
        ordered = entries.selectExpr("datasource_id", f"{text_expr} AS texts").orderBy(
            "datasource_id"
        )
        numbered = checkpoint_frame(
            ordered.selectExpr(
                "*", "monotonically_increasing_id() AS _number"
            ).selectExpr(
                "datasource_id",
                f"{len(self.segments)} AS segment",
                *_BLOCK_AND_SLOT,
                "texts",
            )
        )
        terms = numbered.selectExpr(
            *_BLOCK_KEYS, "slot", f"explode({tokenize('texts')}) AS term"
        )
        postings = grouped(
            terms, ["term", *_BLOCK_KEYS], {"mask": "bit_or(shiftleft(1L, slot))"}
        )
        new_segment = replace(self, segments=[segment_name])

        def write_table(table: str, df: DataFrame) -> None:
            df.sortWithinPartitions(df.columns[0]).write.parquet(
                f"{self.folder}/{segment_name}/{table}"
            )

        def write_postings_and_ngrams() -> None:
            write_table(
                "postings",
                postings.selectExpr("xxhash64(term) AS term_key", *postings.columns),
            )
            # Keep the shorter trailing n-grams so that a short word is an n-gram prefix wherever it occurs in a term.
            ngrams = f"array_distinct(transform(sequence(1, length(term)), _at -> substr(term, _at, {_NGRAM_SIZE})))"
            vocabulary = (
                new_segment._read("postings").select("term_key", "term").distinct()
            )
            write_table(
                "grams", vocabulary.selectExpr(f"explode({ngrams}) AS gram", "term_key")
            )

        extra_writes = (
            [] if tombstones is None else [partial(write_table, "retired", tombstones)]
        )
        run_concurrently(
            self.spark,
            write_postings_and_ngrams,
            partial(write_table, "slots", numbered.drop("texts")),
            *extra_writes,
        )
        return replace(self, segments=[*self.segments, segment_name])

    def _read(self, table: str) -> DataFrame:
        segments = self.segments[1:] if table == "retired" else self.segments
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            *(f"{self.folder}/{name}/{table}" for name in segments)
        )

    def _looked_up(
        self, table: str, lookup_df: DataFrame, key: str, *extra_keys: str
    ) -> DataFrame:
        """Join an index table to ``lookup_df``, pushing a ``key`` filter down to the scan if ``lookup_df`` is small."""
        lookup_df, metrics = measured(
            lookup_df, n_rows="count(1)", size=f"sum({row_bytes_expr(lookup_df)})"
        )
        table_df = self._read(table)
        if (metrics["n_rows"] or 0) <= PUSHED_KEYS.of(lookup_df):
            table_df = table_df.where(
                is_in(key, {value for (value,) in lookup_df.select(key).collect()})
            )
        return table_df.join(
            with_join_hint(lookup_df, metrics["size"] or 0), [key, *extra_keys]
        )

    def _postings_of(self, words: DataFrame) -> DataFrame:
        """Return a ``mask`` of the matching live entries for each ``word`` and block in which it occurs."""
        candidates = grouped(
            self._looked_up("grams", self._probes(words), "gram"),
            ["word", "term_key"],
            {},
        )
        matches = self._looked_up("postings", candidates, "term_key").where(
            "contains(term, word)"
        )
        masks = grouped(matches, ["word", *_BLOCK_KEYS], {"mask": "bit_or(mask)"})
        if len(self.segments) == 1:
            return masks
        tombstones = grouped(
            self._read("retired"), _BLOCK_KEYS, {"_retired": "bit_or(mask)"}
        )
        live_masks = masks.join(tombstones, _BLOCK_KEYS, "left").selectExpr(
            "word", *_BLOCK_KEYS, "mask & ~coalesce(_retired, 0) AS mask"
        )
        return live_masks.where("mask != 0")

    def _probes(self, words: DataFrame) -> DataFrame:
        """Select the n-grams to look up for each word: its rarest one or, for a short word, all with that prefix.

        A word containing an n-gram that is not in the index yields no rows.
        """
        term_counts = grouped(self._read("grams"), ["gram"], {"_n_terms": "count(1)"})
        prefixes_expr = f"transform(sequence(1, least(length(gram), {_NGRAM_SIZE - 1})), _n -> left(gram, _n))"
        prefixes = term_counts.selectExpr("gram", f"explode({prefixes_expr}) AS word")
        prefix_matches = prefixes.join(
            weighed(words.where(f"length(word) < {_NGRAM_SIZE}")), "word"
        )
        ngrams_expr = f"transform(sequence(1, length(word) - {_NGRAM_SIZE - 1}), _at -> substr(word, _at, {_NGRAM_SIZE}))"
        word_ngrams = words.where(f"length(word) >= {_NGRAM_SIZE}").selectExpr(
            "word", f"explode({ngrams_expr}) AS gram"
        )
        rank_expr = "row_number() OVER (PARTITION BY word ORDER BY _n_terms NULLS FIRST, gram) AS _rank"
        ranked = join_summary(
            word_ngrams, term_counts.hint("merge"), ["gram"]
        ).selectExpr("*", rank_expr)
        return union_all(
            [
                prefix_matches,
                ranked.where("_rank = 1 AND _n_terms > 0").select("word", "gram"),
            ]
        )

    def _first_pages(self, matches: DataFrame, limit: int) -> DataFrame:
        """Return each query's match count and first ids, resolving ids only for each segment's leading slices."""
        offset_expr = "sum(_n_matches) OVER (PARTITION BY _search, segment ORDER BY _first[0]) - _n_matches AS _earlier"
        slices = matches.selectExpr("*", offset_expr).where(f"_earlier < {limit}")
        entry_numbers = slices.selectExpr(
            "_search", "segment", "explode(_first) AS _number"
        )
        slots = entry_numbers.selectExpr("_search", "segment", *_BLOCK_AND_SLOT)
        matched_ids = self._looked_up("slots", slots, "block", "segment", "slot")
        ranked = matched_ids.selectExpr(
            "*", "row_number() OVER (PARTITION BY _search ORDER BY datasource_id) AS _n"
        )
        pages = ranked.where(f"_n <= {limit}").select("_search", "datasource_id")
        aggregates = {
            "n_matches": "sum(_n_matches)",
            "first_ids": "sort_array(collect_list(datasource_id))",
        }
        return grouped(
            union_all([matches.select("_search", "_n_matches"), pages]),
            ["_search"],
            aggregates,
        )


def _intersect_postings(
    queries: DataFrame, postings: DataFrame, limit: int
) -> DataFrame:
    """Return the match count and first ``limit`` entry numbers for each query and slice with matches.

    Only slices containing a query's rarest word are scanned. Each cogroup covers one slice and one query ``_batch``.
    """
    slice_width = POSTINGS_PER_SLICE.of(postings)
    group_keys = ["segment", "_slice", "_batch"]
    sliced = postings.selectExpr("*", f"block DIV {slice_width} AS _slice")
    posting_lists = checkpoint_frame(
        grouped(
            sliced,
            ["word", "segment", "_slice"],
            {"_list": "collect_list(struct(block, mask))"},
        )
    )
    block_counts = grouped(posting_lists, ["word"], {"_n_blocks": "sum(size(_list))"})
    words = queries.selectExpr("*", "explode(_words) AS word")
    rank_expr = "row_number() OVER (PARTITION BY _search ORDER BY _n_blocks NULLS FIRST, word) AS _rank"
    rarest_words = (
        join_summary(words, block_counts, ["word"])
        .selectExpr("*", rank_expr)
        .where("_rank = 1")
    )
    query_slices = rarest_words.join(posting_lists.drop("_list"), "word").select(
        *group_keys, "_search", "_words"
    )
    batch_postings = posting_lists.join(
        weighed(grouped(words, ["word", "_batch"], {})), "word"
    ).selectExpr(*(f"{key} AS {key}_of_list" for key in group_keys), "word", "_list")
    return (
        query_slices.groupBy(*group_keys)
        .cogroup(batch_postings.groupBy(*batch_postings.columns[: len(group_keys)]))
        .applyInArrow(
            lambda query_group, posting_group: _intersect_slice(
                query_group, posting_group, slice_width, limit
            ),
            "_search binary, segment int, _n_matches bigint, _first array<bigint>",
        )
        .where("_n_matches > 0")
    )


def _intersect_slice(
    queries: pa.Table, posting_lists: pa.Table, slice_width: int, limit: int
) -> pa.Table:
    """Compute the `_intersect_postings` rows for the queries on one slice of ``slice_width`` blocks."""
    row_by_word = {
        word: row for row, word in enumerate(posting_lists["word"].to_pylist())
    }

    @lru_cache(_MAX_UNPACKED_WORDS)
    def get_dense_masks(word: str) -> np.ndarray:
        dense_masks = np.zeros(slice_width, "<i8")
        if word in row_by_word:
            postings = posting_lists["_list"][row_by_word[word]].values
            dense_masks[postings.field("block").to_numpy() % slice_width] = (
                postings.field("mask").to_numpy()
            )
        return dense_masks

    def unpack_bits(masks: np.ndarray) -> np.ndarray:
        return np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)

    n_matches, first_matches = [], []
    for words, slice_id in zip(
        queries["_words"].to_pylist(), queries["_slice"].to_pylist()
    ):
        intersection = reduce(np.bitwise_and, map(get_dense_masks, words))
        (blocks,) = intersection.nonzero()
        bits = unpack_bits(intersection[blocks])
        offsets = bits[: limit * _BLOCK_SIZE].nonzero()[0][:limit]
        n_matches.append(np.count_nonzero(bits))
        first_matches.append(
            (slice_id * slice_width + blocks[offsets // _BLOCK_SIZE]) * _BLOCK_SIZE
            + offsets % _BLOCK_SIZE
        )
    result_cols = {
        "_n_matches": pa.array(n_matches, pa.int64()),
        "_first": pa.array(first_matches, pa.list_(pa.int64())),
    }
    return pa.table(
        {"_search": queries["_search"], "segment": queries["segment"], **result_cols}
    )
