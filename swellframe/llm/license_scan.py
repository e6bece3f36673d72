"""Exact and fuzzy matching of license names and notices using diagonal voting.

Rolling hashes of each document's word k-grams are joined to the template k-grams. Each hit votes for a *diagonal*: the
word offset in the document at which the template would start. An exact match puts all its votes on one diagonal, and
each insertion or deletion shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged, and
only candidate spans with enough votes are aligned with the template at the word level.

There are no false negatives. An edit invalidates at most k of a template's hashes, k is chosen so that at least one
remains intact, and the vote threshold never exceeds the number of hashes guaranteed to remain intact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, broadcast, expr
from pyspark.sql.pandas.types import from_arrow_type

from swellframe.functions.sql import constant, quote
from swellframe.limits import BROADCAST_BYTES
from swellframe.llm.alignment import find_approximate_matches
from swellframe.llm.arrays import (
    lengths_to_offsets,
    batch_slices_by_bytes,
    concat_ranges,
)
from swellframe.llm.corpus import (
    DOCUMENT_KEY,
    TEXT,
    select_keyed_rows,
    select_keyed_texts,
    repartition_small_input,
)
from swellframe.llm.license_texts import TEMPLATES, Template
from swellframe.llm.scaling import BitmapFilter, stored
from swellframe.llm.words import SplitTexts, split_lowercase_words
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import fixed_row_bytes, join_summary
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of salt buckets that spread each hash's hits across tasks when the templates are too large to broadcast.
_N_SALTS = 64

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)


class _Pattern(NamedTuple):
    """A tokenized template with its maximum edit distance and n-gram size."""

    label: str
    words: list[bytes]
    max_edits: int
    gram_words: int

    @property
    def least_votes(self) -> int:
        return len(self.words) + 1 - self.gram_words * (self.max_edits + 1)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Add a ``licenses`` column listing the matches of ``templates`` in each row's ``text``.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased, so comment markers and line
    breaks are ignored. A match is ``(start, end, template, label, similarity)``: word offsets are zero-based and
    end-exclusive, ``template`` is an index into ``templates``, and similarity is 1 - edits / template word count.
    Matches are sorted. When fuzzy matches overlap on most of their words, only the most similar is kept, with ties
    going to the longer match and then the earlier template. Exact phrases are always kept. ``gram_words`` is the
    n-gram size, which is reduced for templates that require it and does not affect the results.

    Null or empty texts have no matches, and long texts are scanned in full. Rows with null or duplicate ids each get
    the matches for their own text. An existing ``licenses`` column is replaced. Empty input produces empty output.
    """
    patterns = [_compile_template(template, gram_words) for template in templates]
    texts = select_keyed_texts(
        repartition_small_input(documents.select("doc_id", "text"))
    )
    candidates = stored(_stretches(_votes(texts, patterns), patterns))

    @arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def verify_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        matches = []
        for rows in batch_slices_by_bytes(texts):
            tokenized = split_lowercase_words(texts[rows])
            for offset, n_words, doc_spans in zip(
                tokenized.offsets, tokenized.n_words, spans[rows].to_pylist()
            ):
                matches.append(
                    _verify_candidates(
                        tokenized.words.slice(offset, n_words),
                        doc_spans or [],
                        patterns,
                    )
                )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    # Only texts that pass the bitmap filter are shuffled for the join with their candidate spans.
    rows = select_keyed_rows(documents)
    bitmap_filter = BitmapFilter(candidates, *DOCUMENT_KEY)
    candidate_rows = join_summary(
        bitmap_filter.passing(rows), candidates, DOCUMENT_KEY
    ).select("_columns", "_columns.text", "_stretches")
    scanned = candidate_rows.select(
        "_columns", verify_spans(expr(TEXT), "_stretches").alias("licenses")
    )
    scanned = scanned.union(bitmap_filter.held_back(rows).select("_columns", array()))
    passthrough_columns = (
        f"_columns.{quote(name)}"
        for name in documents.columns
        if name.lower() != "licenses"
    )
    return scanned.selectExpr(*passthrough_columns, "licenses")


def _compile_template(template: Template, gram_words: int) -> _Pattern:
    words = split_lowercase_words(pa.array([template.text])).words.to_pylist()
    if not (words and 0 < template.min_similarity <= 1 and gram_words > 0):
        raise ValueError(
            f"The template for {template.label!r} needs words, and a similarity above 0 and up to 1"
        )
    max_edits = math.floor((1 - Fraction(str(template.min_similarity))) * len(words))
    return _Pattern(
        template.label, words, max_edits, min(gram_words, len(words) // (max_edits + 1))
    )


def _rolling_hashes(
    texts: SplitTexts, lengths: Sequence[int]
) -> Iterator[pa.ListArray]:
    """Yield per-text lists of word n-gram hashes for each n in ``lengths``, which must be in ascending order."""
    encoded = texts.words.dictionary_encode()
    vocab_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    word_hashes = hashes = np.fromiter(vocab_hashes, np.uint64)[
        encoded.indices.to_numpy()
    ]
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            gram_counts = np.maximum(texts.n_words - length + 1, 0)
            valid_hashes = hashes[concat_ranges(texts.offsets[:-1], gram_counts)].view(
                np.int64
            )
            yield pa.ListArray.from_arrays(
                lengths_to_offsets(gram_counts).astype(np.int32), valid_hashes
            )
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[length:]


def _template_grams(
    spark: SparkSession, patterns: Sequence[_Pattern], lengths: Sequence[int]
) -> tuple[DataFrame, int]:
    """Return one ``(_template, _offset, _gram)`` row per template n-gram, and the total size in bytes."""
    texts = pa.array([b" ".join(pattern.words) for pattern in patterns], pa.string())
    hashes = dict(zip(lengths, _rolling_hashes(split_lowercase_words(texts), lengths)))
    grams = [
        hashes[pattern.gram_words][template_id].as_py()
        for template_id, pattern in enumerate(patterns)
    ]
    columns = {
        "_template": pa.array(range(len(grams)), pa.int32()),
        "grams": pa.array(grams, pa.list_(pa.int64())),
    }
    rows = spark.createDataFrame(pa.table(columns)).selectExpr(
        "_template", "posexplode(grams) AS (_offset, _gram)"
    )
    return rows, fixed_row_bytes(3) * sum(map(len, grams))


def _votes(texts: DataFrame, patterns: Sequence[_Pattern]) -> DataFrame:
    """Count n-gram hits as ``_votes`` per document, ``_template`` and ``_diagonal``."""
    lengths = sorted({pattern.gram_words for pattern in patterns})

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices_by_bytes(batch["text"]):
                for grams in _rolling_hashes(
                    split_lowercase_words(batch["text"][rows]), lengths
                ):
                    yield pa.record_batch(
                        {name: batch[name][rows] for name in DOCUMENT_KEY}
                        | {"grams": grams}
                    )

    grams = texts.drop("doc_id").mapInArrow(
        hash_batches, "_id bigint, _version bigint, grams array<bigint>"
    )
    grams = grams.selectExpr(*DOCUMENT_KEY, "posexplode(grams) AS (_position, _gram)")
    template_grams, size_bytes = _template_grams(texts.sparkSession, patterns, lengths)
    if size_bytes <= BROADCAST_BYTES.of(texts):
        hits = grams.join(broadcast(template_grams), "_gram")
    else:
        salted_grams = (
            BitmapFilter(template_grams, "_gram")
            .passing(grams)
            .selectExpr("*", f"pmod(hash(_id, _position), {_N_SALTS}) AS _salt")
        )
        replicated_grams = template_grams.selectExpr(
            "*", f"explode(sequence(0, {_N_SALTS - 1})) AS _salt"
        )
        hits = salted_grams.join(replicated_grams.hint("merge"), ["_gram", "_salt"])
    diagonals = hits.selectExpr(
        *DOCUMENT_KEY, "_template", "_position - _offset AS _diagonal"
    )
    return grouped(diagonals, diagonals.columns, {"_votes": "count(1)"})


def _stretches(votes: DataFrame, patterns: Sequence[_Pattern]) -> DataFrame:
    """Merge nearby diagonals into candidate word spans, collected as ``_stretches`` for each document that has any."""

    def lookup_by_template(values: Sequence[int]) -> str:
        return f"{constant(list(values), 'array<int>')}[_template]"

    max_edits = lookup_by_template([p.max_edits for p in patterns])
    length = lookup_by_template([len(p.words) for p in patterns])
    window = (
        f"OVER (PARTITION BY {', '.join(DOCUMENT_KEY)}, _template ORDER BY _diagonal)"
    )
    gaps = votes.selectExpr(
        "*", f"_diagonal - lag(_diagonal) {window} > {max_edits} AS _is_apart"
    )
    bands = grouped(
        gaps.selectExpr("*", f"count_if(_is_apart) {window} AS _band"),
        [*DOCUMENT_KEY, "_template", "_band"],
        {
            "_first": "min(_diagonal)",
            "_last": "max(_diagonal)",
            "_votes": "sum(_votes)",
        },
    )
    candidates = bands.where(
        f"_votes >= {lookup_by_template([p.least_votes for p in patterns])}"
    )
    span_expr = f"array(_template, greatest(_first - {max_edits}, 0), _last + {length} + {max_edits})"
    return grouped(
        candidates,
        DOCUMENT_KEY,
        {"_stretches": f"sort_array(collect_list({span_expr}))"},
    )


def _verify_candidates(
    words: pa.Array, spans: list[list[int]], patterns: Sequence[_Pattern]
) -> list[tuple]:
    """Return the matches within a text's sorted ``(template, start, end)`` candidate spans."""
    merged_spans: list[list[int]] = []
    for template_id, start, end in spans:
        if (
            merged_spans
            and merged_spans[-1][0] == template_id
            and start < merged_spans[-1][2]
        ):
            merged_spans[-1][2] = end
        else:
            merged_spans.append([template_id, start, end])

    phrases, notices = [], []
    for template_id, span_start, span_end in merged_spans:
        label, template_words, max_edits, _ = patterns[template_id]
        for start, end, edits in find_approximate_matches(
            template_words, words[span_start:span_end].to_pylist(), max_edits
        ):
            match = (
                span_start + start,
                span_start + end,
                template_id,
                label,
                1 - edits / len(template_words),
            )
            (notices if max_edits else phrases).append(match)
    return sorted(phrases + list(_suppress_overlapping_matches(notices, len(words))))


def _suppress_overlapping_matches(
    matches: list[tuple], n_words: int
) -> Iterator[tuple]:
    """Yield matches best first, skipping any that are more than half covered by those already yielded."""
    is_covered = np.zeros(n_words if matches else 0, bool)
    for start, end, *rest in sorted(
        matches, key=lambda match: (-match[4], match[0] - match[1], match[2], match[0])
    ):
        if is_covered[start:end].mean() <= 0.5:
            is_covered[start:end] = True
            yield start, end, *rest
