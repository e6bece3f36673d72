"""Sampling of documents that resemble a target corpus.

Implements importance resampling over hashed word n-grams (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). Texts are scanned three times: to find frequent words, to count features per bucket and
to compute document weights. They are never shuffled; only counters and one small row per document are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from swellframe.functions.sql import literal
from swellframe.llm.arrays import lengths_to_offsets, batch_slices_by_bytes
from swellframe.llm.corpus import (
    DOCUMENT_KEY,
    TEXT,
    select_keyed_rows,
    select_keyed_texts,
    repartition_small_input,
)
from swellframe.llm.head_vocabulary import HeadVocabulary, fit_head_vocabulary
from swellframe.llm.scaling import (
    BitmapFilter,
    stored,
    materialize_with_aggregates,
    with_running_totals,
)
from swellframe.llm.words import SplitTexts, split_lowercase_words
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import join_summary, union_all
from swellframe.session import register_pickle_by_value, run_concurrently

register_pickle_by_value(__name__)

# Weights and scores are fixed-point logarithms with this many units per nat, so sums are exact in any order.
LOG_RATIO_SCALE = 1000


@dataclass(frozen=True)
class Features:
    """Hashes n-grams of 1 to ``max_words`` words into buckets by CRC-32, using a broadcast head vocabulary."""

    max_words: int
    n_buckets: int
    head: Broadcast

    def buckets(self, texts: SplitTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the text index (in ascending order) and bucket of every feature."""
        for text_indices, crcs in HeadVocabulary(*self.head.value).crcs(
            texts, self.max_words
        ):
            yield text_indices, crcs % self.n_buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios (``gains``) of target to corpus, scaled by `LOG_RATIO_SCALE`."""

    features: Features
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute ``n_words``, ``n_features`` and the log importance ``weight`` for each text."""
        tokenized = split_lowercase_words(texts)
        n_features, weights = np.zeros((2, len(texts)), np.int64)
        for text_indices, buckets in self.features.buckets(tokenized):
            offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            n_features += np.diff(offsets)
            weights += np.diff(lengths_to_offsets(self.gains[buckets])[offsets])
        return {
            "n_words": tokenized.n_words,
            "n_features": n_features,
            "weight": weights,
        }


def fit_importance(
    documents: DataFrame,
    target: DataFrame,
    max_words: int = 2,
    n_buckets: int = 10_000,
    head_size: int = 2**15,
) -> ImportanceModel:
    """Fit an importance model by comparing the ``text`` feature distributions of ``target`` and ``documents``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A bucket's gain is the log ratio
    of its target probability to its corpus probability, with add-one smoothing, scaled and rounded down. Bucket counts
    are exact. ``head_size`` frequent unigrams and bigrams, under 100 bytes each, are broadcast; this setting does not
    affect results.

    Null and empty texts have no features, long texts are not truncated, and duplicate rows are each counted.
    An empty table gives a uniform distribution over buckets. Other columns are ignored.
    """
    if min(max_words, n_buckets) < 1:
        raise ValueError("Features need at least one word and one bucket")
    spark = documents.sparkSession
    corpus_texts, target_texts = (
        repartition_small_input(df.select("text")).selectExpr(f"{TEXT} AS text")
        for df in (documents, target)
    )
    vocabulary = fit_head_vocabulary(corpus_texts, head_size, with_pairs=max_words > 1)
    features = Features(
        max_words, n_buckets, spark.sparkContext.broadcast(tuple(vocabulary))
    )
    corpus_counts, target_counts = run_concurrently(
        spark,
        lambda: _totals(corpus_texts, features),
        lambda: _totals(target_texts, features),
    )
    ratios = (
        (target_counts + 1.0)
        * (corpus_counts.sum() + n_buckets)
        / ((corpus_counts + 1.0) * (target_counts.sum() + n_buckets))
    )
    return ImportanceModel(
        features, np.floor(LOG_RATIO_SCALE * np.log(ratios)).astype(np.int64)
    )


def sample_by_importance(
    documents: DataFrame,
    model: ImportanceModel,
    share: float = 0.1,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for each input row.

    ``weight`` is the sum of the log ratios of a text's features. ``score`` adds Gumbel noise derived from ``seed`` and
    the id, so the top scores form a weighted sample without replacement. ``share`` is the fraction to sample from the
    rows with at least ``min_words`` words, with the sample size rounded down. Sampled rows get a 1-based ``rank``, with
    ties broken by smallest id; all other rows get null.

    Null and empty texts have no features and a weight of 0, and long texts are not truncated. Null ids are hashed as
    the empty string for the noise and sort last in ties. Duplicate rows are each counted and get consecutive ranks.
    Other columns are ignored, and empty input gives empty output.
    """
    return _rank_by_importance(documents, model, share, min_words, seed).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    share: float = 0.1,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by `sample_by_importance`, preserving all columns.

    Rows with the same id and text are included together, even if the sample cutoff falls between them.
    """
    ranked = _rank_by_importance(documents, model, share, min_words, seed)
    sampled_keys = stored(
        ranked.where("rank IS NOT NULL").select(*DOCUMENT_KEY).distinct()
    )
    candidates = BitmapFilter(sampled_keys, *DOCUMENT_KEY).passing(
        select_keyed_rows(documents)
    )
    return join_summary(candidates, sampled_keys, DOCUMENT_KEY, "left_semi").select(
        "_columns.*"
    )


def _totals(texts: DataFrame, features: Features) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits at most one row per bucket, regardless of skew."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for row_slice in batch_slices_by_bytes(batch["text"]):
                for _, buckets in features.buckets(
                    split_lowercase_words(batch["text"][row_slice])
                ):
                    counts += np.bincount(buckets, minlength=features.n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    bucket_counts = grouped(
        texts.mapInArrow(count_buckets, "bucket bigint, n bigint"),
        ["bucket"],
        {"n": "sum(n)"},
    ).toArrow()
    totals = np.zeros(features.n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _rank_by_importance(
    documents: DataFrame,
    model: ImportanceModel,
    share: float,
    min_words: int,
    seed: int,
) -> DataFrame:
    if not 0 <= share <= 1:
        raise ValueError("The share to draw lies from 0 to 1")
    texts = select_keyed_texts(
        repartition_small_input(documents.select("doc_id", "text"))
    )
    passthrough_dtypes = texts.drop("text").dtypes

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices_by_bytes(batch["text"]):
                passthrough_columns = {
                    name: batch[name][row_slice] for name, _ in passthrough_dtypes
                }
                yield pa.record_batch(
                    passthrough_columns | model.weigh(batch["text"][row_slice])
                )

    schema_fields = [
        *map(" ".join, passthrough_dtypes),
        "n_words bigint",
        "n_features bigint",
        "weight bigint",
    ]
    digest_sql = (
        f"sha2(concat({literal(f'{seed}:')}, coalesce(string(doc_id), '')), 256)"
    )
    uniform_sql = f"(bigint(conv(left({digest_sql}, 8), 16, 10)) + 0.5D) / {2**32}D"
    # The row id breaks ties between duplicate rows, so the ranking can split them across range partitions.
    scored = texts.mapInArrow(compute_weights, ", ".join(schema_fields)).selectExpr(
        "*",
        f"weight + floor(-{LOG_RATIO_SCALE}D * ln(-ln({uniform_sql}))) AS score",
        "monotonically_increasing_id() AS _row",
    )
    is_eligible = f"n_words >= {literal(min_words)}"
    scored, aggregates = materialize_with_aggregates(
        scored, n_eligible=f"count_if({is_eligible})"
    )
    sample_size = math.floor(Fraction(str(share)) * (aggregates["n_eligible"] or 0))

    eligible = scored.where(is_eligible).selectExpr("*", "-score AS _shortfall")
    indexed = with_running_totals(
        eligible, ["_shortfall", *DOCUMENT_KEY, "_row"], _n_better="1"
    )
    ranked = indexed.selectExpr(
        *scored.columns, f"IF(_n_better < {sample_size}, _n_better + 1, NULL) AS rank"
    )
    return union_all([ranked, scored.where(f"NOT {is_eligible}")])
