"""Language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi decoding
with a language-switch penalty then turns the scores into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct
from pyspark.sql.pandas.types import from_arrow_type

from swellframe.llm.arrays import lengths_to_offsets, batch_slices_by_bytes
from swellframe.llm.corpus import TEXT, repartition_small_input
from swellframe.llm.scripts import (
    MAX_NGRAM_LENGTH,
    MARK,
    N_CLASSES,
    N_FEATURES,
    Alphabet,
    Words,
)
from swellframe.llm.viterbi import Spans, viterbi_decode
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import fixed_row_bytes, with_join_hint
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Scores are fixed-point log probabilities with this many units per nat, so that decoding is exact.
_SCORE_SCALE = 64
_SMOOTHING = 0.05
_MIN_SCRIPT_SHARE = 0.01

# Limit on text bytes times languages per decoding batch. A batch always holds at least one text.
_DECODE_BATCH_SIZE = 2**25

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model for any number of ``languages``, most frequent first. ``writes`` flags the scripts each one uses.

    Storage is sparse: only the n-grams ``seen`` in a language and their ``log_probabilities`` are stored, both indexed
    by per-language ``offsets``. A spurious label therefore uses memory only in proportion to its training text.
    """

    languages: tuple[str, ...]
    offsets: np.ndarray
    seen: np.ndarray
    log_probabilities: np.ndarray
    writes: np.ndarray
    alphabet: Alphabet

    def table(self, language_index: int) -> np.ndarray:
        """Return the log probability of every n-gram feature for the given language."""
        entries = slice(*self.offsets[language_index : language_index + 2])
        table = np.full(N_FEATURES, _log_probability(np.float32(0)))
        table[self.seen[entries]] = self.log_probabilities[entries]
        return table

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``spans`` for each text, as described in `identify_languages`."""
        words = self.alphabet.words(texts)
        if not self.languages or not len(words.which):
            return pa.array(
                [{"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts),
                _PREDICTION_TYPE,
            )
        penalty = round(switch_penalty * _SCORE_SCALE)
        # Always include the most frequent language as a fallback for scripts that no language uses.
        candidates = np.union1d(
            [0], np.flatnonzero(self.writes[:, np.unique(words.script)].any(axis=1))
        )
        scores = self._word_scores(words, candidates, penalty).take(words.which, axis=1)
        spans = viterbi_decode(scores, words.offsets, penalty)

        text_index = np.searchsorted(words.offsets, spans.start, side="right") - 1
        letter_counts, weighted_counts = np.zeros((2, len(texts), len(candidates)))
        np.add.at(
            letter_counts,
            (text_index, spans.state),
            _count_span_letters(spans, words, words.script > MARK),
        )
        n_known_letters = _count_span_letters(
            spans, words, self.writes.any(axis=0)[words.script]
        )
        np.add.at(
            weighted_counts,
            (text_index, spans.state),
            n_known_letters * self._certainty(spans, words, scores, candidates),
        )
        best = letter_counts.argmax(axis=1)
        n_letters = letter_counts.sum(axis=1)
        score = np.minimum(
            weighted_counts[np.arange(len(texts)), best] / np.maximum(n_letters, 1), 1
        )

        labels = pa.array(
            [*(self.languages[index] for index in candidates), UNDETERMINED]
        )
        fields = [
            words.start[spans.start],
            words.end[spans.end - 1],
            labels.take(spans.state),
        ]
        span_array = pa.StructArray.from_arrays(fields, fields=list(_SPAN_TYPE)).filter(
            n_letters[text_index] > 0
        )
        n_spans = np.bincount(text_index, minlength=len(texts)) * (n_letters > 0)
        span_array = pa.ListArray.from_arrays(
            lengths_to_offsets(n_spans).astype(np.int32), span_array
        )
        predicted = labels.take(np.where(n_letters > 0, best, len(candidates)))
        return pa.StructArray.from_arrays(
            [predicted, score, span_array], fields=list(_PREDICTION_TYPE)
        )

    def _word_scores(
        self, words: Words, candidates: np.ndarray, penalty: int
    ) -> np.ndarray:
        """Return each distinct word's log probability per candidate language, relative to the best candidate.

        Scores are clipped at one switch penalty, so a single name or loanword cannot create a span. Languages that do
        not use the word's script score low enough that switching away and back is cheaper.
        """
        features = list(words.features())
        starts = lengths_to_offsets(words.length + 1)[:-1]
        uses_script = self.writes[candidates][:, words.script]
        scores = np.empty(uses_script.shape, np.int64)
        for row, table in zip(scores, map(self.table, candidates)):
            row[:] = np.add.reduceat(
                sum(table.take(ngrams) for ngrams in features), starts, dtype=np.int64
            )
        scores = np.where(uses_script, scores // MAX_NGRAM_LENGTH, -(2**62))
        return np.maximum(
            scores - scores.max(axis=0),
            np.where(uses_script, -penalty, -2 * penalty - 1),
        ).astype(np.int32)

    def _certainty(
        self, spans: Spans, words: Words, scores: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the posterior probability of each span's language, among languages that use one of its scripts."""
        span_scores = np.add.reduceat(scores, spans.start, axis=1, dtype=np.int64)
        script_masks = np.bitwise_or.reduceat(
            (1 << words.script.astype(np.int64))[words.which], spans.start
        )
        shares_script = (self.writes[candidates] @ (1 << np.arange(N_CLASSES)))[
            :, None
        ] & script_masks > 0
        odds = np.exp(
            np.minimum(
                span_scores - span_scores[spans.state, np.arange(len(script_masks))], 0
            )
            / _SCORE_SCALE
        )
        return 1 / np.maximum((odds * shares_script).sum(axis=0), 1)


def train_language_model(
    labelled: DataFrame, max_documents_per_language: int = 2000
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a non-null ``lang``.

    Texts are deduplicated, and each language is deterministically downsampled to at most ``max_documents_per_language``
    distinct texts. If there are no labelled rows, the model has no languages.
    """
    labelled = labelled.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT} AS text"
    )
    language_stats = grouped(
        labelled,
        ["lang"],
        {"n_rows": "count(1)", "n_texts": "count(DISTINCT xxhash64(text))"},
    )
    language_stats = language_stats.toArrow().sort_by(
        [("n_rows", "descending"), ("lang", "ascending")]
    )
    languages = tuple(language_stats["lang"].to_pylist())
    alphabet = Alphabet()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_indices = batch["language"].to_numpy()
            for language in np.unique(language_indices):
                texts = batch["text"].filter(language_indices == language)
                counts = sum(
                    _counts(alphabet.words(texts[rows]))
                    for rows in batch_slices_by_bytes(texts)
                )
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "language": np.full(len(seen), language),
                        "slot": seen,
                        "n": counts[seen],
                    }
                )

    sample = _sample_per_language(labelled, language_stats, max_documents_per_language)
    partial_counts = sample.mapInArrow(
        count_features, "language long, slot long, n long"
    )
    feature_counts = grouped(
        partial_counts, ["language", "slot"], {"n": "sum(n)"}
    ).toArrow()
    feature_counts = feature_counts.sort_by(
        [("language", "ascending"), ("slot", "ascending")]
    )
    language, slot, n = (column.to_numpy() for column in feature_counts.columns)
    is_script = slot >= N_FEATURES
    frequency = (
        n / np.bincount(2 * language + is_script, n)[2 * language + is_script]
    ).astype(np.float32)
    uses_script = np.zeros((len(languages), N_CLASSES), bool)
    uses_script[language[is_script], slot[is_script] - N_FEATURES] = (
        frequency[is_script] >= _MIN_SCRIPT_SHARE
    )
    offsets = np.searchsorted(language[~is_script], np.arange(len(languages) + 1))
    seen = slot[~is_script]
    return LanguageModel(
        languages,
        offsets,
        seen.astype(np.uint16),
        _log_probability(frequency[~is_script]),
        uses_script,
        alphabet,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, predicting from ``text`` alone.

    A span is ``(start, end, lang)`` in code points, with an exclusive end. Each language switch costs
    ``switch_penalty`` nats. ``lang_pred`` is the language whose spans contain the most letters, with ties going to the
    more frequent language. ``score`` is the fraction of all letters in those spans, weighted by span confidence.

    Texts that are null or have no letters get ``und`` with score 0 and no spans, as do all texts if the model has no
    languages. Letters in a script that no language uses add nothing to the score; a text with only such letters gets
    the most frequent language. Long texts are decoded in full, using memory proportional to word count times candidate
    languages. Null and duplicate ids are passed through, and other columns are ignored.
    """
    texts = repartition_small_input(documents.select("doc_id", "text"))
    return texts.select(
        "doc_id", _prediction_column(model, switch_penalty).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Keep rows that `identify_languages` assigns a language scoring at least ``min_score``, preserving all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.where(expr(TEXT).rlike(r"\p{L}"))
    prediction = _prediction_column(model, switch_penalty).alias("verdict")
    scored = repartition_small_input(documents).select(
        struct("*").alias("row"), prediction
    )
    return scored.where(
        f"verdict.lang_pred != '{UNDETERMINED}' AND verdict.score >= {min_score}"
    ).select("row.*")


def _prediction_column(model: LanguageModel, switch_penalty: float) -> Column:
    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        max_bytes = max(_DECODE_BATCH_SIZE // max(len(model.languages), 32), 1)
        return pa.concat_arrays(
            [
                model.label(texts[rows], switch_penalty)
                for rows in batch_slices_by_bytes(texts, max_bytes)
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    return predict.asNondeterministic()(expr(TEXT))


def _log_probability(frequency: np.ndarray) -> np.ndarray:
    """Convert an n-gram's relative frequency in a language to a smoothed, fixed-point log probability."""
    return (
        np.log((1 - _SMOOTHING) * frequency + _SMOOTHING / N_FEATURES) * _SCORE_SCALE
    ).astype(np.int16)


def _sample_per_language(
    labelled: DataFrame, language_stats: pa.Table, max_texts: int
) -> DataFrame:
    """Return ``language`` index and ``text`` for each language's ``max_texts`` lowest-hash distinct texts."""
    indexed = language_stats.append_column(
        "language", pa.array(np.arange(len(language_stats)))
    )
    languages = with_join_hint(
        labelled.sparkSession.createDataFrame(indexed),
        indexed.nbytes + len(language_stats) * fixed_row_bytes(4),
    )
    hashed = labelled.join(languages, "lang").selectExpr(
        "language", "n_texts", "text", "xxhash64(text) AS _draw"
    )
    # Before sorting, filter out texts whose hashes are far above the expected cutoff.
    candidates = hashed.where(
        f"_draw / {2.0**64}D + 0.5D <= {2 * max_texts + 100} / n_texts"
    )
    deduplicated = candidates.dropDuplicates(["language", "_draw"])
    ranked = deduplicated.selectExpr(
        "*", "row_number() OVER (PARTITION BY language ORDER BY _draw) AS _place"
    )
    return ranked.where(f"_place <= {max_texts}").select("language", "text")


def _counts(words: Words) -> np.ndarray:
    """Return the count of each n-gram feature, followed by the letter count of each script."""
    word_counts = np.bincount(words.which, minlength=len(words.length)) * (
        words.script > MARK
    )
    symbol_weights = np.repeat(word_counts, words.length + 1)
    ngram_counts = sum(
        np.bincount(ngrams, symbol_weights, N_FEATURES) for ngrams in words.features()
    )
    return np.concatenate(
        [ngram_counts, np.bincount(words.script, word_counts * words.length, N_CLASSES)]
    ).astype(np.int64)


def _count_span_letters(
    spans: Spans, words: Words, word_mask: np.ndarray
) -> np.ndarray:
    """Count the letters in each span, including only words selected by ``word_mask`` (one flag per distinct word)."""
    return np.add.reduceat((words.length * word_mask)[words.which], spans.start)
