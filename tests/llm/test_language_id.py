"""Tests for language identification, using synthetic languages."""

import math
import random
import unicodedata
import zlib
from collections import Counter
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pytest
import regex

from swellframe.llm import jobs
from swellframe.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from swellframe.llm.viterbi import viterbi_decode
from tests.llm.samples import make_documents_df, random_text
from tests.support import assert_rows, rows_of

SYLLABLES = {
    "ka": "ka to mi su na",
    "br": "brz sch wyk ost erg",
    "el": "λα μο ρι σε τυ",
    "ru": "да не по ст ры",
}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    return random_text(random.Random(seed), n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, 60, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 30 + ["ka"] * 5)
    ]
    rows += [(200, None, "ka"), (201, "", "br"), (202, generate_text("br", 500), None)]
    return train_language_model(
        make_documents_df(spark, rows, ", lang string"), max_documents_per_language=20
    )


@pytest.mark.parametrize("spread", [1, 3, 40])
def test_viterbi_maximizes_total_score_for_each_sequence(spread):
    rng, penalty = np.random.default_rng(spread), 25
    offsets = np.cumsum([0, 0, 1, 127, 128, 0, 1500, 5, 300, 0])
    scores = -rng.integers(0, spread + 1, (3, offsets[-1]), np.int32)
    spans = viterbi_decode(scores, offsets, penalty)
    states = np.repeat(spans.state, spans.end - spans.start)
    for start, end in pairwise(offsets):
        best_scores = np.zeros(3)
        for step in range(start, end):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + scores[:, step]
            )
        path = states[start:end]
        assert (
            scores[path, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def test_mixed_text_is_segmented_at_language_boundaries(spark, model):
    parts = [
        ("ka", "𝄞 " + generate_text("ka", 60)),
        ("br", generate_text("br", 12)),
        ("el", "ΛΑ"),
        ("ka", generate_text("ka", 10, 1)),
    ]
    text = ". ".join(part for _, part in parts)
    [(_, lang, score, spans)] = rows_of(
        identify_languages(make_documents_df(spark, [(1, text)]), model)
    )
    labelled = [(span["lang"], text[span["start"] : span["end"]]) for span in spans]
    assert labelled == [(name, part.strip("𝄞 ")) for name, part in parts]
    n_ka_letters = sum(
        character.isalpha()
        for name, part in parts
        for character in part
        if name == "ka"
    )
    assert (lang, score) == (
        "ka",
        pytest.approx(n_ka_letters / sum(map(str.isalpha, text)), abs=1e-3),
    )


def test_single_foreign_word_does_not_switch_language(spark, model):
    text = f"{generate_text('ka', 20)} ost {generate_text('ka', 20, 1)}"
    assert_rows(
        identify_languages(make_documents_df(spark, [(1, text)]), model).selectExpr(
            "size(spans)"
        ),
        [(1,)],
    )


def test_predicts_and_filters_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ?"),
        (4, "\u0301"),
        (5, "漢字"),
        (None, generate_text("ru", 5)),
        (6, generate_text("br", 200_000)),
        (7, generate_text("el", 9)),
        (7, generate_text("el", 9)),
        (8, f"{generate_text('el', 20)} {generate_text('ru', 21)}"),
    ]
    documents = make_documents_df(spark, rows)
    actual = identify_languages(documents, model).selectExpr(
        "doc_id", "lang_pred", "round(score, 1)"
    )
    undetermined = [(n, "und", 0.0) for n in range(1, 5)]
    high_confidence = [
        (None, "ru", 1.0),
        (6, "br", 1.0),
        (7, "el", 1.0),
        (7, "el", 1.0),
    ]
    assert_rows(
        actual, [*undetermined, (5, "ka", 0.0), *high_confidence, (8, "ru", 0.5)]
    )

    filtered = filter_by_language_score(documents, model, min_score=0.65)
    assert filtered.columns == documents.columns
    assert_rows(filtered.select("doc_id"), [row[:1] for row in high_confidence])


def test_duplicates_do_not_shrink_training_sample(spark):
    rows = [(n, generate_text("ka", 8, n), "ka") for n in range(30)]
    documents = make_documents_df(spark, rows, ", lang string")
    duplicated = documents.crossJoin(spark.range(1000))
    expected, actual = (
        train_language_model(df, max_documents_per_language=20)
        for df in (documents, duplicated)
    )
    assert np.array_equal(actual.log_probabilities, expected.log_probabilities)


def test_training_handles_thousands_of_rare_labels(spark):
    rows = [(n, generate_text("ka", 60, n), "ka") for n in range(30)] + [
        (n, generate_text("br", 3, n), f"x{n}") for n in range(30, 2030)
    ]
    trained_model = train_language_model(
        make_documents_df(
            spark, [*rows, (0, generate_text("el", 40), "el")], ", lang string"
        )
    )
    assert len(trained_model.languages) == 2002 and trained_model.seen.nbytes < 2**20
    actual = identify_languages(
        make_documents_df(
            spark, [(1, generate_text("ka", 900, 99)), (2, generate_text("el", 9, 1))]
        ),
        trained_model,
    )
    assert_rows(actual.select("doc_id", "lang_pred"), [(1, "ka"), (2, "el")])


def reference_word_features(text):
    """Yield each word's length, script and hashed 1- to 4-character n-grams ending at a letter or the trailing space."""
    for word in regex.findall(r"\p{L}+", (text or "").lower()):
        ngrams, hashes = [], [0] * (len(word) + 1)
        for n in range(4):
            hashes = [
                ((h ^ h >> 15) + ord(c)) * 0x9E3779B1 % 2**32
                for h, c in zip([n << 24, *hashes], word + " ")
            ]
            ngrams += [h >> 16 for h in hashes]
        yield len(word), unicodedata.name(word[0]).split()[0], ngrams


def reference_identify_language(models: dict, text, penalty=12 * 64):
    """Return the language, score and span count, using a textbook Viterbi pass that stores full paths."""
    words, paths = list(reference_word_features(text)), {
        lang: (0, []) for lang in models
    }
    if not words:
        return "und", 0.0, 0
    for length, script, ngrams in words:
        raw_scores = {
            lang: sum(map(score_ngram, ngrams)) // 4
            for lang, (scripts, score_ngram) in models.items()
            if script in scripts
        }
        emissions = {
            lang: (
                max(raw_scores[lang] - max(raw_scores.values()), -penalty)
                if lang in raw_scores
                else -2 * penalty - 1
            )
            for lang in models
        }
        best_score, best_path = max(paths.values(), key=lambda path: path[0])
        paths = {
            lang: (
                path
                if path[0] >= best_score - penalty
                else (best_score - penalty, best_path)
            )
            for lang, path in paths.items()
        }
        paths = {
            lang: (
                total + emissions[lang],
                [*steps, (lang, length, raw_scores, emissions)],
            )
            for lang, (total, steps) in paths.items()
        }
    letter_counts = Counter(dict.fromkeys(models, 0))
    weighted_counts = Counter()
    spans = [
        list(span)
        for _, span in groupby(
            max(paths.values(), key=lambda path: path[0])[1], lambda step: step[0]
        )
    ]
    for span in spans:
        lang, n_letters = span[0][0], sum(step[1] for step in span)
        candidates = {candidate for step in span for candidate in step[2]}
        letter_counts[lang] += n_letters
        weighted_counts[lang] += n_letters / sum(
            math.exp(min(sum(s[3][c] - s[3][lang] for s in span), 0) / 64)
            for c in candidates
        )
    best_lang = max(letter_counts, key=letter_counts.get)
    return best_lang, weighted_counts[best_lang] / letter_counts.total(), len(spans)


def train_reference_model(texts):
    words = [word for text in set(texts) for word in reference_word_features(text)]
    counts = Counter(ngram for _, _, ngrams in words for ngram in ngrams)
    total = counts.total()

    @cache
    def score_ngram(ngram):
        return int(np.log(0.95 * np.float32(counts[ngram] / total) + 0.05 / 2**16) * 64)

    return {script for _, script, _ in words}, score_ngram


def test_job_predictions_and_scores_match_reference_model(spark, tmp_path):
    rng = random.Random(9)
    syllables_by_lang = SYLLABLES | {"ko": "ka to mi su no"}
    labels = [
        lang for n, lang in enumerate(syllables_by_lang) for _ in range(60 - 10 * n)
    ]
    rows = [
        (n, random_text(rng, 20, syllables_by_lang[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    document_parts = (
        [
            random_text(
                rng, rng.randint(1, 9), rng.choice([*syllables_by_lang.values()])
            )
            for _ in range(n % 4)
        ]
        for n in range(150)
    )
    rows += [
        (1000 + n, ", ".join(parts).title(), None)
        for n, parts in enumerate(document_parts)
    ]
    make_documents_df(spark, rows, ", lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, *_ in rows
    }
    training_rows = [
        (text, lang) for doc_id, text, lang in rows if lang and not held_out[doc_id]
    ]
    langs_by_frequency = Counter(
        sorted(lang for _, lang in training_rows)
    ).most_common()
    models = {
        lang: train_reference_model(
            [text for text, label in training_rows if label == lang]
        )
        for lang, _ in langs_by_frequency
    }
    expected = [
        (doc_id, held_out[doc_id], *reference_identify_language(models, text))
        for doc_id, text, _ in rows
    ]
    assert_rows(jobs.predicted_languages(spark, str(tmp_path)), expected)


def test_empty_model_predicts_undetermined_and_handles_empty_input(spark):
    empty_model = train_language_model(make_documents_df(spark, [], ", lang string"))
    assert_rows(
        identify_languages(make_documents_df(spark, [(1, "kato")]), empty_model),
        [(1, "und", 0.0, [])],
    )
    assert identify_languages(make_documents_df(spark, []), empty_model).isEmpty()
    assert_rows(
        filter_by_language_score(
            make_documents_df(spark, [(1, "kato"), (2, "7")]), empty_model
        ).select("doc_id"),
        [(1,)],
    )
