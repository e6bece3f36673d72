"""Tests for importance resampling towards a target corpus."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swellframe.llm.head_vocabulary import build_head_vocabulary, fit_head_vocabulary
from swellframe.llm.importance import sample_by_importance, fit_importance, resample
from swellframe.llm.words import split_lowercase_words
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_rows, make_documents_df, random_text
from tests.support import assert_rows, rows_of


@settings(deadline=None)
@given(
    st.lists(st.text("aAb é,\n_9", max_size=30), min_size=1, max_size=4),
    st.sets(
        st.sampled_from(
            [b"a", b"b", b"ab", "é".encode(), b"a b", b"b a", b"a a", b"9 a"]
        )
    ),
)
def test_ngram_checksums_match_crc32_for_any_head_vocabulary(texts, entries):
    actual = build_head_vocabulary(entries).crcs(
        split_lowercase_words(pa.array(texts)), max_words=3
    )
    doc_words = [brute_force.tokenize_words(text) for text in texts]
    for n, (doc_indices, crcs) in enumerate(actual, 1):
        ngrams = [
            (doc_index, words[i : i + n])
            for doc_index, words in enumerate(doc_words)
            for i in range(len(words) - n + 1)
        ]
        assert list(zip(doc_indices, crcs)) == [
            (doc_index, zlib.crc32(b" ".join(ngram))) for doc_index, ngram in ngrams
        ]


def test_head_vocabulary_includes_frequent_words_and_bigrams_but_not_long_words(spark):
    rows = [(n, f"of the u{n} of the v{n} w{n} of the " + "z" * 65) for n in range(300)]
    vocabulary = fit_head_vocabulary(
        make_documents_df(spark, rows), size=8, with_pairs=True
    )
    assert {b"of", b"the"} <= set(vocabulary.words.to_pylist()) and zlib.crc32(
        b"of the"
    ) in vocabulary.pair_crcs
    assert (
        max(map(len, vocabulary.words.to_pylist())) < 65 and len(vocabulary.words) <= 16
    )


@pytest.mark.parametrize(("max_words", "head_size"), [(1, 2**15), (2, 50), (3, 0)])
def test_weights_scores_and_ranks_match_brute_force(spark, max_words, head_size):
    rows = make_edge_case_rows()
    target = [
        (1, random_text(random.Random(3), 300, "ka to mi")),
        (1, "KA, to! É_é"),
        (None, None),
        (2, ""),
    ]
    documents_df = make_documents_df(spark, rows)
    model = fit_importance(
        documents_df, make_documents_df(spark, target), max_words, 997, head_size
    )
    expected = brute_force.importance_sample(
        rows, [text for _, text in target], max_words, 997, percent=29, seed=7
    )
    assert_rows(
        sample_by_importance(documents_df, model, share=0.29, seed=7).drop("n_words"),
        expected,
    )


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    rng = random.Random(5)
    rows = [
        (n, random_text(rng, 30, "zu bo xi" if n % 5 == 0 else "ka to mi"))
        for n in range(200)
    ]
    documents_df = make_documents_df(spark, rows)
    sampled_df = resample(
        documents_df,
        fit_importance(
            documents_df,
            make_documents_df(spark, [(0, random_text(rng, 5000, "zu bo xi"))]),
        ),
    )
    assert sampled_df.columns == documents_df.columns
    assert [doc_id % 5 for (doc_id,) in rows_of(sampled_df.select("doc_id"))] == [
        0
    ] * 20


def test_duplicate_rows_get_consecutive_ranks_and_are_sampled_together(spark):
    documents_df = make_documents_df(spark, [(4, "word " * 20)] * 30)
    model = fit_importance(documents_df, documents_df)
    assert_rows(
        sample_by_importance(documents_df, model).select("rank"),
        [(1,), (2,), (3,)] + [(None,)] * 27,
    )
    assert resample(documents_df, model).count() == 30


def test_handles_empty_source_or_target(spark):
    empty_df = make_documents_df(spark, [])
    rows = [(1, "a b a"), (2, None)]
    assert sample_by_importance(
        empty_df, fit_importance(empty_df, make_documents_df(spark, rows))
    ).isEmpty()
    assert resample(empty_df, fit_importance(empty_df, empty_df)).isEmpty()
    documents_df = make_documents_df(spark, rows)
    result_df = sample_by_importance(
        documents_df, fit_importance(documents_df, empty_df)
    ).drop("n_words")
    assert_rows(
        result_df,
        brute_force.importance_sample(rows, [], 2, 10_000, percent=10, seed=0),
    )
