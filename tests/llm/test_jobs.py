"""Tests for the jobs and pipeline on the provided corpus, using brute force, round trips and held-out accuracy."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from swellframe.llm import jobs, jobs_sql
from swellframe.llm.corpus import DOCUMENT_COLUMNS, read_table
from swellframe.llm.scaling import stored
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, random_text, with_clashing_columns
from tests.support import assert_rows, make_df, rows_of, read_table_rows

EXTRA_COLUMNS = ", lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def texts(given_tables):
    return [
        (row["doc_id"], row["text"])
        for row in read_table_rows(given_tables, "documents")
    ]


@pytest.fixture(scope="module")
def items(given_tables):
    return [
        (row["item_id"], row["text"])
        for row in read_table_rows(given_tables, "benchmark")
    ]


def expected_token_rows(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    doc_ids, sorted_texts = zip(*sorted(texts))
    encoded = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch_fast(
            list(sorted_texts), add_special_tokens=False
        )
    ]
    checksums = (
        zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        for ids in encoded
    )
    return list(
        zip(
            doc_ids,
            accumulate(map(len, encoded), initial=0),
            map(len, encoded),
            checksums,
        )
    )


def test_report_chats(spark, given_tables):
    turns_by_conversation = defaultdict(list)
    expected = []
    for row in sorted(
        read_table_rows(given_tables, "conversations"), key=lambda row: row["turn"]
    ):
        turns_by_conversation[row["conv_id"]].append((row["role"], row["text"] or ""))
    for conv_id, turns in turns_by_conversation.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                brute_force.sha256(full_text),
                len(assistant_text),
                brute_force.sha256(assistant_text),
            )
        )
    actual = jobs.report_chats(read_table(spark, given_tables, "conversations"))
    assert_rows(actual.select(*actual.columns[:5]), expected)


def test_secret_findings(spark, given_tables, texts):
    def expected_row(doc_id, text):
        spans = brute_force.find_base_secrets(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            brute_force.sha256(serialized),
            serialized,
        )

    assert_rows(
        jobs.secret_findings(spark, given_tables), [expected_row(*row) for row in texts]
    )


def test_exact_copies(spark, given_tables, texts):
    actual = rows_of(jobs.exact_copies(spark, given_tables))
    connection = duckdb.connect()
    connection.read_parquet(f"{given_tables}/documents.parquet").create_view(
        "documents"
    )
    assert_rows(actual, connection.sql(jobs_sql.EXACT_COPIES).fetchall())
    assert_rows(actual, brute_force.exact_copies(texts))


def test_deduplicated_lines(spark, given_tables, texts):
    actual = stored(jobs.deduplicated_lines(spark, given_tables))
    assert_rows(actual.drop("runs"), brute_force.without_repeated_lines(texts, 1, 200))
    assert_rows(
        actual.selectExpr("doc_id", "inline(runs)"),
        brute_force.find_maximal_line_runs(texts),
    )


def test_single_line_header_and_footer_are_kept_only_in_first_document(spark, tmp_path):
    # The pages are synthetic.
    rows = [(n, f"Welcome to the harbour news\nstory {n}\nBye") for n in range(40)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    runs = [
        {"start": n, "end": n + 1, "n_lines": 1, "n_copies": 40, "source_id": 0}
        for n in (0, 2)
    ]
    deduplicated_rows = [(n, 3, 2, runs, f"story {n}") for n in range(1, 40)]
    assert_rows(
        jobs.deduplicated_lines(spark, str(tmp_path)),
        [(0, 3, 0, [], rows[0][1]), *deduplicated_rows],
    )


def test_token_checksums(spark, given_tables, texts):
    assert_rows(jobs.token_checksums(spark, given_tables), expected_token_rows(texts))


def test_benchmark_leaks(spark, given_tables, texts, items):
    n_items = Counter(
        pair[0] for pair in brute_force.find_contamination(texts, items, Fraction(4, 5))
    )
    actual = jobs.benchmark_leaks(spark, given_tables).drop("containment")
    assert n_items
    assert_rows(
        actual, [(doc_id, doc_id in n_items, n_items[doc_id]) for doc_id, _ in texts]
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, given_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(given_tables, "documents")
    }
    actual = rows_of(jobs.predicted_languages(spark, given_tables))
    assert_rows(
        [row[:2] for row in actual],
        [(key, zlib.crc32(str(key).encode()) % 5 == 0) for key in labels],
    )
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, *_ in actual
        if held_out
    ]
    assert sum(correct) / len(correct) >= 0.97


def test_deduplicated_passages(spark, given_tables, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            brute_force.sha256(deduplicated),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force.without_repeated_passages(
            texts, 50
        )
    ]
    assert_rows(jobs.deduplicated_passages(spark, given_tables), expected)


def test_similar_documents(spark, given_tables, texts):
    expected = brute_force.find_near_duplicates(texts, 4, Fraction(17, 20))
    assert_rows(
        jobs.similar_documents(spark, given_tables), [row[:3] for row in expected]
    )


def test_benchmark_like_sample(spark, given_tables, texts, items):
    expected = brute_force.importance_sample(
        texts, [text for _, text in items], 1, 10_000, percent=10, seed=2024
    )
    assert_rows(
        jobs.benchmark_like_sample(spark, given_tables).drop("n_words"), expected
    )


def test_license_findings(spark, given_tables, texts):
    base_phrases = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    extra_phrases = {
        "all-rights-reserved": b"all rights reserved",
        "cc-by-nc": b"cc by nc",
    }

    def find_phrase_positions(words, phrases):
        pairs = [(label, phrase.split()) for label, phrase in phrases.items()]
        return [
            (pos, label)
            for label, tokens in pairs
            for pos in range(len(words))
            if words[pos : pos + len(tokens)] == tokens
        ]

    def expected_row(doc_id, text):
        words = brute_force.tokenize_words(text)
        base_matches = dict(find_phrase_positions(words, base_phrases))
        all_matches = dict(find_phrase_positions(words, base_phrases | extra_phrases))
        labels = (
            ",".join(sorted(set(matches.values())))
            for matches in (base_matches, all_matches)
        )
        position_bounds = min(base_matches, default=None), max(
            base_matches, default=None
        )
        return (
            doc_id,
            len(words),
            len(base_matches),
            *position_bounds,
            *labels,
            float(bool(all_matches)),
        )

    assert_rows(
        jobs.license_findings(spark, given_tables),
        [expected_row(*row) for row in texts],
    )


def test_report_periodic_runs(spark, texts):
    # The added periodic runs are synthetic.
    rows = [
        *texts,
        (-1, " a\tb  c\n" * 5 + "x " * 15 + "y"),
        (-2, None),
        (None, "ab " * 11),
    ]
    expected = [
        brute_force.periodic_run_report(
            key, re.findall(brute_force.WORD_PATTERN, text or "")
        )
        for key, text in rows
    ]
    assert_rows(jobs.report_periodic_runs(make_documents_df(spark, rows)), expected)


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, given_tables, items
):
    rows = [
        tuple(row[name] for name in DOCUMENT_COLUMNS)
        for row in read_table_rows(given_tables, "documents")
    ]
    long_text = " ".join(text[::-1] for _, text, lang, *_ in rows[:200] if lang == "en")
    edge_cases = [
        rows[1],
        (None, rows[2][1], None, None, None),
        (-1, None, "en", "a", 0),
        (-2, "", None, None, 0),
        (-3, "1 + 2", "fr", "a", 5),
        (-4, long_text, None, None, None),
    ]
    documents = make_documents_df(spark, rows + edge_cases, EXTRA_COLUMNS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stored(stage(spark, with_clashing_columns(documents), given_tables))
        assert documents.columns == DOCUMENT_COLUMNS
        stage_outputs.append(rows_of(documents.select("doc_id", "text")))
    language_filtered, deduplicated, decontaminated, mixed = stage_outputs

    assert (
        len(language_filtered) > 0.9 * len(rows)
        and not {-1, -2, -3} & dict(language_filtered).keys()
    )
    assert_rows(
        [row[:1] for row in deduplicated],
        {
            row[2:3]
            for row in brute_force.find_near_duplicates(
                language_filtered, 5, Fraction(4, 5)
            )
        },
    )
    contaminated_ids = {
        pair[0]
        for pair in brute_force.find_contamination(deduplicated, items, Fraction(4, 5))
    }
    assert_rows(
        decontaminated, [row for row in deduplicated if row[0] not in contaminated_ids]
    )
    assert (
        contaminated_ids
        and set(mixed) < set(decontaminated)
        and 1 < max(Counter(mixed).values()) <= 3
    )
    assert_rows(
        corpus_pipeline.STAGES[-1][1](spark, documents, given_tables),
        expected_token_rows(mixed),
    )


def test_pipeline_writes_tokens_for_clean_deduplicated_documents(spark, tmp_path):
    # The documents and the benchmark item are synthetic.
    rng = random.Random(1)
    clean_rows = [(n, random_text(rng, 150)) for n in range(20)]
    item = random_text(rng, 30)
    rejected_rows = [
        (20, f"{clean_rows[0][1]} again"),
        (21, f"{random_text(rng, 90)} {item}"),
        (22, "1 + 2"),
        (23, None),
    ]
    rows = [(*row, "ka", "only", 0) for row in clean_rows + rejected_rows]
    make_documents_df(spark, rows, EXTRA_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)), expected_token_rows(clean_rows)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, [], EXTRA_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.sql("SELECT 1L AS item_id, '' AS text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
