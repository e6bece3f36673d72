"""Tests for secret scanning and the scan ledger. All credentials in this file are fake."""

from dataclasses import replace

from swellframe.llm.secret_ledger import BASE_RULES, Rule, SecretLedger
from tests.llm import brute_force
from tests.llm.samples import make_documents_df
from tests.support import assert_rows, make_df, rows_of

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "MADEUP01" * 2


def findings(df):
    return [
        (*row[:-2], [tuple(span.values()) for span in row[-1]]) for row in rows_of(df)
    ]


def test_spans_match_reference_regexes(spark, tmp_path):
    texts = [
        f'𝄞é Token = "{HEX_SECRET}" and {AWS_ACCESS_KEY}, AKIASHORT',
        "token:token:abcdefgh password=12345 API_KEY':  'abc/def",
        f"{HEX_SECRET[:23]} {HEX_SECRET[:24]}",
        "paſſword=abcdefgh",
        f"secret={HEX_SECRET} " * 3000,
        None,
        "",
        "nothing here",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (None, texts[2]),
        (50, texts[0]),
    ]
    scanned = SecretLedger(spark, str(tmp_path / "ledger")).scan(
        make_documents_df(spark, rows)
    )
    assert_rows(
        findings(scanned),
        [(doc_id, brute_force.find_base_secrets(text)) for doc_id, text in rows],
    )


def test_detects_known_credential_formats(spark, tmp_path):
    text = "db://reader:made-up@host -----BEGIN MADE UP PRIVATE KEY----- eyJmadeup001.eyJmadeup002.madeup003"
    [(_, spans)] = findings(
        SecretLedger(spark, str(tmp_path / "ledger")).scan(
            make_documents_df(spark, [(1, text)])
        )
    )
    assert [kind for kind, *_ in spans] == ["url_password", "private_key", "jwt"]


def test_only_new_blobs_and_new_rule_versions_are_scanned(spark, tmp_path):
    def scan(rows, rules):
        ledger = SecretLedger(spark, str(tmp_path / "ledger"))
        versions = make_df(spark, rows, "path string, rev int, text string")
        results = findings(ledger.scan(versions, ["path", "rev"], rules))
        return sorted(results), ledger.entries().count()

    history = [("a", 1, HEX_SECRET), ("a", 2, "mended"), ("b", 1, HEX_SECRET)]
    expected = [("a", 1, [("hex", 0, 32)]), ("a", 2, []), ("b", 1, [("hex", 0, 32)])]
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == (expected, 6)

    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_chars=40)]
    actual, n_entries = scan([*history, ("c", 1, AWS_ACCESS_KEY)], stricter_rules)
    assert actual == [
        ("a", 1, []),
        ("a", 2, []),
        ("b", 1, []),
        ("c", 1, [("access", 0, 20)]),
    ]
    assert n_entries == 6 + 2 + 3


def test_any_rule_change_produces_new_version():
    assert (
        len(
            {
                rule.version
                for rule in [
                    Rule("a", "x"),
                    Rule("a", "y"),
                    Rule("a", "x", 0, 2),
                    Rule("b", "x"),
                ]
            }
        )
        == 4
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        SecretLedger(spark, str(tmp_path / "ledger"))
        .scan(make_documents_df(spark, []))
        .isEmpty()
    )
