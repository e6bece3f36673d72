"""Deduplicate repeated runs of lines using a suffix array over line ids, implemented entirely in Spark SQL.

A unique line cannot be part of a repeat, so unique lines split documents into *spans* of duplicate lines, and only
the suffixes of those spans are sorted. Suffixes are ranked by prefix doubling (Manber and Myers, 1993). The longest
common prefixes (LCPs) of adjacent suffixes are derived from the few irreducible values (Kärkkäinen, Manzini and
Puglisi, "Permuted longest-common-prefix array", 2009). The nested LCP intervals then give each maximal repeated run
with its length, occurrence count and first occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swellframe.functions.sql import pushdown_barrier, let, literal
from swellframe.llm.corpus import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    WHITE_SPACE,
    select_keyed_texts,
    repartition_small_input,
)
from swellframe.llm.lcp_intervals import longest_earlier_matches
from swellframe.llm.scaling import (
    BitmapFilter,
    join_salted_groups,
    add_salt,
    aggregate_salted,
    stored,
    materialize_with_aggregates,
    with_running_totals,
)
from swellframe.operators.aggregate import grouped
from swellframe.operators.joins import union_all

_DOCUMENT_KEY_SQL = ", ".join(DOCUMENT_KEY)

# A suffix is keyed by its document and ``at``, the index of its first line among the non-blank lines.
_SUFFIX_KEY = [*DOCUMENT_KEY, "at"]
_DOCUMENT_WINDOW = f"PARTITION BY {_DOCUMENT_KEY_SQL} ORDER BY at"

_LINES = r"split(text, '\n', -1)"
_NOT_BLANK = literal(f"[^{WHITE_SPACE}]")


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 2, long_line_chars: int = 200
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed``, the removed ``runs`` and the remaining
    ``text``. A run of at least ``min_lines`` lines, or a single line of at least ``long_line_chars`` code points, is
    removed if it also occurs in a document with a smaller id or earlier in the same document. Lines are split on line
    feeds and compared exactly. Blank lines are ignored when matching and are dropped only between two removed lines.

    A run is ``(start, end, n_lines, n_copies, source_id)`` and is maximal: no longer run containing it occurs earlier.
    It covers the zero-based line range ``[start, end)`` and has ``n_lines`` non-blank lines. It occurs ``n_copies``
    times in the corpus, first in document ``source_id``. Runs may be adjacent or overlap.

    Null text is treated as empty, which counts as one blank line. Long texts are processed in full, and each doubling
    of run length costs one extra pass. Null ids sort last. Duplicate rows count as one document and get the same
    result. Other columns are ignored. Empty input produces empty output.
    """
    texts = select_keyed_texts(
        repartition_small_input(documents.select("doc_id", "text"))
    )
    suffixes = with_common_prefixes(
        build_suffix_array(_stretches(texts, min_lines, long_line_chars))
    )
    repeats = stored(
        _maximal_runs(
            longest_earlier_matches(_run_starts(suffixes, min_lines)), min_lines
        )
    )

    bitmap_filter = BitmapFilter(repeats, "_id")
    rows = union_all(
        [
            bitmap_filter.passing(texts).join(repeats, DOCUMENT_KEY, "left"),
            bitmap_filter.held_back(texts),
        ]
    )
    run_expr = """named_struct('start', filled[own.at], 'end', filled[own.at + own.n_lines - 1] + 1,
        'n_lines', own.n_lines, 'n_copies', own.n_copies, 'source_id', own.source_id)"""
    non_blank_indices = (
        f"filter(sequence(0, size(lines) - 1), n -> lines[n] RLIKE {_NOT_BLANK})"
    )
    prev_end = "coalesce(get(runs, n - 1).end, 0)"
    is_contiguous = "get(repeats, n).at <= get(repeats, n).reached"
    gap_lines = f"slice(lines, {prev_end} + 1, IF({is_contiguous}, 0, coalesce(get(runs, n).start, size(lines)) - {prev_end}))"
    result_expr = let(
        r"struct(runs AS runs, size(lines) - size(kept) AS n_removed, array_join(kept, '\n') AS text)",
        lines=_LINES,
        filled=non_blank_indices,
        runs=f"transform(repeats, own -> {run_expr})",
        kept=f"flatten(transform(sequence(0, size(runs)), n -> {gap_lines}))",
    )
    return rows.selectExpr(
        "doc_id",
        "text",
        pushdown_barrier(cut=f"IF(repeats IS NULL, NULL, {result_expr})"),
    ).selectExpr(
        "doc_id",
        r"regexp_count(text, '\n') + 1L AS n_lines",
        "coalesce(cut.n_removed, 0L) AS n_removed",
        "coalesce(cut.runs, array()) AS runs",
        "coalesce(cut.text, text) AS text",
    )


def build_suffix_array(lines: DataFrame) -> DataFrame:
    """Sort suffixes by prefix doubling and add each suffix's sorted position as ``place``.

    Each row of ``lines`` is a suffix with the ``end`` of its span and ``ranks``, an array holding its line id. Each
    pass appends the rank of a prefix twice as long to the arrays that are still tied, so array order stays consistent
    with suffix order. A document is finished once none of its suffixes is both tied and longer than the ranked prefix.
    """
    active = lines.selectExpr("*", "TRUE AS tied")
    finished = []
    width = 1
    while True:
        is_unresolved = f"tied AND at + {width} < end"
        lookahead_expr = f"IF({is_unresolved}, lead(ranks, {width}) OVER ({_DOCUMENT_WINDOW}), NULL) AS ahead"
        active = active.selectExpr(
            "*",
            lookahead_expr,
            f"bool_or({is_unresolved}) OVER (PARTITION BY {_DOCUMENT_KEY_SQL}) AS goes_on",
        )
        active, totals = materialize_with_aggregates(active, n_open="count(ahead)")
        finished.append(active.where("NOT goes_on").select(*lines.columns))
        if not totals["n_open"]:
            return with_running_totals(
                union_all(finished), ["ranks", *_SUFFIX_KEY], place="1"
            )
        pairs = active.where("ahead IS NOT NULL").selectExpr(
            "*", "element_at(ranks, -1) AS own"
        )
        refined = _rank_suffixes(pairs, ["own", "ahead"]).selectExpr(
            *(name for name in lines.columns if name != "ranks"),
            "array_append(ranks, rank) AS ranks",
            "n > 1 AS tied",
        )
        resolved = active.where("goes_on AND ahead IS NULL").selectExpr(
            *lines.columns, "FALSE AS tied"
        )
        active = refined.unionByName(resolved)
        width = 2 * width


def with_common_prefixes(suffixes: DataFrame) -> DataFrame:
    """Add ``lcp``, the number of leading lines each suffix from `build_suffix_array` shares with its predecessor.

    If both have the same preceding line (``before``), the LCP is one less than that of the suffix starting at that
    line. Otherwise, matching ranks bound it to within a factor of two and the remaining lines are compared directly.
    """
    suffixes = stored(suffixes)
    predecessors = suffixes.selectExpr(
        "place + 1 AS place",
        f"struct({_DOCUMENT_KEY_SQL}, at, end, before, ranks) AS above",
    )
    pairs = suffixes.join(predecessors, "place").where(
        "ranks[0] = above.ranks[0] AND (before = above.before) IS NOT TRUE"
    )
    pairs = pairs.selectExpr(
        *_SUFFIX_KEY,
        "above",
        "size(filter(zip_with(ranks, above.ranks, (own, other) -> own = other), same -> same)) AS n_same",
        "least(end - at, above.end - above.at, shiftleft(1, n_same)) AS most",
        "least(most, shiftleft(1, n_same - 1)) AS known",
    )
    comparisons = pairs.selectExpr(
        "*", "explode(sequence(known - 1, most - 1)) AS step"
    )
    for prefix, name in (("", "own"), ("above.", "other")):
        line_ids = suffixes.selectExpr(
            "_id AS on_id",
            "_version AS on_version",
            "at AS on_at",
            f"ranks[0] AS {name}",
        )
        join_key_exprs = [
            f"{prefix}_id AS on_id",
            f"{prefix}_version AS on_version",
            f"{prefix}at + step AS on_at",
        ]
        comparisons = (
            comparisons.selectExpr("*", *join_key_exprs)
            .join(line_ids, line_ids.columns[:3])
            .drop(*line_ids.columns[:3])
        )
    irreducible_lcps = grouped(
        comparisons, _SUFFIX_KEY, {"lcp": "min(IF(own = other, most, step))"}
    )
    max_match_end = f"max(at + coalesce(lcp, 0)) OVER ({_DOCUMENT_WINDOW})"
    return suffixes.join(irreducible_lcps, _SUFFIX_KEY, "left").selectExpr(
        *suffixes.columns, f"{max_match_end} - at AS lcp"
    )


def _stretches(texts: DataFrame, min_lines: int, long_line_chars: int) -> DataFrame:
    """Find spans of duplicate lines as input for `build_suffix_array`. Lines are identified by a 128-bit hash."""
    hashes = "xxhash64(body) AS high, xxhash64(1, body) AS low"
    fingerprint = f"struct({hashes}, length(body) >= {long_line_chars} AS is_long)"
    fingerprints = f"array_compact(transform({_LINES}, body -> IF(body RLIKE {_NOT_BLANK}, {fingerprint}, NULL)))"
    lines = texts.selectExpr(
        *DOCUMENT_KEY, f"posexplode({fingerprints}) AS (at, outline)"
    ).select(*_SUFFIX_KEY, "outline.*")
    lines = stored(lines)
    candidates = BitmapFilter(
        grouped(lines, ["high"], {"n": "count(1)"}).where("n > 1"), "high"
    ).passing(lines)
    duplicates = (
        _rank_suffixes(candidates, ["high", "low"])
        .where("n > 1")
        .repartition(*DOCUMENT_KEY)
        .dropDuplicates(_SUFFIX_KEY)
    )

    with_span_ids = duplicates.selectExpr(
        "*", f"at - row_number() OVER ({_DOCUMENT_WINDOW}) AS stretch"
    )
    span_window = f"PARTITION BY {_DOCUMENT_KEY_SQL}, stretch"
    spans = with_span_ids.selectExpr(
        *_SUFFIX_KEY,
        "is_long",
        f"max(at) OVER ({span_window}) + 1 AS end",
        f"lag(rank) OVER ({span_window} ORDER BY at) AS before",
        "array(rank) AS ranks",
        f"count(1) OVER ({span_window}) >= {min_lines} OR bool_or(is_long) OVER ({span_window}) AS may_hold_run",
    )
    return spans.where("may_hold_run").drop("may_hold_run")


def _rank_suffixes(suffixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``rank`` that preserves the sort order of ``keys``, and the count ``n`` of suffixes with that rank."""
    suffixes = add_salt(suffixes, *_SUFFIX_KEY)
    groups = aggregate_salted(suffixes, keys, {"n": "count(1)"}).orderBy(*keys)
    return join_salted_groups(
        suffixes, groups.selectExpr("*", "monotonically_increasing_id() AS rank"), keys
    )


def _run_starts(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Select all suffixes whose first line can start a maximal run, as input for `longest_earlier_matches`.

    A line that always has the same predecessor cannot start a run, unless it is long enough to qualify on its own.
    """
    projected = suffixes.selectExpr(
        *_SUFFIX_KEY, "is_long", "place", "lcp", "before", "ranks[0] AS line_id"
    )
    projected = add_salt(stored(projected), *_SUFFIX_KEY)
    can_start_run = f"count(before) < count(1) OR min(before) != max(before) OR {min_lines > 1} AND bool_or(is_long)"
    start_lines = aggregate_salted(
        projected, ["line_id"], {"may_begin": can_start_run}
    ).where("may_begin")
    start_suffixes = join_salted_groups(
        projected, start_lines, ["line_id"], "left_semi"
    )
    return stored(
        start_suffixes.selectExpr(
            f"struct({_DOCUMENT_KEY_SQL}, at, is_long) AS suffix", "place", "lcp"
        )
    )


def _maximal_runs(matches: DataFrame, min_lines: int) -> DataFrame:
    """Collect each document's qualifying maximal ``repeats``, with the maximum end of prior runs as ``reached``."""
    runs = matches.selectExpr(
        "suffix.*",
        f"IF(length >= {min_lines}, length, int(suffix.is_long)) AS n_lines",
        "n_copies",
        f"nullif(source._id, {NULL_ID_SENTINEL}) AS source_id",
    )
    prev_max_end = f"max(at + n_lines) OVER ({_DOCUMENT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached"
    maximal = (
        runs.where("n_lines > 0")
        .selectExpr("*", prev_max_end)
        .where("reached IS NULL OR at + n_lines > reached")
    )
    repeats = (
        "sort_array(collect_list(struct(at, n_lines, n_copies, source_id, reached)))"
    )
    return grouped(maximal, DOCUMENT_KEY, {"repeats": repeats})
