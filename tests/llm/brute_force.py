"""Brute-force reference implementations that compute the expected output of each operator."""

from __future__ import annotations

import hashlib
import math
import os.path
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import regex

from tests.llm.samples import Row, by_id

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def exact_copies(rows: list[Row]) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), by_id(row))):
        groups["".join(re.findall(WORD_PATTERN, row[1] or ""))].append(row[0])
    return [
        (doc_id, ids[0], len(ids), n == 0, sha256(text))
        for text, ids in groups.items()
        for n, doc_id in enumerate(ids)
    ]


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def without_repeated_lines(
    rows: list[Row], min_lines: int, long_line_chars: int
) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=by_id):
        lines = (text or "").split("\n")
        nonblank = [
            line_no
            for line_no, line in enumerate(lines)
            if re.search(WORD_PATTERN, line)
        ]
        duplicates = set()
        for i, line_no in enumerate(nonblank):
            run_length = 1 if len(lines[line_no]) >= long_line_chars else min_lines
            run = tuple(lines[n] for n in nonblank[i : i + run_length])
            if len(run) == run_length and run in seen:
                duplicates.update(range(i, i + run_length))
            full_run = tuple(lines[n] for n in nonblank[i : i + min_lines])
            if len(full_run) == min_lines and full_run in seen:
                duplicates.update(range(i, i + min_lines))
            seen.update([run, full_run])
        removed = {
            n
            for i in duplicates
            for n in range(
                nonblank[i], nonblank[i + 1] if i + 1 in duplicates else nonblank[i] + 1
            )
        }
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (doc_id, len(lines), len(removed), deduped_text)
    return [results[row] for row in rows]


def find_maximal_line_runs(rows: list[Row]) -> list[tuple]:
    """Return (id, start, end, line count, occurrences, source id) for each maximal run of lines seen earlier."""
    line_index, runs = defaultdict(list), []
    for doc_id, text in sorted(set(rows), key=by_id):
        nonblank = {
            n: line
            for n, line in enumerate((text or "").split("\n"))
            if re.search(WORD_PATTERN, line)
        }
        document = (doc_id, list(nonblank), list(nonblank.values()))
        for i, line in enumerate(nonblank.values()):
            line_index[line].append((document, i))
    for occurrences in line_index.values():
        for n, ((doc_id, line_numbers, lines), i) in enumerate(occurrences):
            prefix_lengths = [
                len(os.path.commonprefix([lines[i:], other[2][j:]]))
                for other, j in occurrences
            ]
            if length := max(prefix_lengths[:n], default=0):
                source_id = occurrences[prefix_lengths.index(length)][0][0]
                n_copies = sum(size >= length for size in prefix_lengths)
                runs.append(
                    (
                        doc_id,
                        line_numbers[i],
                        line_numbers[i + length - 1] + 1,
                        length,
                        n_copies,
                        source_id,
                    )
                )
    longest = {(run[0], run[2]): run for run in sorted(runs, key=lambda run: run[3])}
    return list(longest.values())


def find_contamination(
    rows: list[Row], items: list[Row], min_containment: Fraction, n_words: int = 5
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        spaced = regex.sub(
            r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]",
            r" \g<0> ",
            (text or "").lower(),
        )
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced)

    def get_shingles(text: str | None, *lengths: int) -> set:
        words = tokenize(text)
        return {
            tuple(words[start : start + n])
            for n in lengths
            if n
            for start in range(len(words) - n + 1)
        }

    item_shingles = [
        (item_id, get_shingles(text, min(len(tokenize(text)), n_words)))
        for item_id, text in set(items)
    ]
    doc_shingles = (
        (doc_id, get_shingles(text, *range(1, n_words + 1)))
        for doc_id, text in set(rows)
    )
    pairs = (
        (doc_id, item_id, len(doc_set & item_set), len(item_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    )
    return [
        (*pair, pair[2] / pair[3])
        for pair in pairs
        if pair[3] and pair[2] >= min_containment * pair[3]
    ]


def without_repeated_passages(rows: list[Row], min_bytes: int) -> list[tuple]:
    seen, results = set(), []
    for _, group in groupby(sorted(rows, key=by_id), by_id):
        group_windows = set()
        for doc_id, text in group:
            data = (text or "").encode()
            mask = bytearray(len(data))
            for start in range(len(data) - min_bytes + 1):
                group_windows.add(window := data[start : start + min_bytes])
                if window in seen:
                    mask[start : start + min_bytes] = b"\1" * min_bytes
            spans = [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", mask)
            ]
            results.append(
                (
                    doc_id,
                    len(data),
                    spans,
                    bytes(byte for byte, masked in zip(data, mask) if not masked),
                )
            )
        seen |= group_windows
    return results


def find_near_duplicates(
    rows: list[Row], n_words: int, min_jaccard: Fraction
) -> list[tuple]:
    doc_words = [
        re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
        for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[n : n + n_words])
            for n in range(max(len(words) - n_words + 1, bool(words)))
        }
        for words in doc_words
    ]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and min_size >= float(min_jaccard) * max_size - 1
            and len(shingle_sets[a] & shingle_sets[b])
            >= min_jaccard * len(shingle_sets[a] | shingle_sets[b])
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = [
        min((rows[member] for member in cluster), key=by_id)[0] for cluster in clusters
    ]
    return [
        (row[0], len(shingles), cluster_id, n)
        for row, shingles, cluster_id, n in zip(
            rows, shingle_sets, cluster_ids, degrees
        )
    ]


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def importance_sample(
    rows: list[Row],
    target: list,
    max_words: int,
    n_buckets: int,
    percent: int,
    seed: int,
) -> list:
    """Return (id, feature count, weight, score, rank) for each row."""

    def hash_ngrams(text):
        words = tokenize_words(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    features = [hash_ngrams(text) for _, text in rows]
    source_counts, target_counts = (
        Counter(bucket for buckets in corpus for bucket in buckets)
        for corpus in (features, map(hash_ngrams, target))
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in range(n_buckets)
    ]
    scored = []
    for (doc_id, text), buckets in zip(rows, features):
        uniform = (
            int(sha256(f"{seed}:{'' if doc_id is None else doc_id}")[:8], 16) + 0.5
        ) / 2**32
        weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            (
                doc_id,
                len(buckets),
                weight,
                weight + gumbel_noise,
                len(tokenize_words(text)) >= 20,
            )
        )
    scored.sort(key=lambda row: (not row[4], -row[3], by_id(row)))
    sample_size = percent * sum(row[4] for row in scored) // 100
    return [
        (*row[:4], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    ]


def edit_distances(pattern: list, words: list) -> list[int]:
    """Return, for each end offset in ``words``, the minimum edit distance from the pattern to a span ending there."""
    row = [0] * (len(words) + 1)
    for n, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [n]
        for i, word in enumerate(words):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (word != pattern_word),
                )
            )
    return row


def approximate_matches(
    pattern: list, words: list, max_edits: int
) -> list[tuple[int, int, int]]:
    matches, offset = [], 0
    while min(distances := edit_distances(pattern, words[offset:])) <= max_edits:
        first_end = next(
            n for n, distance in enumerate(distances) if distance <= max_edits
        )
        edits = min(distances[first_end : first_end + 2 * max_edits + 1])
        end = offset + distances.index(edits, first_end)
        matches.append(
            (
                end
                - edit_distances(pattern[::-1], words[offset:end][::-1]).index(edits),
                end,
                edits,
            )
        )
        offset = end
    return matches


def periodic_runs(
    words: list[str], min_words: int
) -> tuple[list[tuple[int, int, int]], list[str]]:
    """Try every period at every offset. Return the (start, length, period) runs and the words with repeats removed."""
    ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        starts, ends = (
            np.flatnonzero(np.diff(np.r_[False, ids[period:] == ids[:-period], False]))
            .reshape(-1, 2)
            .T
        )
        is_long = ends - starts >= max(period, min_words - period)
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            periods.setdefault((start, end + period - start), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, [word for i, word in enumerate(words) if i not in dropped]


def periodic_run_report(doc_id: int | None, words: list[str]) -> tuple:
    runs, deduped_words = periodic_runs(words, 12)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        doc_id,
        len(runs),
        *longest_stats,
        sha256("".join("%d,%d,%d\n" % run for run in runs)),
        sha256(" ".join(deduped_words)),
    )
