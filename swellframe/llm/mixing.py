"""Mix sources to target weights using Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from swellframe.functions.sql import literal
from swellframe.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_EXPRS,
    TEXT,
    WHITE_SPACE,
    repartition_small_input,
)
from swellframe.llm.scaling import (
    join_salted_groups,
    add_salt,
    aggregate_salted,
    stored,
    materialize_with_aggregates,
    with_running_totals,
)
from swellframe.operators.aggregate import grouped

Weights = Sequence[float] | Mapping[str | None, float]

# Non-null key columns that sort sources in code point order, with the null source last.
_SOURCE_KEY = ["_is_unnamed", "_name"]
_SOURCE_KEY_EXPRS = [
    "source IS NULL AS _is_unnamed",
    "coalesce(CAST(source AS STRING), '') AS _name",
]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    importance: str = "ln(1 + size)",
    seed: int = 0,
) -> DataFrame:
    """Return a per-row sampling plan: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources by ``weights``: either
    a mapping from source name to weight (default 0), or a list cycled over the sources in code point order, null last.
    Each ``target`` is capped at ``max_copies`` times its source's size, and the excess is redistributed by weight.

    Each source is first replicated in full as many times as its target allows. The remainder is a sample with a fixed
    word count. Each document's inclusion probability is proportional to ``importance``, a SQL expression that must be
    positive wherever ``size`` is. Documents are ranked by the ratio of random odds to inclusion odds and selected in
    order up to the cutoff nearest the target, so a source deviates from its target by at most half a document. The
    result is deterministic for a given ``seed``.

    Texts that are null or have no words have size 0 and are never sampled. Long texts are never truncated. Null is
    treated as a regular source. Rows with null or duplicate ids are counted separately. Other columns are ignored.
    Empty input produces empty output.
    """
    plan = _build_mix_plan(documents, weights, budget, max_copies, importance, seed)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    importance: str = "ln(1 + size)",
    seed: int = 0,
) -> DataFrame:
    """Sample and replicate rows according to `plan_mix`, preserving all columns."""
    plan = _build_mix_plan(documents, weights, budget, max_copies, importance, seed)
    join_keys = [*DOCUMENT_KEY, *_SOURCE_KEY]
    copy_counts = grouped(
        plan, join_keys, {"_copies": "sum(copies)", "_n_rows": "count(1)"}
    ).where("_copies > 0")
    rows = documents.selectExpr(
        *DOCUMENT_KEY_EXPRS, *_SOURCE_KEY_EXPRS, "struct(*) AS _columns"
    ).join(stored(copy_counts), join_keys)
    # Duplicate rows share a key, so distribute that key's copies evenly across them.
    row_number = f"row_number() OVER (PARTITION BY {', '.join(join_keys)} ORDER BY _id)"
    allocations = rows.selectExpr(
        "_columns", f"int((_copies + {row_number} - 1) DIV _n_rows) AS _share"
    )
    return allocations.selectExpr("inline(array_repeat(_columns, _share))")


def _build_mix_plan(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    importance: str,
    seed: int,
) -> DataFrame:
    size_expr = f"bigint(regexp_count({TEXT}, {literal(f'[^{WHITE_SPACE}]+')})) AS size"
    texts = repartition_small_input(documents.select("doc_id", "text", "source"))
    sizes = add_salt(
        stored(
            texts.selectExpr(
                *DOCUMENT_KEY_EXPRS, *_SOURCE_KEY_EXPRS, "doc_id", size_expr
            )
        ),
        *DOCUMENT_KEY,
    )
    sizes = sizes.selectExpr(
        "*", f"IF(size > 0, double({importance}), 0) AS _importance"
    )
    sources = aggregate_salted(
        sizes,
        _SOURCE_KEY,
        {"source_size": "sum(size)", "_mass": "sum(size * _importance)"},
    )
    sources = with_running_totals(
        sources, _SOURCE_KEY, _place="1", _source_start="source_size"
    )
    sources = _with_targets(
        sources.selectExpr("*", f"{_weight(weights)} AS _weight"), budget, max_copies
    )

    full_copies = "IF(source_size > 0, floor(target / source_size), 0)"
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}L, _id, _version), 12) + 0.5D) / {2**52}D"
    )
    ranked = join_salted_groups(sizes, sources, _SOURCE_KEY).selectExpr(
        *DOCUMENT_KEY,
        *_SOURCE_KEY,
        "doc_id",
        "size",
        "source_size",
        "target",
        "_source_start",
        f"{full_copies} AS _whole",
        "target - _whole * source_size AS _rest",
        "IF(_mass > 0, least(_rest * _importance / _mass, 1), 0) AS _chance",
        f"{uniform} AS _draw",
        "IF(_chance > 0, _draw / (1 - _draw) * (1 - _chance) / _chance, double('inf')) AS _rank",
    )
    ranked = with_running_totals(
        ranked.drop("_chance", "_draw"),
        [*_SOURCE_KEY, "_rank", *DOCUMENT_KEY],
        _before="size",
    )
    is_sampled = "_before - _source_start + size / 2 < _rest"
    return ranked.selectExpr(
        "*", f"IF(size > 0, _whole + int({is_sampled}), 0) AS copies"
    )


def _weight(weights: Weights) -> str:
    """Build a SQL expression that looks up a source's weight by ``_name`` or by its sorted position ``_place``."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs at least one weight, and none below zero")
    literals = [literal(float(value)) for value in values]
    if not isinstance(weights, Mapping):
        return f"array({', '.join(literals)})[int(_place % {len(values)})]"
    when_clauses = (
        f"WHEN IF(_is_unnamed, NULL, _name) <=> {literal(name)} THEN {sql}"
        for name, sql in zip(weights, literals)
    )
    return f"CASE {' '.join(when_clauses)} ELSE 0D END"


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a shared scale factor, limited to its cap.

    Sources saturate in order of cap / weight. Assuming that only the first k are saturated gives a lower bound on the
    scale factor that is exact for the correct k, so the scale factor is the maximum over all k.
    """
    capped = sources.selectExpr(
        "*",
        f"{max_copies} * source_size AS _cap",
        "try_divide(_cap, _weight) AS _full_at",
    )
    capped, totals = materialize_with_aggregates(
        capped, words="sum(source_size)", weight="sum(_weight)"
    )
    weighted = capped.where("_weight > 0").select(
        "_full_at", *_SOURCE_KEY, "_cap", "_weight"
    )
    cumulative = with_running_totals(
        weighted, ["_full_at", *_SOURCE_KEY], _full_words="_cap", _full_weight="_weight"
    )
    remaining_words = f"{literal(float(budget * (totals['words'] or 0)))} - _full_words"
    remaining_weight = f"{literal(float(totals['weight'] or 0))} - _full_weight"
    scale_factor = cumulative.selectExpr(
        f"max(try_divide({remaining_words}, {remaining_weight}))"
    ).first()[0]
    return capped.selectExpr(
        "*", f"least(double(_cap), _weight * {literal(scale_factor or 0.0)}) AS target"
    )
