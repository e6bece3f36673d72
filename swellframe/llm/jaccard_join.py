"""Exact Jaccard similarity self-join over word n-gram (shingle) sets, using prefix trees.

Identical sets are first deduplicated into one *node*. With shingles in a global order, rarest first, similar sets must
share a token in their short *prefixes*. Each set that shares one is assigned to a *family*, a block keyed by the most
frequent token in its prefix, which co-locates near duplicates. These sets, the family's *residents*, are indexed in a
prefix tree and also probe it. A set additionally probes, as a *visitor*, each family with a higher key that shares a
token with it, so every candidate pair is compared in exactly one tree. Large families are partitioned into *tiles* of
bounded size. A tile emits no pairs, only a link count and a representative for each set.

Processing every tile of a large family is quadratic and unnecessary for connected components. The first pass uses just
enough tiles for each set to be indexed in one and to probe another, which connects a cluster of near duplicates. The
second pass compares only the sets still outside their family's largest component against all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from swellframe.llm.arrays import lengths_to_offsets
from swellframe.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_rows,
    select_keyed_texts,
    repartition_small_input,
)
from swellframe.llm.prefix_tree import find_similar_sets
from swellframe.llm.scaling import (
    BitmapFilter,
    join_salted_groups,
    add_salt,
    aggregate_salted,
    small_arrow_batches,
    stored,
    materialize_with_aggregates,
)
from swellframe.llm.shingles import TOKEN_LEVEL, ShingleOrder, fit_shingle_order
from swellframe.operators.aggregate import grouped
from swellframe.operators.regions import connected_components
from swellframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Fixed weight added to each set's shingle count, which bounds the number of small sets per tile.
_SET_WEIGHT = 200

# Tokens up to this frequency level are too rare to cause skew, so they are not salted.
_UNSALTED_LEVELS = 4

_OUTLINE = "size bigint, digest binary, prefix array<bigint>"
_TILE = ["family", "stored_part", "probe_part"]
_TILES_PER_BATCH = 256
_LINKS = pa.schema({"node": pa.int64(), "root": pa.int64(), "n_links": pa.int64()})


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 400_000,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links`` for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets (see `ShingleOrder.sets`) is at least
    ``threshold``. ``component_id`` is the smallest id in the row's connected component. ``n_links`` counts the other
    rows linked to it, which takes O(g^2) work for g distinct near duplicates. ``tile_weight`` is the approximate number
    of shingles per tree and does not affect results. Shingles are compared by their length and a 54-bit hash.

    Texts that are null or have no words are never linked, and long texts are not truncated. Duplicate rows link to each
    other. ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty
    input produces empty output.
    """
    with small_arrow_batches(documents.sparkSession):
        clustered = _cluster_documents(
            documents, shingle_words, threshold, tile_weight, count_links
        )
    return clustered.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 400_000,
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` component, preserving all columns."""
    with small_arrow_batches(documents.sparkSession):
        clustered = _cluster_documents(
            documents, shingle_words, threshold, tile_weight, every_tile=False
        )
    keep_flags = grouped(
        clustered,
        DOCUMENT_KEY,
        {"_stays": "bool_or(is_first)", "_all_stay": "bool_and(is_first)"},
    )
    keep_flags = stored(keep_flags.where("NOT _all_stay"))
    rows = select_keyed_rows(documents)
    id_filter = BitmapFilter(keep_flags, "_id")
    flagged = id_filter.passing(rows).join(keep_flags, DOCUMENT_KEY, "left")
    flagged = flagged.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(DOCUMENT_KEY)} ORDER BY _id) AS _repeat",
    )
    retained = flagged.where("_stays IS NULL OR _stays AND _repeat = 1")
    return (
        id_filter.held_back(rows)
        .select("_columns")
        .union(retained.select("_columns"))
        .select("_columns.*")
    )


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_weight: int,
    every_tile: bool,
) -> DataFrame:
    if not (0 < threshold <= 1 and shingle_words > 0):
        raise ValueError("The threshold must be in (0, 1], and a shingle needs a word")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_keyed_texts(
        repartition_small_input(documents.select("doc_id", "text"))
    )
    order = fit_shingle_order(texts, shingle_words)
    signatures = add_salt(
        stored(_compute_set_signatures(texts, order, min_similarity)), "_row"
    )

    # Empty sets are never treated as duplicates of each other.
    signatures = signatures.selectExpr("*", "IF(size = 0, _row, -1) AS _apart")
    distinct_sets = aggregate_salted(
        signatures, ["digest", "_apart"], {"node": "min(_row)", "n_copies": "count(1)"}
    )
    row_nodes = stored(
        join_salted_groups(
            signatures.drop("prefix"), distinct_sets, ["digest", "_apart"]
        ).drop("digest", "_apart")
    )
    nodes = row_nodes.where("_row = node").select("node", *DOCUMENT_KEY, "n_copies")

    def find_links(node_tiles: DataFrame) -> DataFrame:
        return stored(
            _links(
                BitmapFilter(node_tiles, "_id")
                .passing(texts)
                .join(node_tiles, DOCUMENT_KEY),
                order,
                min_similarity,
            )
        )

    assignments = stored(
        _assign_families(
            _prefix_postings(signatures, min_similarity).join(
                nodes, "node", "left_semi"
            )
        )
    )
    node_tiles, stats = materialize_with_aggregates(
        _assign_tiles(
            assignments.selectExpr("*", "TRUE AS searches"), tile_weight, every_tile
        ).join(nodes, "node"),
        has_large_family="bool_or(array_max(tiles.stored_part) > 0)",
    )
    links = find_links(node_tiles)
    components = _merge_tile_components(links)
    if stats["has_large_family"] and not every_tile:
        unresolved, stats = materialize_with_aggregates(
            _unresolved_assignments(assignments, components, tile_weight),
            n_rows="count(1)",
        )
        if stats["n_rows"]:
            node_tiles = stored(
                _assign_tiles(unresolved, tile_weight, every_tile=True).join(
                    nodes, "node"
                )
            )
            components = _merge_tile_components(links.union(find_links(node_tiles)))
    return _with_components(row_nodes, components)


def _compute_set_signatures(
    texts: DataFrame, order: ShingleOrder, least: Fraction
) -> DataFrame:
    """Replace each text with the ``size``, ``digest`` and ``prefix`` of its shingle set, and add a ``_row`` id."""
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(_OUTLINE)])

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes = [], [], []
            for tokens in order.sets(batch["text"]):
                sizes.append(len(tokens))
                digests.append(xxhash.xxh3_128_digest(tokens))
                max_unmatched = (
                    len(tokens)
                    * (least.denominator - least.numerator)
                    // least.denominator
                )
                prefixes.append(tokens[: max_unmatched + 1].astype(np.int64))
            offsets = lengths_to_offsets(np.array(list(map(len, prefixes)))).astype(
                np.int32
            )
            signature_columns = [
                pa.array(sizes),
                pa.array(digests),
                pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *signature_columns], schema.names
            )

    return texts.mapInArrow(compute_signatures, schema).selectExpr(
        "*", "monotonically_increasing_id() AS _row"
    )


def _prefix_postings(signatures: DataFrame, least: Fraction) -> DataFrame:
    """Return a posting for each prefix ``token`` that could be a ``node``'s first match with a similar set.

    A token's position bounds the remaining overlap; ``reach`` is the largest set size for which that overlap still
    meets the threshold ``least``. ``family`` is a key for the token that increases with the number of rows sharing it.
    """
    reach_sql = f"(size - place) * {least.numerator + least.denominator} DIV {least.numerator} - size AS reach"
    postings = signatures.selectExpr(
        "_row AS node", "size", "xxhash64(digest) AS own", "prefix"
    )
    postings = postings.selectExpr(
        "node", "size", "own", "posexplode(prefix) AS (place, token)"
    )
    postings = postings.selectExpr("token", "node", "size", "own", reach_sql)
    aggregates = {
        "family": f"shiftleft(least(count(1), {2**23 - 1}), 40) | token & {2**40 - 1}",
        "may_link": "min(own) != max(own) AND max(reach) >= min(size)",
    }
    tokens = stored(
        grouped(postings, ["token"], aggregates).where("may_link").drop("may_link")
    )
    return _salted_join_on_token(
        BitmapFilter(tokens, "token").passing(postings.drop("own")), tokens
    )


def _salted_join_on_token(postings: DataFrame, summary: DataFrame) -> DataFrame:
    """Join on ``token``, using more salt buckets at higher frequency levels to mitigate skew."""
    n_salts = f"shiftleft(1, greatest({TOKEN_LEVEL} - {_UNSALTED_LEVELS}, 0))"
    replicated = summary.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    salted = postings.selectExpr("*", f"pmod(hash(node), {n_salts}) AS _salt")
    return salted.join(replicated, ["token", "_salt"]).drop("_salt")


def _assign_families(postings: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``family``, with the set ``size`` and a ``resides`` flag (false for visitors)."""
    residents = stored(
        postings.selectExpr("*", "max(family) OVER (PARTITION BY node) AS home").drop(
            "family"
        )
    )
    token_families = grouped(
        residents,
        {"token": "token", "host": "home"},
        {"least_size": "min(size)", "most_reach": "max(reach)"},
    )
    token_families = token_families.selectExpr(
        "*", "min(host) OVER (PARTITION BY token) AS lowest"
    ).where("host > lowest")
    visitors = _salted_join_on_token(residents, token_families).where(
        "host > home AND reach >= least_size AND most_reach >= size"
    )
    visitors = visitors.selectExpr("node", "size", "host AS family", "FALSE AS resides")
    return (
        residents.selectExpr("node", "size", "home AS family", "TRUE AS resides")
        .union(visitors)
        .distinct()
    )


def _unresolved_assignments(
    assignments: DataFrame, components: DataFrame, tile_weight: int
) -> DataFrame:
    """Return assignments covering all pairs in each large family, except those within its largest component.

    All members probe the residents outside that component. Visitors outside it also probe the residents inside it,
    using the bitwise complement of the family key.
    """
    labelled = assignments.join(
        components.select("node", "component"), "node", "left"
    ).selectExpr(
        *assignments.columns,
        "coalesce(component, node) AS component",
        f"size + {_SET_WEIGHT} AS weight",
    )
    labelled = add_salt(stored(labelled), "node")
    weights = {"weight": "sum(weight)", "housed": "sum(IF(resides, weight, 0))"}
    largest_sql = f"IF(count(1) > 1 AND sum(housed) > {tile_weight}, max(struct(weight, component)).component, NULL)"
    families = grouped(
        grouped(labelled, ["family", "component"], weights),
        ["family"],
        {"largest": largest_sql},
    )
    families = aggregate_salted(labelled, ["family"], {}).join(
        families.where("largest IS NOT NULL"), "family"
    )
    roles_sql = """stack(2,
        family, resides AND component != largest, TRUE,
        ~family, resides AND component = largest, NOT resides AND component != largest
    ) AS (family, resides, searches)"""
    return (
        join_salted_groups(labelled, families, ["family"])
        .selectExpr("node", "size", roles_sql)
        .where("resides OR searches")
    )


def _assign_tiles(
    assignments: DataFrame, tile_weight: int, every_tile: bool
) -> DataFrame:
    """Return the ``tiles`` assigned to each ``node``.

    Each family's build side (its residents) and probe side are hash-partitioned, and a tile pairs one partition from
    each side. Unless ``every_tile`` is set, each probe partition is paired with only one build partition.
    """
    assignments = add_salt(assignments, "node")
    aggregates = {
        "n_members": "count(1)",
        "n_stored": f"int(ceil(sum(IF(resides, size + {_SET_WEIGHT}, 0)) / {tile_weight}))",
        "n_probe": f"int(ceil(sum(IF(searches, size + {_SET_WEIGHT}, 0)) / {tile_weight}))",
    }
    families = aggregate_salted(assignments, ["family"], aggregates).where(
        "n_members > 1 AND n_stored > 0 AND n_probe > 0"
    )

    def tiles_sql(role: str, partitions: str, stored_part: str, probe_part: str) -> str:
        tile = f"""struct(family, {stored_part} AS stored_part, {probe_part} AS probe_part, resides,
            resides AND {stored_part} = own_stored AS is_stored, searches AND {probe_part} = own_probe AS is_probe)"""
        return f"IF({role}, transform({partitions}, part -> {tile}), array())"

    stored_parts = "sequence(0, n_stored - 1)"
    probe_parts = "sequence(0, n_probe - 1)"
    if not every_tile:
        stored_parts = "array(own_probe % n_stored)"
        probe_parts = "sequence(own_stored, n_probe - 1, n_stored)"
    probe_tiles = tiles_sql("searches", stored_parts, "part", "own_probe")
    stored_tiles = tiles_sql("resides", probe_parts, "own_stored", "part")
    # Hash a set's build and probe partitions independently so that it connects the two tiles.
    partition_exprs = (
        f"int(pmod(xxhash64(node, '{side}'), n_{side})) AS own_{side}"
        for side in ("stored", "probe")
    )
    partitioned = join_salted_groups(assignments, families, ["family"]).selectExpr(
        "*", *partition_exprs
    )
    return grouped(
        partitioned,
        ["node"],
        {"tiles": f"flatten(collect_list(array_union({probe_tiles}, {stored_tiles})))"},
    )


class _TileMember(NamedTuple):
    """A shingle set and its role in a tile."""

    family: int
    stored_part: int
    probe_part: int
    resides: bool
    is_stored: bool
    is_probe: bool
    node: int
    n_copies: int
    tokens: np.ndarray


def _links(members: DataFrame, order: ShingleOrder, least: Fraction) -> DataFrame:
    """Return, per tile, each linked ``node`` with its component ``root`` and its ``n_links`` to rows of other sets."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _TileMember(*row)
            for batch in batches
            for row in zip(
                *(batch[name].to_pylist() for name in _TileMember._fields[:-1]),
                order.sets(batch["text"]),
            )
        )
        tile_links = (
            _links_in_tile(tile, least)
            for _, tile in groupby(rows, lambda member: member[: len(_TILE)])
        )
        for link_batch in batched(tile_links, _TILES_PER_BATCH):
            yield pa.record_batch(list(np.concatenate(link_batch, axis=1)), _LINKS)

    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = members.selectExpr(
        "inline(tiles)", "node", "n_copies", "text"
    ).repartition(n_partitions, *_TILE)
    return partitioned.sortWithinPartitions(*_TILE, "node").mapInArrow(
        search_tiles, from_arrow_schema(_LINKS)
    )


def _links_in_tile(tile: Iterable[_TileMember], least: Fraction) -> np.ndarray:
    """Return an array with rows ``node``, ``root`` and ``n_links`` (see `_links`). Members must be sorted by node."""
    *columns, sets = zip(*{member.node: member for member in tile}.values())
    is_resident, is_stored, is_probe, node, n_copies = map(
        np.array, columns[len(_TILE) :]
    )
    n_links = np.zeros(len(node), np.int64)
    root = np.arange(len(node))
    if is_stored.any() and is_probe.any() and len(node) > 1:
        for member, matches in find_similar_sets(
            sets, np.flatnonzero(is_stored), np.flatnonzero(is_probe), least
        ):
            # A pair of residents matches twice, in this tile or another, so count only one direction.
            unique_matches = matches[~is_resident[matches] | (matches < member)]
            n_links[member] += n_copies[unique_matches].sum()
            n_links[unique_matches] += n_copies[member]
            should_merge = np.zeros(len(node), bool)
            should_merge[root[matches]] = should_merge[root[member]] = True
            root[should_merge[root]] = should_merge.argmax()
    return np.stack([node, node[root], n_links])[:, np.bincount(root)[root] > 1]


def _merge_tile_components(links: DataFrame) -> DataFrame:
    """Merge overlapping per-tile components and return each linked ``node`` with its ``n_links`` and ``component``."""
    nodes = stored(
        grouped(
            links,
            ["node"],
            {"roots": "sort_array(collect_set(root))", "n_links": "sum(n_links)"},
        )
    )
    merged = connected_components(
        nodes.selectExpr("roots[0] AS a", "explode(roots) AS b")
    )
    nodes = nodes.selectExpr("node", "n_links", "roots[0] AS root")
    nodes = nodes.join(merged.withColumnRenamed("node", "root"), "root", "left")
    return nodes.selectExpr("node", "n_links", "coalesce(component, root) AS component")


def _with_components(row_nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Join each node's component and link count back to its rows, and label each component with its first row's id."""
    components = aggregate_salted(row_nodes, ["node"], {}).join(components, "node")
    rows = join_salted_groups(row_nodes, components, ["node"], "left").selectExpr(
        *DOCUMENT_KEY,
        "doc_id",
        "_row",
        "_salt",
        "size AS n_shingles",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    rows = stored(rows)
    representatives = aggregate_salted(
        rows,
        ["component"],
        {"first": f"min(struct({', '.join(DOCUMENT_KEY)}, _row, doc_id))"},
    )
    return join_salted_groups(rows, representatives, ["component"]).selectExpr(
        "*", "first.doc_id AS component_id", "first._row = _row AS is_first"
    )
