"""Exact n-gram Jaccard self-join, computed as a blocked product of the document-shingle incidence matrix with itself.

Entry (x, y) of the product is the overlap of two documents. Each tile multiplies two row blocks, one column block at a
time, and prunes a pair as soon as it cannot reach the minimum overlap for its set sizes. The rest of the module skips
unnecessary tiles without introducing false negatives:

1. Rows with too many unique shingles cannot match and are pruned. Checking a fixed fraction of each row is sufficient.
2. Identical rows are merged, and rows that share most shingles are grouped into a ``family`` and put in the same blocks.
3. Each block is multiplied with the first block of its family, which connects near-duplicate clusters in linear time.
4. Prefix filtering: rows that are not yet connected are compared only if they share one of their rarest shingles
   (Bayardo, Ma and Srikant, 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from fleetsnap.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    as_bytes,
    chunks,
    select_with_key,
    get_lengths,
    map_batches,
    map_groups,
    repeat_keys,
    unwrap_documents,
    wrap_documents,
)
from fleetsnap.llm.hashing import (
    differs_from_previous,
    compute_fingerprints,
    rolling_hashes,
)
from fleetsnap.llm.lone import filter_unique_fingerprints
from fleetsnap.llm.tiles import (
    LINKS_SCHEMA,
    find_link_components,
    assign_blocks,
    summarize_links,
    with_components,
)
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.workspace import materialize

_HEAD_SLACK, _HEAD_EXTRA = Fraction(1, 12), 8
_BLOCK_ENTRIES = 1 << 19
_BLOCK_COLUMNS = 2048
_BLOCK_COPIES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their ``shingle_words``-gram sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of ``text``: its sparse row in the incidence matrix."""
        word_hashes = compute_fingerprints(text.lower().split())
        hashes = np.sort(
            rolling_hashes(word_hashes, min(self.shingle_words, len(word_hashes))).view(
                np.int64
            )
        )
        return hashes[differs_from_previous(hashes)]

    def least_overlap(self, size, other_size):
        """Return the minimum overlap for sets of these sizes to meet the similarity threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def head_size(self, size: int) -> int:
        return (
            math.floor(size * (Fraction(100 - self.percent, 100) + _HEAD_SLACK))
            + _HEAD_EXTRA
        )

    def is_isolated(self, size: int, n_unique: int) -> bool:
        """Return whether a row's head (hash-ordered prefix) has too many shingles absent from all other heads to match.

        Let t be the threshold, and let a matching row lack b of this row's shingles and have a others, so that
        b + t a <= (1 - t) size. Heads are a fraction s >= 1 - t of their rows, so fewer than s b + (1 - s) a + 1 of this
        head's shingles are missing from the matching row's head, or else at most b. Neither exceeds (1 - t) size + 1.
        """
        return 100 * (n_unique - 1) >= (100 - self.percent) * size


def _emit_prefix_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        rows = map(similarity.shingles, as_bytes(chunk["text"]))
        heads = [row[: similarity.head_size(len(row))] for row in rows]
        yield [*repeat_keys(chunk, get_lengths(heads)), np.concatenate(heads)]


def _build_shingle_rows(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        rows = [similarity.shingles(text) for text in as_bytes(chunk["text"])]
        candidate_rows = [
            None if not len(row) or similarity.is_isolated(len(row), n_unique) else row
            for row, n_unique in zip(rows, chunk["count"].fill_null(0).to_pylist())
        ]
        content_hashes = [
            None if row is None else xxhash.xxh3_128_digest(row)
            for row in candidate_rows
        ]
        yield [
            *chunk.select([*DOC_KEY, "doc_id"]).columns,
            get_lengths(rows),
            content_hashes,
            candidate_rows,
        ]


def _build_incidence_rows(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``n_shingles`` per document, plus ``shingles`` and their digest ``content`` unless it is isolated."""
    heads_df = map_batches(
        texts_df.drop("doc_id"),
        partial(_emit_prefix_shingles, similarity),
        f"{DOC_KEY_SCHEMA}, shingle bigint",
    )
    counted_df = texts_df.join(
        materialize(
            filter_unique_fingerprints(heads_df, ["shingle"]).groupBy(*DOC_KEY).count()
        ),
        DOC_KEY,
        "left",
    )
    schema = f"{DOC_KEY_SCHEMA}, doc_id bigint, n_shingles bigint, content binary, shingles array<bigint>"
    return materialize(
        map_batches(counted_df, partial(_build_shingle_rows, similarity), schema)
    )


def _compute_prefixes(nodes_df: DataFrame, percent: int) -> DataFrame:
    """Return the candidate rows, each with its ``family`` and the shared shingles among its rarest ones.

    With shingles ordered by ascending frequency, two linked rows share one that is in the larger row's ``prefix`` and
    among the first ``n_indexed`` of the smaller row's. A shingle's ``leader`` is the smallest node id containing it, and
    a row's ``family`` is the leader of the majority of its shingles. Without a majority, it falls back to the leader of
    its most frequent prefix shingle, so that a hot shingle does not generate candidate pairs of individual rows.
    """
    entries_df = nodes_df.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_stats_df = entries_df.groupBy("shingle").agg(
        count("*").alias("n_rows"), F.min("node").alias("leader")
    )
    shared_df = skew_safe_join(
        entries_df, shingle_stats_df.filter(col("n_rows") > 1), "shingle", "inner"
    ).repartition("node")
    rows_df = shared_df.groupBy("node", "n_shingles").agg(
        sort_array(collect_list(struct("n_rows", "shingle", "leader"))).alias("shared"),
        sort_array(collect_list("leader")).alias("leaders"),
    )
    size = col("n_shingles")
    n_shared = F.size("shared")

    def prefix_length(denominator: int, factor: int = 1) -> Column:
        min_overlap = expr(
            f"(n_shingles * {factor * percent} + {denominator - 1}) div {denominator}"
        )
        return (n_shared - min_overlap + 1).cast("int")

    median_leader = get("leaders", shiftright(n_shared, 1))
    has_majority = (
        2 * (n_shared - F.size(array_remove("leaders", median_leader))) > size
    )
    return rows_df.filter(prefix_length(100) > 0).select(
        "node",
        "n_shingles",
        when(has_majority, median_leader)
        .otherwise(get("shared", prefix_length(100) - 1)["leader"])
        .alias("family"),
        F.slice("shared.shingle", 1, prefix_length(100)).alias("prefix"),
        prefix_length(100 + percent, factor=2).alias("n_indexed"),
    )


def _to_dense_blocks(
    rows: pa.Array, columns: np.ndarray
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each sparse row's nonzero count within the sorted ``columns``, and those columns as dense blocks."""
    entries, row_idx = (
        rows.flatten().to_numpy(),
        pc.list_parent_indices(rows).to_numpy(),
    )
    col_idx = np.searchsorted(columns, entries)
    matched_idx = np.flatnonzero(columns.take(col_idx, mode="clip") == entries)
    matched_idx = matched_idx[np.argsort(col_idx[matched_idx])]
    row_idx, col_idx = row_idx[matched_idx], col_idx[matched_idx]

    def build_block(start: int) -> np.ndarray:
        block = np.zeros(
            (len(rows), min(_BLOCK_COLUMNS, len(columns) - start)), np.float32
        )
        block_slice = slice(*np.searchsorted(col_idx, [start, start + _BLOCK_COLUMNS]))
        block[row_idx[block_slice], col_idx[block_slice] - start] = 1
        return block

    return np.bincount(row_idx, minlength=len(rows)), map(
        build_block, range(0, len(columns), _BLOCK_COLUMNS)
    )


def find_similar_pairs(
    left: pa.Array, right: pa.Array, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a boolean matrix of the linked row pairs between two blocks. Only columns used by both are multiplied."""
    left_sizes, right_sizes = (
        pc.list_value_length(rows).to_numpy().astype(np.int64) for rows in (left, right)
    )
    min_overlap = similarity.least_overlap(left_sizes[:, None], right_sizes)
    overlap = np.zeros(min_overlap.shape, np.int64)
    used_columns = [np.sort(rows.flatten().to_numpy()) for rows in (left, right)]
    shared_columns = np.intersect1d(
        *(cols[differs_from_previous(cols)] for cols in used_columns),
        assume_unique=True,
    )
    if len(shared_columns):
        left_remaining, left_blocks = _to_dense_blocks(left, shared_columns)
        right_remaining, right_blocks = _to_dense_blocks(right, shared_columns)
        for left_block, right_block in zip(left_blocks, right_blocks):
            is_candidate = (
                overlap + np.minimum(left_remaining[:, None], right_remaining)
                >= min_overlap
            )
            left_idx = np.flatnonzero(is_candidate.any(axis=1))
            right_idx = np.flatnonzero(is_candidate.any(axis=0))
            if not len(left_idx):
                break
            overlap[np.ix_(left_idx, right_idx)] += (
                left_block[left_idx] @ right_block[right_idx].T
            ).astype(np.int64)
            left_remaining = left_remaining - left_block.sum(axis=1)
            right_remaining = right_remaining - right_block.sum(axis=1)
    return overlap >= min_overlap


def _multiply_tile(similarity: SimilarityConfig, tile: pa.Table) -> Iterator[Sequence]:
    left_idx, right_idx = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    node_ids = tile["node"].to_numpy()
    shingles = tile["shingles"].combine_chunks()
    is_similar = find_similar_pairs(
        shingles.take(left_idx), shingles.take(right_idx), similarity
    )
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if np.array_equal(left_idx, right_idx) else is_similar
    )
    yield summarize_links(
        node_ids, tile["weight"].to_numpy(), left_idx[src], right_idx[dst]
    )


def _multiply(
    nodes_df: DataFrame,
    node_blocks_df: DataFrame,
    tiles_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows for each ``(left, right)`` tile, given the block (``place``) of each ``node``."""
    sides_df = tiles_df.select(
        "*", explode(array_distinct(array("left", "right"))).alias("place")
    )
    # Salt the join and replicate in two stages, so that no single task makes every copy of a block many tiles need.
    sides_df = sides_df.withColumn(
        "copy", pmod(xxhash64("left", "right"), lit(_BLOCK_COPIES))
    )
    replicas_df = node_blocks_df.join(
        sides_df.select("place", "copy").distinct(), "place"
    ).join(nodes_df, "node")
    tile_rows_df = sides_df.join(
        replicas_df.repartition("place", "copy"), ["place", "copy"]
    ).select(
        "left",
        "right",
        *(
            (col("place") == col(side)).alias(f"is_{side}")
            for side in ("left", "right")
        ),
        "node",
        "weight",
        "shingles",
    )
    return materialize(
        map_groups(
            tile_rows_df.groupBy("left", "right"),
            partial(_multiply_tile, similarity),
            LINKS_SCHEMA,
        )
    )


def _find_candidate_tiles(blocks_df: DataFrame, percent: int) -> DataFrame:
    """Return tiles for cell pairs that pass the prefix and size filters. Connected cells are not self-joined."""
    postings_df = (
        blocks_df.select("*", posexplode("prefix").alias("turn", "shingle"))
        .groupBy("shingle", "cell", "n_blocks")
        .agg(
            count("*").alias("n_rows"),
            F.min("n_shingles").alias("least"),
            F.max("n_shingles").alias("most"),
            bool_or(col("turn") < col("n_indexed")).alias("indexed"),
        )
    )
    index_df = postings_df.filter("indexed").select(
        "shingle", struct("*").alias("small")
    )
    probe_df = postings_df.select("shingle", struct("*").alias("large"))
    pairs_df = skew_safe_join(probe_df, index_df, "shingle", "inner").filter(
        f"""small.least <= large.most AND {percent} * large.least <= 100 * small.most
        AND (small.cell != large.cell OR NOT small.cell.connected AND small.n_rows > 1)"""
    )
    cell_pair = [
        struct(f"{side}.cell", f"{side}.n_blocks") for side in ("small", "large")
    ]
    tiles_df = pairs_df.select(
        least(*cell_pair).alias("left"), greatest(*cell_pair).alias("right")
    ).distinct()
    for side in ("left", "right"):
        tiles_df = tiles_df.withColumn(
            "block", explode(sequence(lit(0), col(f"{side}.n_blocks") - 1))
        )
        tiles_df = tiles_df.withColumn(side, struct(f"{side}.cell", "block")).drop(
            "block"
        )
    return materialize(tiles_df.filter(col("left") <= col("right")))


def _find_links(
    nodes_df: DataFrame, similarity: SimilarityConfig, block_rows: int, every_link: bool
) -> DataFrame:
    block_fraction = greatest(lit(1 / block_rows), col("n_shingles") / _BLOCK_ENTRIES)
    rows_df = materialize(
        assign_blocks(
            materialize(_compute_prefixes(nodes_df, similarity.percent)),
            "family",
            "node",
            block_fraction,
        )
    )
    row_block = struct("family", "block")
    first_block = struct("family", lit(0).alias("block"))
    family_tiles_df = (
        rows_df.select(first_block.alias("left"), row_block.alias("right"))
        .filter(lit(not every_link))
        .distinct()
    )
    family_links_df = _multiply(
        nodes_df,
        rows_df.select("node", row_block.alias("place")),
        family_tiles_df,
        similarity,
    )

    # A cell is either a connected component from the first pass, or the remaining rows of one family block.
    is_connected = col("component").isNotNull()
    cell_key = struct(
        is_connected.alias("connected"),
        coalesce("component", "family").alias("name"),
        when(is_connected, 0).otherwise(col("block")).alias("part"),
    )
    cells_df = (
        rows_df.join(find_link_components(family_links_df), "node", "left")
        .withColumn("cell", cell_key)
        .drop("block", "n_blocks")
    )
    blocks_df = materialize(assign_blocks(cells_df, "cell", "node", block_fraction))
    node_blocks_df = blocks_df.select("node", struct("cell", "block").alias("place"))
    return family_links_df.union(
        _multiply(
            nodes_df,
            node_blocks_df,
            _find_candidate_tiles(blocks_df, similarity.percent),
            similarity,
        )
    )


def _assign_components(
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    every_link: bool,
) -> DataFrame:
    rows_df = _build_incidence_rows(
        select_with_key(wrap_documents(documents), "doc_id", "text"), similarity
    )
    candidates_df = rows_df.filter(col("content").isNotNull())
    distinct_df = candidates_df.groupBy("content", "n_shingles").agg(
        count("*").alias("weight"), first("shingles").alias("shingles")
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    members_df = skew_safe_join(
        candidates_df.drop("shingles"),
        nodes_df.select("content", "node", "weight"),
        "content",
    )
    components_df = with_components(
        members_df, "doc_id", _find_links(nodes_df, similarity, block_rows, every_link)
    )
    isolated_df = rows_df.filter(col("content").isNull()).withColumns(
        {"n_links": lit(0), "component_id": col("doc_id")}
    )
    return components_df.unionByName(isolated_df.drop("shingles"))


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    block_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, where ``component_id`` is the smallest id in the connected component.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer words than a shingle yields one shingle.
    ``count_links`` adds ``n_links``, the number of other documents linked directly. This requires multiplying all block
    pairs within a near-duplicate cluster, which computing only the components does not.

    A null text, or one without words, has no shingles and no links. Long texts are not truncated, and the threshold is
    inclusive. Duplicate rows are linked to each other and each gets its own output row. A row with a null id is linked
    as usual but never supplies the component id. Other columns are ignored.
    """
    components_df = _assign_components(documents, similarity, block_rows, count_links)
    return components_df.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 256,
) -> DataFrame:
    """Keep the documents whose id is their ``jaccard_join`` component id, deduplicated on id and text."""
    components_df = _assign_components(
        documents, similarity, block_rows, every_link=False
    )
    canonical_keys_df = materialize(
        components_df.filter(col("doc_id").eqNullSafe(col("component_id"))).select(
            *DOC_KEY
        )
    )
    row_num = row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(to_json("carried"))
    )
    ranked_df = (
        select_with_key(wrap_documents(documents), "text", "carried")
        .join(canonical_keys_df, DOC_KEY, "semi")
        .withColumn("turn", row_num)
    )
    return unwrap_documents(ranked_df.filter(col("turn") == 1), documents.columns, [])
