"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Candidate pairs come from count-vector R-trees and are then verified (see `count_tree`). A corpus does not fit in one
tree, so texts are first blocked into neighbourhoods, such that every similar pair is guaranteed to share one:

   All shingles are counted in a fixed-size sketch, which defines a global order with frequent shingles last. Two
   similar sets must share several shingles from their prefixes in that order (prefix filtering). Texts that share a
   prefix shingle are assigned to the neighbourhood of their leader, the text with the lowest hash. A group of near
   duplicates shares hundreds of shingles but only a few leaders. Exact duplicates are collapsed into one text. Each
   text is pruned from neighbourhoods that only a few shingles connect it to. Two similar texts share more prefix
   shingles than their combined pruning budget, so they are still compared, while boilerplate lines and coincidental
   phrases no longer cause texts to be shuffled.

Each neighbourhood is one cell of the tree. Large neighbourhoods are split into tiles of bounded size, with one cell per
pair of tiles. Tasks return per-text link counts and a spanning forest, never the pairs themselves.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    sign,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from spendloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    rebatch_by_bytes,
    ranges,
    group_batches_by_key,
)
from spendloom.llm.count_tree import CountTree, TokenSets, meets_jaccard_threshold
from spendloom.llm.tables import (
    select_document_texts,
    row_key,
    aggregate_cell_counts,
    unique_column_name,
)
from spendloom.llm.words import Words, to_code_points, ngram_hashes
from spendloom.primitives.components import find_connected_components
from spendloom.primitives.joins import join_summary
from spendloom.primitives.picking import last_per_key
from spendloom.primitives.scratch import (
    allocate_scratch_folder,
    short_lived_scratch,
    stage,
)

SKETCH_CELLS = 1 << 21

# Target tile size. Each text counts as at least `TILE_BYTES // TILE_TEXTS` bytes, which bounds the pairs per cell.
TILE_BYTES = 4 << 20
TILE_TEXTS = 512

# Small cells are batched into one tree until they reach this size.
_TREE_BYTES = 1 << 20

# About one in this many shingles may be pruned. A larger pruning budget lengthens prefixes but shuffles fewer texts.
_SPARE = 25

# A shingle's rank is its hash with the highest bits replaced by its frequency tier.
_TIER_SHIFT = 58


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the Jaccard similarity of their sets of `words`-word shingles is at least `percent`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size yields one
    shingle, and a text without words yields none. Shingles are compared by 64-bit hashes.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text and their offsets."""
        codes, offsets = to_code_points(texts)
        lower = np.where((codes >= ord("A")) & (codes <= ord("Z")), codes + 32, codes)
        words = Words.of(
            lower,
            offsets,
            (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r"))),
        )
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        ngrams = ngram_hashes(words.hashes, words.remaining(), self.words)[
            ranges(words.offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        _sort_lists_in_place(ngrams, offsets)
        is_new = ngrams != np.roll(ngrams, 1)
        is_new[offsets[:-1][counts > 0]] = True
        return ngrams[is_new], lengths_to_offsets(is_new)[offsets]

    def spare_shingles(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's pruning budget in prefix shingles. No similar set's budget exceeds `sizes // _SPARE`."""
        return sizes * self.percent // (100 * _SPARE)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each prefix length: the most shingles a similar set can lack, plus both pruning budgets, plus one."""
        max_missing = sizes * (100 - self.percent) // 100
        return np.minimum(
            max_missing + self.spare_shingles(sizes) + sizes // _SPARE + 1, sizes
        )


def _sort_lists_in_place(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def _sketch_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles & (SKETCH_CELLS - 1)).view(np.int64)


def _compute_frequency_tiers(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Return each sketch cell's tier: log2 of its excess over the median count if significant, otherwise 0."""
    counts = aggregate_cell_counts(
        texts,
        lambda batch: _sketch_indices(similarity.shingles(batch)[0]),
        SKETCH_CELLS,
    )
    median_count = np.median(counts)
    excess = counts - median_count
    return np.where(
        excess > 5 * np.sqrt(median_count) + 8, np.log2(np.maximum(excess, 1)), 0
    ).astype(np.uint8)


def _build_shingle_profiles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's keys and shingle count, with its prefix split into `rare` and `frequent` shingles."""
    tiers = _compute_frequency_tiers(texts, similarity)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingles, offsets = similarity.shingles(batch["text"])
            ranks = tiers[_sketch_indices(shingles)].astype(
                np.uint64
            ) << _TIER_SHIFT | shingles >> (64 - _TIER_SHIFT)
            _sort_lists_in_place(ranks, offsets)
            sizes = np.diff(offsets)
            lengths = similarity.prefix_lengths(sizes)
            prefixes = ranks[ranges(offsets[:-1], lengths)].view(np.int64)
            is_rare = prefixes >> _TIER_SHIFT == 0
            batch = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            batch = batch.append_column(
                "spare", pa.array(similarity.spare_shingles(sizes))
            )
            for name, mask in (("rare", is_rare), ("frequent", ~is_rare)):
                bounds = lengths_to_offsets(mask)[lengths_to_offsets(lengths)]
                batch = batch.append_column(
                    name, pa.ListArray.from_arrays(bounds, prefixes[mask])
                )
            yield batch

    keyed = texts.withColumns(
        {
            "key": row_key(),
            "content": _content_key(),
            "route": _routing_key(),
            "bytes": octet_length("text"),
        }
    )
    schema = """
        doc_id long, key string, content string, route long, bytes int, n_shingles long, spare long,
        rare array<long>, frequent array<long>"""
    return keyed.mapInArrow(profile_batches, schema)


def _content_key() -> Column:
    """Return the content hash that identifies exact duplicates."""
    return substring(sha2("text", 256), 1, 32)


def _routing_key() -> Column:
    """Return a shorter hash for neighbourhood assignment. Collisions only add texts to each other's neighbourhoods."""
    return xxhash64("text")


def _count_shared_shingles_by_leader(profiles: DataFrame) -> DataFrame:
    """Return each route's `ties`: its shared prefix shingle count per leader, in ascending order of count.

    A follower counts each shingle once per copy of itself. A leader counts it once per follower row, so at least once,
    but not for its own copies.
    """

    def explode_shingles(column: str) -> DataFrame:
        return profiles.select("route", explode(column).alias("shingle"))

    # The sketch never undercounts, so no rare shingle is a hot key and a single shuffle is enough.
    shingle_window = Window.partitionBy("shingle")
    rare = (
        explode_shingles("rare")
        .select("route", F.min("route").over(shingle_window).alias("leader"))
        .where("route != leader")
    )
    leaders = (
        explode_shingles("frequent")
        .groupBy("shingle")
        .agg(F.min("route").alias("leader"))
    )
    frequent = (
        join_summary(explode_shingles("frequent"), leaders, ["shingle"])
        .where("route != leader")
        .drop("shingle")
    )
    members = rare.unionByName(frequent).select(
        explode(array("route", "leader")).alias("route"), "leader"
    )
    leader_counts = sort_array(collect_list(struct("count", "leader")))
    return (
        members.groupBy("route", "leader")
        .count()
        .groupBy("route")
        .agg(leader_counts.alias("ties"))
    )


def _tile_count() -> Column:
    """Return an aggregate expression for the number of tiles a group of texts needs."""
    return ceil(F.sum(greatest("bytes", lit(TILE_BYTES // TILE_TEXTS))) / TILE_BYTES)


def _assign_tile(num_tiles: Column | str) -> Column:
    return pmod(xxhash64("content"), num_tiles)


def _assign_neighbourhoods(contents: DataFrame, leader_counts: DataFrame) -> DataFrame:
    """Return one row per text and neighbourhood where it may have a match, with that neighbourhood's `tiles` count."""
    # The budget scales with a text's copies, so every weight must too, or more than `spare` shingles would be pruned.
    weight = col("count") * when(
        col("leader") == col("route"), col("copies")
    ).otherwise(1)
    weight_window = Window.partitionBy("route", "content").orderBy("weight", "leader")
    assignments = stage(
        contents.join(leader_counts, "route")
        .select("route", "content", "key", "copies", "bytes", "spare", inline("ties"))
        .withColumn("weight", weight)
        .withColumn("given_up", F.sum("weight").over(weight_window))
        .where("given_up > spare * copies")
        .select("leader", "content", "key", "copies", "bytes")
    )
    sizes = assignments.groupBy("leader").agg(
        count("*").alias("members"), _tile_count().alias("tiles")
    )
    return join_summary(
        assignments, stage(sizes.where("members > 1").drop("members")), ["leader"]
    )


def _replicate_to_cells(texts: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each text assigned in `seats` to its cells, with its join `side` and its `earlier` leaders.

    Every `tile` is paired with itself and with the first `open` tiles of its neighbourhood.
    """
    sorted_assignments = sort_array(
        collect_list(struct("leader", "tile", "tiles", "open"))
    ).alias("seats")
    assignments_by_text = stage(
        seats.groupBy("key", "content", "copies").agg(sorted_assignments)
    )
    members = (
        texts.select(row_key().alias("key"), "text")
        .join(assignments_by_text, "key")
        .dropDuplicates(["key"])
    )
    tile = col("seat.tile")
    open_tiles = col("seat.open")
    paired_tiles = sequence(
        lit(0), when(tile < open_tiles, col("seat.tiles")).otherwise(open_tiles) - 1
    )
    return (
        members.select("*", posexplode("seats").alias("place", "seat"))
        .withColumn("other", explode(array_union(paired_tiles, array(tile))))
        .select(
            concat_ws(
                " ", "seat.leader", least(tile, "other"), greatest(tile, "other")
            ).alias("cell"),
            sign(tile - col("other")).cast("int").alias("side"),
            F.slice(col("seats.leader"), 1, col("place")).alias("earlier"),
            "content",
            "copies",
            "text",
        )
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _join_cells(
    cells: list[list[pa.RecordBatch]], similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Self-join each cell and return every linked text with its match count (`partners`) and component `root`."""
    batch = pa.concat_batches([chunk for cell in cells for chunk in cell])
    shingle_chunks = [
        similarity.shingles(chunk["text"]) for chunk in rebatch_by_bytes([batch])
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_chunks])
    sets = TokenSets(
        np.concatenate([shingles for shingles, _ in shingle_chunks]),
        lengths_to_offsets(sizes),
    )
    tree = CountTree(
        sets,
        parent_indices(lengths_to_offsets([sum(map(len, cell)) for cell in cells])),
    )
    left, right = tree.candidate_pairs(similarity.percent)
    # Verify each pair in only one cell: the one for its two tiles, under the first leader the texts share.
    side = batch["side"].to_numpy()
    earlier = batch["earlier"]
    in_tile_pair = side[left] == -side[right]
    left = left[in_tile_pair]
    right = right[in_tile_pair]
    is_first_leader = (
        TokenSets(
            earlier.flatten().to_numpy(), lengths_to_offsets(earlier.value_lengths())
        ).overlaps(left, right)
        == 0
    )
    left = left[is_first_leader]
    right = right[is_first_leader]
    is_similar = meets_jaccard_threshold(
        sets.overlaps(left, right), sizes[left] + sizes[right], similarity.percent
    )
    left, right = left[is_similar], right[is_similar]
    copies = batch["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(batch)) + np.bincount(
        right, copies[left], len(batch)
    )
    roots = batch["content"].take(_find_component_roots(len(batch), left, right))
    links = pa.record_batch(
        {
            "content": batch["content"],
            "root": roots,
            "partners": link_counts.astype(np.int64),
        }
    )
    return links.filter(link_counts > 0)


def _find_linked_contents(
    texts: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_cells, pending_bytes = [], 0
        for cell in group_batches_by_key(batches, "cell"):
            pending_cells.append(cell)
            pending_bytes += sum(
                chunk["text"].nbytes + len(chunk) * (_TREE_BYTES // TILE_TEXTS)
                for chunk in cell
            )
            if pending_bytes >= _TREE_BYTES:
                yield _join_cells(pending_cells, similarity)
                pending_cells, pending_bytes = [], 0
        if pending_cells:
            yield _join_cells(pending_cells, similarity)

    cells = (
        _replicate_to_cells(texts, seats)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return stage(
        cells.mapInArrow(join_partition, "content string, root string, partners long")
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return each linked text with the `label` of its connected component."""
    forest = links.select(
        lit(0).alias("corpus"), col("content").alias("a"), col("root").alias("b")
    )
    return find_connected_components(forest, ["corpus"]).select(
        col("node").alias("content"), "label"
    )


def _with_component_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "content", "left").withColumn(
        "label", coalesce("label", "content")
    )


def _find_all_links(
    texts: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find every link by comparing all pairs of tiles in each neighbourhood."""
    tiled = seats.withColumns({"tile": _assign_tile("tiles"), "open": col("tiles")})
    return _find_linked_contents(texts, tiled, similarity)


def _find_spanning_links(
    texts: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    The first pass pairs each tile with only one other, which connects most of a large near-duplicate group. More links
    within that core are redundant, so the second pass only compares the texts outside it with all others.
    """
    links = _find_linked_contents(
        texts,
        seats.withColumns({"tile": _assign_tile("tiles"), "open": lit(1)}),
        similarity,
    )
    unfinished = seats.where("tiles > 2")
    if unfinished.isEmpty():
        return links
    labelled = stage(_with_component_label(unfinished, _label_components(links)))
    component_sizes = labelled.groupBy("leader", col("label").alias("core")).count()
    cores = last_per_key(component_sizes, ["leader"], ["count", "core"])
    with_core = join_summary(labelled, cores, ["leader"])
    is_outside_core = col("label") != col("core")
    open_tiles = (
        with_core.where(is_outside_core)
        .groupBy("leader")
        .agg(_tile_count().alias("open"))
    )
    tile = when(is_outside_core, _assign_tile("open")).otherwise(
        col("open") + _assign_tile("tiles")
    )
    tiled = join_summary(with_core, open_tiles, ["leader"]).withColumns(
        {"tile": tile, "tiles": expr("open + tiles")}
    )
    return links.unionByName(_find_linked_contents(texts, tiled, similarity))


def _group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, find_links: Callable[..., DataFrame]
) -> DataFrame:
    texts = select_document_texts(docs)
    profiles = stage(_build_shingle_profiles(texts, similarity))
    contents = stage(
        profiles.where("n_shingles > 0")
        .groupBy("content", "route", "bytes", "spare")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("key").alias("key"),
        )
    )
    links = find_links(
        texts,
        _assign_neighbourhoods(contents, _count_shared_shingles_by_leader(profiles)),
        similarity,
    )
    link_counts = links.groupBy("content").agg(F.sum("partners").alias("partners"))
    labelled = stage(
        _with_component_label(contents, _label_components(links))
        .join(link_counts, "content", "left")
        .withColumn("n_links", coalesce("partners", lit(0)) + col("copies") - 1)
    )
    canonical = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id"), F.min("key").alias("first_key")
    )
    groups = join_summary(labelled, canonical, ["label"]).select(
        "content", "component_id", "first_key", "n_links"
    )
    return join_summary(profiles, groups, ["content"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "key",
        coalesce("first_key", "key").alias("first_key"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `n_links`.

    Counting visits every link between distinct texts, which is quadratic in group size. With `count_links=False` the
    groups are the same, but texts already known to be connected are not compared and `n_links` is omitted.

    Null or blank texts have no links. Duplicate rows are linked to each other like any other exact duplicates. A row
    with a null id is linked as usual, and its `component_id` is null only if every id in its group is null.
    """
    if count_links:
        return _group_near_duplicates(docs, similarity, _find_all_links).drop(
            "key", "first_key"
        )
    return _group_near_duplicates(docs, similarity, _find_spanning_links).drop(
        "key", "first_key", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each near-duplicate group, preserving all columns.

    Null ids sort first. Rows with the same id and text are deduplicated, keeping the one with the lowest hash.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    folder = allocate_scratch_folder(docs.sparkSession, "kept")
    with short_lived_scratch(docs.sparkSession):
        groups = _group_near_duplicates(docs, similarity, _find_spanning_links)
        canonical_keys = stage(
            groups.where("key = first_key").select(col("key").alias(key_col)), folder
        )
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct("*").dropFields("text")))
    )
    canonical_docs = docs.withColumn(key_col, row_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    return (
        canonical_docs.withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )
