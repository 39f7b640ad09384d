"""An exact similarity self-join of documents by the Jaccard index of their word shingles.

1. Documents with identical shingle sets are deduplicated, keeping the first as the representative.
2. A lossless prefix filter assigns the sets to candidate groups (hubs), so that any two similar sets share one.
3. Each group is split into blocks of bounded size. A tile is a pair of blocks whose set sizes allow a match.
4. In each tile, the ``signature_trees`` of both blocks are traversed together to find the edges (similar pairs).

The cost of a cluster of distinct near-duplicates grows with its number of edges, but is spread evenly across
tasks, and only ``find_similar_pairs`` emits the individual edges from those tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionfeed.llm.arrays import (
    from_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
    sort_rows,
    to_list_array,
    to_struct_array,
)
from motionfeed.llm.frames import (
    DOC_KEY,
    Columns,
    restore_document_columns,
    batch_udf,
    select_keyed_texts,
    map_batches,
    map_groups,
    materialize_step,
    join_findings,
)
from motionfeed.llm.signature_trees import (
    build_tree,
    find_similar_leaves,
    build_token_bitmaps,
)
from motionfeed.llm.words import ngram_hashes, split_words
from motionfeed.operators.components import connected_components
from motionfeed.operators.joins import join_per_key

_TILE_KEY = ["hub", "low_class", "low_block", "high_class", "high_block"]
_BLOCK_SHINGLES = 2**18
_FREQUENCY_SLOT_MASK = np.uint64(2**22 - 1)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. Documents match if their sets of ``words``-word shingles reach the Jaccard ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words is a single
    shingle. A text without words has an empty set and matches nothing.

    The last two settings only affect performance. ``common_shingles`` caps the broadcast list of the corpus's
    most frequent shingles. ``block_sets`` is the minimum and maximum target number of sets per block.
    """

    words: int = 5
    threshold: float = 0.8
    common_shingles: int = 2**17
    block_sets: tuple[int, int] = (64, 1024)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many extra shingles to add to a prefix so that its most frequent ones can be skipped."""
        min_overlap = self.least_overlap(sizes)
        return np.minimum((sizes - min_overlap + 3) // 4, min_overlap - 1)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles with offsets, sorted longest first as a proxy for rarity."""
        words = split_words(pc.ascii_lower(texts))
        hashes, offsets = ngram_hashes(
            words.hashes(), words.offsets, self.words, whole_if_short=True
        )
        counts = np.diff(offsets)
        cumulative_bytes = counts_to_offsets(words.ends - words.starts)
        starts = concat_ranges(words.offsets[:-1], counts)
        lengths = (
            cumulative_bytes[
                starts + np.repeat(np.minimum(words.counts, self.words), counts)
            ]
            - cumulative_bytes[starts]
        )
        shingles = (127 - np.minimum(lengths, 127)).view(np.uint64) << np.uint64(
            56
        ) | hashes >> np.uint64(8)
        sort_rows(shingles, offsets)
        distinct_mask = mark_run_starts(shingles)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return shingles[distinct_mask], counts_to_offsets(distinct_mask)[offsets]


def find_similarity_components(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id in the document's connected component, including its own. ``n_links``
    includes edges to exact duplicates. Rows with a null id are excluded.
    """
    components = _assign_components(docs, join)
    return components.select(
        "doc_id", "n_shingles", F.col("root.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the smallest key in each connected component."""
    duplicates = (
        _assign_components(docs, join)
        .filter(F.struct(*DOC_KEY) != F.col("root"))
        .select(*DOC_KEY, F.lit(True).alias("is_copy"))
    )
    return restore_document_columns(
        join_findings(docs, duplicates).filter(F.col("is_copy").isNull()),
        docs,
        F.col("text"),
    )


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by the id of its first document. The pairs have ``left_id``, ``right_id`` and ``jaccard``,
    and the mapping has ``doc_id`` and ``set_id``.
    """
    profiles, sets = _deduplicate_shingle_sets(docs, join)
    pairs = _join_tiles(
        docs, sets, join, _edges_to_pairs, "left_id long, right_id long, jaccard double"
    )
    members = join_per_key(
        profiles,
        sets.select("digest", F.col("doc_id").alias("set_id")),
        ["digest"],
        "left",
    )
    return pairs, members.select(
        "doc_id", F.coalesce("set_id", "doc_id").alias("set_id")
    )


def _assign_components(docs: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    profiles, sets = _deduplicate_shingle_sets(docs, join)
    node_type = "struct<doc_id: long, version: int>"
    forest = materialize_step(
        _join_tiles(
            docs,
            sets,
            join,
            _edges_to_forest,
            f"node {node_type}, parent {node_type}, n_links long",
        ),
        "forest",
    )
    roots = connected_components(forest, "node", "parent")
    set_nodes = sets.select(
        F.struct(*DOC_KEY).alias("node"),
        "digest",
        (F.col("copies") - 1).alias("n_links"),
    )
    node_attributes = set_nodes.unionByName(
        forest, allowMissingColumns=True
    ).unionByName(roots, allowMissingColumns=True)
    set_components = node_attributes.groupBy("node").agg(
        F.max("digest").alias("digest"),
        F.max("root").alias("root"),
        F.sum("n_links").alias("n_links"),
    )
    joined = join_per_key(profiles, set_components, ["digest"], "left")
    root = F.coalesce("root", "node", F.struct(*DOC_KEY)).alias("root")
    return joined.select(
        *DOC_KEY, "n_shingles", root, F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, join: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set size and digest, and each distinct set with its prefix and document count."""
    texts = select_keyed_texts(docs)
    profile_udf = batch_udf(
        partial(_profile_shingle_sets, join, _build_frequency_table(texts, join)),
        "struct<n_shingles: long, digest: binary, prefix: array<long>, passable: int>",
    )
    profiled = materialize_step(
        texts.select(*DOC_KEY, profile_udf("text").alias("set")).select(
            *DOC_KEY, "set.*"
        ),
        "profiles",
    )
    profiles = profiled.select(*DOC_KEY, "n_shingles", "digest").distinct()
    by_digest = profiles.filter(F.col("n_shingles") > 0).groupBy("digest", "n_shingles")
    representatives = by_digest.agg(
        F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("copies")
    )
    prefixes = profiled.select(*DOC_KEY, "prefix", "passable").dropDuplicates(DOC_KEY)
    return profiles, materialize_step(
        prefixes.join(
            representatives.select("first.*", "digest", "n_shingles", "copies"), DOC_KEY
        ),
        "sets",
    )


def _build_frequency_table(texts: DataFrame, join: JaccardJoinConfig) -> np.ndarray:
    """Return log-scaled document frequencies, indexed by a shingle's low bits. Only boilerplate scores above 0.

    Any fixed shingle ordering gives the same edges. This one keeps boilerplate out of the prefixes, where
    it would put every document that contains it in the same candidate group.
    """

    def count_frequent_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, doc_counts = np.unique(
            join.shingle_sets(batch["text"])[0], return_counts=True
        )
        return {
            "slot": shingles[doc_counts > 2] & _FREQUENCY_SLOT_MASK,
            "holders": doc_counts[doc_counts > 2],
        }

    counts = (
        map_batches(
            texts.select("text"), count_frequent_shingles, "slot long, holders long"
        )
        .groupBy("slot")
        .sum("holders")
    )
    most_frequent = (
        counts.orderBy(F.desc("sum(holders)"), "slot")
        .limit(join.common_shingles)
        .toArrow()
    )
    log_frequencies = np.zeros(int(_FREQUENCY_SLOT_MASK) + 1, np.uint8)
    log_frequencies[most_frequent[0].to_numpy()] = 4 * np.log2(
        most_frequent[1].to_numpy()
    )
    return log_frequencies


def _profile_shingle_sets(
    join: JaccardJoinConfig, commonness: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    """Compute each set's size, digest, prefix and number of skippable prefix shingles (``passable``).

    Two similar sets always share more prefix shingles than either one can skip.
    """
    shingles, offsets = join.shingle_sets(texts)
    sizes = np.diff(offsets)
    log_frequencies = commonness[shingles & _FREQUENCY_SLOT_MASK]
    prefix_lengths = sizes - join.least_overlap(sizes) + 1 + join.spare(sizes)
    digests, prefixes = [], []
    for (start, end), length in zip(
        pairwise(offsets.tolist()), prefix_lengths.tolist()
    ):
        digests.append(xxhash.xxh3_128_digest(shingles[start:end]))
        prefixes.append(
            shingles[start:end][
                log_frequencies[start:end].argsort(kind="stable")[:length]
            ]
        )
    prefix = to_list_array(np.concatenate(prefixes), counts_to_offsets(prefix_lengths))
    n_skippable = join.spare(join.least_overlap(sizes))
    return to_struct_array(
        n_shingles=sizes, digest=pa.array(digests), prefix=prefix, passable=n_skippable
    )


def _assign_hubs(sets: DataFrame) -> DataFrame:
    """List each candidate set's ``hubs``: for each retained prefix shingle, the smallest id whose prefix has it.

    A shingle is skipped if no other prefix contains it, or if it is among the set's ``passable`` most frequent.
    """
    postings = sets.select(*DOC_KEY, F.explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("hub")
    )
    shared = join_per_key(
        postings, shingle_stats.filter(F.col("holders") > 1), ["shingle"]
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle", "hub")))
    shared_by_set = shared.groupBy(DOC_KEY).agg(rarest_first.alias("shared"))
    n_retained = F.size("shared") - F.col("passable")
    hubs = F.array_distinct(F.slice("shared.hub", 1, n_retained)).alias("hubs")
    return (
        sets.join(shared_by_set, DOC_KEY)
        .filter(n_retained > 0)
        .select(*DOC_KEY, "n_shingles", "copies", hubs)
    )


def _replicate_to_tiles(
    docs: DataFrame, sets: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Replicate each text to its block's tiles. Sets can only match in the same or an adjacent size class."""
    size_class = F.floor(F.log(1.001 / join.threshold, "n_shingles")).alias(
        "size_class"
    )
    members = materialize_step(_assign_hubs(sets), "neighbourhoods").select(
        "*", size_class, F.explode("hubs").alias("hub")
    )
    # Block size grows with the square root of the group size, balancing text replication against per-tile work.
    min_sets, max_sets = join.block_sets
    sets_per_block = F.least(
        F.greatest(2 * F.sqrt(F.count("*")), F.lit(min_sets)), F.lit(max_sets)
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / sets_per_block, F.sum("n_shingles") / _BLOCK_SHINGLES)
    )
    buckets = members.groupBy("hub", "size_class").agg(
        F.count("*").alias("sets"), F.least(n_blocks, F.count("*")).alias("blocks")
    )
    adjacent_window = (
        Window.partitionBy("hub").orderBy("size_class").rangeBetween(-1, 1)
    )
    buckets = buckets.withColumns(
        {
            "near": F.collect_list(F.struct("size_class", "blocks")).over(
                adjacent_window
            ),
            "sets": F.sum("sets").over(adjacent_window),
        }
    )
    candidates = join_per_key(
        members, buckets.filter(F.col("sets") > 1), ["hub", "size_class"]
    )
    replicated = (
        select_keyed_texts(docs)
        .dropDuplicates(DOC_KEY)
        .join(candidates, DOC_KEY)
        .withColumn("near", F.explode("near"))
    )
    replicated = replicated.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("near.blocks") - 1))
    )
    block = F.struct(
        "size_class", F.pmod(F.xxhash64(*DOC_KEY), "blocks").alias("block")
    )
    partner_block = F.struct("near.size_class", F.col("partner").alias("block"))
    low = F.least(block, partner_block)
    high = F.greatest(block, partner_block)
    key_columns = [
        F.col("hub"),
        low["size_class"],
        low["block"],
        high["size_class"],
        high["block"],
    ]
    tile_key = [column.alias(name) for column, name in zip(key_columns, _TILE_KEY)]
    earlier_hubs = F.filter("hubs", lambda hub: hub < F.col("hub")).alias(
        "earlier_hubs"
    )
    side_flags = [(block == low).alias("is_low"), (block == high).alias("is_high")]
    return replicated.select(
        *tile_key, *side_flags, *DOC_KEY, "copies", earlier_hubs, "text"
    )


def _join_tiles(
    docs: DataFrame,
    sets: DataFrame,
    join: JaccardJoinConfig,
    convert_edges: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Find every edge between two sets exactly once, and apply ``convert_edges`` to each tile's edges."""

    def process_tiles(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[Columns]:
        shingles, offsets = join.shingle_sets(batch["text"])
        for start, end in pairwise(tile_offsets.tolist()):
            set_offsets = offsets[start : end + 1]
            edges = _find_tile_edges(
                batch[start:end],
                shingles[set_offsets[0] : set_offsets[-1]],
                set_offsets - set_offsets[0],
                join.ratio,
            )
            if edges:
                yield convert_edges(batch[start:end], *map(np.concatenate, zip(*edges)))

    return map_groups(
        _replicate_to_tiles(docs, sets, join), _TILE_KEY, DOC_KEY, process_tiles, schema
    )


def _find_tile_edges(
    tile: pa.RecordBatch, shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> list[tuple]:
    """Return a tile's edges as row indices and similarities, excluding pairs also found under an earlier hub."""
    is_low, is_high = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("is_low", "is_high")
    )
    if len(tile) < 2 or not (is_low.any() and is_high.any()):
        return []
    sizes = np.diff(offsets)
    bitmaps = build_token_bitmaps(shingles, offsets)
    # Similar sets tend to have the same MinHash, so sorting by it keeps the parent nodes' bitmaps sparse.
    order = np.lexsort([sizes, np.minimum.reduceat(mix64(shingles), offsets[:-1])])
    low_rows = order[is_low[order]]
    high_rows = order[is_high[order]]
    left_tree = build_tree(bitmaps[low_rows], sizes[low_rows], len(tile))
    right_tree = (
        left_tree
        if is_low.all()
        else build_tree(bitmaps[high_rows], sizes[high_rows], len(tile))
    )
    earlier_hubs = build_token_bitmaps(*from_list_array(tile["earlier_hubs"]))
    edges = []
    for left_rows, right_rows, overlap in find_similar_leaves(
        left_tree, right_tree, threshold
    ):
        left_rows = low_rows[left_rows]
        right_rows = high_rows[right_rows]
        is_new = ~(earlier_hubs[left_rows] & earlier_hubs[right_rows]).any(axis=1)
        if is_new.any():
            edges.append(
                (
                    left_rows[is_new],
                    right_rows[is_new],
                    (overlap / (sizes[left_rows] + sizes[right_rows] - overlap))[
                        is_new
                    ],
                )
            )
    return edges


def _edges_to_pairs(
    tile: pa.RecordBatch, ones: np.ndarray, others: np.ndarray, jaccard: np.ndarray
) -> Columns:
    ids = tile["doc_id"].to_numpy()
    return {
        "left_id": ids[np.minimum(ones, others)],
        "right_id": ids[np.maximum(ones, others)],
        "jaccard": jaccard,
    }


def _edges_to_forest(
    tile: pa.RecordBatch, ones: np.ndarray, others: np.ndarray, _jaccard: np.ndarray
) -> Columns:
    """Reduce edges to one row per matched set, with its component root in the tile and its matching document count."""
    ones, others = np.append(ones, others), np.append(others, ones)
    parent = np.arange(len(tile))
    while (parent[ones] != parent[others]).any():
        np.minimum.at(parent, parent[ones], parent[others])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    n_links = np.bincount(ones, tile["copies"].to_numpy()[others])
    matched_rows = np.flatnonzero(n_links)
    nodes = tile.select(DOC_KEY).to_struct_array()
    return {
        "node": nodes.take(matched_rows),
        "parent": nodes.take(parent[matched_rows]),
        "n_links": n_links[matched_rows],
    }
