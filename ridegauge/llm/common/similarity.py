"""Cluster texts with similar shingle sets using locality-sensitive hashing (LSH).

Candidate pairs are never materialized. Identical sets are deduplicated first. Each LSH bucket is
then assigned an anchor, and texts with the same anchor are compared in tiles of bounded size. A
task compares the items that collide and are not yet connected, and emits one edge per merge.

1. The anchor is a bucket's smallest item. Most anchors need one tile, which resolves their buckets.
   The members of a skewed anchor are split into blocks, and each block is compared with the anchor.
2. Split buckets that still span several components hold texts that are similar but below the
   threshold, such as those generated from one template. These are re-bucketed by their rarest
   shingles, using exact prefix, length and positional filters that prune most candidates without
   losing edges. The rest are compared block by block, as hashes. A large group of near-duplicates
   is never compared with itself.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.common import arrays, tasks
from ridegauge.llm.common.components import connected_components, merge_components
from ridegauge.llm.common.frames import distinct_ids, with_group_aggregates
from ridegauge.llm.common.scratch import Scratch
from ridegauge.llm.common.words import HashSets, TokenizedTexts
from ridegauge.runtime import SessionLimit

BLOCK_BYTES = SessionLimit("spark.ridegauge.llm.blockBytes", 4 * 1024 * 1024)

# Minimum size counted for each text, which also bounds the number of members per block.
_LEAST_BYTES = 8 * 1024
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Banding:
    """Jaccard similarity threshold, shingle length and LSH banding parameters."""

    percent: int
    shingle_words: int
    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, percent: int, shingle_words: int, coordinates: int, max_miss_rate: float
    ) -> "Banding":
        """Choose the longest bands that fit in ``coordinates`` and satisfy ``max_miss_rate``.

        The miss rate is the false negative probability for a pair at the similarity threshold.
        """
        if not (0 < percent <= 100 and 0 < max_miss_rate < 1 and shingle_words > 0):
            raise ValueError(
                "need 0 < percent <= 100, 0 < miss < 1 and shingle_words > 0"
            )
        for rows in range(coordinates, 0, -1):
            for bands in range(1, coordinates // rows + 1):
                if (1 - (percent / 100) ** rows) ** bands <= max_miss_rate:
                    return cls(percent, shingle_words, bands, rows)
        raise ValueError(
            f"{coordinates} coordinates are too few to miss only {max_miss_rate} of the pairs"
        )

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows

    def keys(self, sketches: np.ndarray) -> pa.ListArray:
        """Return one 64-bit key per band for each row of the sketch matrix."""
        keys = np.tile(arrays.random_keys(0, self.bands), len(sketches))
        for values in sketches.reshape(-1, self.rows).T:
            keys = arrays.mix64(keys ^ values)
        return arrays.to_list_array(
            keys.view(np.int64), np.arange(len(sketches) + 1) * self.bands
        )


def find_similar_components(
    sketches: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    banding: Banding,
    scratch: Scratch,
) -> DataFrame:
    """Return ``(item, component)`` for each item connected to a smaller one by verified edges.

    ``sketches`` is a materialized table of ``item`` (a long), the ``digest`` of its shingle set
    and its ``bands``. ``fetch_texts`` maps a DataFrame of items to ``(item, text)``.
    """
    has_duplicates = F.min("item") < F.max("item")
    identical = with_group_aggregates(
        sketches.drop("bands"), ["digest"], has_duplicates, component=F.min("item")
    )
    duplicates = identical.where(F.col("item") != F.col("component")).select(
        "item", "component"
    )

    members = scratch.save(_find_colliding_sets(sketches))
    texts = fetch_texts(distinct_ids(members, "item"))
    texts = scratch.save(texts.withColumn("size", F.octet_length("text")))

    def hash_texts(batch: pa.RecordBatch) -> tuple:
        sets = _shingle_sets(batch["text"], banding)
        return sets.sizes(), sets.split()

    with_sizes = members.join(
        texts.groupBy("item").agg(F.sum("size").alias("size")), "item"
    )
    blocks = scratch.save(
        _split_into_blocks(with_sizes.withColumn("leads", F.lit(True)))
    )
    edges = _verify(blocks, texts, hash_texts, banding.percent, all_blocks=False)
    components = connected_components(edges.unionByName(duplicates), scratch)

    pending = blocks.where(
        (F.col("outer_blocks") > 1) & (F.col("item") != F.col("anchor"))
    )
    if pending.isEmpty():
        return components
    edges = _link_by_rare_shingles(
        _filter_unresolved_members(pending, components), texts, banding, scratch
    )
    return merge_components(components, connected_components(edges, scratch))


def _has_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _find_colliding_sets(sketches: DataFrame) -> DataFrame:
    """Return the minimum ``item`` of each colliding set, with its ``bands`` per ``anchor``."""
    with_set_ids = sketches.withColumn("set", F.xxhash64("digest"))
    exploded = with_set_ids.select("item", "set", F.explode("bands").alias("band"))
    collisions = with_group_aggregates(
        exploded, ["band"], F.min("set") < F.max("set"), anchor=F.min("item")
    )
    min_item = F.min("item")
    bands = F.collect_set("band").alias("bands")
    members = collisions.groupBy("anchor", "set").agg(min_item.alias("item"), bands)
    return members.drop("set").withColumn("component", F.col("item"))


def _shingle_sets(texts: pa.Array, banding: Banding) -> HashSets:
    words = TokenizedTexts(texts)
    return words.shingle_sets(words.bounds[:-1], words.counts, banding.shingle_words)


def _filter_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members that still collide across components, with their component's ``weight``."""
    weighted = with_group_aggregates(components, ["component"], weight=F.count("*"))
    labelled = members.select("item", "bands").join(weighted, "item", "left")
    component = F.coalesce("component", "item").alias("component")
    exploded = labelled.select(
        "item", component, "weight", F.explode("bands").alias("band")
    )
    colliding = with_group_aggregates(
        exploded, ["band"], _has_multiple_components()
    ).drop("band")
    return _spread(colliding, "item").distinct()


def _link_by_rare_shingles(
    items: DataFrame, texts: DataFrame, banding: Banding, scratch: Scratch
) -> DataFrame:
    """Find all edges between the items' components by comparing shared shingles in tiles."""
    ranked = scratch.save(_rank_shingles(items, texts, banding, scratch))
    ranked = ranked.withColumn("size", 8 * F.size("shingles"))
    members = scratch.save(
        _build_prefix_buckets(ranked, banding.percent)
        .groupBy("anchor", "item", "component", "size")
        .agg(F.collect_list("band").alias("bands"), F.max("leads").alias("leads"))
    )

    def unpack(batch: pa.RecordBatch) -> tuple:
        return batch["n"].to_numpy(), batch["shingles"].to_numpy(zero_copy_only=False)

    sets = ranked.select("item", "n", "shingles", "size")
    return _verify(
        _split_into_blocks(members), sets, unpack, banding.percent, all_blocks=True
    )


def _rank_shingles(
    items: DataFrame, texts: DataFrame, banding: Banding, scratch: Scratch
) -> DataFrame:
    """Return each set's size ``n`` and its ``shingles`` shared with other components, rarest first.

    Sets with too few shared shingles to meet the similarity threshold are dropped.
    """

    def extract_shingles(batch: pa.RecordBatch) -> list:
        sets = _shingle_sets(batch["text"], banding)
        hashes = arrays.to_list_array(sets.values.view(np.int64), sets.bounds)
        return [
            *batch.select(["item", "component", "weight"]).columns,
            sets.sizes(),
            hashes,
        ]

    schema = "item long, component long, weight long, n long, hashes array<long>"
    shingled = tasks.map_slices(
        _spread(texts, "item").join(items, "item"), extract_shingles, schema
    )
    sets = scratch.save(shingled.withColumn("set", F.monotonically_increasing_id()))
    occurrences = sets.select("set", "component", F.explode("hashes").alias("hash"))
    shared = with_group_aggregates(
        occurrences, ["hash"], _has_multiple_components(), holders=F.count("*")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "hash")))["hash"]
    ranked = _spread(shared, "set").groupBy("set").agg(by_frequency.alias("shingles"))
    has_min_overlap = 100 * F.size("shingles").cast("long") >= banding.percent * F.col(
        "n"
    )
    return ranked.join(sets.drop("hashes"), "set").where(has_min_overlap)


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` with an explicit partition count.

    Similar sets compress so well that adaptive query execution would coalesce them into one task.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _build_prefix_buckets(ranked: DataFrame, percent: int) -> DataFrame:
    """Bucket each set by every shingle that could be the rarest one it shares with a similar set.

    The number of shingles from that position onward limits the overlap, which gives an upper bound
    on the size of a matching set: ``reach`` (Xiao et al., 2008). The smaller set of a matching pair
    satisfies ``n <= reach``, flagged as ``leads``. Each bucket therefore keeps only the flagged
    sets and their possible matches. Its ``anchor`` is its largest component.
    """
    n = F.col("n")
    max_match_size = F.col("reach")
    leads = F.col("leads")
    with_counts = ranked.withColumn("shared", F.size("shingles").cast("long"))
    prefix = F.slice(
        "shingles", 1, (F.col("shared") - F.ceil(n * percent / 100) + 1).cast("int")
    )
    prefix_index = (
        with_counts.select("*", F.posexplode(prefix).alias("place", "band"))
        .withColumn(
            "reach", F.expr(f"(shared - place) * {100 + percent} div {percent} - n")
        )
        .select("item", "component", "weight", "size", "band", n, max_match_size)
        .withColumn("leads", n <= max_match_size)
    )
    candidates = with_group_aggregates(
        prefix_index,
        ["band"],
        F.max(leads) & _has_multiple_components(),
        anchor=F.max(F.struct("weight", "leads", "component"))["component"],
        least_n=F.min(F.when(leads, n)),
        most_reach=F.max(F.when(leads, max_match_size)),
    )
    return candidates.where(
        (F.col("least_n") <= max_match_size) & (n <= F.col("most_reach"))
    )


def _split_into_blocks(members: DataFrame) -> DataFrame:
    """Partition each anchor's members into blocks by ``size``, numbering core before outer blocks.

    Two groups need no internal comparisons: the anchor's component, and the members whose ``leads``
    flag is false. The larger of the two is the core.
    """
    block_bytes = BLOCK_BYTES.value(members.sparkSession)
    in_anchor = F.col("component") == F.col("anchor")
    non_leading = ~F.col("leads")
    core_is_non_leading = F.count_if(non_leading) > F.count_if(in_anchor)

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(F.when(condition, F.greatest("size", F.lit(_LEAST_BYTES))))
        return F.least(F.ceil(total_bytes / block_bytes), F.count_if(condition))

    with_counts = with_group_aggregates(
        members,
        ["anchor"],
        _has_multiple_components(),
        most_follow=core_is_non_leading,
        core_blocks=F.when(core_is_non_leading, count_blocks(non_leading)).otherwise(
            count_blocks(in_anchor)
        ),
        outer_blocks=F.when(core_is_non_leading, count_blocks(~non_leading)).otherwise(
            count_blocks(~in_anchor)
        ),
    )
    is_core = F.when(F.col("most_follow"), non_leading).otherwise(in_anchor)
    member_hash = F.xxhash64("anchor", "item")
    outer_block = F.col("core_blocks") + F.pmod(member_hash, "outer_blocks")
    block = F.when(is_core, F.pmod(member_hash, "core_blocks")).otherwise(outer_block)
    return with_counts.withColumn("block", block).drop("size")


def _tiles(blocks: DataFrame, all_blocks: bool) -> DataFrame:
    """Replicate each member to every ``tile`` (pair of blocks) that includes its block.

    Outer blocks are paired with core blocks, and also with each other if ``all_blocks`` is set.
    """
    block = F.col("block")
    core_blocks = F.col("core_blocks")
    last_block = core_blocks + F.col("outer_blocks") - 1
    paired_blocks = F.when(
        block < core_blocks, F.sequence(core_blocks, last_block)
    ).otherwise(
        F.array_remove(
            F.sequence(F.lit(0), last_block if all_blocks else core_blocks - 1), block
        )
    )
    paired_blocks = F.when(last_block == 0, F.array(block)).otherwise(paired_blocks)
    tile = F.xxhash64("anchor", F.least(block, "partner"), F.greatest(block, "partner"))
    return blocks.withColumn("partner", F.explode(paired_blocks)).withColumn(
        "tile", tile
    )


def _verify(
    blocks: DataFrame,
    sets: DataFrame,
    read: Callable[[pa.RecordBatch], tuple],
    percent: int,
    all_blocks: bool,
) -> DataFrame:
    """Verify the candidates in each tile and return edges between matching components.

    ``sets`` contains ``item``, its ``size`` in bytes, and the columns that ``read`` needs. ``read``
    returns each set's cardinality and at least the shingles it could share with another component.
    """
    payload_cols = sets.drop("item").columns
    tiles = _tiles(blocks.join(sets, "item"), all_blocks)

    def read_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in tasks.slices(batches, by="size"):
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[:3]
            )
            yield from zip(*columns, *read(batch))

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_tile = (
            list(zip(*rows))
            for _, rows in groupby(read_members(batches), itemgetter(0))
        )
        edges = (
            edge
            for _, *members in by_tile
            for edge in _link_similar_members(*members, percent)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(edge_batch).T), names=["item", "component"]
            )

    partitioned = _spread(
        tiles.select("tile", "component", "bands", *payload_cols), "tile"
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        generate_edges, "item long, component long"
    )


def _link_similar_members(
    components: Sequence[int],
    bands: Sequence[np.ndarray],
    sizes: Sequence[int],
    shingles: Sequence[np.ndarray],
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Merge tile members that share a band and whose full sets meet the Jaccard threshold."""
    labels = np.array(components)
    sizes = np.array(sizes)
    band_counter = _IntersectionCounter(bands)
    shingle_counter = _IntersectionCounter(shingles)
    for member in range(len(labels) - 1):
        later = slice(member + 1, None)
        unconnected = labels[later] != labels[member]
        if (
            unconnected.any()
            and (
                candidates := unconnected & (band_counter.with_later(member) > 0)
            ).any()
        ):
            intersection = shingle_counter.with_later(member)
            union = sizes[member] + sizes[later] - intersection
            is_similar = candidates & (100 * intersection >= percent * union)
            merged = np.append(labels[later][is_similar], labels[member])
            labels[np.isin(labels, merged)] = merged.min()
    return ((old, new) for old, new in set(zip(components, labels)) if old != new)


class _IntersectionCounter:
    """Compute a set's intersection sizes with all later sets at once. Sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._bounds = arrays.sizes_to_offsets([len(members) for members in sets])
        self._codes, distinct = pd.factorize(np.concatenate(sets))
        self._marks = np.zeros(len(distinct), np.int64)

    def with_later(self, index: int) -> np.ndarray:
        start, end = self._bounds[index : index + 2]
        self._marks[self._codes[start:end]] = 1
        offsets = self._bounds[index + 1 : -1] - end
        intersection_sizes = np.add.reduceat(self._marks[self._codes[end:]], offsets)
        self._marks[self._codes[start:end]] = 0
        return intersection_sizes
