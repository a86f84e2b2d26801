"""Near-duplicate detection: HyperMinHash LSH finds candidate pairs, and exact Jaccard similarity verifies them.

Any two documents that share a band are either compared or already known to be connected, but no bucket is ever
expanded into all of its pairs:

1. Documents with identical shingle sets are reduced to one representative.
2. Each bucket member is compared with the bucket's pivot (its minimum id). This connects most groups in linear time.
   The resulting initial components are identified by the `star` column.
3. Buckets that still span several components are split into tiles of bounded size. Tasks compare members of different
   components and emit only edges that merge two of them. No tile pairs a bucket's largest component with itself.

Steps 2 and 3 compare sketches first, and shuffle full shingle sets only for the remaining candidates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.llm import hyperminhash
from agrilake.llm.blocks import Columns, flatten_bytes, map_batches, map_blocks, offsets
from agrilake.llm.documents import deduplicate_by_id, select_texts
from agrilake.llm.words import Words
from agrilake.operators.components import with_component
from agrilake.operators.joins import lookup, semi_join
from agrilake.operators.reuse import intermediate_tables, materialize

SLICE_BYTES = 2 << 20
_SKETCH_BYTES = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: words per shingle (`shingle_words`) and minimum Jaccard similarity (`percent`)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles have at least one word, and the similarity is from 1 to 100 percent"
            )


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and `kept`.

    Texts are ASCII-lowercased and split on ASCII whitespace, and shingles are compared as 64-bit hashes. A text shorter
    than a shingle yields one shingle; a null or blank text yields none and never matches. Null and duplicate ids are
    handled by `deduplicate_by_id`.

    LSH banding misses at most one in 100,000 pairs exactly at the threshold, and far fewer above it. Each task holds
    two slices of a bucket in memory at a time, each about `slice_bytes` in size.
    """
    documents = deduplicate_by_id(select_texts(documents))
    with intermediate_tables(documents.sparkSession, "near-copies") as persist:
        sketches = persist(
            _build_profiles(documents, config, with_sets=False).drop(
                "registers", "shingles"
            )
        )
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        representatives = persist(
            by_digest.agg(
                *aliased_columns(node_id=F.min("doc_id"), bands=F.any_value("bands"))
            )
        )
        buckets = persist(_shared_buckets(representatives))
        profiles = persist(
            _build_profiles(
                semi_join(documents, buckets, ["doc_id"]), config, with_sets=True
            ).drop("digest")
        )

        pairs = (
            buckets.filter("doc_id != pivot")
            .select("doc_id", "pivot")
            .toDF("src_id", "dst_id")
            .distinct()
        )
        candidates = persist(
            _filter_pairs(
                _Profiles.may_be_linked, pairs, profiles.drop("shingles"), config
            )
        )
        edges = _filter_pairs(
            _Profiles.each_linked, candidates, profiles.drop("registers"), config
        )
        components = with_component(
            profiles.select("doc_id").toDF("node_id"), edges
        ).toDF("doc_id", "star")

        cross_edges = _links_between_stars(
            persist(_build_tiles(buckets, components, profiles, slice_bytes)),
            profiles,
            config,
        )
        merged = with_component(
            components.toDF("doc_id", "node_id"), cross_edges
        ).select("doc_id", "component")

        min_ids = merged.groupBy("component").agg(F.min("doc_id").alias("least_id"))
        labels = lookup(merged, min_ids, ["component"]).select(
            F.col("doc_id").alias("node_id"), "least_id"
        )
        digest_labels = representatives.select("digest", "node_id").join(
            labels, "node_id", "left"
        )
        component_id = F.coalesce("least_id", "node_id", "doc_id")
        members = lookup(sketches, digest_labels, ["digest"], "left").select(
            "doc_id",
            "n_shingles",
            *aliased_columns(
                component_id=component_id, kept=F.col("doc_id") == component_id
            ),
        )
        return materialize(members, "near-copies")


def _build_profiles(
    documents: DataFrame, config: SimilarityConfig, with_sets: bool
) -> DataFrame:
    """Compute each document's shingle count, 128-bit set digest, band keys, registers and, optionally, shingle set."""
    width = hyperminhash.band_width(config.percent / 100)

    def profile_block(block: pa.RecordBatch) -> Columns:
        shingle_sets = Words.between_spaces(pc.ascii_lower(block["text"])).shingle_sets(
            config.shingle_words
        )
        registers = hyperminhash.sketch(shingle_sets)
        return (
            block["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            list(hyperminhash.band_keys(registers, width)),
            [row.tobytes() for row in registers],
            [shingles.tobytes() if with_sets else None for shingles in shingle_sets],
        )

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, registers binary, shingles binary"
    return map_blocks(documents, profile_block, schema)


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return `band`, `doc_id` and `pivot` (the bucket's minimum id) for each member of a multi-document LSH bucket."""
    banded = representatives.select(
        F.explode("bands").alias("band"), F.col("node_id").alias("doc_id")
    )
    id_ranges = banded.groupBy("band").agg(
        *aliased_columns(pivot=F.min("doc_id"), last=F.max("doc_id"))
    )
    return lookup(
        banded, id_ranges.filter(F.col("pivot") < F.col("last")).drop("last"), ["band"]
    )


def _filter_pairs(
    predicate: Callable[..., Sequence[bool]],
    pairs: DataFrame,
    profiles: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the (`src_id`, `dst_id`) pairs that satisfy `predicate`, a `_Profiles` method taking row index arrays."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            endpoints = pa.Table.from_struct_array(
                pa.concat_arrays([batch["src"], batch["dst"]])
            )
            matched = batch.filter(
                predicate(
                    _Profiles(endpoints, config),
                    *np.arange(len(endpoints)).reshape(2, -1),
                )
            )
            yield matched["src_id"], matched["dst_id"]

    for side in ("src", "dst"):
        profile_structs = profiles.select(
            "doc_id", F.struct(*profiles.drop("doc_id", "bands").columns)
        )
        pairs = lookup(pairs, profile_structs.toDF(f"{side}_id", side), [f"{side}_id"])
    return map_batches(pairs, filter_partition, "src_id bigint, dst_id bigint")


def _build_tiles(
    buckets: DataFrame, components: DataFrame, profiles: DataFrame, slice_bytes: int
) -> DataFrame:
    """Split buckets that span several components into tiles, each a (`low`, `high`) pair of slices.

    Each member is assigned a `slice` and emitted once per tile containing it. Members outside the largest component
    go in the first slices, and only those slices are paired with every slice.
    """
    doc_sizes = profiles.select(
        "doc_id", (F.col("n_shingles") * 8 + _SKETCH_BYTES).alias("bytes")
    )
    members = buckets.select("band", "doc_id").join(
        components.join(doc_sizes, "doc_id"), "doc_id"
    )
    component_sizes = members.groupBy("band", "star").agg(F.sum("bytes").alias("bytes"))
    layouts = component_sizes.groupBy("band").agg(
        *aliased_columns(
            main_star=F.max(F.struct("bytes", "star"))["star"],
            outer_slices=F.ceil((F.sum("bytes") - F.max("bytes")) / slice_bytes),
            main_slices=F.ceil(F.max("bytes") / slice_bytes),
        )
    )
    outer_slices = F.col("outer_slices")
    main_slices = F.col("main_slices")
    id_hash = F.xxhash64("doc_id")
    is_main = F.col("star") == F.col("main_star")
    slice_id = F.when(is_main, outer_slices + F.pmod(id_hash, main_slices)).otherwise(
        F.pmod(id_hash, outer_slices)
    )
    other_slice_ids = F.sequence(
        F.lit(0),
        F.when(is_main, outer_slices).otherwise(outer_slices + main_slices) - 1,
    )
    paired = lookup(members, layouts.filter(outer_slices > 0), ["band"]).select(
        "band",
        "doc_id",
        "star",
        slice_id.alias("slice"),
        F.explode(other_slice_ids).alias("other"),
    )
    return paired.withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    ).drop("other")


def _links_between_stars(
    tiles: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    columns = tiles.columns
    tile_key = ["band", "low", "high"]

    def prune_tile(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for src_row, dst_rows in _candidate_pairs(_Profiles(tile, config)):
            is_candidate[src_row] = is_candidate[dst_rows] = True
        return tile.select(columns).filter(is_candidate)

    def find_edges(tile: pa.Table) -> pa.Table:
        members = _Profiles(tile, config)
        initial_labels = tile["star"].to_numpy()
        labels, edges = initial_labels.copy(), []
        for src_row, dst_rows in _candidate_pairs(members):
            for dst_row in dst_rows[labels[dst_rows] != labels[src_row]]:
                if labels[dst_row] != labels[src_row] and members.are_linked(
                    src_row, dst_row
                ):
                    labels[labels == labels[dst_row]] = labels[src_row]
                    edges.append((initial_labels[src_row], initial_labels[dst_row]))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src_id", "dst_id"]
        )

    pruned = (
        tiles.join(profiles.drop("shingles"), "doc_id")
        .groupBy(tile_key)
        .applyInArrow(prune_tile, tiles.schema)
    )
    return (
        pruned.join(profiles, "doc_id")
        .groupBy(tile_key)
        .applyInArrow(find_edges, "src_id bigint, dst_id bigint")
    )


def _candidate_pairs(members: "_Profiles") -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows in a tile's low slice, each with the high-slice rows from other components that have similar sketches.

    Pairs that also share an earlier band are skipped, because that band's tiles handle them.
    """
    tile = members.rows
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    components = tile["star"].to_numpy()
    slices = tile["slice"].to_numpy()
    keys = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    earlier_keys = keys[:, : np.argmax(keys[0] == band)]
    is_eligible = slices == high
    for src_row in np.flatnonzero(slices == low):
        is_eligible[src_row] = False
        dst_rows = np.flatnonzero(is_eligible & (components != components[src_row]))
        dst_rows = dst_rows[
            ~(earlier_keys[dst_rows] == earlier_keys[src_row]).any(axis=1)
        ]
        if (
            len(dst_rows)
            and (is_candidate := members.may_be_linked(src_row, dst_rows)).any()
        ):
            yield src_row, dst_rows[is_candidate]


class _Profiles:
    """Task-local sketches or shingle sets for a batch of documents, indexed by row number."""

    def __init__(self, rows: pa.Table, config: SimilarityConfig):
        self.rows = rows
        self.percent = config.percent
        self.sizes = rows["n_shingles"].to_numpy()
        self.bounds = offsets(self.sizes)
        self.registers = _unpack_numbers(rows, "registers", np.uint16).reshape(
            -1, hyperminhash.REGISTERS
        )
        self.shingles = _unpack_numbers(rows, "shingles", np.uint64)

    def may_be_linked(
        self, src_rows: int | np.ndarray, dst_rows: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair could meet the threshold, based on set sizes and estimated Jaccard similarity."""
        src_size = self.sizes[src_rows]
        dst_size = self.sizes[dst_rows]
        estimate = hyperminhash.estimate_jaccard(
            self.registers[src_rows], src_size, self.registers[dst_rows], dst_size
        )
        passes_size_filter = 100 * np.minimum(
            src_size, dst_size
        ) >= self.percent * np.maximum(src_size, dst_size)
        return passes_size_filter & hyperminhash.may_reach_threshold(
            self.percent / 100, *estimate
        )

    def are_linked(self, src_row: int, dst_row: int) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        left, right = (
            self.shingles[self.bounds[row] : self.bounds[row + 1]]
            for row in (src_row, dst_row)
        )
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def each_linked(self, src_rows: np.ndarray, dst_rows: np.ndarray) -> list[bool]:
        return list(map(self.are_linked, src_rows, dst_rows))


def _unpack_numbers(rows: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Decode a binary column into a flat array of `dtype`, or return an empty array if the column is missing."""
    if column not in rows.schema.names:
        return np.empty(0, dtype)
    return flatten_bytes(rows[column].combine_chunks())[1].view(dtype)
