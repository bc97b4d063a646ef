"""Near-duplicate document detection using an inverted index over MinHash signatures.

1. Documents with identical shingle sets are deduplicated.
2. Each document is indexed by every (coordinate, value) pair of its signature.
3. A candidate pair collides in at least `min_collisions` posting lists, so it must collide in
   each document's prefix (its shortest lists). Only those lists are merged. Long lists are
   skipped; their collisions are counted from the signatures of pairs that pass the prefix filter.
4. Candidates are verified on their full shingle sets and grouped into connected components.

A posting list is never expanded into all pairs. Its documents are first compared with its most
central document, the hub. After that, only documents in different components are compared, in
tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from coursecast.llm import arrays
from coursecast.llm.components import connected_components
from coursecast.llm.frames import (
    broadcast_if_small,
    materialize,
    deduplicate_by_id,
    prefix_columns,
    select_texts,
)
from coursecast.operators.sizing import shuffle_partitions

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, signature array<long>"
)
MEMBER_SCHEMA = f"{SKETCH_SCHEMA}, shingles array<long>, bitmap binary"

# Maximum number of permuted hashes in memory at once, unless a single text has more shingles.
PERMUTED_VALUES = 2**18

# Number of coordinates to compare at a time before pruning pairs with too many mismatches.
STRIDE = 64

MIN_BITMAP_BITS = 2048


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and search parameters for near-duplicate detection.

    `miss_probability` bounds the false negative rate for pairs exactly at `threshold`; the rate is
    far lower for more similar pairs. A tile holds two blocks of about `block_size` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_probability: float = 1e-6
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]."
            )
        if self.min_collisions < 1:
            raise ValueError(
                "This threshold and miss probability need more coordinates."
            )

    @property
    def min_collisions(self) -> int:
        """Collisions required of a candidate: the highest count that meets `miss_probability`."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)

    @property
    def overlap_share(self) -> Fraction:
        """Minimum overlap for two sets to match, as a fraction of the sum of their sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return threshold / (1 + threshold)


def near_duplicate_components(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Each text, of any length, is
    represented by its set of word shingles; one shorter than a shingle forms a single shingle.
    `component_id` is the smallest ID in the connected component, and that document is `kept`.

    Null and blank texts have no shingles and never match. Rows with the same ID are deduplicated,
    keeping the lexicographically greatest text. Rows with a null ID never match, have a null
    `component_id` and are kept.
    """
    texts = select_texts(deduplicate_by_id(docs.select("doc_id", "text")))
    sketches = _build_sketches(texts, settings)
    duplicates = _find_duplicates(texts, sketches, settings)
    return sketches.join(duplicates, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that `near_duplicate_components` marks as `kept`, with all their columns."""
    docs = deduplicate_by_id(docs)
    texts = select_texts(docs)
    duplicates = _find_duplicates(texts, _build_sketches(texts, settings), settings)
    duplicate_ids = broadcast_if_small(materialize(duplicates.select("doc_id")))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_sketches(
    texts: DataFrame, settings: MinHashSettings, with_sets: bool = False
) -> DataFrame:
    sketch = partial(_sketch_batches, settings=settings, with_sets=with_sets)
    return materialize(
        texts.mapInArrow(sketch, MEMBER_SCHEMA if with_sets else SKETCH_SCHEMA)
    )


def _find_duplicates(
    texts: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the `doc_id` and component `root` of every non-root document."""
    sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    fingerprints = sketches.groupBy("fingerprint").agg(
        expr("min(doc_id) node"), expr("count(*) n")
    )
    exact_duplicates = sketches.join(
        materialize(fingerprints.filter("n > 1")), "fingerprint"
    ).filter("doc_id != node")
    exact_duplicates = materialize(exact_duplicates.select("doc_id", "node"))
    unique_sketches = sketches.join(
        broadcast_if_small(exact_duplicates.select("doc_id")), "doc_id", "left_anti"
    )

    entries = materialize(_build_posting_lists(unique_sketches, settings))
    candidate_ids = broadcast_if_small(materialize(entries.select("doc_id").distinct()))
    members = _build_sketches(
        texts.join(candidate_ids, "doc_id", "left_semi"), settings, with_sets=True
    )
    # Force a sort-merge join: near duplicates compress so well that their size on disk can
    # trigger an oversized broadcast.
    roots = _cluster_candidates(
        entries.filter("doc_id != hub"), members.hint("merge"), settings
    )
    exact_duplicate_roots = exact_duplicates.join(roots, "node", "left").selectExpr(
        "doc_id", "nvl(root, node) AS root"
    )
    return exact_duplicate_roots.union(roots)


def _build_posting_lists(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the shared prefix postings as `posting`, `doc_id` and the posting list's `hub`.

    Postings unique to one document sort first in its prefix and do not need to be indexed.
    """
    postings = sketches.select("doc_id", explode("signature").alias("posting"))
    shared_postings = materialize(
        postings.groupBy("posting").count().filter("count > 1")
    )
    per_document = postings.join(shared_postings, "posting").groupBy("doc_id")
    ranked = per_document.agg(
        sort_array(collect_list(struct("count", "posting"))).alias("lists"),
        F.sum("count").alias("centrality"),
    )
    prefix_length = greatest(size("lists") - settings.min_collisions + 1, lit(0))
    prefix = explode(F.slice("lists.posting", 1, prefix_length)).alias("posting")
    entries = materialize(ranked.select("doc_id", "centrality", prefix))
    hub = max_by("doc_id", struct("centrality", "doc_id")).alias("hub")
    hubs = entries.groupBy("posting").agg(hub, count("*").alias("n")).filter("n > 1")
    return entries.join(materialize(hubs), "posting").select("posting", "doc_id", "hub")


def _cluster_candidates(
    entries: DataFrame, members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compute the connected components of matching candidates, verifying as few pairs as needed.

    After the hub comparisons, each tile emits just enough candidates to connect its documents. If
    all pass verification, no other pair can merge components. Otherwise, an exhaustive pass checks
    every remaining cross-component candidate.
    """
    hub_pairs = entries.selectExpr("doc_id", "hub AS other_doc_id").distinct()
    roots = connected_components(materialize(_confirmed(hub_pairs, members, settings)))
    for exhaustive in (False, True):
        search = partial(_search_tiles, settings=settings, exhaustive=exhaustive)
        tiles = _build_tiles(entries, roots, members, settings.block_size)
        pairs = materialize(
            tiles.mapInArrow(search, "doc_id long, other_doc_id long").distinct()
        )
        n_candidates = pairs.count()
        if n_candidates == 0:
            break
        edges = materialize(_confirmed(pairs, members, settings))
        roots = connected_components(roots.union(edges))
        if edges.count() == n_candidates:
            break
    return roots


def _confirmed(
    pairs: DataFrame, members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the pairs that meet both `min_collisions` and the exact Jaccard threshold."""
    sketches = members.select("doc_id", "n_shingles", "signature", "shingles")
    joined = pairs.join(sketches, "doc_id").join(
        prefix_columns(sketches, "other_"), "other_doc_id"
    )
    collisions = size(array_intersect("signature", "other_signature"))
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = col("n_shingles") + col("other_n_shingles")
    share = settings.overlap_share
    is_similar = overlap * share.denominator >= total_size * share.numerator
    matches = joined.filter((collisions >= settings.min_collisions) & is_similar)
    return matches.select("doc_id", "other_doc_id")


def _build_tiles(
    entries: DataFrame, roots: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Partition each posting list that spans multiple components into sorted tiles.

    A list's largest (main) component and its remaining documents (`strays`) are split into blocks
    separately. Every pair of blocks forms a tile, unless both belong to the main component.
    """
    entries = entries.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    entries = entries.selectExpr("posting", "doc_id", "nvl(root, doc_id) AS root")
    posting_lists = entries.groupBy("posting", "root").count().groupBy("posting")
    posting_lists = posting_lists.agg(
        max_by("root", struct("count", "root")).alias("main_root"),
        ceil(F.max("count") / block_size).alias("mains"),
        ceil((F.sum("count") - F.max("count")) / block_size).alias("strays"),
    )
    multi_component_lists = broadcast_if_small(
        materialize(posting_lists.filter("strays > 0"))
    )
    blocks = entries.join(multi_component_lists, "posting").selectExpr(
        "*",
        "root = main_root AS is_main",
        "IF(is_main, strays, 0) + pmod(xxhash64(doc_id), IF(is_main, mains, strays)) AS block",
    )
    paired_blocks = (
        "array_remove(sequence(0, strays + IF(is_main, 0, mains) - 1), block)"
    )
    tile_assignments = blocks.selectExpr(
        "*", f"explode({paired_blocks}) AS partner"
    ).selectExpr(
        "xxhash64(posting, least(block, partner), greatest(block, partner)) AS tile",
        "doc_id",
        "root",
        "is_main",
    )
    tiles = tile_assignments.join(
        members.select("doc_id", "n_shingles", "signature", "bitmap"), "doc_id"
    )
    tiles = tiles.repartition(shuffle_partitions(tiles), "tile")
    return tiles.sortWithinPartitions("tile", "is_main", "doc_id")


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings, with_sets: bool
) -> Iterator[pa.RecordBatch]:
    seeds = [
        xxhash.xxh3_64_intdigest(b"", seed) for seed in range(settings.coordinates)
    ]
    seeds = np.array(seeds, np.uint64)
    for batch in arrays.split_batches(batches):
        shingle_sets = list(_iter_shingle_sets(batch["text"], settings.shingle_words))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = np.stack(
            [_compute_minhash_signature(shingles, seeds) for shingles in shingle_sets]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "signature": arrays.matrix_to_list_array(signatures.view(np.int64)),
        }
        if with_sets:
            flat_shingles = np.concatenate(shingle_sets).view(np.int64)
            columns["shingles"] = arrays.list_array(
                arrays.offsets(sizes), flat_shingles
            )
            columns["bitmap"] = [_build_bitmap(shingles) for shingles in shingle_sets]
        yield pa.record_batch(columns)


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    words = arrays.EncodedWords.of(pc.ascii_lower(texts))
    hashes = arrays.string_hashes(words.vocabulary)[words.codes]
    windows = arrays.window_hashes(hashes, width)
    for start, end in pairwise(words.starts.tolist()):
        if end - start < width:
            yield arrays.window_hashes(hashes[start:end], width)[-1:]
        else:
            shingles = np.sort(windows[start + width - 1 : end])
            yield shingles[arrays.run_bounds(shingles)[:-1]]


def _compute_minhash_signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return, for each seed, the shingle with the smallest permuted hash, XORed with the seed.

    The shingle hash is used instead of its permuted value because small values collide by chance.
    """
    if not len(shingles):
        return seeds
    values = (shingles >> 32).astype(np.uint32)
    multipliers = seeds.astype(np.uint32) | 1
    chunk_size = max(1, PERMUTED_VALUES // len(values))
    min_indices = [
        (multipliers[start : start + chunk_size, None] * values).argmin(axis=1)
        for start in range(0, len(seeds), chunk_size)
    ]
    return shingles[np.concatenate(min_indices)] ^ seeds


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is at most the size of the sets' symmetric difference.
    """
    n_bits = max(MIN_BITMAP_BITS, 2 << len(shingles).bit_length())
    counts = np.bincount((shingles >> 24).view(np.int64) % n_bits, minlength=n_bits)
    return np.packbits(counts & 1).tobytes()


def _search_tiles(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings, exhaustive: bool
) -> Iterator[pa.RecordBatch]:
    max_mismatches = settings.coordinates - settings.min_collisions
    share = settings.overlap_share
    for tile_batches in arrays.iter_sorted_groups(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        if pairs := list(
            _find_candidate_pairs(tile, max_mismatches, share, exhaustive)
        ):
            left, right = tile["doc_id"].to_numpy()[np.hstack(pairs)]
            yield pa.record_batch(
                {
                    "doc_id": np.maximum(left, right),
                    "other_doc_id": np.minimum(left, right),
                }
            )


def _find_candidate_pairs(
    tile: pa.RecordBatch, max_mismatches: int, share: Fraction, exhaustive: bool
) -> Iterator[np.ndarray]:
    """Yield the row indices of cross-component candidate pairs.

    Unless `exhaustive` is set, only enough pairs to connect the tile are yielded.
    """
    roots = tile["root"].to_numpy().copy()
    sizes = tile["n_shingles"].to_numpy()
    signatures = (
        tile["signature"].flatten().to_numpy().reshape(len(tile), -1).astype(np.uint32)
    )
    bitmaps = _fold_bitmaps(tile["bitmap"])
    for row in range(tile["is_main"].false_count):
        candidates = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        candidates = _filter_by_signature(signatures, row, candidates, max_mismatches)
        if not len(candidates):
            continue
        total_sizes = sizes[row] + sizes[candidates]
        hamming_distances = np.bitwise_count(bitmaps[row] ^ bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        margins = (
            total_sizes - hamming_distances
        ) // 2 * share.denominator - total_sizes * share.numerator
        candidates = candidates[
            np.argsort(-margins, kind="stable")[: np.count_nonzero(margins >= 0)]
        ]
        if not len(candidates):
            continue
        if not exhaustive:
            candidate_roots, best_indices = np.unique(
                roots[candidates], return_index=True
            )
            roots[np.isin(roots, candidate_roots)] = roots[row]
            candidates = candidates[best_indices]
        yield np.stack([np.full_like(candidates, row), candidates])


def _filter_by_signature(
    signatures: np.ndarray, row: int, candidates: np.ndarray, max_mismatches: int
) -> np.ndarray:
    """Return the `candidates` that differ from `row` in at most `max_mismatches` coordinates."""
    mismatches = np.zeros(len(candidates), np.int64)
    for start in range(0, signatures.shape[1], STRIDE):
        chunk = signatures[:, start : start + STRIDE]
        mismatches += (chunk[candidates] != chunk[row]).sum(axis=1)
        candidates = candidates[mismatches <= max_mismatches]
        mismatches = mismatches[mismatches <= max_mismatches]
    return candidates


def _fold_bitmaps(bitmaps: pa.Array) -> np.ndarray:
    """XOR-fold the bitmaps to the length of the shortest and stack them into a matrix."""
    word_arrays = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps.to_pylist()]
    width = min(map(len, word_arrays))
    return np.stack(
        [np.bitwise_xor.reduce(words.reshape(-1, width)) for words in word_arrays]
    )
