"""Exact, size-aware Jaccard similarity self-join on word shingles.

Applies the size-aware join of Deng, Tao and Li (2018) to set prefixes:

1. Prefix filtering: shingles are sorted by ascending corpus frequency. Similar sets must overlap early in that
   order, so sets whose prefix occurs nowhere else are pruned. Identical sets are deduplicated.
2. Signatures: small sets enumerate the two-element subsets of their prefix, which are selective even when single
   shingles are common. That is too expensive for large sets, which use an inverted index on their prefix
   shingles. The size boundary is chosen to minimise the combined estimated cost.
3. Candidate generation: sets that share a signature are candidates. Posting lists with the same smallest member
   are merged into a candidate group (the `circle` column). Groups are split into tiles of bounded size, within
   which an inverted index scan counts overlaps exactly.
4. Verification: candidates that are already connected are skipped. Each iteration compares a few more members
   of a group (the probes) with all the others, until no cross-component pair remains. A million near-duplicates
   therefore cost a few scans each, and pairs are never materialised.
5. Link counting (optional): each pair is assigned to the first candidate group it shares, and each tile
   produces one count per set.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from riskloom.llm.blocks import SLICE_SCHEMA, Blocks
from riskloom.llm.components import connected_components
from riskloom.llm.shingles import InvertedIndex, ShingleSets
from riskloom.operators.frames import select_columns
from riskloom.runtime import checkpoint, stored

# Target bytes of text on each side of a tile.
TILE_BYTES_SETTING = "spark.riskloom.llm.tileBytes"

# Scanning this many posting list entries costs about as much as shuffling one row.
_ENTRIES_PER_ROW = 500
# The number of subsets is quadratic in set size, so larger boundaries are not considered.
_MAX_SIZE_BOUNDARY = 64
_FIRST_PROBES = 64
_PROBE_GROWTH_FACTOR = 32
_MAX_BROADCAST_IDS = 2_000_000

_SET_SUMMARY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "text": pa.string(),
    }
    | {
        "n_unique": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "list_entries": pa.float64(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Join criteria: sets of `width`-word shingles are linked if their Jaccard similarity is at least `threshold`."""

    width: int
    threshold: Fraction

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of each set's shingles that can be absent from a matching set."""
        max_missing_ratio = 1 - self.threshold
        return sizes * max_missing_ratio.numerator // max_missing_ratio.denominator

    def slack_column(self, larger_partner: bool = False) -> Column:
        """Return `slack` for the `n_shingles` column. The bound is tighter if the other set is at least as large."""
        max_missing_ratio = (1 - self.threshold) / (
            1 + self.threshold if larger_partner else 1
        )
        return F.expr(
            f"n_shingles * {max_missing_ratio.numerator} DIV {max_missing_ratio.denominator}"
        )

    def links(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Check which pairs of sets meet the similarity threshold, using integer arithmetic."""
        return (
            overlaps * self.threshold.denominator
            >= (summed_sizes - overlaps) * self.threshold.numerator
        )


def similar_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    count_links: bool = False,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row, labelling each connected component by its smallest ID.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    `shingle_words`-word shingles, or its whole word sequence if it is shorter. Two documents are linked if the
    Jaccard similarity of their sets is at least `threshold`. Sets smaller than `boundary` are treated as small;
    this affects only performance, and is estimated from the data by default.

    `count_links` appends `n_links`, the exact number of other rows linked to each row. Exact duplicates add no
    cost, but a group of distinct near-duplicates has a cost quadratic in its size, distributed across tiles.

    Null or blank texts have an empty set and no links. Rows with the same ID each get a result and belong to
    the same component. Rows with a null ID are excluded from the join and get a null component.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    similarity = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    summaries = stored(_summarise_shingle_sets(docs, similarity))
    eligible = summaries.filter("fingerprint IS NOT NULL")
    # Texts with the same fingerprint have the same shingle set, so any of them can be the representative.
    aggs = [
        F.first(name).alias(name)
        for name in _SET_SUMMARY_SCHEMA.names
        if name not in ("doc_id", "fingerprint")
    ]
    sets = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *aggs
    )
    sets = stored(sets)

    if boundary is None:
        boundary = choose_size_boundary(sets, similarity)
    candidate_groups = _build_candidate_groups(
        _generate_signatures(sets, similarity, boundary)
    )
    edges = _find_components(
        candidate_groups, sets.select("doc_id", "text"), similarity
    )

    canonical_ids = sets.select("fingerprint", F.col("doc_id").alias("smaller"))
    duplicates = eligible.select("fingerprint", F.col("doc_id").alias("larger")).join(
        canonical_ids, "fingerprint"
    )
    edges = connected_components(
        checkpoint(
            edges.union(
                duplicates.filter("larger > smaller").select("larger", "smaller")
            )
        )
    )
    if not count_links:
        return _with_component_id(summaries.select("doc_id", "n_shingles"), edges)

    counts = stored(
        _count_links(candidate_groups, _with_component_id(sets, edges), similarity)
    )
    isolated = summaries.filter("fingerprint IS NULL").withColumn(
        "n_links", F.lit(0).cast("long")
    )
    result = stored(
        eligible.join(counts, "fingerprint")
        .unionByName(isolated)
        .select("doc_id", "n_shingles", "n_links")
    )
    return _with_component_id(result, edges).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ID in each component of `similar_components`, preserving all columns.

    If several rows have that ID, the first in sort order is kept. Rows with a null ID or no words are kept.
    The IDs to drop are broadcast when there are few enough, to avoid shuffling the texts.
    """
    by_id = (
        similar_components(docs, shingle_words, threshold)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(
        F.max(F.col("component_id") == F.col("doc_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = checkpoint(id_stats.filter("NOT stays OR rows > 1"))
    n_duplicate_ids, n_repeated_canonical_ids = duplicate_ids.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    if n_duplicate_ids <= _MAX_BROADCAST_IDS:
        duplicate_ids = F.broadcast(duplicate_ids)
    deduped = docs.join(duplicate_ids, "doc_id", "left_anti")
    if n_repeated_canonical_ids:
        tied_rows = docs.join(duplicate_ids.filter("stays"), "doc_id", "left_semi")
        deduped = deduped.unionByName(
            tied_rows.groupBy("doc_id")
            .agg(F.min(F.struct("*")).alias("row"))
            .select("row.*")
        )
    return select_columns(deduped, *docs.columns)


def _summarise_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size of every shingle set, plus the join inputs for sets that could have a match.

    `prefix` contains the rarest shingles that also occur in other sets; `n_unique` shingles precede them.
    `list_entries` is the total length of the prefix shingles' posting lists.
    """
    blocks = Blocks.of(docs)
    # Counter collisions only overestimate frequencies. The shingle order is still the same for all sets.
    frequencies = blocks.counters(cells_per_byte=2)

    def count_shingles(block: int, rows: pa.Table) -> pa.Table:
        sets = ShingleSets.of(rows["text"], similarity.width)
        return frequencies.partial(block, sets.vocabulary, sets.frequencies)

    def summarise_block(block: int, rows: pa.Table, totals: np.ndarray) -> pa.Table:
        sets = ShingleSets.of(rows["text"], similarity.width)
        frequency = frequencies.look_up(totals, sets.vocabulary)[sets.member]
        n_unique = np.bincount(sets.owner[frequency == 1], minlength=len(rows))
        slack = similarity.slack(sets.sizes)
        is_eligible = (
            (sets.sizes > 0)
            & (n_unique <= slack)
            & rows["doc_id"].is_valid().to_numpy()
        )

        eligible_entries = np.flatnonzero(is_eligible[sets.owner])
        rarest_first = eligible_entries[
            np.lexsort((frequency[eligible_entries], sets.owner[eligible_entries]))
        ]
        lengths = (np.minimum(slack + 2, sets.sizes) - n_unique) * is_eligible
        prefix = rarest_first[
            concat_ranges(
                lengths_to_offsets(sets.sizes * is_eligible)[:-1] + n_unique, lengths
            )
        ]
        columns = [
            rows["doc_id"],
            sets.sizes,
            [
                digest.tobytes() if eligible else None
                for digest, eligible in zip(sets.fingerprints(), is_eligible)
            ],
            pc.if_else(is_eligible, rows["text"], None),
            n_unique,
            to_list_array(
                lengths_to_offsets(lengths),
                sets.vocabulary[sets.member[prefix]].view(np.int64),
            ),
            np.bincount(sets.owner[prefix], frequency[prefix], len(rows)),
        ]
        return pa.table(columns, schema=_SET_SUMMARY_SCHEMA)

    return blocks.apply(
        summarise_block,
        _SET_SUMMARY_SCHEMA,
        frequencies.totals(blocks.apply(count_shingles, SLICE_SCHEMA)),
    )


def choose_size_boundary(sets: DataFrame, similarity: SimilarityConfig) -> int:
    """Choose the set size at which to switch from subsets to posting lists, minimising cost in shuffled rows."""
    prefix_length = F.size("prefix").cast("long")
    by_size = sets.filter(F.col("n_shingles") < _MAX_SIZE_BOUNDARY).groupBy(
        "n_shingles"
    )
    costs = by_size.agg(
        F.sum(prefix_length * (prefix_length - 1) / 2),
        F.sum(prefix_length + F.col("list_entries") / _ENTRIES_PER_ROW),
    ).collect()

    def estimate_cost(boundary: int) -> float:
        min_indexed_size = boundary * similarity.threshold
        return sum(
            subsets * (size < boundary) + postings * (size >= min_indexed_size)
            for size, subsets, postings in costs
        )

    return min(range(_MAX_SIZE_BOUNDARY + 1), key=estimate_cost)


def _generate_signatures(
    sets: DataFrame, similarity: SimilarityConfig, boundary: int
) -> DataFrame:
    """Return (signature, doc_id, leads) rows.

    `leads` flags signatures from the shorter prefix that suffices to match sets of equal or greater size.
    Any two linked sets share a signature for which `leads` is true in the smaller set.
    """
    size = F.col("n_shingles")
    n_unique = F.col("n_unique")
    slack = similarity.slack_column()
    tight_slack = similarity.slack_column(larger_partner=True)

    def explode_prefixes(condition: Column) -> DataFrame:
        prefixes = sets.filter(condition).select(
            "doc_id", "n_shingles", "n_unique", "prefix"
        )
        return prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))

    subsets = (
        explode_prefixes(size < boundary)
        .withColumn("earlier", F.explode(F.slice("prefix", 1, F.col("place"))))
        .select(
            F.xxhash64("earlier", "shingle"),
            "doc_id",
            n_unique + F.col("place") <= tight_slack + 1,
        )
    )
    # Also index small sets that could match a large set, or match on a single shared shingle.
    can_match_large = (
        size * similarity.threshold.denominator
        >= boundary * similarity.threshold.numerator
    )
    postings = (
        explode_prefixes(can_match_large | (size - slack < 2))
        .filter(n_unique + F.col("place") <= slack)
        .select("shingle", "doc_id", n_unique + F.col("place") <= tight_slack)
    )
    return subsets.union(postings).toDF("signature", "doc_id", "leads")


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return (circle, doc_id, leads) rows. Linked sets share a group where `leads` is true for at least one of them."""
    signature_stats = signatures.groupBy("signature").agg(
        F.min("doc_id").alias("circle"),
        (F.max("leads") & (F.count("*") > 1)).alias("promising"),
    )
    signature_groups = stored(signature_stats.filter("promising").drop("promising"))
    members = signatures.join(signature_groups, "signature").groupBy("circle", "doc_id")
    return members.agg(F.max("leads").alias("leads"))


def _with_component_id(rows: DataFrame, star_edges: DataFrame) -> DataFrame:
    joined = rows.join(star_edges.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_components(
    candidate_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Iterate until every candidate pair is compared or connected. Return edges from members to component roots."""
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    members = candidate_groups.join(checkpoint(sizes), "doc_id").withColumn(
        "component_id", F.col("doc_id")
    )
    edges = texts.select(
        F.col("doc_id").alias("larger"), F.col("doc_id").alias("smaller")
    ).filter(F.lit(False))
    n_probes = _FIRST_PROBES
    while True:
        members = checkpoint(members)
        unresolved = checkpoint(_get_unresolved_groups(members))
        if not unresolved.count():
            return edges
        probe_plan = checkpoint(
            _choose_probes(members.join(unresolved, "circle"), n_probes)
        )
        edges = connected_components(
            checkpoint(edges.union(_scan_tiles(probe_plan, texts, similarity)))
        )
        pending = probe_plan.filter(~F.col("probe") & (F.col("due") > n_probes))
        members = _with_component_id(
            pending.select("circle", "doc_id", "leads", "bytes"), edges
        )
        n_probes *= _PROBE_GROWTH_FACTOR


def _get_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that could still merge components, each with its largest component and size statistics."""
    component_stats = members.groupBy("circle", "component_id").agg(
        F.count("*").alias("members"),
        F.count_if("leads").alias("leading"),
        F.sum("bytes").alias("bytes"),
    )
    group_stats = component_stats.groupBy("circle").agg(
        F.max(F.struct("members", "component_id"))["component_id"].alias(
            "main_component"
        ),
        (F.sum("members") - F.max("members")).alias("outside"),
        F.sum("leading").alias("leading"),
        F.sum("members").alias("members"),
        F.sum("bytes").alias("circle_bytes"),
    )
    return group_stats.filter("outside > 0 AND leading > 0")


def _get_tile_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TILE_BYTES_SETTING, str(2 * 2**20)))


def _choose_probes(members: DataFrame, n_probes: int) -> DataFrame:
    """Flag about `n_probes` members per group to compare with the whole group, and size the group's tile grid.

    Every unresolved pair has a member outside the largest component and a member with `leads` set. Probes come
    from the smaller of these two categories (of size `due`); once all of it is probed, the group is resolved.
    """
    is_outside_main = F.col("component_id") != F.col("main_component")
    needs_probe = F.when(
        F.col("outside") <= F.col("leading"), is_outside_main
    ).otherwise(F.col("leads"))
    n_pending = F.least("outside", "leading")
    n_chunks = F.col("circle_bytes") / _get_tile_bytes(members)
    return members.select(
        *("circle", "doc_id", "component_id", "leads", "bytes"),
        n_pending.alias("due"),
        (
            needs_probe
            & (
                F.pmod(F.xxhash64("doc_id", "circle", F.lit(n_probes)), n_pending)
                < n_probes
            )
        ).alias("probe"),
        F.ceil(n_chunks * F.least(n_pending, F.lit(n_probes)) / F.col("members")).alias(
            "grid_rows"
        ),
        F.ceil(n_chunks).alias("grid_columns"),
    )


def _scan_tiles(
    probe_plan: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (larger, smaller) edges between the components that the probes connect, as one forest per tile.

    Each member is replicated along one column of its group's grid and each probe along one row, so every
    probe-member pair shares a tile.
    """

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("tile_row"), column.alias("tile_column"))

    def make_range(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    row_idx = F.pmod(F.xxhash64("doc_id", F.lit("row")), F.col("grid_rows"))
    column_idx = F.pmod(F.xxhash64("doc_id", F.lit("column")), F.col("grid_columns"))
    column_tiles = F.transform(
        make_range("grid_rows"), lambda row: make_tile(row, column_idx)
    )
    row_tiles = F.transform(
        make_range("grid_columns"), lambda column: make_tile(row_idx, column)
    )
    tiles = F.when(F.col("probe"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tiled = probe_plan.select("*", F.inline(tiles)).withColumn(
        "probe", F.col("probe") & (F.col("tile_row") == row_idx)
    )
    with_text = tiled.join(texts, "doc_id").select(
        "circle", "tile_row", "tile_column", "component_id", "probe", "text"
    )
    by_tile = with_text.groupBy("circle", "tile_row", "tile_column")
    return by_tile.applyInArrow(
        lambda rows: _scan_inverted_index(rows, similarity), "larger long, smaller long"
    )


def _scan_inverted_index(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Count each probe's overlap with every set in a tile using an inverted index, and merge linked components."""
    sets = ShingleSets.of(rows["text"], similarity.width)
    index = InvertedIndex(sets)
    component_ids, component_idx = np.unique(
        rows["component_id"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    for probe in np.flatnonzero(rows["probe"].to_numpy()):
        if not roots.any():
            break
        linked_roots = roots[
            component_idx[
                similarity.links(index.overlaps(probe), sets.sizes + sets.sizes[probe])
            ]
        ]
        roots[np.isin(roots, linked_roots, kind="table")] = linked_roots.min()
    is_relabelled = component_ids[roots] != component_ids
    return pa.table(
        {
            "larger": component_ids[is_relabelled],
            "smaller": component_ids[roots][is_relabelled],
        }
    )


def _count_links(
    candidate_groups: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (fingerprint, n_links) rows for sets that already have a `component_id`.

    Members of each candidate group and component are hash-partitioned into chunks, with one tile per chunk pair.
    """
    groups_per_doc = candidate_groups.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("circle")).alias("circles")
    )
    with_groups = sets.join(groups_per_doc, "doc_id").withColumn(
        "bytes", F.octet_length("text")
    )
    members = stored(
        with_groups.select(
            "fingerprint", "component_id", "copies", "text", "bytes", "circles"
        )
    )
    members = members.select("*", F.posexplode("circles").alias("place", "circle"))

    group_keys = ["circle", "component_id"]
    n_chunks = F.ceil(F.sum("bytes") / _get_tile_bytes(members)).alias("chunks")
    grids = stored(
        members.groupBy(*group_keys)
        .agg(F.count("*").alias("members"), n_chunks)
        .filter("members > 1")
    )
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    chunked = members.join(grids, group_keys).select(
        *(*group_keys, "fingerprint", "copies", "text", "chunks"),
        chunk.alias("chunk"),
        F.slice("circles", 1, F.col("place")).alias("earlier"),
    )
    # Materialise the join so a large group can be split across tasks before its members are replicated to tiles.
    paired = stored(chunked).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    )
    tiles = paired.withColumns(
        {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
    )
    by_tile = tiles.groupBy(*group_keys, "low", "high")
    tile_counts = by_tile.applyInArrow(
        lambda rows: _count_links_in_tile(rows, similarity),
        "fingerprint binary, n_links long",
    )
    exact_duplicate_counts = sets.select("fingerprint", F.col("copies") - 1)
    return (
        tile_counts.union(exact_duplicate_counts)
        .groupBy("fingerprint")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _count_links_in_tile(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Count each set's links to rows in the tile's other chunk, skipping pairs that share an earlier group."""
    sets = ShingleSets.of(rows["text"], similarity.width)
    groups, group_counts = flatten_lists(rows["earlier"])
    index = InvertedIndex(sets)
    earlier_groups = InvertedIndex(
        ShingleSets.holding(owners(group_counts), groups, len(rows))
    )
    chunk, low, high, copies = (
        rows[name].to_numpy() for name in ("chunk", "low", "high", "copies")
    )
    is_pending = chunk == high
    counts = np.zeros(len(rows), np.int64)
    for probe in np.flatnonzero(chunk == low):
        is_pending[probe] = False
        match_mask = is_pending & (earlier_groups.overlaps(probe) == 0)
        if match_mask.any():
            match_mask &= similarity.links(
                index.overlaps(probe), sets.sizes + sets.sizes[probe]
            )
            counts[probe] += copies[match_mask].sum()
            counts[match_mask] += copies[probe]
    return pa.table({"fingerprint": rows["fingerprint"], "n_links": counts}).filter(
        counts > 0
    )
