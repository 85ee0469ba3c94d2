"""Similarity self-join of documents on their word n-gram sets, using MinHash LSH.

1. Compute a hash per band for each document, and deduplicate identical texts to one representative.
2. Shuffle representatives by band hash. The smallest id in a bucket is its anchor, so two texts
   share a bucket if and only if they have the same anchor in that band.
3. Verify all buckets of an anchor together, so a text is shuffled once per distinct anchor rather
   than once per band or pair. Each pair is assigned to the anchor of the first band it shares
   and is verified only there, on the full shingle sets.
4. Split anchors with many or long texts into blocks. Each pair of blocks is a work unit of bounded
   size. Buckets are never truncated.

Candidate pairs are never materialised as rows. For clustering, a work unit emits only each text's
link count and the smallest id connected to it. Skewed anchors (those with several blocks) also
avoid all-pairs comparison. A first pass over each block finds a main group, and pairs within that
group are skipped:

- For link counts, the group is a clique: texts whose full shingle sets are so close to the
  anchor's consensus set that any two of them provably meet the threshold.
- For deduplication, the group only needs to be a connected component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.lineage import checkpoint_and_release_shuffles
from tallyhouse.llm.minhash import (
    Banding,
    similarity_lower_bound,
    find_majority_shingles,
    jaccard_similarity,
    hash_shingles,
)
from tallyhouse.llm.texts import to_list_array, counts_to_offsets, make_text_udf
from tallyhouse.operators.joins import Lookup, join_lookup, join_salted

TEXTS_PER_BLOCK = 400
SHINGLES_PER_BLOCK = 300_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``width``-word shingles meet a Jaccard ``threshold``.

    Words are lower-cased and split on ASCII whitespace. A text shorter than ``width`` words is a
    single shingle, and a text with no words is never linked. A pair exactly at the threshold is
    found with probability ``recall``, and more similar pairs with higher probability. There are no
    false positives.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 288

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


NEAR_COPIES = SimilarityConfig()


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _signed(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the text ``digest``, shingle count (``size``) and ``bands`` for each ``doc_id``."""
    width, banding = config.width, config.banding

    def compute_signatures(texts: pa.Array) -> dict:
        text_idx, hashes = hash_shingles(texts, width)
        sizes = np.bincount(text_idx, minlength=len(texts))
        bands = banding.hashes(hashes, counts_to_offsets(sizes)[:-1][sizes > 0])
        band_lists = to_list_array(
            bands.ravel(), banding.bands * counts_to_offsets(sizes > 0)
        )
        return {"size": sizes, "bands": band_lists}

    signature = make_text_udf(compute_signatures, "size bigint, bands array<bigint>")(
        "text"
    )
    doc_id = col("doc_id").cast("bigint")
    signatures = documents.select(
        doc_id, _text_digest().alias("digest"), signature.alias("signature")
    )
    min_by_digest = F.min(struct("digest", "signature.size", "signature.bands")).alias(
        "first"
    )
    return signatures.groupBy("doc_id").agg(min_by_digest).select("doc_id", "first.*")


def _seats(texts: DataFrame, bands: int) -> DataFrame:
    """Return one candidate row per text and distinct ``anchor`` of its shared buckets.

    ``anchors`` holds the text's anchor for every band. Texts in the same ``group`` are not compared
    with each other; each text starts in its own group.
    """
    band_hashes = texts.select("text_id", posexplode("bands").alias("band", "hash"))
    buckets = band_hashes.groupBy("hash", "band").agg(
        F.min("text_id").alias("anchor"), F.count("*").alias("members")
    )
    collisions = join_salted(
        band_hashes, buckets.filter("members > 1"), ["hash", "band"]
    )
    anchor_by_band = map_from_entries(collect_list(struct("band", "anchor"))).alias(
        "by_band"
    )
    anchors = transform(
        sequence(lit(0), lit(bands - 1)),
        lambda band: coalesce(try_element_at("by_band", band), "text_id"),
    )
    candidates = (
        collisions.groupBy("text_id").agg(anchor_by_band).join(texts, "text_id")
    )
    return candidates.select(
        "text_id",
        "copies",
        "size",
        col("text_id").alias("group"),
        anchors.alias("anchors"),
        explode(array_distinct(map_values("by_band"))).alias("anchor"),
    )


def _get_candidate_texts(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``text_id`` and ``text`` for the representatives in ``candidates``."""
    candidate_ids = Lookup.of(candidates.select("text_id").distinct())
    texts = documents.select(col("doc_id").alias("text_id"), "text")
    matched = join_lookup(texts, candidate_ids, ["text_id"], "left_semi")
    return matched.groupBy("text_id").agg(min_by("text", _text_digest()).alias("text"))


def _required_block_count(chosen: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the rows matching ``chosen``."""
    num_texts = count_if(chosen)
    num_shingles = F.sum(when(chosen, col("size")))
    load = greatest(num_texts / TEXTS_PER_BLOCK, num_shingles / SHINGLES_PER_BLOCK)
    return least(ceil(load), num_texts)


def _assign_blocks(candidates: DataFrame, is_open: Column) -> DataFrame:
    """Hash-partition each anchor's candidates into bounded ``blocks``, ``open_blocks`` first."""
    block_counts = candidates.groupBy("anchor").agg(
        _required_block_count(is_open).alias("open_blocks"),
        (_required_block_count(is_open) + _required_block_count(~is_open)).alias(
            "blocks"
        ),
    )
    row_hash = xxhash64("text_id", "anchor")
    first_closed = col("open_blocks")
    block = when(is_open, pmod(row_hash, first_closed)).otherwise(
        first_closed + pmod(row_hash, col("blocks") - first_closed)
    )
    return join_lookup(candidates, Lookup.of(block_counts), ["anchor"]).withColumn(
        "block", block
    )


def _assign_blocks_by_largest_group(
    candidates: DataFrame, groups: DataFrame
) -> DataFrame:
    """Assign blocks so that only texts outside their anchor's largest ``group`` are open.

    ``groups`` maps ``text_id`` to ``group``, the id of one member. Unlisted texts form singleton
    groups. A group that fits in one block stays with the other texts, because a separate block
    would add work units.
    """
    with_group = candidates.drop("group").join(
        groups.select("text_id", "group"), "text_id", "left"
    )
    with_group = checkpoint_and_release_shuffles(
        with_group.withColumn("group", coalesce("group", "text_id"))
    )
    group_sizes = with_group.groupBy("anchor", "group").agg(
        _required_block_count(lit(True)).alias("blocks")
    )
    largest = group_sizes.groupBy("anchor").agg(
        F.max(struct("blocks", "group")).alias("main"), F.count("*").alias("groups")
    )
    main_groups = largest.filter("main.blocks > 1 OR groups = 1").selectExpr(
        "anchor", "main.group AS main"
    )
    with_main = join_lookup(with_group, Lookup.of(main_groups), ["anchor"], "left")
    return _assign_blocks(with_main, is_open=~col("group").eqNullSafe(col("main")))


def _across_blocks(blocked: DataFrame) -> DataFrame:
    """Replicate texts to a work unit per block pair (``low``, ``high``) that has an open block."""
    is_open = col("block") < col("open_blocks")
    num_partners = when(is_open, col("blocks")).otherwise(col("open_blocks"))
    other_block = explode(sequence(lit(0), num_partners - 1))
    block_pair = {"low": least("block", "other"), "high": greatest("block", "other")}
    return (
        blocked.filter(num_partners > 0)
        .withColumn("other", other_block)
        .withColumns(block_pair)
    )


def _assign_intra_block_units(blocked: DataFrame) -> DataFrame:
    """Assign each text to its own block's work unit, replicating the anchor to all its blocks."""
    anchor_blocks = when(
        col("text_id") == col("anchor"), expr("sequence(0, blocks - 1)")
    )
    assignments = blocked.withColumn(
        "block", explode(anchor_blocks.otherwise(array("block")))
    )
    return assignments.withColumns({"low": col("block"), "high": col("block")})


def _verify_candidate_pairs(
    unit: pa.Table, width: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return both row indices and the similarity of each cross-group link this work unit owns."""
    anchor, low, high = (unit[name][0].as_py() for name in ("anchor", "low", "high"))
    anchors = (
        unit["anchors"].combine_chunks().flatten().to_numpy().reshape(len(unit), -1)
    )
    block = unit["block"].to_numpy()
    group = unit["group"].to_numpy()
    low_rows = np.flatnonzero(block == low)
    high_rows = np.flatnonzero(block == high)

    band_matches = anchors[low_rows, None] == anchors[None, high_rows]
    is_owned = band_matches.any(axis=2) & (
        anchors[low_rows[:, None], band_matches.argmax(axis=2)] == anchor
    )
    is_owned &= group[low_rows, None] != group[high_rows]
    left, right = np.nonzero(np.triu(is_owned, 1) if low == high else is_owned)
    left, right = low_rows[left], high_rows[right]
    similarities = (
        jaccard_similarity(unit["text"].combine_chunks(), left, right, width)
        if len(left)
        else np.ones(0)
    )
    is_match = similarities >= threshold
    return left[is_match], right[is_match], similarities[is_match]


def _find_local_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in the connected component of each of ``count`` rows."""
    root = np.arange(count)
    while (unmerged := root[left] != root[right]).any():
        left_root = root[left[unmerged]]
        right_root = root[right[unmerged]]
        np.minimum.at(
            root, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return find_connected_components(edges.select("text_id", "relative")).toDF(
        "text_id", "root"
    )


class JaccardJoin:
    """Self-join of ``documents`` on n-gram similarity, producing clusters or pairs.

    Rows with the same id are treated as one document; if their texts differ, the text with the
    smallest SHA-256 is used. Rows with a null id collapse into one result row. Null ids, null texts
    and empty texts are never linked.
    """

    def __init__(self, documents: DataFrame, config: SimilarityConfig = NEAR_COPIES):
        self._similarity = config
        self._signed = checkpoint_and_release_shuffles(_signed(documents, config))
        self._comparable = col("doc_id").isNotNull() & (col("size") > 0)
        by_digest = self._signed.filter(self._comparable).groupBy("digest")
        self._texts = checkpoint_and_release_shuffles(
            by_digest.agg(
                F.min("doc_id").alias("text_id"),
                F.count("*").alias("copies"),
                first("size").alias("size"),
                first("bands").alias("bands"),
            )
        )
        self._seats = checkpoint_and_release_shuffles(
            _seats(self._texts, config.banding.bands)
        )
        self._contents = checkpoint_and_release_shuffles(
            _get_candidate_texts(documents, self._seats)
        )
        self._blocked = _assign_blocks(self._seats, is_open=lit(True))
        self._crowded = self._blocked.filter("blocks > 1")

    def _units(self, assignments: DataFrame) -> GroupedData:
        unit_keys = ["anchor", "low", "high"]
        members = assignments.select(
            *unit_keys, "block", "text_id", "group", "copies", "anchors"
        )
        return members.join(self._contents, "text_id").groupBy(unit_keys)

    def _linked(self, assignments: DataFrame) -> DataFrame:
        """Return each work unit's linked ``text_id``, root (``relative``) and ``links`` count."""
        width = self._similarity.width
        threshold = self._similarity.threshold

        def summarize_links(unit: pa.Table) -> pa.Table:
            unit = unit.sort_by("text_id")
            left, right, _ = _verify_candidate_pairs(unit, width, threshold)
            ids = unit["text_id"].to_numpy()
            copies = unit["copies"].to_numpy()
            link_counts = np.zeros(len(ids), np.int64)
            np.add.at(
                link_counts, np.append(left, right), copies[np.append(right, left)]
            )
            root_ids = ids[_find_local_components(len(ids), left, right)]
            summary = pa.table(
                {"text_id": ids, "relative": root_ids, "links": link_counts}
            )
            return summary.filter(link_counts > 0)

        schema = "text_id bigint, relative bigint, links bigint"
        return checkpoint_and_release_shuffles(
            self._units(assignments).applyInArrow(summarize_links, schema)
        )

    def _cliques(self) -> DataFrame:
        """Return each clique member's ``text_id``, ``group`` (min id) and in-clique ``links``."""
        width = self._similarity.width
        threshold = self._similarity.threshold

        def compute_consensus(block: pa.Table) -> pa.Table:
            common = pa.array(
                [find_majority_shingles(block["text"].combine_chunks(), width)]
            )
            return block.select(["anchor", "blocks"])[:1].append_column(
                "common", common
            )

        def filter_clique_members(block: pa.Table, consensus: pa.Table) -> pa.Table:
            members = block.select(["text_id", "copies", "anchor"])
            if not (len(block) and len(consensus)):
                return members[:0]
            texts = block["text"].combine_chunks()
            common = consensus["common"][0].values.to_numpy()
            return members.filter(
                similarity_lower_bound(texts, common, width) >= threshold
            )

        skewed = self._crowded.select("anchor", "block", "blocks", "text_id", "copies")
        skewed = checkpoint_and_release_shuffles(skewed.join(self._contents, "text_id"))
        # Blocks are hash-partitioned, so the first is a representative sample of its anchor.
        consensus = skewed.filter("block = 0").groupBy("anchor")
        consensus = consensus.applyInArrow(
            compute_consensus, "anchor bigint, blocks bigint, common array<bigint>"
        )
        consensus = consensus.withColumn(
            "block", explode(expr("sequence(0, blocks - 1)"))
        )
        cogrouped = skewed.groupBy("anchor", "block").cogroup(
            consensus.groupBy("anchor", "block")
        )
        eligible = cogrouped.applyInArrow(
            filter_clique_members, "text_id bigint, copies bigint, anchor bigint"
        )
        members = checkpoint_and_release_shuffles(
            eligible.groupBy("text_id", "copies").agg(F.min("anchor").alias("anchor"))
        )
        totals = members.groupBy("anchor").agg(
            F.min("text_id").alias("group"), F.sum("copies").alias("documents")
        )
        return join_lookup(members, Lookup.of(totals), ["anchor"]).select(
            "text_id", "group", (col("documents") - col("copies")).alias("links")
        )

    def _all_linked(self) -> DataFrame:
        """Return rows in the ``_linked`` schema that count every link once per endpoint."""
        if self._crowded.isEmpty():
            return self._linked(_across_blocks(self._blocked))
        cliques = self._cliques()
        cross_group_links = self._linked(
            _across_blocks(_assign_blocks_by_largest_group(self._seats, cliques))
        )
        return cross_group_links.unionByName(
            cliques.withColumnRenamed("group", "relative")
        )

    def _with_texts(self, texts: DataFrame) -> DataFrame:
        """Join each ``doc_id`` to its row in ``texts``; non-comparable documents get nulls."""
        comparable = self._signed.filter(self._comparable).select("doc_id", "digest")
        non_comparable = self._signed.filter(~self._comparable).select("doc_id")
        joined = join_salted(comparable, texts, ["digest"])
        return joined.unionByName(non_comparable, allowMissingColumns=True)

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its representative ``text_id``, the smallest id with that text."""
        text_id = coalesce("text_id", "doc_id").alias("text_id")
        return self._with_texts(self._texts).select("doc_id", text_id)

    def pairs(self) -> DataFrame:
        """Return each link between representatives once: ``left_id`` < ``right_id``, ``jaccard``."""
        width = self._similarity.width
        threshold = self._similarity.threshold

        def find_similar_pairs(unit: pa.Table) -> pa.Table:
            left, right, similarities = _verify_candidate_pairs(unit, width, threshold)
            ids = np.sort(unit["text_id"].to_numpy()[np.stack([left, right])], axis=0)
            return pa.table(
                {"left_id": ids[0], "right_id": ids[1], "jaccard": similarities}
            )

        schema = "left_id bigint, right_id bigint, jaccard double"
        return self._units(_across_blocks(self._blocked)).applyInArrow(
            find_similar_pairs, schema
        )

    def classes(self) -> DataFrame:
        """Return the cluster (``class_id``) and ``n_links`` of each ``doc_id``.

        A cluster is a connected component of the similarity graph, identified by its smallest id.
        ``n_links`` is the number of other similar documents, including exact duplicates.
        """
        links = self._all_linked()
        link_counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
        clusters = link_counts.join(_find_component_roots(links), "text_id", "left")
        return self._with_texts(self._texts.join(clusters, "text_id", "left")).select(
            "doc_id",
            coalesce("root", "text_id", "doc_id").alias("class_id"),
            (coalesce(col("copies") - 1, lit(0)) + zeroifnull("links")).alias(
                "n_links"
            ),
        )

    def surplus(self) -> DataFrame:
        """Return every ``doc_id`` except the smallest in each cluster, without counting links."""
        roots = _find_component_roots(
            self._linked(_assign_intra_block_units(self._blocked))
        )
        if not self._crowded.isEmpty():
            candidates = self._crowded.select(self._seats.columns)
            remaining_units = _across_blocks(
                _assign_blocks_by_largest_group(
                    candidates, roots.toDF("text_id", "group")
                )
            )
            known_edges = roots.toDF("text_id", "relative")
            roots = _find_component_roots(
                known_edges.union(self._linked(remaining_units).drop("links"))
            )
        clustered = self._with_texts(self._texts.join(roots, "text_id", "left"))
        return clustered.filter(col("doc_id") > coalesce("root", "text_id")).select(
            "doc_id"
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = NEAR_COPIES
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster, and all unlinked rows, unchanged."""
    duplicates = Lookup.of(JaccardJoin(documents, config).surplus().toDF("gone"))
    duplicate_ids = (
        broadcast(duplicates.rows) if duplicates.is_small else duplicates.rows
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["gone"], "left_anti"
    )
