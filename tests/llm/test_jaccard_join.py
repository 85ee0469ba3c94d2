"""Tests for the Jaccard similarity join and its clusters, using a brute-force reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.jaccard_join import NEAR_COPIES, JaccardJoin, drop_near_duplicates
from tallyhouse.llm.minhash import (
    Banding,
    similarity_lower_bound,
    find_majority_shingles,
)
from tallyhouse.runtime import create_small_df
from tests.llm.corpus import (
    assert_filter_result,
    make_documents_df,
    make_edge_case_texts,
    prose,
)
from tests.support import assert_rows_equal


def brute_force_similar_pairs(
    rows: list[tuple[int, str]], threshold: float = 0.8
) -> list[tuple[int, int, float]]:
    def get_shingles(text: str) -> set:
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    pairs = combinations(
        [(doc_id, get_shingles(text)) for doc_id, text in sorted(rows)], 2
    )
    scored_pairs = (
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in pairs
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def smallest_relatives(ids, edges) -> dict[int, int]:
    roots = {node: node for node in ids}
    for src, dst, *_ in edges:
        low, high = sorted([roots[src], roots[dst]])
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_clusters(rows: list[tuple[int, str]]) -> list[tuple[int, int, int]]:
    edges = brute_force_similar_pairs(rows)
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    return [
        (n, root, degrees[n])
        for n, root in smallest_relatives(dict(rows), edges).items()
    ]


@pytest.fixture
def seated(monkeypatch) -> list[int]:
    """Set the block size to 20 and record how many texts each cross-block comparison receives."""
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 20)
    across_blocks = jaccard_join._across_blocks
    counts = []

    def spy_across_blocks(blocked_df):
        counts.append(across_blocks(blocked_df).count())
        return across_blocks(blocked_df)

    monkeypatch.setattr(jaccard_join, "_across_blocks", spy_across_blocks)
    return counts


@pytest.fixture(scope="module")
def crowd() -> list[tuple[int, str]]:
    """Return edited variants of a few texts, many near the threshold, plus exact duplicates."""
    rng = random.Random(6)
    texts = [prose(rng, length) for length in (3, 5, 40, 90, 150, 150)]
    while len(texts) < 150:
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(rng.choice([" ", "\n"]).join(words))
    # The first two texts share four of five shingles, which is exactly the threshold.
    texts += ["a b c d e f g h", "A b c d e f g h i", *[texts[4]] * 60]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("texts_per_block", [400, 12])
def test_clusters_degrees_and_pairs_match_brute_force(
    spark, monkeypatch, crowd, texts_per_block
):
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", texts_per_block)
    join = JaccardJoin(make_documents_df(spark, crowd))
    expected = brute_force_clusters(crowd)
    assert_rows_equal(join.classes(), expected)
    assert_rows_equal(
        join.surplus(), [(doc_id,) for doc_id, root, _ in expected if doc_id != root]
    )

    min_id_by_text = {text: doc_id for doc_id, text in sorted(crowd, reverse=True)}
    assert_rows_equal(
        join.membership(), [(doc_id, min_id_by_text[text]) for doc_id, text in crowd]
    )
    assert_rows_equal(
        join.pairs(),
        brute_force_similar_pairs(
            [(doc_id, text) for text, doc_id in min_id_by_text.items()]
        ),
    )


def test_deduplicates_large_cluster_without_cross_block_comparisons(spark, seated):
    text = prose(random.Random(19), 200)
    source_df = make_documents_df(
        spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(300)]
    )
    assert_filter_result(drop_near_duplicates(source_df), source_df, [(0, f"{text} 0")])
    assert seated == [0]


def test_counts_clique_edges_without_pairwise_comparisons(spark, seated):
    words = prose(random.Random(19), 200).split()
    variants = (
        [*words[: n % 200], str(n), *words[n % 200 + 1 :]] for n in range(3_000)
    )
    clusters_df = JaccardJoin(
        make_documents_df(spark, enumerate(map(" ".join, variants)))
    ).classes()
    assert_rows_equal(clusters_df, [(doc_id, 0, 2_999) for doc_id in range(3_000)])
    assert seated == [0]


def test_counts_edges_between_cliques_and_outliers_once(spark, seated, as_if_large):
    rng = random.Random(23)
    base_words = prose(rng, 200).split()
    rows = []
    for doc_id in range(240):
        words = base_words[:-20] + (base_words[-20:] if doc_id % 2 else base_words[:20])
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = prose(rng, 1)
        rows.append((doc_id, " ".join(words)))
    assert_rows_equal(
        JaccardJoin(make_documents_df(spark, rows)).classes(),
        brute_force_clusters(rows),
    )
    assert seated[0] > 0


@settings(deadline=None)
@given(
    st.lists(st.lists(st.tuples(st.integers(0, 59), st.sampled_from(["", "x", "x y"]))))
)
def test_similarity_lower_bound_holds_for_all_pairs(edits):
    original = dict(enumerate(map(str, range(60))))
    texts = [
        " ".join(["start", *(original | dict(text_edits)).values()])
        for text_edits in [[], *edits]
    ]
    lower_bounds = similarity_lower_bound(
        pa.array(texts), find_majority_shingles(pa.array(texts[:3]), 5), 5
    )
    for id_a, id_b, similarity in brute_force_similar_pairs(
        list(enumerate(texts)), threshold=0
    ):
        assert similarity >= min(lower_bounds[id_a], lower_bounds[id_b])


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(make_edge_case_texts()),
        (10, ""),
        (None, "x"),
        (None, "x"),
        (11, "y"),
        (11, "y"),
    ]
    duplicates = [(12, "X"), (12, "X"), (13, "First " + make_edge_case_texts()[-1])]
    source_df = make_documents_df(spark, rows + duplicates)
    singletons = [(doc_id, doc_id, 0) for doc_id in (0, 1, 2, 3, 5, 6, 10, 11, None)]
    clustered = [(4, 4, 1), (12, 4, 1), (7, 7, 1), (13, 7, 1)]
    assert_rows_equal(JaccardJoin(source_df).classes(), singletons + clustered)
    assert_filter_result(drop_near_duplicates(source_df), source_df, rows)


def test_supports_int32_ids(spark):
    source_df = create_small_df(
        spark, [(1, "a b"), (2, "A B")], "doc_id int, text string"
    )
    assert_rows_equal(JaccardJoin(source_df).classes(), [(1, 1, 1), (2, 1, 1)])


def test_handles_empty_input(spark):
    source_df = make_documents_df(spark, [])
    assert_filter_result(drop_near_duplicates(source_df), source_df, [])


def test_banding_uses_fewest_bands_that_reach_target_recall():
    banding = NEAR_COPIES.banding
    assert banding == Banding(bands=46, rows=6)
    assert banding.recall_at(0.8) >= NEAR_COPIES.recall > Banding(45, 6).recall_at(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.99, max_hashes=10)


def test_connected_components_of_path_star_and_self_loop(spark):
    path_nodes = random.Random(7).sample(range(40), 40)
    edges = [
        *pairwise(path_nodes),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
    ]
    roots = smallest_relatives({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        create_small_df(spark, [*edges, (1, None)], "a bigint, b bigint")
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
