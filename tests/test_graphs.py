"""Tests for forests, connected components, communities and PageRank on long chains, hubs and real interactions."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from feedmill.operators.contraction import connected_components, modularity_communities
from feedmill.operators.forests import find_roots, summarize_descendants
from feedmill.operators.pagerank import pagerank
from feedmill.plans import analytics, sql
from feedmill.sources.scratch import Scratch
from tests.support import graphs
from tests.support.results import query_duckdb, collect_sorted
from tests.support.rows import make_df_from_tuples

WEIGHTED_EDGE_SCHEMA = "first string, second string, weight bigint"
DATASET_FIXTURES = ["awkward_dir", "sample_dir"]


def make_forest(chain_length: int) -> dict[int, int]:
    """Return a child-to-parent mapping for a chain and a star, extended with random subtrees and separate trees."""
    rng = random.Random(chain_length)
    parents = {node: node - 1 for node in range(1, chain_length + 1)}
    parents |= {node: 1000 for node in range(1001, 1200)}
    for node in range(2000, 2300):
        parents[node] = rng.choice(
            [rng.choice(list(parents)), max(parents), 5000 + node]
        )
    return parents


def get_ancestors(parents: dict, node: int) -> list[int]:
    path = []
    while node in parents:
        node = parents[node]
        path.append(node)
    return path


def test_finds_roots_and_depths_in_deep_forest(spark):
    parents = make_forest(chain_length=700)
    paths = {node: get_ancestors(parents, node) for node in parents}
    result_df = find_roots(
        make_df_from_tuples(spark, "node int, parent int", parents.items())
    )
    assert collect_sorted(result_df) == sorted(
        (node, path[0], path[-1], len(path)) for node, path in paths.items()
    )


@pytest.mark.parametrize("chain_length", [1, 300])
def test_descendant_summaries(spark, chain_length):
    rng = random.Random(3)
    parents = make_forest(chain_length)
    edges = [
        (
            node,
            parent,
            rng.choice(["hot", None, f"u{rng.randrange(80)}"]),
            rng.randrange(10**6),
        )
        for node, parent in parents.items()
    ]
    descendants_by_node = defaultdict(list)
    for node, _, label, time in edges:
        for hops, ancestor in enumerate(get_ancestors(parents, node), start=1):
            descendants_by_node[ancestor].append((hops, label, time))
    expected = []
    for node, descendants in sorted(descendants_by_node.items()):
        hops, labels, times = zip(*descendants)
        expected.append(
            (
                node,
                hops.count(1),
                len(hops),
                max(hops),
                len(set(labels) - {None}),
                max(times),
            )
        )

    result_df = summarize_descendants(
        make_df_from_tuples(
            spark, "node int, parent int, label string, time int", edges
        )
    )
    assert (
        collect_sorted(
            result_df, "node", "children", "descendants", "height", "labels", "latest"
        )
        == expected
    )


def test_connected_components_with_long_path_hub_and_random_edges(spark):
    rng = random.Random(4)
    edges = [(str(node), str(node + 1)) for node in range(1500)]
    edges += [("hub", f"fan{i}") for i in range(500)]
    edges += [(f"a{rng.randrange(300)}", f"b{rng.randrange(300)}") for _ in range(250)]
    result_df = connected_components(
        make_df_from_tuples(spark, "first string, second string", edges + edges[:50])
    )
    assert collect_sorted(result_df) == graphs.find_connected_components(edges)


def test_detects_communities_in_ring_of_cliques_regardless_of_row_order(spark):
    edges = [
        (f"{c}-{a}", f"{c}-{b}", 3)
        for c in range(8)
        for a, b in combinations(range(6), 2)
    ]
    edges += [(f"{c}-0", f"{(c + 1) % 8}-5", 1) for c in range(8)]
    actual = collect_sorted(
        modularity_communities(make_df_from_tuples(spark, WEIGHTED_EDGE_SCHEMA, edges))
    )
    assert {
        (node[0], community_id, size) for node, community_id, size, _ in actual
    } == {(str(c), f"{c}-0", 6) for c in range(8)}
    assert (
        collect_sorted(
            modularity_communities(
                make_df_from_tuples(
                    spark, WEIGHTED_EDGE_SCHEMA, edges[::-1]
                ).repartition(5)
            )
        )
        == actual
    )


def test_detects_communities_in_chain_with_increasing_edge_weights(spark):
    edges = [(f"{node:04}", f"{node + 1:04}", 1000 + node) for node in range(400)]
    actual = collect_sorted(
        modularity_communities(make_df_from_tuples(spark, WEIGHTED_EDGE_SCHEMA, edges))
    )
    community_by_node = {node: community_id for node, community_id, *_ in actual}
    assert actual == graphs.summarize_communities(edges, community_by_node)
    assert graphs.compute_modularity(edges, community_by_node) > 0.85


def assert_matches_exact_pagerank(actual: list[tuple], edges: list[tuple]) -> None:
    scores = {node: score for node, score, _ in actual}
    assert scores == pytest.approx(graphs.compute_exact_pagerank(edges), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)
    assert Counter({node: in_degree for node, _, in_degree in actual}) == Counter(
        target for _, target, _ in edges
    )


def test_pagerank_with_sharded_hub_rank_sink_and_long_chain(spark):
    edges = [("hub", f"fan{n}", n + 1) for n in range(100)] + [
        (f"fan{n}", "hub", 1) for n in range(60)
    ]
    edges += [
        ("hub", "trap1", 500),
        ("trap1", "trap2", 1),
        ("trap2", "trap1", 1),
        ("hub", "tail0", 900),
    ]
    edges += [(f"tail{n}", f"tail{n + 1}", 1) for n in range(30)]
    result_df = pagerank(
        make_df_from_tuples(
            spark, "source string, target string, weight bigint", edges
        ),
        shard_edges=10,
    )
    assert_matches_exact_pagerank(collect_sorted(result_df), edges)


def test_iterative_algorithms_recover_from_lost_shuffle_output_and_cache(
    spark, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_store = Scratch.store

    def store_after_executor_loss(scratch, df):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", store_after_executor_loss)
    edges = [(str(node), str(node // 3), node) for node in range(1, 200)]
    edges_df = make_df_from_tuples(spark, WEIGHTED_EDGE_SCHEMA, edges)
    assert collect_sorted(
        connected_components(edges_df)
    ) == graphs.find_connected_components(edges)
    assert_matches_exact_pagerank(
        collect_sorted(pagerank(edges_df.toDF("source", "target", "weight"))), edges
    )


@pytest.mark.parametrize("dataset", DATASET_FIXTURES)
def test_user_influence(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    mentions_sql = f"""
        WITH {sql.load_statement("shared/posts")}
        SELECT author_id, target, count(DISTINCT id)
        FROM (SELECT id, author_id, unnest(entities_mentions)['id'] AS target FROM posts)
        WHERE author_id != target GROUP BY ALL"""
    assert_matches_exact_pagerank(
        collect_sorted(analytics.user_influence_rank(spark, data_dir)),
        query_duckdb(data_dir, mentions_sql),
    )


@pytest.mark.parametrize("dataset", DATASET_FIXTURES)
def test_reply_components(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    replies_sql = f"""
        WITH {sql.load_statement("shared/posts")}
        SELECT author_id, in_reply_to_user_id FROM posts WHERE author_id != in_reply_to_user_id"""
    assert collect_sorted(
        analytics.interaction_components(spark, data_dir)
    ) == graphs.find_connected_components(query_duckdb(data_dir, replies_sql))


@pytest.mark.parametrize(
    ("dataset", "least_modularity"), [("awkward_dir", 0), ("sample_dir", 0.55)]
)
def test_hashtag_communities(spark, request, dataset, least_modularity):
    data_dir = request.getfixturevalue(dataset)
    edges = [
        row[:3]
        for row in query_duckdb(data_dir, sql.load_statement("hashtag_cooccurrence"))
    ]
    actual = collect_sorted(analytics.hashtag_communities(spark, data_dir))
    community_by_hashtag = {
        hashtag: community_id for hashtag, community_id, *_ in actual
    }
    assert actual == graphs.summarize_communities(edges, community_by_hashtag)
    assert graphs.compute_modularity(edges, community_by_hashtag) >= least_modularity
