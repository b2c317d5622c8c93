"""Tests comparing co-occurrence links and connected components with brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, lit, when

from millrace.operators.components import connected_components
from millrace.operators.cooccurrence import find_cooccurrence_links
from tests.support import collect_rows


def find_component_roots(edges) -> dict:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


def brute_force_similar_pairs(basket_items, min_jaccard) -> list[tuple]:
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)
    return [
        (item_a, item_b)
        for (item_a, baskets_a), (item_b, baskets_b) in combinations(
            baskets_by_item.items(), 2
        )
        if len(baskets_a & baskets_b)
        >= max(2, min_jaccard * len(baskets_a | baskets_b))
    ]


def test_connected_components_handles_shuffled_chain_star_and_self_loops(table):
    chain = random.Random(1).sample(range(60), 60)
    edges = list(zip(chain, chain[1:])) + [(150, node) for node in range(100, 200)]
    edges += [(300, 300), (401, 400), (400, 401), (400, 401)]
    components_df = connected_components(table(edges, "a int, b int"), "a", "b")
    assert sorted(collect_rows(components_df)) == sorted(
        find_component_roots(edges).items()
    )


@pytest.mark.parametrize("one_in", [50, 20, 5, 4, 2])
def test_links_produce_same_components_as_brute_force(table, one_in):
    rng = random.Random(one_in)
    min_jaccard = Fraction(1, one_in)
    basket_items = {
        (basket, int(rng.paretovariate(0.4)) % 120)
        for basket in range(150)
        for _ in range(rng.choice([1, 2, 3, 4, 6, 25]))
    }
    basket_items |= {(basket, item) for basket in (0, 1, 2) for item in (900, 901, 902)}
    basket_items_df = table(list(basket_items), "basket int, item int")
    links = collect_rows(find_cooccurrence_links(basket_items_df, min_jaccard))
    expected = brute_force_similar_pairs(basket_items, min_jaccard)
    assert set(map(frozenset, links)) <= set(map(frozenset, expected))
    assert find_component_roots(links) == find_component_roots(expected)
    basket_counts = Counter(item for _, item in basket_items)
    frequent_item_links = {
        frozenset(link)
        for link in expected
        if max(map(basket_counts.get, link)) > one_in + 1
    }
    assert frequent_item_links <= set(map(frozenset, links))


def test_items_sharing_two_baskets_are_linked_at_exact_jaccard_threshold(table):
    basket_count_pairs = [(21, 21), (21, 22), (2, 40), (2, 41), (20, 22)]
    basket_items = [
        (
            f"{case_index}/{n}" if n < 2 else f"{case_index}/{item_index}/{n}",
            2 * case_index + item_index,
        )
        for case_index, pair in enumerate(basket_count_pairs)
        for item_index, basket_count in enumerate(pair)
        for n in range(basket_count)
    ]
    links_df = find_cooccurrence_links(
        table(basket_items, "basket string, item int"), Fraction(1, 20)
    )
    assert find_component_roots(collect_rows(links_df)) == {1: 0, 5: 4, 9: 8}


def test_avoids_pair_explosion_for_baskets_containing_every_item(spark, no_broadcast):
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    second_basket = when(col("item") % 2 == 0, -3 - col("item")).otherwise(-2)
    basket_items_df = items_df.withColumn(
        "basket", explode(array(lit(-1), second_basket, "item"))
    )
    links_df = find_cooccurrence_links(basket_items_df, Fraction(1, 20))
    assert sorted(collect_rows(links_df)) == [
        (item, 1) for item in range(3, 100_000, 2)
    ]


def test_generates_pairs_once_for_identical_large_baskets(spark):
    basket_items_df = spark.range(2000 * 300).selectExpr(
        "id div 300 AS basket", "id % 300 AS item"
    )
    assert (
        find_cooccurrence_links(basket_items_df, Fraction(1, 20)).count()
        == 300 * 299 // 2
    )
