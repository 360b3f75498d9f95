"""Compare operators with brute-force results, for inputs both below and above the broadcast limit."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median_low

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tillhouse.operators import baskets as basket_operators
from tillhouse.operators import sequences
from tillhouse.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    compute_page_rank,
    count_cooccurring_items,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup, filter_new_records
from tillhouse.operators.medians import compute_lower_median
from tillhouse.operators.ranking import get_earliest_records, get_latest_records
from tillhouse.operators.sequences import in_sequence, in_short_sequence
from tillhouse.operators.typos import build_one_edit_edges
from tillhouse.operators.validation import DuplicateKeyError, require_unique
from tillhouse.operators.versions import detect_new_versions
from tillhouse.scratch import measure


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def skewed_facts(spark, row_count):
    """Build a skewed DataFrame: a third of the keys are 0, a sixth are null, and the rest are unique."""
    return spark.range(row_count).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    )


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def reference_components(nodes, edges):
    """Return each node with its component's smallest node and size, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(members), len(members)) for node, members in components.items()]


def test_deduplication_keeps_one_row_per_key_regardless_of_partitioning(spark):
    df = table(
        spark,
        [(key, time) for key in (1, 2, None) for time in (2, 3, 1, 3)],
        "key",
        "time",
    )
    for partitioned_df in (df.coalesce(1), df.repartition(5)):
        assert_same_rows(
            get_latest_records(partitioned_df, ["key"], ["time"]).collect(),
            [(1, 3), (2, 3), (None, 3)],
        )
        assert_same_rows(
            get_earliest_records(partitioned_df, ["key"], ["time"]).collect(),
            [(1, 1), (2, 1), (None, 1)],
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(either_session, how):
    facts_df = skewed_facts(either_session, 3000)
    lookup_df = either_session.range(2000).selectExpr(
        "int(id % 1500) AS key", "id AS value"
    )
    joined_df = join_lookup(facts_df, measure(lookup_df), ["key"], ["id"], how)
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", how).collect()
    )


def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(spark_at_scale):
    session = spark_at_scale.newSession()
    for name, value in {
        **spark_at_scale.conf.getAll,
        "spark.sql.shuffle.partitions": "40",
    }.items():
        if name.startswith("spark.tillhouse") or session.conf.isModifiable(name):
            session.conf.set(name, value)
    facts_df = skewed_facts(session, 60_000)
    lookup_df = session.range(60_000).toDF("key")
    assert largest_partition_share(facts_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(
            join_lookup(facts_df, measure(lookup_df), ["key"], ["id"])
        )
        < 0.08
    )


def test_join_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), measure(spark.range(1)), ["id"], ["id"], "full")


def test_filter_new_records_excludes_existing_keys(either_session):
    new_df = filter_new_records(
        either_session.range(95, 105), either_session.range(100), ["id"]
    )
    assert sorted(row.id for row in new_df.collect()) == [*range(100, 105)]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_sliced_sequences_match_window_functions(spark_at_scale, keys):
    df = spark_at_scale.range(900).selectExpr(
        "id",
        "CASE WHEN id % 10 < 8 THEN 5 WHEN id % 20 = 8 THEN id % 11 END AS key",
        "nullif(id % 7, 0) AS value",
    )
    sequence_args = (
        keys,
        [F.desc("value"), "id"],
        {"number": F.lit(1), "ids": F.col("id")},
        {"last_value": F.col("value")},
    )
    assert_same_rows(
        in_sequence(df, *sequence_args).collect(),
        in_short_sequence(df, *sequence_args).collect(),
    )


def test_medians_are_exact_for_hot_keys_and_small_groups(either_session):
    rng = random.Random(2)
    groups = {
        "hot": [rng.randint(0, 300) for _ in range(1000)],
        "even": [4, 1, 3, 2],
        "tied": [5, 5, 9],
        "one": [7],
    }
    rows = [
        *((key, value) for key, values in groups.items() for value in values),
        ("one", None),
        (None, 1),
    ]
    medians_df = compute_lower_median(
        table(either_session, rows, "key", "value"), ["key"], "value"
    )
    assert_same_rows(
        medians_df.collect(),
        [(key, len(values), median_low(values)) for key, values in groups.items()],
    )


def test_sliced_versioning_matches_single_window_for_hot_key(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(sequences, "LONG_GROUP_ROWS", 50)
    unique_df = (
        skewed_facts(spark_at_scale, 900)
        .dropna()
        .selectExpr("*", "nullif(id DIV 7 % 3, 0) AS value")
    )
    records_df = unique_df.union(unique_df.filter("id % 5 = 0"))
    assert sequences.split_by_group_size(records_df, ["key"], ["id"])[1].select(
        "key"
    ).distinct().collect() == [(0,)]
    sliced_df, single_window_df = (
        detect_new_versions(records_df, None, "key", ["id"], ["value"], small_groups)
        for small_groups in (False, True)
    )
    assert_same_rows(sliced_df.collect(), single_window_df.collect())


def test_connected_components_handles_long_chains_and_stars(either_session):
    rng = random.Random(3)
    nodes = [f"n{index:03}" for index in range(200)]
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *((nodes[70], leaf) for leaf in nodes[50:90]),
    ]
    edges += [tuple(rng.choices(nodes[100:], k=2)) for _ in range(40)]
    components_df = connected_components(
        table(either_session, zip(nodes), "node"),
        table(either_session, edges, "a", "b"),
    )
    assert_same_rows(components_df.collect(), reference_components(nodes, edges))


def test_one_edit_edges_yield_same_components_as_pairwise_comparison(either_session):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(map(str.__ne__, shorter, longer)) == 1
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    rng = random.Random(5)
    texts = sorted(
        {
            "".join(rng.choices("abé\U0001f600", k=rng.randint(5, 7)))
            for _ in range(250)
        },
        key=len,
    )
    pairs = [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    edges = build_one_edit_edges(
        table(either_session, zip(texts, texts), "node", "text")
    ).collect()
    assert len(pairs) > 50
    assert reference_components(texts, edges) == reference_components(texts, pairs)


def test_require_unique_rejects_duplicate_or_null_keys(spark):
    assert require_unique(spark.range(3), "id", "numbers") == 3
    for keys in ([1, 1], [1, None]):
        with pytest.raises(DuplicateKeyError, match="2 rows but 1 distinct"):
            require_unique(table(spark, zip(keys), "id"), "id", "numbers")


class TestBaskets:
    """Test basket operators with a small tile size so that many baskets are treated as bulk orders."""

    @pytest.fixture
    def contents(self):
        rng = random.Random(7)
        sizes = [1] * 10 + [2, 3] * 30 + [5] * 6 + [9] * 4 + [14]
        return (
            [sorted(rng.sample("abcdefghijklmnop", size)) for size in sizes]
            + [["z"]]
            + [list("acegi")] * 3
        )

    @pytest.fixture
    def baskets(self, either_session, contents, monkeypatch):
        monkeypatch.setattr(basket_operators, "TILE_ITEMS", 3)
        rows = [
            (f"{basket_id}", item)
            for basket_id, items in enumerate(contents)
            for item in items
        ]
        repeated_item_rows = [row for row in rows if row[1] == "z"] * 5
        edge_case_rows = [*rows[:9], (None, "a"), ("1", None), *repeated_item_rows]
        return Baskets.of(
            table(either_session, rows + edge_case_rows, "order", "sku"), "order", "sku"
        )

    @staticmethod
    def subsets(contents, size):
        return Counter(
            subset for items in contents for subset in combinations(items, size)
        )

    def test_frequent_pairs(self, baskets, contents):
        item_counts = self.subsets(contents, 1)
        expected = [
            (a, b, n, item_counts[a,], item_counts[b,])
            for (a, b), n in self.subsets(contents, 2).items()
            if n >= 3
        ]
        assert baskets.count == len(contents)
        pairs_df = find_frequent_pairs(baskets, 3).select(
            "a", "b", "baskets", "baskets_a", "baskets_b"
        )
        assert_same_rows(pairs_df.collect(), expected)

    def test_frequent_itemsets(self, baskets, contents):
        expected = {
            items: n
            for size in range(2, 15)
            for items, n in self.subsets(contents, size).items()
            if n >= 4
        }
        assert max(map(len, expected)) >= 4
        assert {
            tuple(row["items"]): row.baskets
            for row in find_frequent_itemsets(baskets, 4).collect()
        } == expected

    def test_cooccurring_item_counts(self, baskets, contents):
        expected = Counter(item for pair in self.subsets(contents, 2) for item in pair)
        assert dict(count_cooccurring_items(baskets).collect()) == expected

    def test_page_rank(self, baskets, contents):
        adjacency = defaultdict(dict)
        for (a, b), weight in self.subsets(contents, 2).items():
            adjacency[a][b] = adjacency[b][a] = weight
        scores = dict.fromkeys(adjacency, 1 / len(adjacency))
        for _ in range(6):
            contributions = {
                item: score / sum(adjacency[item].values())
                for item, score in scores.items()
            }
            scores = {
                item: 0.15 / len(adjacency)
                + 0.85
                * sum(
                    contributions[neighbor] * weight
                    for neighbor, weight in adjacency[item].items()
                )
                for item in adjacency
            }
        assert dict(compute_page_rank(baskets, 6, 0.85).collect()) == pytest.approx(
            scores, rel=1e-12
        )


def test_large_basket_is_not_self_joined(spark):
    """A self-join of this basket would produce ten billion rows."""
    large_df = spark.range(100_000).selectExpr("'bulk' AS basket", "string(id) AS item")
    small_df = table(
        spark,
        [(basket, item) for basket in "xy" for item in ("1", "2", "new")],
        "basket",
        "item",
    )
    baskets = Baskets.of(large_df.union(small_df), "basket", "item")
    assert find_frequent_pairs(baskets, 3).select("a", "b", "baskets").collect() == [
        ("1", "2", 3)
    ]
    assert dict(
        count_cooccurring_items(baskets).groupBy("partners").count().collect()
    ) == {99_999: 99_998, 100_000: 2, 2: 1}
