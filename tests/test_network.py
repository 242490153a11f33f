"""Tests for graph algorithms and rebalancing against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlens.operators import graph
from fleetlens.operators.assignment import assign_greedily, assign_moves_by_distance
from fleetlens.operators.spatial import join_stations_within_radius
from fleetlens.plans.catalog import build_expected_sql
from fleetlens.plans.stations import jobs as stations
from fleetlens.session import temporary_conf
from tests.builders import frame, great_circle_m
from tests.compare import collect_sorted_rows, run_duckdb
from tests.traffic import task_results


def count_od_flows(data_dir: str) -> Counter:
    pairs = run_duckdb(build_expected_sql("trip_od_pairs"), data_dir)
    return Counter(collect_sorted_rows(pairs, "start_station_id", "end_station_id"))


def exact_page_rank(weights: dict[tuple, int]) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def match_sequentially(
    candidates: list[tuple], surplus: dict, deficit: dict
) -> list[tuple]:
    surplus = dict(surplus)
    deficit = dict(deficit)
    moves = []
    for _, source, target in sorted(candidates):
        if vehicles := min(surplus[source], deficit[target]):
            surplus[source] -= vehicles
            deficit[target] -= vehicles
            moves.append((source, target, vehicles))
    return sorted(moves)


def test_page_rank_handles_hub_dangling_node_chain_and_rank_sink(spark):
    weights = {(node, 0): node for node in range(1, 40)}
    weights |= {(node, node + 1): 1 for node in range(40, 60)}
    weights |= {(0, 40): 1, (0, 70): 5, (70, 71): 1, (71, 70): 1, (80, 80): 2}
    edges = frame(
        spark, "src int, dst int, weight int", [(*e, w) for e, w in weights.items()]
    )
    scores = dict(collect_sorted_rows(graph.page_rank(edges)))
    assert scores == pytest.approx(exact_page_rank(weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_does_not_collect_edges_to_driver(spark):
    # Task results include metrics, so disable AQE coalescing to give both graphs the same task count.
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    result_bytes = []
    for edges_per_node in (20, 400):
        edges = spark.range(500 * edges_per_node).selectExpr(
            "md5(string(id % 500)) AS src",
            "md5(string((id + 1 + id DIV 500) % 500)) AS dst",
            "1 AS weight",
        )
        with temporary_conf(spark, no_coalesce_conf), task_results(
            spark
        ) as result_sizes:
            scores = dict(collect_sorted_rows(graph.page_rank(edges)))
        assert list(scores.values()) == pytest.approx([1 / 500] * 500)
        result_bytes.append(sum(result_sizes))
    assert result_bytes[1] < 1.5 * result_bytes[0]


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = range(0, 200)
    star = range(200, 260)
    isolated = range(260, 263)
    edges = (
        [(n, n + 1) for n in chain[:-1]]
        + [(n, star[-1]) for n in star] * 2
        + [(260, 260)]
    )
    nodes = frame(spark, "node int", [(node,) for node in range(263)])
    members = defaultdict(list)
    components = graph.connected_components(
        nodes, frame(spark, "src int, dst int", edges)
    )
    for node, component in collect_sorted_rows(components):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(chain),
        list(star),
        *([node] for node in isolated),
    ]


def test_parallel_assignment_matches_sequential_greedy_assignment(spark):
    rng = random.Random(5)
    surplus = {f"g{n}": rng.randint(1, 6) for n in range(30)}
    deficit = {f"t{n}": rng.randint(1, 3) for n in range(40)}
    candidates = [
        (rng.randint(1, 40), s, t)
        for s in surplus
        for t in deficit
        if rng.random() < 0.2
    ]
    ddl = "dist_m double, from_station_id string, to_station_id string, spare bigint, need bigint"
    candidates_df = frame(
        spark,
        ddl,
        [(dist_m, s, t, surplus[s], deficit[t]) for dist_m, s, t in candidates],
    )
    moves = collect_sorted_rows(
        assign_greedily(candidates_df), "from_station_id", "to_station_id", "vehicles"
    )
    assert moves == match_sequentially(candidates, surplus, deficit)


def test_pooling_colocated_stations_does_not_change_moves(spark):
    rng, step = random.Random(8), 2**-9
    # One heavily skewed location with two neighbours, plus two locations equidistant from a third.
    station_counts = {(0.0, 0.0): 300, (0.001, 0.0): 5, (0.0, 0.003): 1}
    station_counts |= {(0.0, 8 - step): 6, (0.0, 8.0): 6, (0.0, 8 + step): 6}
    rows = [
        (f"{rng.random():.9f}", *coords, rng.random() < 0.4, rng.randint(1, 3))
        for coords, count in station_counts.items()
        for _ in range(count)
    ]
    rows += [
        ("well stocked", 0.0, 8.0, True, 7),
        ("absurd", 0.002, 0.002, True, 10**12),
    ]
    ddl = "station_id string, latitude double, longitude double, gives boolean, amount bigint"
    imbalances = frame(spark, ddl, rows)
    sources = imbalances.filter("gives").selectExpr(
        "station_id giver", "latitude lat", "longitude lon"
    )
    pairs = join_stations_within_radius(sources, imbalances.filter("NOT gives"), 1_000)
    amounts = dict(collect_sorted_rows(imbalances, "station_id", "amount"))
    expected = match_sequentially(
        collect_sorted_rows(pairs, "dist_m", "giver", "station_id"), amounts, amounts
    )
    moves = assign_moves_by_distance(imbalances, 1_000, pool_above=1)
    assert (
        collect_sorted_rows(moves, "from_station_id", "to_station_id", "vehicles")
        == expected
    )


def test_rebalancing_moves(spark, messy_dir):
    latest_stock_sql = f"""
        SELECT DISTINCT ON (station_id) station_id, latitude, longitude, num_bikes_available
        FROM station_reports JOIN ({build_expected_sql("current_stations")}) USING (station_id)
        WHERE num_bikes_available >= 0 AND last_reported + latitude + longitude IS NOT NULL
        ORDER BY last_reported DESC, num_bikes_available
    """
    stock = collect_sorted_rows(run_duckdb(latest_stock_sql, messy_dir))
    station_coords = {station: (lat, lon) for station, lat, lon, _ in stock}
    surplus = {station: bikes - 4 for station, _, _, bikes in stock if bikes > 4}
    deficit = {station: 2 - bikes for station, _, _, bikes in stock if bikes < 2}
    pairs = [
        (great_circle_m(station_coords[s], station_coords[t]), s, t)
        for s in surplus
        for t in deficit
    ]
    expected = match_sequentially(
        [pair for pair in pairs if pair[0] < 1_000], surplus, deficit
    )
    moves = stations.rebalancing_moves(spark, messy_dir)
    assert len(expected) > 3
    assert (
        collect_sorted_rows(moves, "from_station_id", "to_station_id", "vehicles")
        == expected
    )
