from unittest import mock

from tests.support.rows import create_df, collect_sorted_tuples
from tidemark.operators.reachability import _BreadthFirstSearch, shortest_hops


def test_shortest_hops_handles_cycles_shortcuts_and_duplicate_edges(spark):
    path_edges = [(node, node + 1) for node in range(7)]
    edges_df = create_df(
        spark,
        "node int, target int",
        [*path_edges, (7, 0), (1, 4), (1, 4), (2, 2), (9, 0)],
    )
    hops_df = shortest_hops(create_df(spark, "node int", [(0,), (8,)]), edges_df)
    assert dict(collect_sorted_tuples(hops_df)) == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 2,
        5: 3,
        6: 4,
        7: 5,
        8: 0,
    }


def test_shortest_hops_is_empty_without_source_nodes(spark):
    edges_df = create_df(spark, "node int, target int", [(0, 1)])
    assert (
        collect_sorted_tuples(shortest_hops(create_df(spark, "node int", []), edges_df))
        == []
    )


def test_deep_search_limits_visited_node_rescans_and_terminates_on_cycle(spark):
    fan_out_edges = [(0, node) for node in range(100, 200)]
    cyclic_path_edges = [*((node, node + 1) for node in range(10)), (10, 6)]
    edges_df = create_df(
        spark, "node int, target int", [*fan_out_edges, *cyclic_path_edges, (5, 100)]
    )
    patcher = mock.patch.object(
        _BreadthFirstSearch,
        "arrivals",
        autospec=True,
        side_effect=_BreadthFirstSearch.arrivals,
    )
    with patcher as arrivals_spy:
        actual = collect_sorted_tuples(
            shortest_hops(create_df(spark, "node int", [(0,)]), edges_df)
        )
    assert sorted(actual) == [(node, node) for node in range(11)] + [
        (node, 1) for _, node in fan_out_edges
    ]
    assert arrivals_spy.call_count <= 6
