"""Compare messenger connected components with a breadth-first search reference implementation."""

from collections import defaultdict

from feedgauge.operators.circles import messenger_connected_components
from feedgauge.sources.tables import TableReader
from tests.building import make_message_df
from tests.comparing import rows_of, sorted_rows


def reference_connected_components(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    rows, visited = [], set()
    for root in sorted(adjacency):
        if root in visited:
            continue
        component, frontier = set(), {root}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[user] for user in frontier)) - component
        visited |= component
        rows += [
            (user, root, len(component), len(adjacency[user])) for user in component
        ]
    return sorted(rows)


def test_components_match_reference_on_chains_hubs_and_edge_cases(spark):
    chain = [(user, user + 1) for user in range(1000, 1300)]
    hub = [(user, 5000) for user in range(2000, 2200)]
    edge_cases = [
        (1, 1),
        (2, None),
        (None, 3),
        (4, 5),
        (5, 4),
        (4, 5),
        (2**63 - 1, -(2**63)),
    ]
    edges = chain + hub + edge_cases
    assert sorted_rows(
        messenger_connected_components(
            make_message_df(spark, [(*edge, None) for edge in edges])
        )
    ) == reference_connected_components(edges)


def test_components_match_reference_on_sample_data(spark, sample_folder):
    messages = TableReader(spark, sample_folder).message_actions()
    assert sorted_rows(
        messenger_connected_components(messages)
    ) == reference_connected_components(
        rows_of(messages.select("user_id", "receiver_id"))
    )
