"""Tests for conversation repair against pure-Python reference implementations. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.llm.dialogues import (
    by_comparing_suffixes,
    by_trying_everything,
    expected_report,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    collect_sorted_rows,
    settings,
)
from tidebook.llm import conversations
from tidebook.llm.conversations import (
    plan_repairs,
    build_repair_report,
    get_repaired_messages,
)
from tidebook.llm.path_ranking import find_lexicographic_min_paths
from tidebook.llm.queries import conversation_faults, read_table
from tidebook.llm.turn_taking import EditCosts

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def random_messages(rng: random.Random, conv_id: int | None, count: int) -> list[tuple]:
    """Generate mostly valid messages, with missing and duplicate turn numbers, wrong roles and every fault type."""
    rows = []
    for position in range(count):
        turn = rng.choice([position] * 12 + [None, position - 1, 3 * position])
        role = rng.choice(
            [("user", "assistant")[position % 2]] * 5
            + ["user", "system", "tool", "agent", None]
        )
        text = rng.choice(
            [f"Line {position}."] * 6
            + [f"Cut {position}", f"Why {position}? \n", "Again!", " \t", "", None]
        )
        rows.append((conv_id, turn, role, text))
    return rows


@pytest.mark.parametrize("seed", range(5))
def test_finds_lexicographically_smallest_paths(seed):
    rng, size = random.Random(seed), 70
    edges = [
        (src, min(src + rng.randint(1, 3), size), label)
        for src in range(size)
        for label in rng.sample(range(4), rng.choice([0] + [1, 2, 3] * 20))
    ]
    rng.shuffle(edges)
    min_paths = {}
    for node in range(size, -1, -1):
        min_paths[node] = min(
            ([label, *min_paths[dst]] for src, dst, label in edges if src == node),
            default=[],
        )
    src_nodes, dst_nodes, labels = np.array(edges).T
    path_edges, offsets = find_lexicographic_min_paths(
        src_nodes, dst_nodes, labels, np.arange(size + 1)
    )
    assert [path.tolist() for path in np.split(labels[path_edges], offsets[1:-1])] == [
        min_paths[n] for n in range(size + 1)
    ]


def test_short_conversation_repairs_match_brute_force(spark):
    message_types = [
        *product(("system", "user", "assistant", "tool"), (".", "")),
        ("user", None),
    ]
    patterns = [
        pattern
        for length in (1, 2, 3)
        for pattern in product(message_types, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, None if suffix is None else f"Line {turn}{suffix}")
        for conv_id, pattern in enumerate(patterns)
        for turn, (role, suffix) in enumerate(pattern)
    ]
    expected = expected_report(rows, by_trying_everything)
    assert expected == expected_report(rows, by_comparing_suffixes)
    assert_rows_equal(
        build_repair_report(plan_repairs(create_df(spark, MESSAGE_SCHEMA, rows))),
        expected,
    )


def test_skewed_conversation_is_segmented_and_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SCAN_WIDTH", 8)
    rng = random.Random(1)
    rows = [
        row
        for conv_id in range(1, 80)
        for row in random_messages(rng, conv_id, rng.randint(1, 12))
    ]
    rows += (
        random_messages(rng, 0, 900)
        + random_messages(rng, None, 30)
        + [(99, 1, "user", "Copy.")] * 200
    )
    rows += [(98, turn, "user", f"Tie {turn}.") for turn in range(41)] + [
        (97, turn, "user", "") for turn in range(9)
    ]
    with settings(spark, LARGE_INPUT_CONF):
        repairs_df = plan_repairs(
            create_df(spark, MESSAGE_SCHEMA, rng.sample(rows, len(rows))).repartition(
                5
            ),
            segment_rows=4,
        )
        assert_rows_equal(build_repair_report(repairs_df), expected_report(rows))
        skewed_df = repairs_df.filter("conv_id = 0").selectExpr(
            "size(edits) AS size", "spark_partition_id() AS task"
        )
        assert skewed_df.select(
            F.max("size") <= 9, F.count_distinct("task")
        ).first() == (True, 8)


def test_repaired_messages_respect_edit_costs(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello!"),
        ("user", "And"),
        ("user", "And"),
        ("tool", "42."),
    ]
    messages_df = create_df(
        spark,
        MESSAGE_SCHEMA,
        [(1, 2 * turn, *message) for turn, message in enumerate(messages)],
    )

    def collect_repaired(costs: EditCosts) -> list[tuple]:
        return [
            row[3:]
            for row in collect_sorted_rows(
                get_repaired_messages(plan_repairs(messages_df, costs))
            )
        ]

    expected_prefix = [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (2, "assistant", "Hello!", "K"),
    ]
    assert collect_repaired(EditCosts()) == [
        *expected_prefix,
        (4, "user", "And", "K"),
        (8, "assistant", "42.", "R"),
    ]
    assert collect_repaired(EditCosts(rerole=9, truncated=9)) == expected_prefix
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Long. " * 500_000,
        "Ends in a wide space.\u3000",
        "Long. " * 500_000,
    ]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    rows += [
        (2, None, None, None),
        (None, 5, "User", "Hi."),
        (None, -5, "", "Hi."),
        (3, 2**40, "über", "Ja."),
    ]
    messages_df = with_conflicting_columns(
        create_df(spark, MESSAGE_SCHEMA, rows)
    ).withColumns({"edits": F.lit(1), "stride": F.lit(1)})
    assert_rows_equal(
        build_repair_report(plan_repairs(messages_df)), expected_report(rows)
    )
    assert (
        build_repair_report(plan_repairs(create_df(spark, MESSAGE_SCHEMA, []))).count()
        == 0
    )


def test_full_table_matches_reference(spark, data_dir):
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "conversations").select(
            "conv_id", "turn", "role", "text"
        )
    )
    assert_rows_equal(conversation_faults(spark, data_dir), expected_report(rows))
