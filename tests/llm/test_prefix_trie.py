"""Tests that the fingerprint trie matches a trie of the rebuilt texts. All turns are synthetic."""

from random import Random

import pytest

from tests.llm import corpora
from tests.llm.tries import rebuild_conversations, expected_trie_rows
from tests.test_lost_work import fail_first_task_attempts
from tests.test_plans import count_shuffled_rows
from twinsight.llm import prefix_trie as tries
from twinsight.llm import queries, turn_monoid
from twinsight.llm.prefix_trie import BRANCHES_SCHEMA, build_prefix_trie
from twinsight.llm.turn_monoid import TurnMonoid
from twinsight.operators import ordering
from twinsight.session import create_small_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def generate_conversations(seed: int, conv_ids) -> list[tuple]:
    """Generate turns with nulls, ties, gaps and duplicates; low cardinality makes prefixes overlap."""
    rng = Random(seed)
    texts = ["hi", "hi", "hi", "", None, "é😀", "userhi"]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 9000 * turn, -turn, None]),
            role,
            rng.choice(texts),
        )
        for conv_id in conv_ids
        for turn in range(rng.randint(1, 6))
        for role in [rng.choice(["user", "user", "user", "", None])]
    ]
    return (
        rows
        + rows[:9]
        + [(None, 0, "user", "lost"), (conv_ids[0], 7, "user", "long " * 200_000)]
    )


def collect_trie_summary(spark, rows, branches=()) -> list[tuple]:
    trie = build_prefix_trie(
        corpora.frame(spark, rows, TURNS_SCHEMA),
        corpora.frame(spark, branches, BRANCHES_SCHEMA),
    )
    return sorted(map(tuple, queries.describe_trie(trie).collect()))


@pytest.mark.parametrize("broadcast", [True, False])
def test_matches_reference_trie(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    rng = Random(1)
    conv_ids = [-(2**63), -70_000, 2**63 - 1, *range(0, 9_000_000, 50_000)]
    rows = generate_conversations(0, conv_ids)
    base_ids = [*conv_ids[:3], None, 404]
    branches = [
        (conv_id, rng.choice(base_ids), rng.randrange(8))
        for conv_id in [*conv_ids[:120], 1, 2, 3]
    ]
    assert collect_trie_summary(spark, rows, branches) == expected_trie_rows(
        rebuild_conversations(rows, branches)
    )


def test_handles_invalid_and_conflicting_branches(spark):
    rows = generate_conversations(2, range(6))
    input_branches = [
        (1, 0, None),
        (2, 0, -1),
        (3, 4, 1),
        (3, 0, 2),
        (None, 0, 1),
        (5, 1, 2**40),
    ]
    effective_branches = [(3, 0, 2), (5, 1, 2**40)]
    assert collect_trie_summary(spark, rows, input_branches) == expected_trie_rows(
        rebuild_conversations(rows, effective_branches)
    )


def test_long_conversation_shares_nodes_with_shifted_copy(spark):
    turns = [("user", str(n % 7)) for n in range(9000)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    rows += [
        (2, n, *turn) for n, turn in enumerate([("user", "dropped")] * 3 + turns[1:])
    ]
    rows += [(3, 0, *turns[0])]
    actual = collect_trie_summary(spark, rows, [(2, 3, 3)])
    assert actual == expected_trie_rows(rebuild_conversations(rows, [(2, 3, 3)]))
    assert len(actual) == 9001


def test_large_duplicate_group_is_split_without_pairwise_join(spark, monkeypatch):
    original_accumulate = ordering._accumulate
    max_range_sizes = []

    def accumulate_spy(ranged_df, *args):
        range_sizes_df = ranged_df.groupBy("conv_id", "_range").count()
        max_range_sizes.append(
            range_sizes_df.selectExpr("coalesce(max(count), 0)").first()[0]
        )
        return original_accumulate(ranged_df, *args)

    monkeypatch.setattr(ordering, "_accumulate", accumulate_spy)
    rows = [(conv_id, None, "user", "again") for conv_id in (1, 2)] * 40_000
    assert collect_trie_summary(spark, rows) == expected_trie_rows(
        rebuild_conversations(rows)
    )
    assert max(max_range_sizes) < 20_000


def test_conversations_can_be_reconstructed_from_nodes(spark):
    rows = generate_conversations(3, range(40))
    branches = [(n, n % 3, n % 5) for n in range(30)]
    turns_df = fail_first_task_attempts(create_small_df(spark, rows, TURNS_SCHEMA))
    trie = build_prefix_trie(
        turns_df, create_small_df(spark, branches, BRANCHES_SCHEMA)
    )
    nodes = {row[:2]: row for row in trie.with_texts().collect()}
    reconstructed = {}
    for owner_id, length, conv_id in trie.ends.collect():
        reconstructed[conv_id] = ()
        for depth in range(length, 0, -1):
            node = nodes[owner_id, depth]
            reconstructed[conv_id] = (
                (node["role"], node["text"]),
                *reconstructed[conv_id],
            )
            owner_id = node["parent_conv_id"]
    assert reconstructed == rebuild_conversations(rows, branches)


def test_hash_collision_triggers_retry_with_new_seed(spark, monkeypatch):
    seeds = []

    def make_monoid_with_weak_first_seed(seed):
        seeds.append(seed)
        with monkeypatch.context() as patch:
            if seed == 0:
                patch.setattr(turn_monoid, "PRIMES", {"h0": 3})
            return TurnMonoid(seed)

    monkeypatch.setattr(tries, "TurnMonoid", make_monoid_with_weak_first_seed)
    rows = [(n, 0, "user", f"question {n}") for n in range(8)]
    assert collect_trie_summary(spark, rows) == expected_trie_rows(
        rebuild_conversations(rows)
    )
    assert seeds == [0, 1]


def test_text_is_not_shuffled_when_branch_references_resolve_prefixes(
    spark, monkeypatch, nothing_is_small
):
    original_stored = tries.stored
    shuffled_row_counts = []

    def stored_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df, "text"))
        return original_stored(df)

    monkeypatch.setattr(tries, "stored", stored_spy)
    rows = [(n, turn, "user", f"{n} {turn}") for n in range(30) for turn in range(4)]
    branches_df = create_small_df(
        spark, [(n, 0, 2) for n in range(30)], BRANCHES_SCHEMA
    )
    trie = build_prefix_trie(create_small_df(spark, rows, TURNS_SCHEMA), branches_df)
    assert (
        shuffled_row_counts
        and not any(shuffled_row_counts)
        and not count_shuffled_rows(trie.nodes, "text")
    )


def test_report_matches_reference(spark, corpus_dir):
    rows = [tuple(row.values()) for row in corpora.table(corpus_dir, "conversations")]
    actual = queries.conversation_prefixes(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == expected_trie_rows(rebuild_conversations(rows))
