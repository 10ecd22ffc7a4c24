"""A prefix trie over conversation turns, identifying what could be stored or cached only once.

A branched conversation starts with the head of another and continues with its own turns. Each of
its prefixes is fingerprinted as the product of the head and suffix fingerprints, so the rebuilt
text is never materialised and each step of a conversation is only a reference to a stored turn.

Prefixes with the same fingerprint form a node once their last turns are verified to be equal, by
reference or else by text. Equal last turns imply equal parent fingerprints, which are verified the
same way, so by induction the full prefixes are equal. A collision triggers a retry with a new seed.

A node is identified by its depth and its smallest member, the *owner*. Each conversation follows
nodes owned by others up to its fork and owns all later ones, so subtree totals are sums over members
and need no pass per level. Hot prefixes and long conversations are both aggregated in chunks.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from twinsight.llm.columns import text_or_empty
from twinsight.llm.rows import join_lookup_table, stored
from twinsight.llm.turn_monoid import PARTITION_BITS, TurnMonoid
from twinsight.operators.joins import is_small, lookup_join, sparse_join
from twinsight.operators.ordering import with_prefix_sums, with_prefix_sums_by_range
from twinsight.session import apply_defaults, create_small_df

log = logging.getLogger(__name__)

BRANCHES_SCHEMA = "conv_id bigint, base_id bigint, n_head bigint"

MAX_SEEDS = 4

_STEP_COLUMNS = ("conv_id", "prefix", "n_chars", "stored_turn", "position")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose ``nodes`` has one row per distinct prefix of turns, including the empty root.

    - ``conv_id`` (the smallest member) and ``depth`` identify the node; ``parent_conv_id`` its parent
    - ``n_convs`` counts the conversations with this prefix, and ``n_children`` the child nodes
    - ``n_leaves`` counts the leaves of the subtree, including the node itself if it is a leaf
    - ``saved_chars`` counts the code points saved by storing each turn of the subtree only once
    - ``stored_turn`` references the last turn of the prefix

    ``ends`` has the ``conv_id`` and ``depth`` of the node at which each ``member`` ends.
    """

    nodes: DataFrame
    ends: DataFrame
    stored_turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of the last turn (null for the root)."""
        texts = self.stored_turns.select("stored_turn", "role", "text")
        texts = texts.dropDuplicates(["stored_turn"]).hint("merge")
        return self.nodes.join(texts, "stored_turn", "left").drop("stored_turn")


def build_prefix_trie(
    conversations: DataFrame, branches: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie from one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row of ``branches`` replaces the first ``n_head`` turns of ``conv_id`` with the first
    ``n_head`` stored turns of ``base_id``: all of them if the base has fewer, and none if it is null
    or missing. A branch need not have turns of its own. If a branch has several rows, the smallest
    ``(base_id, n_head)`` is used. A null ``n_head`` is treated as 0.

    A null role or text is treated as empty, and texts of any length are compared in full. Turns are
    ordered by ``turn``, nulls first, with ties broken by role and then text. Duplicate rows count as
    separate turns. Rows with a null ``conv_id`` are ignored, and empty input gives a trie with no
    nodes, not even a root. Other columns are not read.
    """
    spark = conversations.sparkSession
    apply_defaults(spark)
    turns = _index_turns(conversations)
    branches = _deduplicate_branches(
        create_small_df(spark, [], BRANCHES_SCHEMA) if branches is None else branches
    )
    tied_slots = stored(turns.groupBy("slot").count().filter("count > 1"))
    for seed in range(MAX_SEEDS):
        monoid = TurnMonoid(seed)
        steps = stored(
            _build_prefix_steps(
                _number_turns(turns, tied_slots, monoid), branches, monoid
            )
        )
        steps_with_owners = _with_owners(steps)
        if _last_turns_match(steps_with_owners, turns):
            paths = stored(_summarize_paths(steps_with_owners))
            ends = paths.selectExpr(
                "last_owner AS conv_id", "length AS depth", "conv_id AS member"
            )
            return PrefixTrie(
                _build_nodes(join_lookup_table(steps_with_owners, paths, "conv_id")),
                ends,
                turns,
            )
        log.warning("different prefixes share a fingerprint under seed %d", seed)
    raise RuntimeError(f"fingerprints collide under each of {MAX_SEEDS} seeds")


def _index_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn with its ``slot`` (hashed sort position) and ``stored_turn`` lookup key."""
    id_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turns = conversations.select(*id_cols, *text_cols).filter("conv_id IS NOT NULL")
    turn_ref = struct("conv_id", xxhash64("turn", "role", "text").alias("digest"))
    return turns.withColumns(
        {"slot": xxhash64("conv_id", "turn"), "stored_turn": turn_ref}
    )


def _deduplicate_branches(branches: DataFrame) -> DataFrame:
    splice = F.expr(
        "struct(bigint(base_id) AS base_id, greatest(bigint(n_head), 0) AS n_head)"
    )
    valid_branches = branches.filter("conv_id IS NOT NULL")
    valid_branches = valid_branches.groupBy(
        col("conv_id").cast("long").alias("conv_id")
    )
    return stored(
        valid_branches.agg(F.min(splice).alias("splice")).select("conv_id", "splice.*")
    )


def _number_turns(
    turns: DataFrame, tied_slots: DataFrame, monoid: TurnMonoid
) -> DataFrame:
    """Compute each turn's 0-based ``position`` and ``factor``. Only tied turns shuffle their text."""
    hashed = sparse_join(turns, tied_slots, "slot", "left").select(
        "conv_id",
        "turn",
        when(isnotnull("count"), struct("role", "text")).alias("tie"),
        col("stored_turn.digest"),
        monoid.of_turn("role", "text").alias("factor"),
    )
    if tied_slots.isEmpty():
        range_id = shiftright("turn", PARTITION_BITS)
        numbered = with_prefix_sums_by_range(
            hashed, ["conv_id"], range_id, ["turn"], {"position": "1"}
        )
    else:
        # Any number of rows may share a turn, so use data-driven ranges that can split duplicates.
        hashed = stored(hashed.withColumn("copy", monotonically_increasing_id()))
        numbered = with_prefix_sums(
            hashed, ["conv_id"], ["turn", "tie", "copy"], {"position": "1"}
        )
    return stored(numbered.drop("turn", "tie", "copy")).withColumn(
        "n_chars", col("factor.chars")
    )


def _build_prefix_steps(
    turns: DataFrame, branches: DataFrame, monoid: TurnMonoid
) -> DataFrame:
    """Return one row per ``prefix`` of each rebuilt conversation, referencing its last turn."""
    turn_ref = struct("conv_id", "digest").alias("stored_turn")
    max_head_lengths = branches.groupBy(col("base_id").alias("conv_id")).agg(
        F.max("n_head").alias("reach")
    )
    base_steps = (
        join_lookup_table(turns, stored(max_head_lengths), "conv_id")
        .filter("position < reach")
        .drop("reach")
    )
    base_steps = monoid.running_products(base_steps, "factor", "position")
    base_steps = stored(
        base_steps.select("*", turn_ref).withColumnRenamed("conv_id", "base_id")
    )
    inherited_steps = join_lookup_table(branches, base_steps, "base_id").filter(
        "position < n_head"
    )

    empty_heads = branches.select(
        "conv_id", "n_head", monoid.identity().alias("prefix")
    )
    heads = (
        inherited_steps.select(empty_heads.columns)
        .union(empty_heads)
        .groupBy("conv_id", "n_head")
    )
    heads = stored(heads.agg(F.max("prefix").alias("head")))
    suffix_steps = join_lookup_table(turns, heads, "conv_id", "left").fillna(
        {"n_head": 0}
    )
    suffix_steps = monoid.running_products(
        suffix_steps.filter("position >= n_head"), "factor", "position - n_head"
    )
    suffix_steps = suffix_steps.select("*", turn_ref).withColumn(
        "head", coalesce("head", monoid.identity())
    )
    suffix_steps = suffix_steps.withColumn("prefix", monoid.times("head", "prefix"))

    conv_ids = (
        turns.filter("position = 0").select("conv_id").union(branches.select("conv_id"))
    )
    roots = conv_ids.distinct().withColumn("prefix", monoid.identity())
    steps = reduce(
        DataFrame.union,
        (df.select(*_STEP_COLUMNS) for df in (inherited_steps, suffix_steps)),
    )
    return steps.unionByName(roots, allowMissingColumns=True)


def _with_owners(steps: DataFrame) -> DataFrame:
    """Add each step's ``owner``, and flag nodes whose steps reference different stored turns."""

    def has_multiple_values(col_name: str) -> Column:
        return F.min(col_name) != F.max(col_name)

    prefix_stats = steps.groupBy("prefix").agg(
        count("*").alias("n_convs"),
        F.min("conv_id").alias("owner"),
        (
            has_multiple_values("stored_turn.conv_id") | has_multiple_values("position")
        ).alias("is_disputed"),
    )
    shared_prefixes = stored(prefix_stats.filter("n_convs > 1"))
    use_broadcast = is_small(shared_prefixes)
    joined = lookup_join(
        steps,
        shared_prefixes,
        {"prefix": ""},
        "prefix",
        "left",
        use_broadcast,
        counted="n_convs",
    )
    return joined.withColumn("owner", coalesce("owner", "conv_id"))


def _last_turns_match(steps_with_owners: DataFrame, turns: DataFrame) -> bool:
    """Check that each node's last turns are all equal, fetching text only for ``is_disputed`` nodes.

    Duplicate rows share one reference and are deduplicated first to avoid a many-to-many join.
    """
    unverified = stored(
        steps_with_owners.filter("is_disputed")
        .select("stored_turn", "prefix")
        .distinct()
    )
    if unverified.isEmpty():
        return True
    turn_refs = stored(unverified.select("stored_turn").distinct())
    fetched_turns = sparse_join(
        turns.select("stored_turn", "role", "text"), turn_refs, "stored_turn", "semi"
    )
    texts = join_lookup_table(
        unverified, stored(fetched_turns.distinct()), "stored_turn"
    ).drop("stored_turn")
    return texts.distinct().groupBy("prefix").count().filter("count > 1").isEmpty()


def _summarize_paths(steps_with_owners: DataFrame) -> DataFrame:
    """Return each conversation's ``length``, last non-owned node, and whether it ends in a leaf."""
    fork_agg_template = "max(if(owner != conv_id, {}, NULL)) AS {}"
    paths = steps_with_owners.groupBy("conv_id").agg(
        F.expr("bigint(max(prefix.turns)) AS length"),
        F.expr("max(owner) AS last_owner"),
        F.expr(fork_agg_template.format("owner", "fork_owner")),
        F.expr(fork_agg_template.format("prefix.turns", "fork_depth")),
        F.expr(fork_agg_template.format("prefix.chars", "fork_chars")),
    )
    forks = paths.filter("length > fork_depth").groupBy(
        col("fork_owner").alias("conv_id")
    )
    deepest_forks = forks.agg(F.max("fork_depth").alias("deepest_fork"))
    is_leaf = F.expr("last_owner = conv_id AND NOT deepest_fork <=> length")
    joined = paths.join(deepest_forks.hint("merge"), "conv_id", "left")
    return joined.withColumn("ends_in_leaf", is_leaf).drop("deepest_fork")


def _build_nodes(steps: DataFrame) -> DataFrame:
    def owner_value_sql(expr: str, alias: str) -> str:
        return f"max(if(conv_id = owner AND depth > 0, {expr}, NULL)) AS {alias}"

    agg_exprs = [
        owner_value_sql(
            "if(fork_depth = depth - 1, fork_owner, owner)", "parent_conv_id"
        ),
        "count(*) AS n_convs",
        "count_if(length > depth AND (conv_id = owner OR fork_depth = depth)) AS n_children",
        "count_if(ends_in_leaf) AS n_leaves",
        "sum(if(conv_id = owner, 0, fork_chars - prefix.chars + nvl(n_chars, 0))) AS saved_chars",
        owner_value_sql("stored_turn.conv_id", "source"),
        owner_value_sql("stored_turn.digest", "digest"),
    ]
    steps = steps.withColumn("depth", col("prefix.turns").cast("long"))
    nodes = steps.groupBy("owner", "depth").agg(*map(F.expr, agg_exprs))
    turn_ref = F.expr("if(depth > 0, struct(source AS conv_id, digest), NULL)")
    nodes = nodes.withColumn("stored_turn", turn_ref).drop("source", "digest")
    return nodes.withColumnRenamed("owner", "conv_id")
