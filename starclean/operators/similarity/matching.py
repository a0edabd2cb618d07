"""Name matching with rules and similarity scores, and leader clustering of rows by name."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    expr,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from starclean.domain import TOKEN_SET_THRESHOLD
from starclean.functions.text import pad_words, rule_key
from starclean.operators.graphs import connected_components, follow_leaders
from starclean.operators.joins import lookup_join, signature_join
from starclean.operators.remap import remap
from starclean.operators.sequences import with_consecutive_ids
from starclean.operators.similarity.cosine import CosineIndex
from starclean.operators.similarity.names import (
    NAME_COLUMNS,
    PAIR_COLUMNS,
    distinct_names,
    spread,
)
from starclean.operators.similarity.token_set import TokenSetIndex, token_set
from starclean.operators.staging import Staged, materialize, stage, union_all
from starclean.session import run_concurrently
from starclean.tuning import PARTNERS_PER_NAME, UNCHECKED_NAMES

# Reasons for a match decision, highest precedence first. Every reason except "block" results in a match.
REASONS = ("block", "force", "cosine", "token_set")
_FAMILY_BUCKETS = 1_000

# Sampling enumerates every pair within a sampled cluster, so try a small sample first and stop if it is conclusive.
_PROBE_NAMES = 1_500
_FIRST_PROBE_NAMES = 150
_CONVINCING_PAIRS = 100


@dataclass(frozen=True)
class RuleIndex:
    """An index of the names covered by manual match rules, with one row per name, rule and direction."""

    profiles: DataFrame
    size: int

    @classmethod
    def build(cls, names: Staged, rules: DataFrame) -> "RuleIndex":
        valid_rules = rules.filter("kind IN ('block', 'force')")
        symmetric_rules = valid_rules.selectExpr(
            "stack(2, a, b, b, a) AS (own_key, other_key)", "kind"
        ).distinct()
        keyed = spread(names).select(*NAME_COLUMNS, rule_key("name").alias("own_key"))
        profiles = stage(
            lookup_join(
                keyed, symmetric_rules, "own_key", "inner", spread_by=NAME_COLUMNS
            )
        )
        return cls(profiles.frame, profiles.rows)

    def pairs(self) -> DataFrame:
        return self.matches(self).filter("a_name < b_name")

    def matches(self, other: "RuleIndex") -> DataFrame:
        left = self.profiles.selectExpr(
            *NAME_COLUMNS, "kind", "array(own_key, other_key, kind) AS signature"
        )
        right = other.profiles.selectExpr(
            *NAME_COLUMNS, "array(other_key, own_key, kind) AS signature"
        )
        joined = signature_join(
            left, right, expr("a_name != b_name"), max(self.size, other.size)
        )
        return joined.selectExpr(*PAIR_COLUMNS, "a_kind AS kind")


Index = RuleIndex | CosineIndex | TokenSetIndex


@dataclass(frozen=True)
class NameMatcher:
    """Distinct names and the indexes used to match them: ``token_set``, ``cosine`` and ``rules``."""

    names: Staged
    indexes: dict[str, Index]

    @classmethod
    def build(
        cls,
        names: Staged,
        rules: DataFrame | None,
        cosine: float | None,
        token_set_threshold: int = TOKEN_SET_THRESHOLD,
    ) -> "NameMatcher":
        """Index the names. Passing None for ``rules`` or the ``cosine`` threshold skips that index."""
        builders = {
            "token_set": partial(TokenSetIndex.build, names, token_set_threshold)
        }
        if cosine is not None:
            builders["cosine"] = partial(CosineIndex.build, names, cosine)
        if rules is not None:
            builders["rules"] = partial(RuleIndex.build, names, rules)
        return cls(
            names,
            dict(
                zip(
                    builders,
                    run_concurrently(names.frame.sparkSession, *builders.values()),
                )
            ),
        )

    def only(self, names: Staged) -> "NameMatcher":
        """Return a matcher restricted to a subset of the names, keeping the weights fitted on the full set."""

        def filter_index(index: Index) -> Index:
            profiles = index.profiles.join(
                names.frame.select("first_id"), "first_id", "left_semi"
            )
            return replace(index, profiles=profiles, size=min(index.size, names.rows))

        return NameMatcher(
            names, {kind: filter_index(index) for kind, index in self.indexes.items()}
        )

    def verdicts(self, other: "NameMatcher | None" = None) -> DataFrame:
        """Return the ``reason`` and ``matched`` flag of each pair found by a self-join or a join with ``other``."""
        reasons = lit(list(REASONS))

        def get_ranked_pairs(kind: str) -> DataFrame:
            index = self.indexes[kind]
            pairs = (
                index.pairs() if other is None else index.matches(other.indexes[kind])
            )
            reason = col("kind") if kind == "rules" else kind
            return pairs.select(
                *PAIR_COLUMNS, array_position(reasons, reason).cast("int").alias("rank")
            )

        pair_dfs = run_concurrently(
            self.names.frame.sparkSession,
            *(partial(get_ranked_pairs, kind) for kind in self.indexes),
        )
        decisions = (
            union_all(pair_dfs)
            .groupBy(*PAIR_COLUMNS)
            .agg(element_at(reasons, F.min("rank")).alias("reason"))
        )
        return decisions.selectExpr("*", "reason != 'block' AS matched")

    def edges(self, other: "NameMatcher | None" = None) -> DataFrame:
        """Return the ``first_id`` values of all matching pairs."""
        return self.verdicts(other).filter("matched").select("a_first_id", "b_first_id")

    def followers(self) -> DataFrame:
        """Return the ``first_id`` and ``leader_id`` of every name that is not a cluster leader.

        A large cluster of near-duplicates would produce a quadratic number of pairs. In that case,
        names are processed in batches, in id order, and later names are assigned to each batch's
        matching leaders before being compared with each other. The cluster then costs one pair
        per member. Batching does not change the resulting clusters.
        """
        assignments, pending = [], self
        while (batch := pending._first_wave()) is not pending:
            batch_followers = materialize(batch._followers_within())
            remaining = pending._without(batch.names.frame)
            matches = (
                batch._without(batch_followers)
                .edges(remaining)
                .groupBy("b_first_id")
                .agg(F.min("a_first_id"))
            )
            later_followers = materialize(matches.toDF("first_id", "leader_id"))
            assignments += [batch_followers, later_followers]
            pending = self.only(remaining._without(later_followers).names)
        return union_all([*assignments, pending._followers_within()])

    def links(self) -> DataFrame:
        """Return a subset of the matching pairs that preserves the connected components.

        If the match graph is dense, names are clustered first. Each follower is linked to its leader,
        which makes the other edges within a cluster redundant, so a large cluster is compared only
        with the names outside it.
        """
        if self._is_small() or not self._is_crowded():
            return self.edges()
        followers = materialize(self.followers())
        members, num_clusters = _find_large_groups(followers)
        non_members = self._without(members)
        edge_dfs = [followers, materialize(non_members.edges())]
        if num_clusters:
            edge_dfs.append(materialize(non_members.edges(self._among(members))))
        # Splitting on each bit of the cluster number compares every two clusters, but never a cluster with itself.
        for bit in range(max(num_clusters - 1, 0).bit_length()):
            bit_unset, bit_set = (
                self._among(members.filter(f"getbit(family, {bit}) = {value}"))
                for value in (0, 1)
            )
            edge_dfs.append(materialize(bit_unset.edges(bit_set)))
        return union_all(pairs.toDF("a_first_id", "b_first_id") for pairs in edge_dfs)

    def _followers_within(self) -> DataFrame:
        return follow_leaders(self.edges()).toDF("first_id", "leader_id")

    def _among(self, names: DataFrame) -> "NameMatcher":
        return self.only(
            stage(
                self.names.frame.join(names.select("first_id"), "first_id", "left_semi")
            )
        )

    def _without(self, names: DataFrame) -> "NameMatcher":
        return self.only(
            stage(
                self.names.frame.join(names.select("first_id"), "first_id", "left_anti")
            )
        )

    def _first_wave(self) -> "NameMatcher":
        """Return the first batch, repeatedly keeping the lower half of the ids while there are too many pairs."""
        if self._is_small():
            return self
        batch = self
        while batch._is_crowded():
            median_id = batch.names.frame.agg(
                percentile_approx("first_id", 0.5)
            ).first()[0]
            lower_half = stage(batch.names.frame.filter(col("first_id") <= median_id))
            if not 0 < lower_half.rows < batch.names.rows:
                break
            batch = self.only(lower_half)
        return batch

    def _is_small(self) -> bool:
        return self.names.rows <= UNCHECKED_NAMES.of(self.names.frame.sparkSession)

    def _is_crowded(self) -> bool:
        """Estimate from a sample whether the average number of matches per name exceeds the limit."""
        max_degree = PARTNERS_PER_NAME.of(self.names.frame.sparkSession)
        pair_count, avg_degree = self._probe(_FIRST_PROBE_NAMES)
        if self.names.rows > _FIRST_PROBE_NAMES and (
            pair_count < _CONVINCING_PAIRS or avg_degree <= max_degree
        ):
            _, avg_degree = self._probe(_PROBE_NAMES)
        return avg_degree > max_degree

    def _probe(self, size: int) -> tuple[int, float]:
        """Sample about ``size`` names and return their match count and the estimated matches per name overall."""
        sample = stage(
            self.names.frame.filter(f"pmod(xxhash64(name), {self.names.rows}) < {size}")
        )
        pair_count = self.only(sample).edges().count()
        return pair_count, 2 * pair_count * self.names.rows / max(sample.rows, 1) ** 2

    def loners(self) -> DataFrame:
        """Return the ``first_id`` of names that do not match themselves, being blank or blocked by a rule."""
        is_scorable = (
            pad_words("name").isNotNull()
            if "cosine" in self.indexes
            else F.size(token_set("name")) > 0
        )
        reasons = self.names.frame.filter(~is_scorable).selectExpr(
            "first_id", "'no score' AS kind"
        )
        if "rules" in self.indexes:
            self_match_rules = self.indexes["rules"].profiles.filter(
                "own_key = other_key"
            )
            reasons = reasons.union(self_match_rules.select("first_id", "kind"))
        no_self_match = expr("any(kind = 'block') OR NOT any(kind = 'force') AS alone")
        return reasons.groupBy("first_id").agg(no_self_match).filter("alone")


def _find_large_groups(followers: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of large clusters (``first_id``, zero-based ``family``) and the number of such clusters."""
    max_followers = PARTNERS_PER_NAME.of(followers.sparkSession)
    leaders = stage(
        followers.groupBy("leader_id")
        .count()
        .filter(col("count") > max_followers)
        .drop("count")
    )
    bucket = pmod(xxhash64("leader_id"), lit(_FAMILY_BUCKETS))
    clusters = stage(
        with_consecutive_ids(leaders.frame, bucket, ["leader_id"], "family", after=-1)
    )
    members = lookup_join(
        followers, clusters, "leader_id", "inner", spread_by=["first_id"]
    ).select("first_id", "family")
    return materialize(members.union(clusters.frame)), leaders.rows


def with_leader(
    df: DataFrame,
    name: Column,
    rules: DataFrame | None,
    cosine: float | None,
    order: str = "id",
) -> DataFrame:
    """Cluster rows by matching names and add the ``order`` value of each row's leader as ``leader_id``.

    In ascending ``order``, each row joins the earliest preceding leader that matches it, or becomes a
    leader if there is none. Matching is not transitive. Rows with the same name share a cluster, unless
    that name is a leader and does not match itself, in which case each of its rows is its own leader.
    """
    matcher = NameMatcher.build(distinct_names(df, name, order), rules, cosine)
    leaders = (
        matcher.names.frame.join(matcher.followers(), "first_id", "left")
        .join(matcher.loners(), "first_id", "left")
        .selectExpr(
            "name AS _name",
            "coalesce(leader_id, if(alone, NULL, first_id)) AS _leader_id",
        )
    )
    joined = lookup_join(
        df.withColumn("_name", name),
        matcher.names.bounding(leaders),
        "_name",
        spread_by=[order],
    )
    return joined.selectExpr(*df.columns, f"coalesce(_leader_id, {order}) AS leader_id")


def name_components(matcher: NameMatcher) -> DataFrame:
    """Return each ``name`` with the smallest name, ``name_count`` and ``row_count`` of its connected component."""
    names = remap(
        matcher.names.frame,
        {"first_id": connected_components(matcher.links())},
        spread_by=["name"],
    )
    components = names.groupBy("first_id").agg(
        F.min("name").alias("component"),
        count("*").alias("name_count"),
        F.sum("row_count").alias("row_count"),
    )
    return lookup_join(
        names.select(*NAME_COLUMNS), components, "first_id", "inner", spread_by=["name"]
    ).drop("first_id")
