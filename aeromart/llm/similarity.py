"""Verify candidate buckets and group similar texts without materializing all pairs.

Every pair of texts sharing a bucket is resolved exactly, regardless of bucket size, in four steps:

1. Compare each text with its anchor, a representative text from its buckets. Matching texts form
   the anchor's cluster (``party``) and need no pairwise comparison. This handles skew caused by
   many near-duplicates.
2. Replace buckets that still hold many other texts with the exact index from ``prefixes``. This
   handles skew caused by texts that only share boilerplate.
3. Merge buckets with the same leader into one candidate group (``circle``), so each text is
   shuffled a few times instead of once per bucket.
4. Split the candidate groups into bounded-size ``tiles`` that any task can verify.

Texts and their shingles are identified by 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.prefixes import build_candidate_groups
from aeromart.llm.tiles import (
    GUEST,
    HOST,
    LINKS_SCHEMA,
    PEER,
    Shingler,
    match_cores,
    verify_tiles,
)
from aeromart.llm.union_find import find_connected_sets
from aeromart.operators.joins import mask_partitioning
from aeromart.storage.scratch import Workspace

TEXTS_PER_SIDE = 500
LARGE_BUCKET_THRESHOLD = 32

# A text occupies one tile slot per this many bytes.
_BYTES_PER_SLOT = 2000
# Number of followers sampled to vote, along with the anchor, on a large group's core shingles.
_NUM_VOTERS = 6

# Roles within a candidate group, and the roles each must be compared with. Two guests are never
# compared, nor are two texts from the leading cluster.
_HOST, _GUEST, _LEADING_HOST, _LEADING_GUEST = _ROLES = range(4)
_COMPATIBLE_ROLES = [list(_ROLES), [_HOST, _LEADING_HOST], [_HOST, _GUEST], [_HOST]]


@dataclass(frozen=True)
class JaccardVerifier:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Both public methods take ``texts`` (``key``, ``text``), which may contain duplicate keys, and
    ``buckets`` (``bucket``, ``key``). They return only linked keys, backed by ``workspace`` tables.
    A bucket is considered large if it has more than ``crowd`` texts outside its leading cluster.
    """

    workspace: Workspace
    shingler: Shingler
    threshold: float
    texts_per_side: int = TEXTS_PER_SIDE
    crowd: int = LARGE_BUCKET_THRESHOLD

    def groups(self, texts: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return each linked ``key`` with the ``root`` of its connected component."""
        members = self._members(texts, buckets)
        anchor_links = self._to_anchors(members)
        assignments = self._seats(
            members, self._parties(members, anchor_links), buckets
        )
        cross_links = self._verified(members, _with_empty_earlier_groups(assignments))
        return find_connected_sets(anchor_links.union(cross_links), self.workspace)

    def groups_with_links(self, texts: DataFrame, buckets: DataFrame) -> DataFrame:
        """Like :meth:`groups`, plus ``links``: the count of similar ``texts`` rows with other keys.

        Texts within half the allowed distance of their cluster's core are all mutually similar,
        so their links are counted without pairwise comparison. Every other pair is counted in the
        first candidate group that compares it.
        """
        members = self._members(texts, buckets)
        anchor_links = self._to_cores(members)
        clusters = self._parties(members, anchor_links)
        assignments = self._seats(members, clusters, buckets)
        cross_links = self._verified(members, _with_earlier_groups(assignments))
        links = cross_links.select("key", "links").union(
            clusters.select("key", "fellows")
        )
        counts = links.groupBy("key").agg(F.sum("links").alias("links"))
        return find_connected_sets(
            anchor_links.union(cross_links), self.workspace
        ).join(counts, "key")

    def _members(self, texts: DataFrame, buckets: DataFrame) -> DataFrame:
        """Deduplicate bucketed texts and add ``copies``, ``anchor`` and ``places`` (tile slots).

        A text's ``weight`` is the total size of its buckets, so it is highest for texts with many
        near-duplicates. A bucket's ``centre`` is its highest-weight text, and a text's anchor is
        the most frequent centre across its buckets.
        """
        with_sizes = _with_group_aggregates(buckets, "bucket", size=F.count("*"))
        weights = with_sizes.groupBy("key").agg(F.sum("size").alias("weight"))
        weighted = self.workspace.store(buckets.join(weights, "key"), "weights")
        centres = _with_group_aggregates(
            weighted, "bucket", centre=F.max(F.struct("weight", "key"))
        )
        votes = centres.repartition("key").groupBy("key", "weight", "centre").count()
        anchor = F.max(F.struct("count", "centre"))["centre"]["key"].alias("anchor")
        anchors = votes.groupBy("key", "weight").agg(anchor)
        deduplicated = texts.groupBy("key").agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        num_bytes = F.octet_length("text")
        slots = F.least(
            F.floor(num_bytes / _BYTES_PER_SLOT) + 1, F.lit(self.texts_per_side)
        )
        members = deduplicated.join(anchors, "key").withColumns(
            {"bytes": num_bytes + 1, "places": slots}
        )
        return self.workspace.supersede(weighted, members, "members")

    def _to_anchors(self, members: DataFrame) -> DataFrame:
        """Return the anchors and, as guests, the followers that are similar to their anchor."""
        assignments = _build_follower_groups(members).withColumn("party", F.col("key"))
        return self._verified(members, _with_empty_earlier_groups(assignments))

    def _to_cores(self, members: DataFrame) -> DataFrame:
        """Return the anchors and, as guests, followers similar to their anchor and to each other.

        An anchor's own edits would count against every follower, so large groups sample voters
        that can outvote it. Voters occupy no slots, so they appear in each of the anchor's tiles.
        """
        key = F.col("key")
        sample_bin = F.pmod("key", F.lit(_NUM_VOTERS))
        sampled_keys = F.array_compact(
            F.array(*[F.min(F.when(sample_bin == n, key)) for n in range(_NUM_VOTERS)])
        )
        followers = members.where(key != F.col("anchor")).groupBy("anchor")
        large_groups = followers.agg(
            F.count("*").alias("size"), sampled_keys.alias("jurors")
        )
        large_groups = large_groups.where(F.col("size") > self.crowd)
        voters = large_groups.select(
            "anchor", F.explode("jurors"), F.lit(0), F.lit(_LEADING_HOST)
        )
        assignments = (
            _build_follower_groups(members)
            .union(voters)
            .withColumn("party", F.col("circle"))
        )
        return self._verified(
            members, _with_empty_earlier_groups(assignments), match_cores
        )

    def _parties(self, members: DataFrame, anchor_links: DataFrame) -> DataFrame:
        """Assign each member a cluster (``party``): its anchor's if it matched, else a singleton.

        ``strength`` is the number of distinct texts in the cluster, and ``fellows`` is the total
        number of copies of the cluster's other members.
        """
        matched = anchor_links.where(F.col("side") == GUEST).select("key", "side")
        in_anchor_cluster = F.col("side").isNotNull() | (
            F.col("key") == F.col("anchor")
        )
        cluster_id = (
            F.when(in_anchor_cluster, F.col("anchor"))
            .otherwise(F.xxhash64("key"))
            .alias("party")
        )
        clusters = members.join(matched, "key", "left")
        clusters = clusters.select(
            "key", "copies", "places", "bytes", "weight", cluster_id
        )
        clusters = _with_group_aggregates(
            clusters, "party", strength=F.count("*"), fellows=F.sum("copies")
        )
        clusters = clusters.withColumn("fellows", F.col("fellows") - F.col("copies"))
        return self.workspace.store(clusters.drop("copies"), "parties")

    def _seats(
        self, members: DataFrame, clusters: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        """Assign each text a ``role`` in every group (``circle``) where it may link across clusters."""
        entries = self.workspace.store(
            _assign_bucket_leaders(buckets.join(clusters, "key")), "entries"
        )
        is_large_bucket = F.col("outsiders") > self.crowd
        assignments = entries.where(~is_large_bucket).select(
            "circle", "key", F.lit(True).alias("host")
        )
        large_bucket_members = clusters.join(
            entries.where(is_large_bucket), "key", "left_semi"
        )
        if total_bytes := large_bucket_members.agg(F.sum("bytes")).first()[0]:
            texts = members.join(large_bucket_members, "key").select(
                "key", "party", "strength", "text"
            )
            prefix_groups = build_candidate_groups(
                texts, total_bytes, self.shingler, self.threshold, self.workspace
            )
            assignments = assignments.union(
                self.workspace.store(prefix_groups, "circles")
            )

        assignments = (
            assignments.groupBy("circle", "key")
            .agg(F.max("host").alias("host"))
            .join(clusters, "key")
        )
        largest_cluster = F.max(F.struct("strength", "party"))["party"]
        assignments = _with_group_aggregates(
            assignments, "circle", load=F.sum("places"), strongest=largest_cluster
        )
        is_host = F.col("host")
        is_leading = F.col("party") == F.col("strongest")
        # If a group fits in one tile, make every text a host so that each is shuffled only once.
        role = (
            F.when(F.col("load") <= self.texts_per_side, _HOST)
            .when(is_leading, F.when(is_host, _LEADING_HOST).otherwise(_LEADING_GUEST))
            .otherwise(F.when(is_host, _HOST).otherwise(_GUEST))
        )
        assignments = assignments.select(
            "circle", "key", "party", "places", role.alias("role")
        )
        return self.workspace.store(assignments, "seats")

    def _verified(
        self,
        members: DataFrame,
        assignments: DataFrame,
        verify: Callable = verify_tiles,
    ) -> DataFrame:
        shingler = self.shingler
        threshold = self.threshold
        routes = self._routes(assignments)
        tiles = (
            members.select("key", "copies", "text")
            .join(routes, "key")
            .repartition("tile")
        )
        linked = tiles.sortWithinPartitions("tile", "side").mapInArrow(
            lambda rows: verify(rows, shingler, threshold), LINKS_SCHEMA
        )
        return self.workspace.store(linked, "linked")

    def _routes(self, assignments: DataFrame) -> DataFrame:
        """Shard each role within a group and create a ``tile`` for each shard pair to compare."""
        role = F.col("role")
        slots_per_role = [
            F.sum(F.when(role == role_id, F.col("places")).otherwise(0))
            for role_id in _ROLES
        ]
        shard_counts = F.array(
            *[F.ceil(slots / self.texts_per_side) for slots in slots_per_role]
        )

        def get_shard_count(role_col: Column) -> Column:
            return F.get("shards", role_col)

        other_role = F.col("met")
        zero = F.lit(0).cast("long")
        routes = (
            _with_group_aggregates(assignments, "circle", shards=shard_counts)
            .withColumn(
                "met", F.explode(F.get(F.array(*map(F.lit, _COMPATIBLE_ROLES)), role))
            )
            .where(get_shard_count(other_role) > 0)
            .withColumn(
                "shard", F.explode(F.sequence(zero, get_shard_count(other_role) - 1))
            )
        )
        own_shard = F.array(role, F.pmod("key", get_shard_count(role)))
        other_shard = F.array(other_role, "shard")
        tile = F.xxhash64(
            "circle",
            F.least(own_shard, other_shard),
            F.greatest(own_shard, other_shard),
        )
        side = (
            F.when(own_shard > other_shard, HOST)
            .when(own_shard < other_shard, GUEST)
            .otherwise(PEER)
        )
        passthrough_columns = ["key", "party", "earlier", "earlier_as_guest"]
        return routes.select(
            *passthrough_columns, tile.alias("tile"), side.alias("side")
        )


def _with_group_aggregates(
    rows: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row. Unlike a window, the join can split a skewed key."""
    groups = rows.groupBy(key).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return rows.join(mask_partitioning(groups, [key]), key)


def _build_follower_groups(members: DataFrame) -> DataFrame:
    """Build one group per anchor that has followers, with the anchor as host and them as guests."""
    followers = members.where(F.col("key") != F.col("anchor"))
    anchor_keys = mask_partitioning(
        followers.select("anchor").distinct().toDF("key"), ["key"]
    )
    guests = followers.select("anchor", "key", "places", F.lit(_GUEST))
    hosts = members.join(anchor_keys, "key").select(
        "key", "key", "places", F.lit(_LEADING_HOST)
    )
    return guests.union(hosts).toDF("circle", "key", "places", "role")


def _assign_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Return the entries of multi-cluster buckets, each with its bucket's group id (``circle``).

    The group id is the key of the highest-weight text in the largest cluster. ``outsiders`` counts
    the bucket's texts from other clusters.
    """
    rank = F.max(F.struct("strength", "weight", "key")).alias("rank")
    cluster_stats = entries.groupBy("bucket", "party").agg(
        rank, F.count("*").alias("texts")
    )
    non_leading_count = F.sum("texts") - F.max_by("texts", "rank")
    leaders = cluster_stats.groupBy("bucket").agg(
        F.max("rank").alias("leader"), non_leading_count.alias("outsiders")
    )
    leaders = entries.join(
        mask_partitioning(leaders.where(F.col("outsiders") > 0), ["bucket"]), "bucket"
    )
    return leaders.select(F.col("leader.key").alias("circle"), "key", "outsiders")


def _with_earlier_groups(assignments: DataFrame) -> DataFrame:
    """Add each text's groups with a lower id (``earlier``) and those where it is only a guest."""
    group_id = F.col("circle")
    is_guest = F.col("role").isin(_GUEST, _LEADING_GUEST)
    list_columns = {"earlier": group_id, "earlier_as_guest": F.when(is_guest, group_id)}
    assignments = _with_group_aggregates(
        assignments,
        "key",
        **{name: F.collect_list(col) for name, col in list_columns.items()},
    )
    return assignments.withColumns(
        {
            name: F.filter(name, lambda other_id: other_id < group_id)
            for name in list_columns
        }
    )


def _with_empty_earlier_groups(assignments: DataFrame) -> DataFrame:
    """Add empty earlier-group lists, for use when links do not need to be deduplicated."""
    empty_array = F.array().cast("array<long>")
    return assignments.withColumns(
        {"earlier": empty_array, "earlier_as_guest": empty_array}
    )
