"""Cluster near duplicates with an exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

1. Each text is converted to a set of tokens, rarest first. Identical sets are linked immediately and deduplicated.
2. Spark counts how many prefixes contain each token. These counts determine each document's prefix length, and hence
   how many token matches a candidate needs. Most documents have too few shared tokens and are pruned here.
3. The remaining documents are grouped by their most frequent shared token, and groups are split into bounded blocks. A
   document probes the groups in which it has enough matches. Pairs are only generated within a tile, which consists of
   one block (the build side) and a bounded batch of the documents probing it (the probe side).
4. The first pass probes with only a small sample of each group, which connects a large cluster of near duplicates in
   linear time. In the second pass, the other documents probe whatever they are not yet connected to, so no link between
   two components is missed. Counting links requires every document to probe, so that single pass also gives the
   components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fillcurve.errors import ConfigError
from fillcurve.functions.segments import to_list_array, concat_ranges
from fillcurve.llm.components import connected_components
from fillcurve.llm.corpus import (
    document_key,
    drop_documents,
    keep_documents,
    map_chunks,
    broadcast_with_code,
    select_texts,
)
from fillcurve.llm.prefix_index import (
    PrefixIndex,
    JaccardThreshold,
    find_spanning_edges,
)
from fillcurve.llm.shingles import HASH_BITS, ShingleFrequencySketch
from fillcurve.operators.lookups import broadcast_if_small, join_lookup
from fillcurve.session import materialize


@dataclass(frozen=True)
class JoinTuning:
    """Performance settings that affect how the work is distributed, but never the result.

    ``counter_bits`` sizes the frequency counters; increase it for terabytes of text. A tile holds about
    ``tile_shingles`` shingles or ``tile_documents`` documents on each side. Tokens at or above frequency level
    ``crowded_level`` are hot keys, too frequent to count in one task, so their estimated count is used. ``scouts`` is
    the approximate number of documents sampled from each group for the first pass.
    """

    counter_bits: int = 21
    tile_shingles: int = 2**19
    tile_documents: int = 512
    crowded_level: int = 10
    scouts: int = 8


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    tuning: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``is_first`` and ``doc_key`` per row.

    Words are split on ASCII whitespace, with A to Z lower-cased. Two documents are linked when their shingle sets
    satisfy ``100 * intersection >= percent * union``. ``component_id`` is the smallest non-null id in the connected
    component. A text with fewer than ``shingle_words`` words has one shingle. A text that is null or has no words has
    no shingles and is never linked, even to a duplicate row; other duplicate rows are linked to each other.
    ``is_first`` flags all rows of one document per component: the one with the smallest id.

    ``count_links`` adds ``n_links``, the number of other rows each row is linked to. Unlike finding the components,
    this takes quadratic time in the size of a cluster of distinct near duplicates.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ConfigError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    texts = select_texts(docs)
    sketch = broadcast_with_code(
        docs.sparkSession,
        ShingleFrequencySketch.fit(texts, shingle_words, tuning.counter_bits),
    )
    similarity_join = _SimilarityJoin(sketch, JaccardThreshold(percent), tuning)

    profiles = materialize(
        similarity_join.profiles(texts).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    duplicates = materialize(_link_exact_duplicates(profiles))
    probes = materialize(
        similarity_join.probes(
            profiles.join(
                broadcast_if_small(duplicates.select("node")), "node", "left_anti"
            )
        )
    )
    probe_keys = broadcast_if_small(probes.select("doc_key", "node"))
    probe_texts = materialize(
        texts.join(probe_keys, "doc_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    nodes = profiles.select("doc_id", "doc_key", "size", "node").join(
        duplicates, "node", "left"
    )
    nodes = nodes.withColumn("node", F.coalesce("other", "node"))
    if count_links:
        components, link_counts = similarity_join.components_and_counts(
            probes, probe_texts, duplicates
        )
        nodes = join_lookup(nodes, link_counts, ["node"], ["doc_key"], "left").fillna(
            0, "n_links"
        )
    else:
        components = similarity_join.components(probes, probe_texts)
    nodes = _assign_components(nodes, components)
    first_key = F.expr("min_by(doc_key, (doc_id IS NULL, doc_key)) AS first")
    component_stats = nodes.groupBy("component").agg(
        first_key, F.count("*").alias("members")
    )
    return join_lookup(
        nodes, component_stats.filter("members > 1"), ["component"], ["doc_key"], "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        *(["n_links"] if count_links else []),
        F.expr("first IS NULL OR first = doc_key AS is_first"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, with all columns. Texts with no words are all kept."""
    clustered = materialize(
        find_jaccard_components(docs, shingle_words, percent).filter(
            "component_size > 1"
        )
    )
    duplicate_keys = (
        clustered.filter("is_first")
        .groupBy("doc_key")
        .count()
        .filter("count > 1")
        .select("doc_key")
    )
    unique_docs = drop_documents(
        docs, clustered.filter("NOT is_first").select("doc_key").union(duplicate_keys)
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_rows = keep_documents(docs, duplicate_keys).select(
        document_key().alias("doc_key"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        duplicate_rows.groupBy("doc_key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _link_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Link each duplicate row to the first row with the same non-empty shingle set."""
    fingerprints = profiles.filter("size > 0").select("fingerprint", "node")
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("node").alias("other"), F.count("*").alias("copies")
    )
    linked = join_lookup(
        fingerprints, representatives.filter("copies > 1"), ["fingerprint"], ["node"]
    )
    return linked.filter("node != other").select("node", "other")


def _assign_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(nodes, components, ["node"], ["doc_key"], "left")
    return materialize(joined.withColumn("component", F.coalesce("component", "node")))


def _build_spanning_edges(
    index: PrefixIndex, n_indexed: int, columns: dict[str, np.ndarray]
) -> pa.Table:
    pairs = list(
        find_spanning_edges(
            index,
            n_indexed,
            columns["matches"],
            columns["component"],
            columns["shift"][0] == 0,
        )
    )
    nodes = columns["node"][np.array(pairs, np.int64).reshape(-1, 2)]
    return pa.table({"node": nodes[:, 0], "other": nodes[:, 1]})


def find_cross_block_tokens(grouped_docs: DataFrame) -> DataFrame:
    """Return the tokens that can match documents across blocks. Most tokens are shared within one small group only."""
    by_token = grouped_docs.select(
        F.explode("tokens").alias("token"), "group", "blocks"
    ).groupBy("token")
    return (
        by_token.agg(F.expr("min(group) < max(group) OR max(blocks) > 1 AS leads"))
        .filter("leads")
        .drop("leads")
    )


def choose_min_matches() -> Column:
    """Choose the required match count, a power of two or ``most_matches``, that minimizes a document's estimated cost.

    A prefix lookup costs the total length of its tokens' posting lists, and each candidate costs the document's size.
    Tokens from a shared passage have the same posting list, so the number of candidates with m matches is estimated as
    the length of the m-th longest list.
    """
    posting_lengths = "sort_array(filter(shared, entry -> entry.position < slack + matches).others, false)"
    cost = "aggregate(lists, 0L, (sum, n) -> sum + n) + size * coalesce(try_element_at(lists, int(matches)), 0)"
    options = "transform(sequence(0, int(ceil(log2(most_matches)))), bits -> least(shiftleft(1L, bits), most_matches))"
    cost_struct = f"struct(transform(array({posting_lengths}), lists -> {cost})[0], matches AS matches)"
    return F.expr(f"array_min(transform({options}, matches -> {cost_struct})).matches")


@dataclass(frozen=True)
class _SimilarityJoin:
    order: Broadcast
    threshold: JaccardThreshold
    tuning: JoinTuning

    def profiles(self, texts: DataFrame) -> DataFrame:
        """Compute each set's size, fingerprint and longest prefix. A prefix for m matches has ``slack + m`` tokens."""

        def profile_chunk(chunk: pa.Array) -> dict:
            sets = self.order.value.sets(chunk)
            max_matches = self.threshold.most_matches(sets.sizes)
            prefix_lengths = self.threshold.prefix_length(sets.sizes, max_matches)
            return {
                "size": sets.sizes,
                "slack": prefix_lengths - max_matches,
                "most_matches": max_matches,
                "fingerprint": [
                    xxhash.xxh3_128_digest(sets.head(i)) for i in range(len(chunk))
                ],
                "prefix": to_list_array(
                    sets.tokens[concat_ranges(sets.starts, prefix_lengths)],
                    prefix_lengths,
                ),
            }

        profile_schema = "size long, slack long, most_matches long, fingerprint binary, prefix array<long>"
        return map_chunks(
            texts, profile_chunk, profile_schema, keep=["doc_id", "doc_key"]
        )

    def probes(self, profiles: DataFrame) -> DataFrame:
        """Return the documents that may have a near duplicate, with their required ``matches`` and grouping token.

        ``home`` is the grouping token. ``tokens`` holds the shared tokens of the longest prefix, of which the first
        ``probed`` are in the chosen prefix.
        """
        postings = profiles.select(
            "node", F.posexplode("prefix").alias("position", "token")
        )
        frequency_level = F.shiftright("token", HASH_BITS)
        is_hot_token = frequency_level >= self.tuning.crowded_level
        exact_counts = postings.filter(~is_hot_token).withColumn(
            "others", F.count("*").over(Window.partitionBy("token")) - 1
        )
        estimated_counts = postings.filter(is_hot_token).withColumn(
            "others", F.pow(2, frequency_level).cast("long")
        )
        shared_tokens = (
            exact_counts.filter("others > 0")
            .union(estimated_counts)
            .groupBy("node")
            .agg(
                F.collect_list(F.struct("others", "position", "token")).alias("shared")
            )
        )
        return (
            shared_tokens.join(
                profiles.select("node", "doc_key", "size", "slack", "most_matches"),
                "node",
            )
            .filter("cardinality(shared) >= most_matches")
            .withColumn("matches", choose_min_matches())
            .selectExpr(
                "node",
                "doc_key",
                "size",
                "matches",
                "sort_array(shared.token) AS tokens",
                "cardinality(filter(shared, entry -> entry.position < slack + matches)) AS probed",
                "array_min(transform(shared, entry -> struct(-entry.others, entry.token AS token))).token AS home",
            )
        )

    def components(self, probes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the component of every node that is linked, directly or transitively, to a smaller node."""
        grouped_docs = self._housed(
            probes.withColumns({"component": "node", "label": F.lit(None).cast("long")})
        )
        is_sampled = F.pmod(F.xxhash64("node"), "residents") < self.tuning.scouts
        initial_components = connected_components(
            self._links(
                grouped_docs,
                self._visits(grouped_docs.filter(is_sampled), grouped_docs),
                texts,
            )
        )

        remaining = grouped_docs.filter(~is_sampled).select(*probes.columns)
        if remaining.isEmpty():
            return initial_components
        remaining = _assign_components(remaining, initial_components)
        large_clusters = (
            remaining.groupBy("home", "component")
            .count()
            .filter(F.col("count") > self.tuning.scouts)
        )
        large_clusters = large_clusters.selectExpr(
            "home", "component", "component AS label"
        )
        grouped_docs = self._housed(
            join_lookup(
                remaining, large_clusters, ["home", "component"], ["node"], "left"
            )
        )
        links = self._links(
            grouped_docs,
            self._visits(grouped_docs, grouped_docs, both_ways=False),
            texts,
        )
        return connected_components(links.union(initial_components))

    def components_and_counts(
        self, probes: DataFrame, texts: DataFrame, duplicates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the components and the ``n_links`` of each shingle set's first node.

        ``n_links`` counts the node's exact duplicates plus all rows of the sets it is linked to.
        """

        def count_tile_links(tile: pa.Table) -> pa.Table:
            index, n_indexed, columns = self._open(tile)
            probe_indices = np.flatnonzero(
                columns["visiting"] | (columns["shift"] == 0)
            )
            neighbors = (
                index.partners(i, columns["matches"][i], np.arange(n_indexed) != i)
                for i in probe_indices
            )
            n_links = np.array(
                [(columns["n_links"][indices] + 1).sum() for indices in neighbors],
                np.int64,
            )
            counts = pa.table(
                {"node": columns["node"][probe_indices], "n_links": n_links}
            )
            return pa.concat_tables(
                [_build_spanning_edges(index, n_indexed, columns), counts],
                promote_options="default",
            )

        duplicate_counts = duplicates.groupBy(F.col("other").alias("node")).agg(
            F.count("*").alias("n_links")
        )
        grouped_docs = self._housed(
            probes.withColumns({"component": "node", "label": F.lit(None).cast("long")})
        )
        tiles = self._tiles(
            grouped_docs,
            self._visits(grouped_docs, grouped_docs),
            texts.join(duplicate_counts, "node", "left").fillna(0, "n_links"),
        )
        tile_results = materialize(
            tiles.applyInArrow(count_tile_links, "node long, other long, n_links long")
        )
        counts = (
            tile_results.filter("other IS NULL")
            .drop("other")
            .union(duplicate_counts)
            .groupBy("node")
        )
        return connected_components(
            tile_results.filter("other IS NOT NULL")
        ), counts.agg(F.sum("n_links").alias("n_links"))

    def _tiles_needed(self) -> Column:
        tile_fraction = F.greatest(
            F.col("size") / self.tuning.tile_shingles,
            F.lit(1 / self.tuning.tile_documents),
        )
        return F.least(F.ceil(F.sum(tile_fraction)), F.count("*"))

    def _housed(self, probes: DataFrame) -> DataFrame:
        """Assign each document to a group. ``label`` is the component all its members share, or null if they differ."""
        keyed = probes.withColumn("address", F.struct("home", "label"))
        groups = keyed.groupBy("address").agg(
            F.min("node").alias("group"),
            F.count("*").alias("residents"),
            self._tiles_needed().alias("blocks"),
        )
        return materialize(
            join_lookup(keyed, groups, ["address"], ["node"]).drop("address")
        )

    def _visits(
        self, probe_docs: DataFrame, grouped_docs: DataFrame, both_ways: bool = True
    ) -> DataFrame:
        """Find each probe document's candidate groups: those with enough token matches that pass the length filter.

        If ``both_ways`` is false, only documents in the smaller of two groups probe the other group.
        """
        target_group = F.struct("residents", "group", "label", "blocks").alias("host")
        postings = grouped_docs.select(
            F.explode("tokens").alias("token"), "node", "size", target_group
        )
        inverted_index = (
            join_lookup(
                postings, find_cross_block_tokens(grouped_docs), ["token"], ["node"]
            )
            .groupBy("token", "host")
            .agg(F.min("size").alias("least"), F.max("size").alias("most"))
        )
        probe_tokens = probe_docs.withColumn(
            "token", F.expr("explode(slice(tokens, 1, probed))")
        )
        percent = self.threshold.percent
        return materialize(
            join_lookup(probe_tokens, inverted_index, ["token"], ["node"])
            .filter(
                f"{percent} * size <= 100 * most AND {percent} * least <= 100 * size"
            )
            .filter(
                "(group != host.group OR blocks > 1) AND NOT component <=> host.label"
            )
            .filter(
                "true"
                if both_ways
                else "array(residents, group) <= array(host.residents, host.group)"
            )
            .groupBy(
                "node",
                "component",
                "size",
                "matches",
                "host",
                F.expr("group = host.group AS at_home"),
            )
            .count()
            .filter("count >= matches")
            .select(
                "node",
                "component",
                "size",
                "matches",
                "at_home",
                "host.group",
                "host.blocks",
            )
        )

    def _tiles(
        self, grouped_docs: DataFrame, candidate_groups: DataFrame, texts: DataFrame
    ) -> GroupedData:
        """Pair each block of a group with each batch (``shift``) of its probes. Blocks are self-joined in batch 0."""
        batch_counts = materialize(
            candidate_groups.groupBy("group").agg(self._tiles_needed().alias("shifts"))
        )
        common_cols = ["node", "component", "matches", "group"]
        build_side = (
            join_lookup(grouped_docs, batch_counts, ["group"], ["node"], "left")
            .filter("shifts IS NOT NULL OR residents > 1 AND label IS NULL")
            .selectExpr(
                *common_cols,
                "false AS visiting",
                "pmod(xxhash64(node, 1), blocks) AS block",
                "explode(sequence(0L, coalesce(shifts, 1) - 1)) AS shift",
            )
        )
        probe_side = (
            join_lookup(candidate_groups, batch_counts, ["group"], ["node"])
            .withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
            .filter("NOT at_home OR block != pmod(xxhash64(node, 1), blocks)")
            .selectExpr(
                *common_cols,
                "true AS visiting",
                "block",
                "pmod(xxhash64(node, 2), shifts) AS shift",
            )
        )
        return texts.join(
            broadcast_if_small(build_side.union(probe_side)), "node"
        ).groupBy("group", "block", "shift")

    def _open(self, tile: pa.Table) -> tuple[PrefixIndex, int, dict[str, np.ndarray]]:
        """Return a tile's prefix index, its number of build-side rows (which are sorted first) and its columns."""
        tile = tile.sort_by([("visiting", "ascending"), ("node", "ascending")])
        columns = {
            name: tile[name].to_numpy() for name in tile.column_names if name != "text"
        }
        n_indexed = len(tile) - np.count_nonzero(columns["visiting"])
        return (
            PrefixIndex(
                self.order.value.sets(tile["text"].combine_chunks()),
                n_indexed,
                self.threshold,
            ),
            n_indexed,
            columns,
        )

    def _links(
        self, grouped_docs: DataFrame, candidate_groups: DataFrame, texts: DataFrame
    ) -> DataFrame:
        def find_tile_links(tile: pa.Table) -> pa.Table:
            return _build_spanning_edges(*self._open(tile))

        return self._tiles(grouped_docs, candidate_groups, texts).applyInArrow(
            find_tile_links, "node long, other long"
        )
