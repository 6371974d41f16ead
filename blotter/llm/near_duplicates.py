"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Two texts share an edge if the probability Jaccard similarity of their weighted word shingles meets
the threshold. Each connected component is a cluster. Identical texts collapse into one *node*.

Buckets are neither expanded into all pairs nor capped in size:

1. Verify each node against the hub (representative node) of each of its LSH buckets. This resolves
   buckets with two nodes and buckets whose nodes all end up connected.
2. Index the nodes of unresolved buckets by their rarest shingles, at least one of which any two
   similar texts must share (prefix filtering; Xiao et al., "Efficient similarity joins for near
   duplicate detection", 2008). This separates texts that only have a passage in common. Nodes are
   again verified against hubs first.
3. Verify the pairs still unconnected in these buckets if their similarity upper bound meets the
   threshold.

An edge is therefore missed only if no band matches. With the defaults, the false negative rate is
3 in a million at the threshold and lower above it.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import probminhash
from blotter.llm.arrays import to_list_array, map_chunks, make_text_udf
from blotter.operators.components import connected_components
from blotter.operators.joins import join_lookup, join_many_to_many
from blotter.operators.ranking import keep_first
from blotter.operators.skew import get_shuffle_partitions
from blotter.sources.bucketed import BucketedScratch
from blotter.sources.scratch import (
    materialize,
    eager_shuffle_cleanup,
    create_scratch_folder,
    short_lived_scratch,
)
from blotter.sources.tables import create_literal_df

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding settings for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each document.

    ``class_id`` is the lowest id in the cluster, and that document is marked ``kept``. Rows with
    the same id and text count as one document. Null ids sort last, and ties are broken by text
    hash. Null text is treated as empty, and all texts with no words form one cluster.
    """
    digests = _document_digests(documents)
    output_dir = create_scratch_folder(documents.sparkSession, "classes")
    with short_lived_scratch(), eager_shuffle_cleanup(documents.sparkSession):
        nodes = _build_nodes(documents.select("doc_id", "text"), digests)
        clusters = materialize(_assign_clusters(nodes, similarity), output_dir)
    return join_lookup(digests, clusters, ["digest"], "left").selectExpr(
        "doc_id",
        "IF(class_size IS NULL, doc_id, class_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "class_size IS NULL OR holds_kept AND doc_id <=> class_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per cluster: the document marked ``kept``, with all its columns."""
    spark = documents.sparkSession
    with eager_shuffle_cleanup(spark):
        nodes = _build_nodes(documents, _document_digests(documents))
        output_dir = create_scratch_folder(spark, "dropped")
        with short_lived_scratch():
            duplicates = materialize(
                _assign_clusters(nodes, similarity).filter("NOT holds_kept"), output_dir
            )
    return nodes.filtered(duplicates, "left_anti").select("record.*")


def _text_digest() -> Column:
    return F.expr("unhex(left(sha2(coalesce(text, ''), 256), 32)) AS digest")


def _document_digests(documents: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``doc_id`` and text ``digest``."""
    return materialize(documents.select("doc_id", _text_digest()).distinct())


def _build_nodes(documents: DataFrame, digests: DataFrame) -> BucketedScratch:
    """Build one ``node`` per distinct text, with the ``record`` of its lowest-id document.

    This is the only shuffle of the whole corpus.
    """
    rows = documents.select(
        _text_digest(), F.expr("doc_id AS first_id"), F.struct("*").alias("record")
    )
    deduplicated = keep_first(
        rows, ["digest"], "first_id NULLS LAST, xxhash64(string(record))"
    )
    copy_counts = digests.groupBy("digest").agg(F.expr("count(*) AS copies"))
    nodes = deduplicated.join(copy_counts, "digest").withColumn(
        "node", F.monotonically_increasing_id()
    )
    return BucketedScratch(nodes, "digest")


def _assign_clusters(nodes: BucketedScratch, similarity: SimilarityConfig) -> DataFrame:
    """Map each ``digest`` to its cluster and flag the kept document's digest. Omit singletons."""
    labelled_nodes = _with_component(
        nodes.rows.drop("record"), _find_connected_components(nodes, similarity)
    )
    canonical_sql = (
        "min(struct(first_id IS NULL AS has_no_id, first_id, digest)) AS first"
    )
    summaries = labelled_nodes.groupBy("component").agg(
        F.expr(canonical_sql), F.expr("sum(copies) AS size")
    )
    return join_lookup(
        labelled_nodes, materialize(summaries.filter("size > 1")), ["component"]
    ).selectExpr(
        "digest",
        "first.first_id AS class_id",
        "size AS class_size",
        "digest = first.digest AS holds_kept",
    )


def _find_connected_components(
    nodes: BucketedScratch, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` with at least one edge."""
    buckets = _band_keys(F.col("record.text"), similarity).alias("buckets")
    sketches = materialize(nodes.rows.select("node", "copies", buckets))
    entries = sketches.select("node", "copies", F.explode("buckets").alias("bucket"))
    # Use the text with the most exact duplicates as the hub, since it is likely the original.
    hubs = entries.groupBy("bucket").agg(
        F.expr("count(*) AS size"), F.expr("max_by(node, copies) AS hub")
    )
    collisions = materialize(
        join_lookup(
            entries.drop("copies"), materialize(hubs.filter("size > 1")), ["bucket"]
        )
    )
    candidates = nodes.rows.select("node", "digest").join(
        collisions, "node", "left_semi"
    )
    texts = materialize(
        nodes.filtered(candidates, "left_semi").select("node", "record.text")
    )
    graph = _SimilarityGraph(texts, similarity)
    graph.verify(collisions.filter("node <> hub").selectExpr("node AS a", "hub AS b"))

    large_buckets = _with_component(
        collisions.filter("size > 2").select("bucket", "node"), graph.components
    )
    unresolved_texts = texts.join(
        _filter_mixed_buckets(large_buckets).select("node").distinct(),
        "node",
        "left_semi",
    )
    prefix_index = materialize(_rare_shingle_entries(unresolved_texts, similarity))
    for generate_pairs in (
        _hub_pairs,
        partial(_remaining_pairs, similarity=similarity),
    ):
        mixed_entries = _filter_mixed_buckets(
            _with_component(prefix_index, graph.components)
        )
        if mixed_entries.isEmpty():
            break
        graph.verify(_prune_candidate_pairs(generate_pairs(mixed_entries), similarity))
    return graph.components


class _SimilarityGraph:
    """Tracks the verified edges between ``texts`` and their connected ``components``."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig):
        self._texts, self._similarity = texts, similarity
        self._verified = create_literal_df(
            texts.sparkSession, [], "a BIGINT, b BIGINT, linked BOOLEAN"
        )
        self.components = create_literal_df(
            texts.sparkSession, [], "node BIGINT, component BIGINT"
        )

    def verify(self, pairs: DataFrame) -> None:
        """Compute exact similarity for unverified node pairs (``a``, ``b``) and update the graph."""
        normalised_pairs = pairs.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        new_pairs = materialize(
            normalised_pairs.join(self._verified, ["a", "b"], "left_anti")
        )
        if new_pairs.isEmpty():
            return
        endpoints = new_pairs.selectExpr("a", "b", "explode(array(a, b)) AS node")
        text_pairs = (
            join_lookup(endpoints, self._texts, ["node"])
            .groupBy("a", "b")
            .agg(
                F.expr("max(IF(node = a, text, NULL)) AS text_a"),
                F.expr("max(IF(node = b, text, NULL)) AS text_b"),
            )
        )
        verified = materialize(_compare_pairs(text_pairs, self._similarity))
        self._verified = self._verified.unionByName(verified)
        if not verified.filter("linked").isEmpty():
            partition_key = F.pmod(
                F.xxhash64("a", "b"), F.lit(get_shuffle_partitions(pairs.sparkSession))
            )
            edges = self._verified.filter("linked").withColumn("area", partition_key)
            self.components = materialize(connected_components(edges))


def _band_keys(text: Column, similarity: SimilarityConfig) -> Column:
    def compute_band_keys(texts: pa.StringArray) -> pa.ListArray:
        bags = probminhash.weighted_shingles(
            texts.to_pylist(), similarity.shingle_words
        )
        signatures = probminhash.compute_signatures(
            bags, similarity.bands * similarity.band_registers
        )
        keys = probminhash.band_keys(signatures, similarity.bands)
        return to_list_array(np.arange(len(texts) + 1) * similarity.bands, keys.ravel())

    return make_text_udf(compute_band_keys, "ARRAY<BIGINT>")(text)


def _compare_pairs(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compare_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        left, right = (
            batch[name].fill_null("").to_pylist() for name in ("text_a", "text_b")
        )
        texts = list({*left, *right})
        bags = dict(
            zip(texts, probminhash.weighted_shingles(texts, similarity.shingle_words))
        )
        scores = [
            probminhash.probability_jaccard(bags[a], bags[b])
            for a, b in zip(left, right)
        ]
        is_match = np.array(scores) >= similarity.threshold - _FLOAT_TOLERANCE
        return pa.record_batch({"a": batch["a"], "b": batch["b"], "linked": is_match})

    return map_chunks(pairs, compare_batch, "a BIGINT, b BIGINT, linked BOOLEAN")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_mixed_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket spans more than one component."""
    entries = materialize(entries)
    bucket_flags = entries.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS is_mixed")
    )
    mixed_buckets = bucket_flags.filter("is_mixed").select("bucket")
    return materialize(join_lookup(entries, mixed_buckets, ["bucket"], "left_semi"))


def _rare_shingle_entries(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each node by every shingle that could be the rarest it shares with a near duplicate.

    Shingles that occur in exactly the same nodes share one ``bucket``. ``rest`` holds the ``count``
    and ``weight`` of the node's suffix (its shingles from that bucket on, in rarest-first order),
    plus the node's ``total`` weight.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].fill_null("").to_pylist()
        bags = probminhash.weighted_shingles(texts, similarity.shingle_words)
        sizes = [len(bag.shingles) for bag in bags]
        return pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), sizes),
                "total": np.repeat([bag.weights.sum() for bag in bags], sizes),
                "shingle": np.concatenate([bag.shingles for bag in bags]).view(
                    np.int64
                ),
                "weight": np.concatenate([bag.weights for bag in bags]),
            }
        )

    schema = "node BIGINT, total DOUBLE, shingle BIGINT, weight DOUBLE"
    shingles = materialize(map_chunks(texts, explode_shingles, schema))
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.expr("count(*) AS holders"), F.expr("bit_xor(xxhash64(node)) AS bucket")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("bucket")
    )
    suffix_sums = (
        F.sum(name).over(frequency_window).alias(name) for name in ("count", "weight")
    )
    return (
        join_lookup(shingles, doc_frequencies.filter("holders > 1"), ["shingle"])
        .groupBy("node", "total", "holders", "bucket")
        .agg(F.expr("count(*) AS count"), F.expr("sum(weight) AS weight"))
        .select("bucket", "node", F.struct(*suffix_sums, "total").alias("rest"))
        .filter(
            f"rest.weight >= {similarity.threshold - 2 * _FLOAT_TOLERANCE}D * rest.total"
        )
    )


def _hub_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry ``a`` with its bucket's hub ``b`` if they are in different components.

    The hub is the entry with the largest fraction of its weight in the suffix.
    """
    entries = entries.selectExpr("bucket", "struct(node, component, rest) AS a")
    hub_sql = "max_by(a, struct(a.rest.weight / a.rest.total, a.node)) AS b"
    hubs = entries.groupBy("bucket").agg(F.expr(hub_sql))
    return join_lookup(entries, hubs, ["bucket"]).filter("a.component <> b.component")


def _remaining_pairs(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each entry ``a`` outside its hub's component with entries ``b`` in other components.

    Pairs are formed within a bucket. Entries whose similarity upper bound misses the threshold even
    against the hub are pruned before the join.
    """
    overlap_fractions = [f"{x}.rest.weight / {x}.rest.total" for x in "ab"]
    viable_pairs = _hub_pairs(entries).filter(
        _can_reach_threshold_sql(*overlap_fractions, similarity)
    )
    candidate_entries = materialize(viable_pairs.select("bucket", "a"))
    all_entries = entries.selectExpr("bucket", "struct(node, component, rest) AS b")
    return join_many_to_many(candidate_entries, all_entries, ["bucket"]).filter(
        "a.component <> b.component"
    )


def _prune_candidate_pairs(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep pairs that could meet the threshold if this bucket holds their rarest shared shingle.

    If one suffix has more shingles than the other, the excess cannot be shared. Each shingle weighs
    at least 1, which tightens the upper bound.
    """
    overlap_fractions = [
        f"({x}.rest.weight - greatest({x}.rest.count - {y}.rest.count, 0)) / {x}.rest.total"
        for x, y in ("ab", "ba")
    ]
    viable_pairs = pairs.filter(
        _can_reach_threshold_sql(*overlap_fractions, similarity)
    )
    return viable_pairs.selectExpr("a.node AS a", "b.node AS b")


def _can_reach_threshold_sql(
    overlap_a: str, overlap_b: str, similarity: SimilarityConfig
) -> str:
    """Build a SQL predicate that checks the similarity upper bound against the threshold.

    Texts sharing fractions s and t of their weight have similarity at most 1 / (1/s + 1/t - 1).
    """
    return f"1 / (1 / ({overlap_a}) + 1 / ({overlap_b}) - 1) >= {similarity.threshold - 2 * _FLOAT_TOLERANCE}D"
