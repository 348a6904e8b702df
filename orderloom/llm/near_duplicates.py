"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Identical texts are collapsed into one node. Nodes whose signatures match in a band share a bucket,
and two nodes in a bucket are linked if their probability Jaccard similarity meets the threshold.
Clusters are the connected components of that graph, found without enumerating all pairs per bucket:

1. Each member is compared with its bucket's earliest member, which merges most duplicates.
2. Buckets contained in a single cluster are resolved. In the others, each member gets a lower bound
   on its distance to every other cluster, based on the weight of its shingles that none of them has.
   Members that are too distant, such as texts that share only a passage, are pruned. The rest are
   compared with their bucket's most central member.
3. After pruning again, cross-cluster pairs that satisfy the distance bound are filtered by shingle
   bitmaps, and all remaining pairs are verified. Neither bound produces false negatives.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    md5,
    min_by,
    monotonically_increasing_id,
    sequence,
    sha1,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    zip_with,
)

from orderloom.algorithms.components import connected_components
from orderloom.algorithms.skew import salted_join
from orderloom.functions.rows import alias_columns
from orderloom.llm.arrays import (
    as_lists,
    as_struct,
    lengths_to_offsets,
    mix64,
    parent_indices,
)
from orderloom.llm.batches import apply_text_kernel, iter_chunks
from orderloom.llm.documents import (
    doc_key,
    corpus_sort_key,
    deduplicate_by_key,
    text_or_empty,
)
from orderloom.llm.probminhash import (
    Shingles,
    compute_bitmaps,
    probability_jaccard,
    compute_signatures,
)
from orderloom.llm.staging import Stage, scratch, stored

# Tolerance for floating-point error in weight sums, so pairs exactly at the threshold still match.
_ROUNDING = 1e-9
_DISTANCE_LEVELS = 8
# A pair carries two full texts, so it costs as much as many ordinary rows.
_PAIR_COST = 16

# Number of bits in each text's shingle bitmap.
_SKETCH_BITS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    With the defaults, a pair exactly at the threshold shares no bucket in 6 out of 100,000 cases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.bands, self.band_registers
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the counts must be positive"
            )

    @property
    def slack(self) -> float:
        """Upper bound on the sum of the distances of two linked nodes."""
        return 1 / self.threshold - 1 + _ROUNDING

    def shingles(self, texts: pa.Array) -> Shingles:
        return Shingles.of(texts, self.shingle_words)

    def bags(self, texts: pa.Array) -> pa.Array:
        offsets, hashes, weights = self.shingles(texts)
        return as_lists(
            as_struct(shingle=hashes.view(np.int64), weight=weights), offsets
        )

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys, one per band, or an empty list if it has no words."""
        shingles = self.shingles(texts)
        num_bands = self.bands
        band_size = self.band_registers
        has_words = np.diff(shingles.bounds) > 0
        signatures = compute_signatures(shingles, num_bands * band_size)[
            has_words
        ].reshape(-1, num_bands, band_size)
        keys = np.arange(num_bands, dtype=np.uint64)
        for register in range(band_size):
            keys = mix64(keys + signatures[:, :, register])
        return as_lists(
            keys.ravel().view(np.int64), lengths_to_offsets(has_words * num_bands)
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        shingles = self.shingles(texts)
        offsets = np.arange(len(texts) + 1) * _SKETCH_BITS // 64
        return as_struct(
            bitmap=as_lists(compute_bitmaps(shingles, _SKETCH_BITS).ravel(), offsets),
            weight=np.bincount(
                parent_indices(np.diff(shingles.bounds)), shingles.weights, len(texts)
            ),
        )

    def may_link(self, left: Column, right: Column) -> Column:
        """Check whether two texts could meet the similarity threshold, given their `sketches`."""

        def min_distance(sketch: Column, other: Column) -> Column:
            bitmap_diff = zip_with(
                sketch.bitmap, other.bitmap, lambda a, b: a.bitwiseOR(b).bitwiseXOR(b)
            )
            num_unshared = aggregate(
                bitmap_diff, lit(0), lambda acc, bits: acc + bit_count(bits)
            )
            return try_divide(sketch.weight, sketch.weight - num_unshared) - 1

        return min_distance(left, right) + min_distance(right, left) <= self.slack

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        """Keep rows whose `text` and `other` meet the similarity threshold, dropping both columns."""
        for batch in batches:
            sizes = pc.binary_length(batch["text"]), pc.binary_length(batch["other"])
            for chunk in iter_chunks(
                pc.if_else(pc.greater(*sizes), batch["text"], batch["other"])
            ):
                rows = batch[chunk]
                sides = self.shingles(rows["text"]), self.shingles(rows["other"])
                pairs = (
                    [side.texts(i, i + 1) for side in sides] for i in range(len(rows))
                )
                scores = (
                    np.array([probability_jaccard(*pair) for pair in pairs]) + _ROUNDING
                )
                yield rows.drop_columns(["text", "other"]).filter(
                    scores >= self.threshold
                )


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning doc_id, class_id, class_size (in rows) and kept.

    Each cluster is identified by its smallest doc_id (nulls last), and `kept` flags that document
    as its representative. Identical texts, including blank ones, always share a cluster. A null
    text is never a duplicate of another document.
    """
    return _cluster_documents(docs, similarity).select(
        "doc.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row of `docs` per cluster, even if the representative row is duplicated."""
    representatives = (
        _cluster_documents(docs, similarity).filter("kept").select("doc").distinct()
    )
    return (
        deduplicate_by_key(docs, doc_key())
        .join(representatives, "doc", "left_semi")
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    content_hash = unhex(coalesce(sha1("text"), md5(to_json(doc_key()))))
    buckets = apply_text_kernel(similarity.buckets, text_or_empty(), "array<long>")
    node_aggs = alias_columns(
        first=F.min(corpus_sort_key()), copies=count("*"), buckets=first("buckets")
    )
    with scratch(docs.sparkSession) as stage:
        hashed_docs = stage(
            docs.select(
                doc_key(), *alias_columns(content=content_hash, buckets=buckets)
            )
        )
        nodes = hashed_docs.groupBy("content").agg(*node_aggs)
        nodes = stage(nodes.withColumn("node", monotonically_increasing_id()))

        members = stage(_shared_buckets(nodes, stage))
        candidates = nodes.join(members.select("node").distinct(), "node").select(
            "first.doc", "node"
        )
        texts = docs.select(doc_key(), make_valid_utf8("text").alias("text")).join(
            candidates, "doc"
        )
        texts = stage(texts.dropDuplicates(["doc"]).select("node", "text"))
        components = _ComponentLinker(texts, similarity, stage).components_of(members)

        component = coalesce("component", "node").alias("component")
        labelled = nodes.join(components, "node", "left")
        labelled = stage(labelled.select("content", "first", "copies", component))
        cluster_aggs = alias_columns(
            keeper=F.min("first")["doc"], class_size=F.sum("copies")
        )
        clusters = labelled.groupBy("component").agg(*cluster_aggs)
        content_clusters = salted_join(
            labelled.select("content", "component"), clusters, ["component"]
        )
        output_cols = alias_columns(
            class_id=col("keeper.doc_id"), kept=col("doc") == col("keeper")
        )
        clustered_docs = salted_join(
            hashed_docs.select("doc", "content"), content_clusters, ["content"]
        )
        return stored(clustered_docs.select("doc", "class_size", *output_cols))


def _shared_buckets(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return bucket, node and `partner` (the earliest node) for buckets with multiple nodes."""
    sort_key = coalesce("first.doc.doc_id", lit((1 << 63) - 1))
    members = nodes.select(
        "node", *alias_columns(age=sort_key, bucket=explode("buckets"))
    )
    pivots = members.groupBy("bucket").agg(
        *alias_columns(partner=min_by("node", "age"), n=count("*"))
    )
    shared_buckets = stage(pivots.filter("n > 1").drop("n"))
    return salted_join(members.drop("age"), shared_buckets, ["bucket"])


class _ComponentLinker:
    """Assigns a `component` to each text `node` using the three steps in the module docstring."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, stage: Stage
    ) -> None:
        self._texts = texts
        self._similarity = similarity
        self._stage = stage
        self._components = texts.select("node", col("node").alias("component"))

    def components_of(self, members: DataFrame) -> DataFrame:
        self._link(members.filter("node != partner"))
        if not (members := self._still_open(members)).isEmpty():
            self._link(members.filter("component != central"))
            if not (members := self._still_open(members)).isEmpty():
                self._link(self._likely_pairs(members.drop("partner")))
        return self._components

    def _link(self, pairs: DataFrame) -> None:
        """Verify each (`node`, `partner`) pair and merge the components of those that match."""
        pairs = self._stage(pairs.select("node", "partner").distinct())
        texts = self._texts.join(self._components, "node")
        partner_texts = texts.select("node", "text", "component").toDF(
            "partner", "other", "opposite"
        )
        text_pairs = salted_join(pairs, texts, ["node"], row_cost=_PAIR_COST)
        text_pairs = salted_join(
            text_pairs, partner_texts, ["partner"], keys_like=pairs, row_cost=_PAIR_COST
        )
        endpoints = alias_columns(
            low=least("component", "opposite"), high=greatest("component", "opposite")
        )
        edges = text_pairs.select("text", "other", *endpoints).mapInArrow(
            self._similarity.verify, "low long, high long"
        )
        merged = connected_components(self._stage(edges.distinct())).toDF(
            "component", "merged"
        )
        relabelled = salted_join(self._components, merged, ["component"], "left")
        component = coalesce("merged", "component").alias("component")
        self._components = self._stage(relabelled.select("node", component))

    def _still_open(self, members: DataFrame) -> DataFrame:
        """Return the members that could still be linked to another component in their bucket.

        Each row has the bucket's most central node as `partner` and its component as `central`.
        """
        max_distance = self._similarity.slack
        distance = col("distance")
        spans_components = (F.min("component") < F.max("component")).alias("mixed")
        members = self._stage(
            members.select("bucket", "node").join(self._components, "node")
        )
        unresolved_buckets = (
            members.groupBy("bucket").agg(spans_components).filter("mixed")
        )
        active_nodes = (
            salted_join(members, unresolved_buckets, ["bucket"], "left_semi")
            .drop("bucket")
            .distinct()
        )
        candidates = self._stage(
            members.join(self._distances(active_nodes), "node").filter(
                distance <= max_distance
            )
        )

        centre = F.min(struct(distance, "node", "component")).alias("centre")
        centres = (
            candidates.groupBy("bucket").agg(spans_components, centre).filter("mixed")
        )
        return self._stage(
            salted_join(candidates, centres, ["bucket"])
            .filter(distance + col("centre.distance") <= max_distance)
            .selectExpr(
                *candidates.columns,
                "centre.node as partner",
                "centre.component as central",
            )
        )

    def _distances(self, nodes: DataFrame) -> DataFrame:
        """Compute each node's distance: the ratio of its unshared to its shared shingle weight.

        A shingle is shared if it also occurs in another component. Two nodes in different
        components with distances a and b have a similarity of at most 1 / (1 + a + b). The distance
        is null for a node with no shared shingles.
        """
        bag_schema = "array<struct<shingle:long,weight:double>>"
        bag = apply_text_kernel(self._similarity.bags, col("text"), bag_schema)
        bags = self._stage(
            self._texts.join(nodes, "node").withColumn("bag", bag).drop("text")
        )
        shingles = bags.select("node", "component", inline("bag"))
        is_shared = (F.min("component") < F.max("component")).alias("shared")
        shared_shingles = shingles.groupBy("shingle").agg(is_shared).filter("shared")
        flagged_shingles = salted_join(
            shingles.drop("component"), shared_shingles, ["shingle"], "left"
        )
        distance = F.sum("weight") / F.sum(when(col("shared"), col("weight"))) - 1
        return flagged_shingles.groupBy("node").agg(F.abs(distance).alias("distance"))

    def _likely_pairs(self, members: DataFrame) -> DataFrame:
        """Return each bucket's cross-component pairs that pass the distance and sketch filters."""
        similarity = self._similarity
        nodes = members.select("node").distinct()
        sketch_schema = "bitmap array<long>, weight double"
        sketch = apply_text_kernel(
            similarity.sketches, col("text"), sketch_schema
        ).alias("sketch")
        sketches = self._texts.join(nodes, "node").select("node", sketch)
        members = self._stage(members.join(self._stage(sketches), "node"))

        level = floor(col("distance") / similarity.slack * _DISTANCE_LEVELS)
        candidates = members.select(
            "bucket", *alias_columns(level=level, other=struct("*"))
        )
        # Every cross-component pair has a member outside the central component. Including the
        # distance level in the join key avoids generating pairs of distant members.
        compatible_levels = explode(sequence(lit(0), _DISTANCE_LEVELS - level))
        non_central = members.filter("component != central").withColumn(
            "level", compatible_levels
        )
        return (
            salted_join(non_central, candidates, ["bucket", "level"])
            .filter("other.component = central or other.component < component")
            .filter(col("distance") + col("other.distance") <= similarity.slack)
            .filter(similarity.may_link(col("sketch"), col("other.sketch")))
            .selectExpr("node", "other.node as partner")
        )
