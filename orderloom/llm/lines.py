"""Line-level near-deduplication using an exact set-similarity join.

Each line is represented as its set of words, ordered by ascending frequency. Two similar lines must
share a token in their short prefixes (prefix filtering; Xiao et al., 2008), so only prefix tokens
are used as join keys. Length, positional and bitmap filters (Sandes et al., 2020) prune most
candidate pairs, and the Jaccard similarity of the rest is verified by intersecting their word sets.
Signatures, filters and joins use built-in Spark functions; `line_arrays` can compute the signatures
with NumPy instead.

One earlier match is enough to remove a line, which avoids all-pairs comparisons within groups of
similar lines. Exact duplicates are removed first. Semi joins, which stop at the first match, then
discard postings with no candidates. Each line is compared with the earliest line in each of its
remaining posting lists. Only unmatched lines are retried, against a growing portion of each list,
until the lists are exhausted.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from orderloom.algorithms.running import preceding_agg, add_running_aggregates
from orderloom.algorithms.skew import (
    find_hot_groups,
    build_prefilter,
    salted_join,
    broadcast_or_salted_join,
    exclude_ids,
)
from orderloom.functions.rows import bind, alias_columns
from orderloom.llm import line_arrays, line_signatures
from orderloom.llm.documents import doc_key, text_or_empty
from orderloom.llm.line_signatures import (
    LineSimilarity,
    build_postings,
    count_shared_words,
)
from orderloom.llm.staging import Stage, scratch, stored
from orderloom.session import checkpoint

_HOLDERS_GROWTH = 32

# A token that spans at least this many work slices is too large for a single task.
_HOT_TOKEN_MIN_SLICES = 8
_LINES_PER_SAMPLE = 64


def remove_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove lines that are similar to an earlier line.

    Returns doc_id, n_lines, the `removed` lines (line_no, match_doc_id, match_line_no) and the
    remaining text. A null text counts as one blank line and is returned as an empty string.
    """
    removed_line = struct("line_no", "match_doc_id", "match_line_no")
    removed = sort_array(collect_set(removed_line)).alias("removed")
    removed_by_doc = find_similar_lines(docs, similarity).groupBy("doc").agg(removed)

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed.line_no"
        )
        text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
        return struct(*alias_columns(n_lines=size(lines).cast("long"), text=text))

    return (
        docs.select(doc_key(), text_or_empty())
        .join(removed_by_doc.hint("shuffle_hash"), "doc", "left")
        .withColumn("removed", coalesce("removed", array()))
        .select(
            "doc.doc_id",
            "removed",
            bind(split("text", "\n"), rebuild_text).alias("left"),
        )
        .select("doc_id", "left.n_lines", "removed", "left.text")
    )


def find_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return doc, line_no, match_doc_id and match_line_no for each line similar to an earlier one.

    Lines are split on line feeds and ordered by doc_id (nulls last), then by zero-based line number.
    Matching runs against the original input, so a matched line may itself be removed. Blank lines
    never match. Duplicate rows count as the same document rather than a later one, and may produce
    duplicate output rows.
    """
    texts = docs.select(doc_key(), text_or_empty())
    backend = line_signatures if similarity.native else line_arrays
    signatures = checkpoint(backend.signed_lines(texts, similarity))
    with scratch(docs.sparkSession) as stage:
        duplicates = stage(_find_exact_duplicates(signatures))
        postings = _find_candidate_postings(
            exclude_ids(signatures, duplicates.select("line")), similarity, stage
        )

        # Assign new ids to the few remaining candidates so that id order matches line order.
        candidates = build_prefilter(postings.select("line"), exact=True)(
            signatures.select("line", "place")
        )
        sorted_candidates = checkpoint(candidates).orderBy("place")
        candidates = checkpoint(
            sorted_candidates.withColumn("id", monotonically_increasing_id())
        )
        postings = broadcast_or_salted_join(
            postings, candidates.drop("place"), ["line"]
        )
        postings = postings.drop("line").withColumnRenamed("id", "line")
        near_duplicates = _find_earlier_matches(
            postings, checkpoint(_fetch_line_text(candidates, texts)), similarity
        )

        matches = (
            duplicates.filter("place != match")
            .drop("line")
            .unionByName(near_duplicates)
        )
        match_cols = alias_columns(
            match_doc_id=col("match.doc.doc_id"), match_line_no=col("match.line_no")
        )
        return stored(matches.select("place.doc", "place.line_no", *match_cols))


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return line and place for each exact duplicate, with its first occurrence's place as `match`."""
    lines = signatures.select("line", "place", "high", "low")
    hash_cols = ["high", "low"]
    duplicate_hashes = lines.groupBy("high").count().filter("count > 1").select("high")
    lines = checkpoint(build_prefilter(duplicate_hashes)(lines))
    first_occurrences = lines.groupBy(hash_cols).agg(
        F.min(struct("place", "line")).alias("first")
    )
    duplicates = salted_join(lines, first_occurrences, hash_cols).filter(
        "line != first.line"
    )
    return duplicates.select("line", "place", col("first.place").alias("match"))


def _find_candidate_postings(
    lines: DataFrame, similarity: LineSimilarity, stage: Stage
) -> DataFrame:
    """Return prefix postings that pass the filters against another line, possibly with duplicates.

    In a similar pair, the shorter line has the shared token in the head of its prefix. All postings
    are therefore semi-joined against the head postings, and the heads against the matched tails.
    Postings of tokens that are hot among the heads skip filtering, as the next step splits them up.
    """
    postings = build_postings(lines)
    join_condition = similarity.may_match("x", "y")
    is_head = similarity.in_head(col("size"), col("behind"))

    def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
        # Few rows remain, so rebalance to avoid reading them back from many small files.
        matched = left.alias("x").join(right.alias("y"), join_condition, "left_semi")
        return stage(matched.hint("rebalance", col("line")))

    def semi_join_heads(batch: DataFrame) -> DataFrame:
        partitioned = batch.repartition("token")
        return semi_join(
            _filter_after_shuffle(partitioned, lit(True)),
            _filter_after_shuffle(partitioned, is_head),
        )

    sampled_postings = checkpoint(
        build_postings(lines.sample(1 / _LINES_PER_SAMPLE, seed=1))
    )
    hot_head_tokens = _frequent_tokens(sampled_postings.filter(is_head))
    token = col("token")
    hot_tail_tokens = _frequent_tokens(sampled_postings) - hot_head_tokens
    unskewed = postings.filter(~token.isin(hot_head_tokens | hot_tail_tokens))
    batches = (
        unskewed.filter(token % similarity.waves == i) for i in range(similarity.waves)
    )
    candidates = reduce(DataFrame.union, map(semi_join_heads, batches))
    if hot_tail_tokens:
        # Use a plain join for hot tail tokens so that Spark can split the skewed partitions.
        skewed = postings.filter(token.isin(hot_tail_tokens))
        candidates = candidates.union(semi_join(skewed, skewed.filter(is_head)))
    tails = candidates.filter(~is_head)
    heads = build_prefilter(tails.select("token"))(postings.filter(is_head))
    return candidates.union(semi_join(heads, tails)).union(
        stage(postings.filter(token.isin(hot_head_tokens)))
    )


def _filter_after_shuffle(df: DataFrame, condition: Column) -> DataFrame:
    """Filter `df` without predicate pushdown, so that both sides of a join can reuse its shuffle.

    Spark neither pushes down a filter that uses the partition id nor moves a join past one.
    """
    return df.filter(when(spark_partition_id() >= 0, condition))


def _frequent_tokens(sampled_postings: DataFrame) -> set[int]:
    hot_groups = find_hot_groups(
        sampled_postings, col("token"), row_cost=_LINES_PER_SAMPLE
    )
    return {
        token for token, num_slices in hot_groups if num_slices >= _HOT_TOKEN_MIN_SLICES
    }


def _fetch_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the id (as `line`), `place` and `text` of each candidate line."""
    line_refs = collect_list(struct(col("id").alias("line"), "place")).alias("wanted")
    refs_by_doc = candidates.groupBy("place.doc").agg(line_refs)

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("text", lines[ref["place"]["line_no"]])
        )

    candidate_docs = (
        build_prefilter(refs_by_doc.select("doc"))(texts)
        .join(refs_by_doc, "doc")
        .dropDuplicates(["doc"])
    )
    return candidate_docs.select(inline(bind(split("text", "\n"), attach_text)))


def _find_earlier_matches(
    postings: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the `place` of each line similar to an earlier one, with one such place as `match`."""
    ranked = add_running_aggregates(
        postings, ["token"], ["line"], rank=preceding_agg(F.sum, lit(1))
    )
    ranked = checkpoint(ranked.fillna(0, ["rank"]))
    rank = col("rank")
    join_condition = similarity.may_match("x", "y") & (col("y.line") < col("x.line"))
    pair_cols = alias_columns(
        line=col("x.line"),
        earlier=col("y.line"),
        needed=similarity.witnesses(least("x.size", "y.size")),
        overlap=similarity.overlap(col("x.size"), col("y.size")),
    )

    unmatched = ranked.filter(rank > 0)
    matches = []
    rank_limit = 1
    while True:
        candidates = (
            build_prefilter(unmatched.select("token"))(ranked) if matches else ranked
        )
        joined = unmatched.alias("x").join(
            candidates.filter(rank < rank_limit).alias("y"), join_condition
        )
        eligible_pairs = joined.groupBy(pair_cols).count().filter("count >= needed")
        pairs = checkpoint(eligible_pairs.select("line", "earlier", "overlap"))
        matches.append(checkpoint(_verify_pairs(pairs, texts, similarity)))
        # Stop retrying a line once it matches or has exhausted all earlier postings of its tokens.
        unmatched = exclude_ids(unmatched, matches[-1].select("line"))
        pending_lines = unmatched.filter(rank > rank_limit).select("line").distinct()
        unmatched = checkpoint(unmatched.join(pending_lines, "line", "left_semi"))
        rank_limit *= _HOLDERS_GROWTH
        if unmatched.isEmpty():
            return reduce(DataFrame.union, matches).drop("line")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    texts = build_prefilter(
        pairs.select(explode(array("line", "earlier")).alias("line"))
    )(texts)
    earlier_texts = texts.select("line", "place", "text").toDF(
        "earlier", "match", "other"
    )
    text_pairs = salted_join(
        pairs.join(texts, "line"), earlier_texts, ["earlier"], keys_like=pairs
    )
    verified = text_pairs.filter(
        count_shared_words(col("text"), col("other")) >= col("overlap")
    )
    return verified.groupBy("line", "place").agg(F.min("match").alias("match"))
