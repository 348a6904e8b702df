"""Mixing sources to target weights, in blocks of a fixed number of words.

1. The words of each source are laid end to end and cut into blocks.
2. For every output shard, the number of blocks from each source is drawn. The draw is multinomial,
   conditioned on each source's total, so that shards vary while the whole mix meets its targets.
3. A source's slots are numbered across the shards and mapped to blocks by a pseudorandom
   permutation, a new one for every pass over the source. No block comes twice in one pass.
4. Slots and blocks are joined by source and index.

Only built-in functions are used, and texts are not moved until `mixed_documents` asks for them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from orderloom.algorithms.running import (
    preceding_agg,
    group_agg,
    add_running_aggregates,
)
from orderloom.algorithms.skew import broadcast_or_salted_join
from orderloom.functions.rows import bind, alias_columns
from orderloom.llm.documents import (
    SPACE,
    WORD,
    doc_key,
    deduplicate_by_key,
    text_or_empty,
)
from orderloom.llm.packing import num_blocks, split_into_blocks, int_div
from orderloom.llm.permutations import swap_or_not
from orderloom.llm.staging import shuffle_partitions
from orderloom.session import checkpoint

_TICKETS_PER_ROW = 1024


@dataclass(frozen=True)
class MixPolicy:
    """The mix has `budget` times the words of the corpus, and no source over `max_passes` times."""

    budget: float = 1.0
    max_passes: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_passes, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and the counts must be positive"
            )


class Mix(NamedTuple):
    """The `documents` with their sizes and targets, and the `segments` of them that fill the slots.

    A segment is `n_words` words of a document from its word `start` on, which stand at `position`
    in the block of `slot` in `shard`. A block is short only where a pass over its source ends.
    """

    documents: DataFrame
    segments: DataFrame


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A weight for each source: those of `cycle` in turn, by code point and with null last."""
    sources = checkpoint(docs.select(_source_key()).distinct())
    ranked = add_running_aggregates(
        sources, [], ["origin"], rank=preceding_agg(F.sum, lit(1))
    )
    turn = (_or_zero("rank") % len(cycle)).cast("int")
    weight = lit([float(each) for each in cycle])[turn]
    return ranked.select("origin.source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, policy: MixPolicy = MixPolicy()
) -> Mix:
    """Mix `docs` by the `weights` (source, weight); each source gives its target to the word.

    Null is a source like any other. Nothing is taken from a source without a positive weight or
    from a text without words. Repeated rows are separate documents. The result depends only on
    the rows and the policy, not on how the rows are partitioned.
    """
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    numbered = alias_columns(size=size, row_id=monotonically_increasing_id())
    sized = checkpoint(docs.select(doc_key(), _source_key(), *numbered))
    sources = checkpoint(_compute_source_targets(sized, weights, policy))

    order = [xxhash64(lit(policy.seed), "doc"), "doc", "row_id"]
    packed = add_running_aggregates(
        sized.filter("size > 0"), ["origin"], order, offset=preceding_agg(F.sum, "size")
    )
    slots = _fill_slots(_sample_block_counts(sources, policy), policy)
    words = least("length", col("filled") - col("position")).alias("n_words")
    segments = (
        split_into_blocks(packed, _or_zero("offset"), policy.block_words)
        .join(slots, ["origin", "block"])
        .filter("position < filled")
        .select(
            "shard",
            "slot",
            "position",
            "origin",
            "pass",
            "row_id",
            "doc",
            "start",
            words,
        )
    )
    return Mix(broadcast_or_salted_join(sized, sources, ["origin"]), segments)


def count_sampled_words(mix: Mix) -> DataFrame:
    """doc_id, size, source_size, target, taken (words in the mix, repeats counted) and source."""
    taken = mix.segments.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return (
        mix.documents.join(taken, "row_id", "left")
        .withColumn("taken", _or_zero("taken"))
        .select("doc.doc_id", "size", "source_size", "target", "taken", "origin.source")
    )


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The rows of `docs`, once for every pass of the mix that takes words from them.

    Where a pass takes only a part, the text is cut down to that part and `n_chars` follows it.
    """
    spans = sort_array(collect_list(struct("start", "n_words")))
    takes = (
        mix.segments.groupBy("row_id", "pass")
        .agg(*alias_columns(spans=spans, taken=F.sum("n_words")))
        .join(mix.documents, "row_id")
        .select("doc", "origin", expr("if(taken < size, spans, null) as cut"))
    )

    def excerpt(words: Column) -> Column:
        parts = transform(
            "cut", lambda span: F.slice(words, span["start"] + 1, span["n_words"])
        )
        return array_join(flatten(parts), "")

    text = bind(regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0), excerpt)
    shortened = col("row").withField("text", col("excerpt"))
    if "n_chars" in docs.columns:
        length = F.length("excerpt").cast(docs.schema["n_chars"].dataType)
        shortened = shortened.withField("n_chars", length)
    is_cut = col("cut").isNotNull()
    return (
        deduplicate_by_key(docs, doc_key(), _source_key())
        .join(takes, ["doc", "origin"])
        .withColumn("excerpt", when(is_cut, text))
        .select(inline(array(when(is_cut, shortened).otherwise(col("row")))))
    )


def _source_key() -> Column:
    """The source as a value that joins when it is null, and then sorts last."""
    source = col("source").cast("string")
    return struct(*alias_columns(unknown=source.isNull(), source=source)).alias(
        "origin"
    )


def _or_zero(name: str) -> Column:
    return coalesce(name, lit(0))


def _compute_source_targets(
    sized: DataFrame, weights: DataFrame, policy: MixPolicy
) -> DataFrame:
    """Each origin's source_size and target: its share by weight, with any excess shared again.

    Sources reach their cap in the order of cap per weight. Supposing that all before one source
    are capped gives a number of words per weight for the rest; the largest such number is right.
    """
    positive = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sizes = sized.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = checkpoint(sizes.join(positive, "origin", "left"))
    cap = col("source_size") * policy.max_passes
    weight = col("weight").cast("double")
    summed = add_running_aggregates(
        sources,
        [],
        [coalesce(cap / weight, lit(0.0)), "origin"],
        words=group_agg(F.sum, "source_size"),
        all_weight=group_agg(F.sum, weight),
        capped_words=preceding_agg(F.sum, when(weight.isNotNull(), cap)),
        capped_weight=preceding_agg(F.sum, weight),
    )
    left = policy.budget * col("words") - _or_zero("capped_words")
    per_weight = try_divide(left, col("all_weight") - _or_zero("capped_weight"))
    level = summed.filter(weight.isNotNull()).agg(F.max(per_weight)).first()[0] or 0.0
    target = least(cap.cast("double"), level * coalesce(weight, lit(0.0)))
    return sources.select("origin", "source_size", target.alias("target"))


def _sample_block_counts(sources: DataFrame, policy: MixPolicy) -> DataFrame:
    """How many `blocks` each `shard` gets from each source.

    A source puts one ticket into an urn for every block that it owes, and each shard draws its
    tickets from the urn. A permutation of the tickets does that for all shards side by side.
    """
    quota = F.round("target").cast("long")
    size = col("source_size")
    whole_passes = int_div(quota, size) * num_blocks(size, policy.block_words)
    tickets = whole_passes + num_blocks(quota % size, policy.block_words)
    owing = sources.filter(quota > 0).select(
        "origin", size, *alias_columns(quota=quota, tickets=tickets)
    )
    urn = add_running_aggregates(
        owing,
        [],
        ["origin"],
        earlier=preceding_agg(F.sum, "tickets"),
        urn=group_agg(F.sum, "tickets"),
    )
    first = _or_zero("earlier")
    last = _or_zero("earlier") + col("tickets") - 1
    bundle = sequence("bundle", least(col("bundle") + _TICKETS_PER_ROW - 1, last))
    drawn_as = swap_or_not(col("ticket"), col("urn"), lit(policy.seed))
    shard = int_div(drawn_as, lit(policy.shard_blocks)).alias("shard")
    return checkpoint(
        urn.withColumn("bundle", explode(sequence(first, last, lit(_TICKETS_PER_ROW))))
        .repartition(shuffle_partitions(sources.sparkSession), "bundle")
        .withColumn("ticket", explode(bundle))
        .groupBy(shard, "origin", "source_size", "quota", "urn")
        .agg(count("*").alias("blocks"))
    )


def _fill_slots(counts: DataFrame, policy: MixPolicy) -> DataFrame:
    """For each slot of each shard: its source, pass and block, and how far that is `filled`."""
    length = policy.block_words
    size = col("source_size")
    seed = lit(policy.seed)
    in_shard = Window.partitionBy("shard").orderBy("origin")
    placed = (
        add_running_aggregates(
            counts, ["origin"], ["shard"], drawn=preceding_agg(F.sum, "blocks")
        )
        .withColumn("first_slot", F.sum("blocks").over(in_shard) - col("blocks"))
        .repartition(shuffle_partitions(counts.sparkSession), "shard", "origin")
        .withColumn("turn", explode(sequence(lit(0), col("blocks") - 1)))
    )
    draw = _or_zero("drawn") + col("turn")
    per_pass = num_blocks(size, length)
    in_pass = int_div(draw, per_pass)
    left_in_urn = col("urn") - col("shard") * policy.shard_blocks
    numbered = placed.withColumns(
        {
            "pass": in_pass,
            "index": draw % per_pass,
            "full_blocks": int_div(size, lit(length)),
            "pass_key": xxhash64(seed, "origin", in_pass),
            "shard_key": xxhash64(seed, "shard"),
            "shard_size": least(left_in_urn, lit(policy.shard_blocks)),
        }
    )
    index = col("index")
    full_blocks = col("full_blocks")
    # The short block at a source's end stays last, so the words before any draw are known.
    permuted = swap_or_not(index, full_blocks, col("pass_key"))
    owed = col("quota") - col("pass") * size - index * length
    in_turn = col("first_slot") + col("turn")
    filling = alias_columns(
        slot=swap_or_not(in_turn, col("shard_size"), col("shard_key")),
        block=when(index < full_blocks, permuted).otherwise(index),
        filled=least(owed, lit(length)),
    )
    return numbered.select("shard", "origin", "pass", inline(array(struct(*filling))))
