"""Sequence packing: splitting concatenated documents into fixed-length blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)


def int_div(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without the precision loss of converting to double."""
    return call_function("div", dividend, divisor)


def num_blocks(size: Column, block_size: int) -> Column:
    return int_div(size + (block_size - 1), lit(block_size))


def split_into_blocks(df: DataFrame, offset: Column, block_size: int) -> DataFrame:
    """Explode each row at `offset` into one segment per `block` it overlaps.

    Each row's `size` must be positive. A segment has a `start` within the input row, a `length`,
    and a `position` within the block.
    """
    end = offset + col("size")
    block_start = col("block") * block_size
    blocks = sequence(int_div(offset, lit(block_size)), num_blocks(end, block_size) - 1)
    segment_start = greatest(offset, block_start)
    return df.withColumn("block", explode(blocks)).withColumns(
        {
            "start": segment_start - offset,
            "length": least(end, block_start + block_size) - segment_start,
            "position": segment_start - block_start,
        }
    )
