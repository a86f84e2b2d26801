"""Sharding by jump consistent hashing, using only built-in Spark SQL functions.

Each key seeds a pseudorandom generator that determines the shard counts at which the key jumps to the newest shard.
No lookup table is needed, and growing from n to n + 1 shards moves only the 1/(n + 1) of rows assigned to the new one
(Lamping and Veach, "A fast, minimal memory, consistent hash algorithm", 2014).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.operators.ranking import number_rows_per_key, with_duplicate_salt
from agrilake.operators.reuse import intermediate_tables

# The multiplier of the algorithm's 64-bit linear congruential generator, whose increment is 1.
_MULTIPLIER = 2862933555777941757
_LOW_BITS = 0xFFFFFFFF
# A key jumps about ln(n) times. Across all 2**64 keys, the expected number exceeding this limit is below 1e-30.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the 0-based shard of a 64-bit integer key, or null for a null key."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump(state: Column, _: Column) -> Column:
        seed = _next_seed(state["seed"])
        target = (state["target"] + 1) * (
            2.0**31 / (F.shiftrightunsigned(seed, 33) + 1)
        )
        next_state = build_struct(
            seed=seed, shard=state["target"], target=target.cast("bigint")
        )
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("bigint")
    initial_state = build_struct(seed=key.cast("bigint"), shard=zero, target=zero)
    final_state = F.aggregate(
        F.array_repeat(zero, min(num_shards, _MAX_JUMPS)), initial_state, jump
    )
    return F.when(key.isNotNull(), final_state["shard"].cast("int"))


def shard_of(key: Column, num_shards: int) -> Column:
    """Return the shard of any key, including null. Keys are hashed as strings, so widening an id column moves no rows."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous 0-based index within the shard in key order.

    Rows with equal keys get the same shard and adjacent slots, with null keys first. Existing `shard` and `slot` columns
    are replaced. Slots come from a range sort, so neither a shard nor a hot key has to fit in a single task.
    """
    keyed = df.select(
        *aliased_columns(
            key=F.col(key), shard=shard_of(F.col(key), num_shards), row=F.struct("*")
        )
    )
    with intermediate_tables(df.sparkSession, "shards") as materialize_temp:
        numbered = number_rows_per_key(
            with_duplicate_salt(materialize_temp(keyed), "copy"),
            ["shard"],
            ["key", "copy"],
            "slot",
        )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(
        *passthrough_cols, "shard", (F.col("slot") - 1).alias("slot")
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by shard to a new directory. Large shards are split across multiple tasks."""
    sharded = df.withColumn("shard", shard_of(F.col(key), num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _next_seed(seed: Column) -> Column:
    """Compute `seed * _MULTIPLIER + 1` modulo 2**64 from 32-bit halves, because ANSI mode raises on overflow."""
    factor_high, factor_low = divmod(_MULTIPLIER + 2**31, 2**32)
    factor_low -= 2**31
    high = F.shiftright(seed, 32)
    low = seed.bitwiseAND(_LOW_BITS)
    new_low = low * factor_low + 1
    new_high = F.shiftright(new_low, 32) + high * factor_low + low * factor_high
    return F.shiftleft(new_high, 32).bitwiseOR(new_low.bitwiseAND(_LOW_BITS))
