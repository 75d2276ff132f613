"""User-level sampling that preserves each sampled user's full event history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 20220401

# Number of bits a double can represent exactly.
_HASH_BITS = 53


def sample_users(
    events: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all events, unchanged, for approximately ``fraction`` of the users.

    Users are selected by a hash of their ID and the seed. This needs no shuffle, keeps membership
    stable as new data arrives, and makes a smaller sample a subset of a larger one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    user_id = F.col("actor.id")
    user_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), user_id), 64 - _HASH_BITS
    )
    return events.filter(
        user_id.isNotNull() & (user_hash < int(fraction * 2**_HASH_BITS))
    )
