"""City lookups and size-checked broadcasts.

Readings refer to cities by ``city_id``. Where raw readings meet the
dimension, a dimension within a counted row limit is broadcast and the
readings never move; a larger one is joined with a salted shuffle join
that spreads the few hot cities (one city may hold a large share of all
readings) over many tasks. Aggregating reports join per-city partials
instead, which are already collapsed for hot cities.

``bounded_broadcast`` is used where a side is small only because of the
data (a filtered dimension, per-bucket extremes): it materialises that side
once in the checkpoint folder, counts it, and broadcasts it only when the
count is within a limit. Beyond the limit the caller's join stays a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.session import checkpoint_root

CITY_COLUMNS = ["name", "latitude", "longitude", "country"]

# Rows a side may hold and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


# Most city ids a lookup hands to the scan as a pushed IN filter.
PUSHED_ID_LIMIT = 1000

# Share of all rows above which one key counts as hot in a salted join.
HOT_KEY_SHARE = 0.01


def with_cities(readings: DataFrame, cities: DataFrame, how: str = "inner",
                columns: list[str] | None = None,
                max_broadcast_rows: int = BROADCAST_ROW_LIMIT, salt_buckets: int = 32) -> DataFrame:
    """Add city attributes to every reading; ``how`` is ``inner`` or ``left``.

    A dimension of at most ``max_broadcast_rows`` rows (counted first) is
    broadcast and the readings never move. A larger one is joined with
    ``salted_join``, so a city holding a large share of all readings is
    spread over ``salt_buckets`` tasks instead of one.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    cols = columns or CITY_COLUMNS
    dim = cities.select("city_id", *cols)
    if dim.count() <= max_broadcast_rows:
        return readings.join(F.broadcast(dim), "city_id", how)
    return salted_join(readings, dim, "city_id", how, salt_buckets)


def _key_list(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(facts: DataFrame, key: str | list[str], hot_share: float = HOT_KEY_SHARE,
             sample_fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keys holding more than ``hot_share`` of the rows, estimated from a sample.

    The sample only chooses which keys to spread; it never removes rows
    from any result. At most ``1 / hot_share`` keys qualify.
    """
    keys = _key_list(key)
    sample = facts.select(*keys) if sample_fraction >= 1.0 else \
        facts.select(*keys).sample(fraction=sample_fraction, seed=seed)
    total = sample.count()
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > F.lit(hot_share * total)).select(*keys)


def salted_join(facts: DataFrame, dim: DataFrame, key: str | list[str], how: str = "inner",
                buckets: int = 32, hot_share: float = HOT_KEY_SHARE,
                sample_fraction: float = 0.01) -> DataFrame:
    """Shuffle join that splits hot keys of ``facts`` over ``buckets`` salts.

    Fact rows of a hot key get a salt from their position in the input
    (stable under task retries), so even exact copies of one reading spread
    out; the dimension rows of hot keys are repeated once per salt. Other
    keys keep salt 0 and move as usual.
    """
    keys = _key_list(key)
    hot = hot_keys(facts, keys, hot_share, sample_fraction).withColumn("_hot", F.lit(True))
    hot = bounded_broadcast(hot, max_rows=int(1 / hot_share) + 1)
    salt = F.when(F.col("_hot"), F.pmod(F.monotonically_increasing_id(), F.lit(buckets))) \
            .otherwise(F.lit(0))
    salted_facts = facts.join(hot, keys, "left").withColumn("_salt", salt).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = (dim.join(hot, keys, "left")
                  .withColumn("_salt", F.explode(copies)).drop("_hot"))
    return salted_facts.join(salted_dim, [*keys, "_salt"], how).drop("_salt")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise ``df``; return it broadcast-hinted only if it is small.

    The lineage is cut with a reliable checkpoint (it survives the loss of
    an executor), so the count and the join read the same stored rows.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    rows = stored.count()
    return F.broadcast(stored) if rows <= max_rows else stored


def lookup_join(facts: DataFrame, side: DataFrame, key: str | list[str], how: str = "inner",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``facts`` to a side table that is usually small.

    The side is stored once and counted: within ``max_rows`` it is
    broadcast; beyond, the join is salted so hot keys still spread out.
    """
    checkpoint_root(side.sparkSession)
    stored = side.checkpoint(eager=True)
    if stored.count() <= max_rows:
        return facts.join(F.broadcast(stored), key, how)
    return salted_join(facts, stored, key, how)


def chosen_cities_join(facts: DataFrame, chosen: DataFrame, how: str = "inner") -> DataFrame:
    """Join readings to a usually tiny set of chosen cities.

    ``chosen`` (``city_id`` plus attributes) is stored once. When it holds
    at most ``PUSHED_ID_LIMIT`` rows (read in one bounded collect), its ids
    go to the Parquet reader as a pushed ``IN`` filter, so row groups of
    other cities are skipped, and the rows are broadcast. A larger set
    takes the general lookup join.
    """
    checkpoint_root(chosen.sparkSession)
    stored = chosen.checkpoint(eager=True)
    few = stored.select("city_id").limit(PUSHED_ID_LIMIT + 1).collect()
    if len(few) > PUSHED_ID_LIMIT:
        return lookup_join(facts, stored, "city_id", how)
    ids = sorted({r.city_id for r in few if r.city_id is not None})
    return facts.where(F.col("city_id").isin(ids)).join(F.broadcast(stored), "city_id", how)
