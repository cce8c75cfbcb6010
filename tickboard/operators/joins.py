"""Join strategies that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tickboard.functions.clock import elapsed_ms
from tickboard.functions.rates import is_usable
from tickboard.operators.series import Series, max_before, min_before
from tickboard.session import reliable_checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 24
_HOT_KEY_FRACTION = 0.01
_SALTS_PER_CORE = 8

# Each Bloom filter page is one row holding this many 64-bit words, which gives 16 bits per key.
_WORDS_PER_PAGE = 32
_KEYS_PER_PAGE = 128
_PAGE_BYTES = 8 * _WORDS_PER_PAGE + 2 * _BYTES_PER_FIELD


def _is_broadcastable(lookup: DataFrame) -> bool:
    string_sizes = [F.octet_length(name) for name in _string_fields(lookup.schema)]
    row_bytes = sum(
        map(F.zeroifnull, string_sizes), F.lit(_BYTES_PER_FIELD * len(lookup.columns))
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _string_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _string_fields(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, StringType):
            yield prefix + field.name


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``lookup`` fits. A larger one is shuffled."""
    return F.broadcast(lookup) if _is_broadcastable(lookup) else lookup


def lookup_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have one row per key and be cheap to recompute.

    The lookup's size is estimated first. Up to ``BROADCAST_BYTES`` it is broadcast, which avoids
    shuffling ``rows``. Larger lookups fall back to :func:`salted_join`.
    """
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(rows, lookup, join_keys, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner shuffle join, salting each hot key in ``rows`` across all cores.

    Hot keys are detected with a heavy-hitter sketch, and only their lookup rows are replicated.
    Milder skew is left to Spark's adaptive query execution.
    """
    key_hash = F.xxhash64(*join_keys)
    hot_hashes = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_salts = F.when(key_hash.isin(hot_hashes), _SALTS_PER_CORE * n_cores).otherwise(1)
    salted_rows = rows.withColumn(
        "_salt", F.zeroifnull(F.pmod(F.hash(*rows.columns), n_salts))
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def sparse_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a ``left``, ``left_semi`` or ``left_anti`` join where most ``rows`` have no match.

    A small ``lookup`` is broadcast. For a larger one, a Bloom filter of at most ``BROADCAST_BYTES``
    is broadcast instead, and only the rows that pass it are shuffled. Those are joined exactly, so
    false positives cost time but do not affect the result. Both sides must be cheap to recompute,
    and their ``key`` columns must have the same type.
    """
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    n_pages = max(
        1, min(lookup.count() // _KEYS_PER_PAGE, BROADCAST_BYTES // _PAGE_BYTES)
    )
    page_idx, word_idx, bitmask = _bloom_filter_position(key, n_pages)
    # Shuffle the keys rather than each task's sparse partial pages, which are far larger.
    lookup_keys = lookup.select(key).repartition(page_idx)
    positions = lookup_keys.select(
        page_idx.alias("_page"), word_idx.alias("word"), bitmask.alias("bits")
    )
    word_aggs = [
        F.expr(f"bit_or(if(word = {i}, bits, 0))") for i in range(_WORDS_PER_PAGE)
    ]
    bloom_filter = reliable_checkpoint(
        positions.groupBy("_page").agg(F.array(*word_aggs).alias("_words"))
    )

    probed = rows.withColumn("_page", page_idx).join(
        F.broadcast(bloom_filter), "_page", "left"
    )
    might_match = F.get("_words", word_idx).bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined = probed.filter(might_match).select(*rows.columns).join(lookup, key, how)
    if how == "left_semi":
        return joined
    return joined.unionByName(
        probed.filter(~might_match).select(*rows.columns), allowMissingColumns=True
    )


def _bloom_filter_position(key: str, n_pages: int) -> tuple[Column, Column, Column]:
    """Return a key's page index, word index within the page, and three-bit mask for that word."""

    def hash_bucket(seed: int, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n_buckets)).cast("int")

    def bitmask(seed: int) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), hash_bucket(seed, 64)
        )

    return (
        hash_bucket(0, n_pages),
        hash_bucket(1, _WORDS_PER_PAGE),
        bitmask(2).bitwiseOR(bitmask(3)).bitwiseOR(bitmask(4)),
    )


def asof_join(
    requests: DataFrame,
    ticks: DataFrame,
    id_column: str,
    time_column: str,
    tolerance_ms: int | None = None,
    forward: bool = False,
) -> DataFrame:
    """As-of join each request to the nearest usable tick for its ``currency_pair``.

    Matches the latest tick at or before the request or, with ``forward``, the earliest at or after
    it. Adds the tick's ``event_time``, ``event_id`` and ``rate``, and the time difference as
    ``distance_ms``. All four are null if there is no match within ``tolerance_ms``.

    Requests and ticks are unioned into one sorted series, so the cost is that of the sort, however
    many ticks fall within the tolerance. Request ids and tick ids must each be unique.
    """
    # On timestamp ties, ticks must sort before requests in either scan direction.
    request_rows = requests.withColumns(
        {
            "_time": F.col(time_column),
            "_side": F.lit(-1 if forward else 1),
            "_id": F.col(id_column),
        }
    )
    tick_rows = ticks.filter(is_usable()).select(
        "currency_pair",
        F.col("event_time").alias("_time"),
        F.lit(0).alias("_side"),
        F.col("event_id").alias("_id"),
        F.col("rate").alias("_rate"),
    )
    combined = request_rows.unionByName(tick_rows, allowMissingColumns=True)
    tick = F.when(F.col("_side") == 0, F.struct("_time", "_id", "_rate"))
    nearest_tick = min_before(tick) if forward else max_before(tick)
    series = Series(combined, ["currency_pair"], ["_time", "_side", "_id"])
    matched = series.aggregate(descending=forward, nearest=nearest_tick).filter(
        "_side != 0"
    )

    distance_ms = F.abs(elapsed_ms("nearest._time", time_column))
    within_tolerance = (
        F.col(time_column).isNotNull()
        if tolerance_ms is None
        else distance_ms <= tolerance_ms
    )
    return matched.select(
        *requests.columns,
        F.when(within_tolerance, F.col("nearest._time")).alias("event_time"),
        F.when(within_tolerance, F.col("nearest._id")).alias("event_id"),
        F.when(within_tolerance, F.col("nearest._rate")).alias("rate"),
        F.when(within_tolerance, distance_ms).alias("distance_ms"),
    )
