"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefolk.functions.draws import random_int_below
from samefolk.functions.sql import double, text
from samefolk.operators.frames import union_by_name, summarize
from samefolk.session import get_max_shuffle_partitions

# A block that yields more pairs than this is split into tiles, up to a few tiles per task.
PAIRS_PER_TILE = 5_000
TILES_PER_TASK = 8

# Block sizes are estimated by sampling one row in this many. The estimates only affect partitioning: every row
# is still joined, and the resulting pairs are the same.
ROWS_PER_TALLY = 8

# Only the largest blocks are tiled, which bounds the size of their broadcast (16 bytes per block). Every other
# block is still joined in full, and accounts for at most about 1 / MAX_TILED_BLOCKS of the work.
MAX_TILED_BLOCKS = 10_000

# Maximum number of 8-byte key hashes to broadcast when prefiltering a large table.
MAX_BROADCAST_KEYS = 2_000_000

# Maximum number of narrow rows (a few ids and numbers) to broadcast in a lookup join.
MAX_BROADCAST_ROWS = 200_000

# In a lookup join, a hot key is salted into buckets of about this many rows, up to a few buckets per task.
ROWS_PER_PART = 500

# Bloom filter sizing: keys per 64-bit word, and the maximum word count. More keys only raise the false positive rate.
KEYS_PER_WORD = 8
MAX_SCREEN_WORDS = 1_000_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    spread_by: str | None = None,
    counted_in: DataFrame | None = None,
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has no hot keys.

    If ``rows`` may be skewed, ``spread_by`` names columns that distinguish rows with the same key. The keys are
    then counted, each hot key (including null) is salted, and its entry in ``table`` is replicated to every salt
    bucket. ``counted_in`` is a cheaper DataFrame with the same keys to count instead.

    ``table_rows`` is a known upper bound on the row count of a narrow ``table``, which is broadcast if small enough.
    In that case, or if the table is within Spark's own broadcast threshold, there is no shuffle and salting is skipped.

    A hash of the keys is added as a join key. Both inputs then come directly from a shuffle, even after an
    aggregate over the same keys, which is the plan shape adaptive query execution (AQE) needs to handle remaining skew.
    """
    if table_rows is not None and table_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), how)
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    left = rows.selectExpr("*", key_hash)
    right = table.selectExpr("*", key_hash)
    if spread_by and not _will_be_broadcast(right):
        hot_keys = F.broadcast(
            _find_hot_keys(rows if counted_in is None else counted_in, key_hash)
        )
        left = _salt_hot_keys(
            left, hot_keys, f"coalesce({random_int_below('_parts', spread_by)}, 0)"
        )
        right = _salt_hot_keys(
            right, hot_keys, "explode(sequence(0, coalesce(_parts, 1) - 1))"
        )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def prefilter_tables(
    batch: DataFrame, keys: Sequence[str], *tables: DataFrame
) -> list[DataFrame]:
    """Filter large ``tables`` to the keys present in ``batch``, ahead of a join.

    A small batch then costs a scan of each table instead of a shuffle. If the batch is too large to
    broadcast its keys, the tables are returned unfiltered; the subsequent join gives the same result either way.
    """
    if batch.count() > MAX_BROADCAST_KEYS:
        return list(tables)
    key_hash = f"xxhash64({', '.join(keys)})"
    batch_hashes = F.broadcast(batch.selectExpr(f"{key_hash} AS _wanted"))
    return [
        table.join(batch_hashes, F.expr(f"{key_hash} = _wanted"), "left_semi")
        for table in tables
    ]


def bloom_filter_by_keys(
    table: DataFrame, batch: DataFrame, *keys: str, batch_rows: int
) -> DataFrame:
    """Filter ``table`` to the keys present in ``batch``, allowing false positives, without shuffling the table.

    The keys are broadcast as a Bloom filter of bounded size, each setting three bits of one word, so the batch may be
    of any size. An exact join must follow to remove the false positives.
    """
    key_hash = f"xxhash64('screen', {', '.join(keys)})"
    num_words = min(max(ceil(batch_rows / KEYS_PER_WORD), 1), MAX_SCREEN_WORDS)
    word_index = f"pmod(shiftright({key_hash}, 18), {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = summarize(
        batch, f"{word_index} AS _word", _bits=f"bit_or({bitmask})"
    )
    return table.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )


def semi_join_batch(
    table: DataFrame, batch: DataFrame, *keys: str, batch_rows: int
) -> DataFrame:
    """Return the rows of ``table`` whose keys are present in ``batch``, broadcasting the keys if the batch is small."""
    batch_keys = batch.select(*keys).distinct()
    return lookup_join(
        table,
        batch_keys,
        *keys,
        how="left_semi",
        spread_by=", ".join(table.columns),
        table_rows=batch_rows,
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    row_id: str,
    condition: str = "true",
    tasks: int | None = None,
    counted_in: Sequence[DataFrame] = (),
    pairs_per_tile: int | None = None,
    implies_block: bool = False,
) -> DataFrame:
    """Join ``left`` and ``right``, aliased l and r, on ``_block`` (a BIGINT) and ``condition``.

    The pairs of a block form a grid. A large block's grid is split into tiles: each row is assigned to one strip by
    a hash of ``row_id`` and replicated to the tiles along that strip, so each pair occurs in exactly one tile.

    The cost of this join, and of the downstream comparisons in the same task, depends on the number of output pairs.
    Replication makes the shuffle size grow with that number, so AQE can size the partitions. Set ``tasks``
    instead if the workload is known in advance. ``counted_in`` holds cheaper versions of the two sides for estimating
    block sizes. If a cheap ``condition`` rejects most pairs, raise ``pairs_per_tile`` to reduce replication.
    Set ``implies_block`` if only rows of the same block can satisfy the condition, to keep ``_block`` out of the shuffle.
    """
    left_source, right_source = counted_in or (left, right)
    samples = union_by_name(
        _estimate_block_rows(left_source, row_id, "lefts"),
        _estimate_block_rows(right_source, row_id, "rights"),
    )
    # Never treat a side as empty: a key that is hot on only one side yields no pairs, but must still be distributed.
    sizes = summarize(
        samples,
        "_block",
        **{side: f"coalesce(sum({side}), 2D)" for side in ("lefts", "rights")},
    )
    # Keep tiles close to square to minimize row replication.
    grid_rows = "int(greatest(1, least(tiles, round(sqrt(tiles * lefts / rights)))))"
    largest_blocks = _find_largest_blocks(
        sizes, pairs_per_tile or PAIRS_PER_TILE, tasks
    )
    grids = largest_blocks.selectExpr(
        "_block", f"{grid_rows} AS _rows", f"int(ceil(tiles / {grid_rows})) AS _columns"
    )
    return _join_tiles(
        _copy_to_tiles(
            left, grids, row_id, "_rows", "_columns", tile="_own * _columns + _crossing"
        ),
        _copy_to_tiles(
            right,
            grids,
            row_id,
            "_columns",
            "_rows",
            tile="_crossing * _columns + _own",
        ),
        condition,
        tasks,
        implies_block,
    )


def tiled_self_join(
    left: DataFrame,
    right: DataFrame,
    row_id: str,
    condition: str,
    tasks: int | None = None,
    counted_in: Sequence[DataFrame] = (),
    implies_block: bool = False,
) -> DataFrame:
    """Join two sides that contain the same rows, tiling large blocks as in ``tiled_join``.

    Only the grid's upper triangle is used, so both sides map to the same tiles and Spark shuffles them only once.
    """
    sample = _estimate_block_rows(
        counted_in[0] if counted_in else left, row_id, "lefts"
    )
    sizes = summarize(sample, "_block", lefts="sum(lefts)", rights="sum(lefts)")
    grids = _find_largest_blocks(sizes, PAIRS_PER_TILE, tasks).selectExpr(
        "_block", "int(ceil(sqrt(2 * tiles))) AS _strips"
    )
    tile_index = "least(_own, _crossing) * _strips + greatest(_own, _crossing)"
    sides = (
        _copy_to_tiles(side, grids, row_id, "_strips", "_strips", tile=tile_index)
        for side in (left, right)
    )
    # Rows in the same strip share all its tiles, so pair them only in the diagonal tile to avoid duplicates.
    dedup_condition = "(l._own = r._own AND (l._own != l._crossing OR r._own != r._crossing)) IS NOT TRUE"
    return _join_tiles(
        *sides, f"{dedup_condition} AND ({condition})", tasks, implies_block
    )


def _will_be_broadcast(table: DataFrame) -> bool:
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _find_hot_keys(rows: DataFrame, key_hash: str) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salt buckets (``_parts``) for each."""
    key_counts = summarize(rows, key_hash, size="count(*)").filter(
        f"size > {ROWS_PER_PART}"
    )
    max_buckets = get_max_shuffle_partitions(rows.sparkSession) * TILES_PER_TASK
    hot_keys = key_counts.orderBy(F.desc("size"), "_key_hash").limit(MAX_TILED_BLOCKS)
    return hot_keys.selectExpr(
        "_key_hash", f"least(ceil(size / {ROWS_PER_PART}), {max_buckets}) AS _parts"
    )


def _salt_hot_keys(rows: DataFrame, hot_keys: DataFrame, part: str) -> DataFrame:
    with_salt = rows.join(hot_keys, "_key_hash", "left").selectExpr(
        "*", f"{part} AS _part"
    )
    return with_salt.withColumn("_key_hash", F.expr("_key_hash ^ _part")).drop(
        "_parts", "_part"
    )


def _estimate_block_rows(rows: DataFrame, row_id: str, name: str) -> DataFrame:
    sample = rows.filter(
        f"{random_int_below(ROWS_PER_TALLY, text('tally'), row_id)} = 0"
    )
    return sample.selectExpr("_block", f"{double(ROWS_PER_TALLY)} AS {name}")


def _find_largest_blocks(
    sizes: DataFrame, pairs_per_tile: int, tasks: int | None = None
) -> DataFrame:
    """Return the blocks with the most pairs and the number of ``tiles`` to split each into."""
    shuffle_partitions = get_max_shuffle_partitions(sizes.sparkSession)
    max_tiles = min(tasks or shuffle_partitions, shuffle_partitions) * TILES_PER_TASK
    return (
        sizes.filter(f"lefts * rights > {pairs_per_tile}")
        .selectExpr(
            "*", f"least(ceil(lefts * rights / {pairs_per_tile}), {max_tiles}) AS tiles"
        )
        .orderBy(F.expr("-lefts * rights"), "_block")
        .limit(MAX_TILED_BLOCKS)
    )


def _copy_to_tiles(
    rows: DataFrame,
    grids: DataFrame,
    row_id: str,
    own_strips: str,
    crossing_strips: str,
    tile: str,
) -> DataFrame:
    replicated = rows.join(F.broadcast(grids), "_block", "left").selectExpr(
        "*",
        f"int({random_int_below(own_strips, row_id)}) AS _own",
        f"explode(sequence(0, coalesce({crossing_strips}, 1) - 1)) AS _crossing",
    )
    return replicated.selectExpr(
        "*", f"xxhash64(_block) ^ coalesce({tile}, 0) AS _tile"
    )


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    condition: str,
    tasks: int | None,
    implies_block: bool,
) -> DataFrame:
    shuffle_partitions = get_max_shuffle_partitions(left.sparkSession)
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    if tasks:
        left, right = (
            side.repartition(max(tasks, shuffle_partitions), "_tile")
            for side in (left, right)
        )
    # Spark uses radix sort for a single BIGINT key, so compare blocks with XOR to avoid adding a second join key.
    same_block = "true" if implies_block else "l._block ^ r._block = 0"
    join_condition = F.expr(f"l._tile = r._tile AND {same_block} AND ({condition})")
    pairs = left.alias("l").hint("merge").join(right.alias("r"), join_condition)
    return pairs.coalesce(tasks) if tasks and tasks < shuffle_partitions else pairs
