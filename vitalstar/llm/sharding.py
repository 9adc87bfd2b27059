"""A uniform shuffle into shards of exact sizes, by a hypergeometric communication matrix.

The method is that of Gustedt, "Efficient sampling of random permutations" (2008). First the number
of rows that each partition sends to each shard is drawn with the law that it has under a uniform
permutation. Each partition then permutes its rows and deals them out by those numbers, and each
shard permutes what it receives. Everything, the draws included, uses built-in functions only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_sort,
    ceil,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import AtomicType, VariantType

from vitalstar.llm.corpus import broadcast_if_small, store
from vitalstar.llm.ranks import estimate_num_buckets, with_rank

# What each of the independent hashes of one seed decides.
_PARTITION, _LOCAL_ORDER, _DRAW, _FINAL_ORDER, _IDENTITY = range(5)
_LEVELS_PER_STAGE = 6


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, gapless from 0.

    The shards' row counts are at most one apart, and the first shards are the larger ones. The
    result depends on the rows' contents and the seed, not on their order or partitioning. Every
    row gets a slot of its own, whatever is null, empty or repeated in it, and its copies scatter
    like any other rows. Columns named ``shard`` or ``slot`` are replaced, and no rows give no
    rows. The input is evaluated several times, so it must be repeatable.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    rows = rows.drop("shard", "slot")
    total = rows.count()
    partitions = estimate_num_buckets(total)
    dealt = _with_unique_row_hash(rows, seed).select(
        "row",
        pmod(_seeded_hash(seed, _PARTITION, "identity"), lit(partitions)).alias(
            "partition"
        ),
        _seeded_hash(seed, _LOCAL_ORDER, "identity").alias("local_key"),
    )
    sizes = dealt.groupBy("partition").count()
    matrix = sample_communication_matrix(sizes, partitions, total, shards, seed)
    quotas = store(
        matrix.select("partition", _starts("quotas").alias("starts")), "matrix"
    )

    local_order = Window.partitionBy("partition").orderBy("local_key")
    permuted = dealt.withColumn("place", row_number().over(local_order) - 1)
    addressed = _with_shard(permuted.join(quotas, "partition"), shards)
    sent = addressed.select("row", "shard", "partition", "place")
    final_key = _seeded_hash(seed, _FINAL_ORDER, "partition", "place")
    ranked = with_rank(
        sent, "shard", final_key, total // shards + 1, "partition", "place"
    )
    return ranked.select("row.*", "shard", col("rank").alias("slot"))


def _with_unique_row_hash(rows: DataFrame, seed: int) -> DataFrame:
    """Each ``row`` with a hashed ``identity`` that differs even between its copies.

    Copies are numbered in lanes, so no task sees all of them, and it does not matter which gets
    which number. Rows that have no copy are not moved.
    """
    content = _seeded_hash(seed, _IDENTITY, *_hashable_columns(rows))
    hashed = rows.select(struct("*").alias("row"), content.alias("identity"))
    repeated = store(hashed.groupBy("identity").count().filter("count > 1"), "repeats")
    groups, largest = repeated.agg(F.count("*"), F.max("count")).first()
    if not groups:
        return hashed
    repeated = broadcast_if_small(repeated.select("identity"), groups)
    copies = hashed.join(repeated, "identity", "left_semi")
    # Tickets follow the order of arrival. They are stored, so that a retry meets the same ones.
    copies = store(copies.withColumn("ticket", monotonically_increasing_id()), "copies")
    numbered = with_rank(copies, "identity", xxhash64("ticket"), largest, "ticket")
    told_apart = numbered.select("row", xxhash64("identity", "rank").alias("identity"))
    return hashed.join(repeated, "identity", "left_anti").unionByName(
        store(told_apart, "copies")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new folder with one sub-folder per shard, whose files follow each other by slot."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(folder)


def sample_communication_matrix(
    sizes: DataFrame, partitions: int, total: int, shards: int, seed: int
) -> DataFrame:
    """For each ``partition`` with its ``count`` of rows, the ``quotas`` that go to the shards.

    All partitions start as one node that owes every shard its size. A node is halved by drawing
    the left half's rows from its quotas without replacement, until single partitions remain.
    """
    quotas = transform(
        sequence(lit(0), lit(shards - 1)),
        lambda shard: (shard < total % shards).cast("bigint") + total // shards,
    )
    members = array_sort(collect_list(struct("partition", "count")))
    nodes = sizes.agg(members.alias("members")).filter("size(members) > 0")
    nodes = nodes.withColumn("quotas", quotas)
    for level in range((partitions - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(2 ** (level - 2), col("members")[0])
        nodes = _split_nodes(nodes, seed)
    return nodes.select(col("members")[0]["partition"].alias("partition"), "quotas")


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    middle = shiftright(size("members"), 1)
    halves = nodes.select(
        "quotas",
        F.slice("members", 1, middle).alias("left"),
        F.slice("members", middle + 1, size("members")).alias("right"),
        _seeded_hash(
            seed, _DRAW, col("members")[0]["partition"], size("members")
        ).alias("luck"),
    )
    drawn = _sample_multivariate_hypergeometric(
        _array_sum("left.count"), col("quotas"), col("luck")
    )
    rest = zip_with("quotas", "drawn", lambda quota, taken: quota - taken)
    children = array(
        struct(col("left").alias("members"), col("drawn").alias("quotas")),
        struct(col("right").alias("members"), rest.alias("quotas")),
    )
    return (
        halves.withColumn("drawn", drawn)
        .select(inline(children))
        .filter("size(members) > 0")
    )


def _sample_multivariate_hypergeometric(
    draws: Column, urn: Column, luck: Column
) -> Column:
    """How many balls of each colour come out of an urn, which is an array of their counts."""

    def state(taken: Column, draws: Column, balls: Column) -> Column:
        return struct(taken.alias("taken"), draws.alias("draws"), balls.alias("balls"))

    def next_colour(so_far: Column, good: Column) -> Column:
        own_luck = xxhash64(luck, size(so_far.taken))
        count = sample_hypergeometric(so_far.draws, good, so_far.balls, own_luck)
        # The array of one element has the count drawn once, although it is used twice.
        return transform(
            array(count),
            lambda n: state(
                array_append(so_far.taken, n), so_far.draws - n, so_far.balls - good
            ),
        )[0]

    start = state(array().cast("array<bigint>"), draws, _array_sum(urn))
    return aggregate(urn, start, next_colour, lambda end: end.taken)


def sample_hypergeometric(
    draws: Column, good: Column, balls: Column, luck: Column
) -> Column:
    """How many good balls are among those drawn without replacement, as a hashed ``luck`` has it.

    The outcome whose log-probability plus Gumbel noise is greatest has exactly this law. Outcomes
    too far from the mean to be tried have a probability below 2**-64 altogether.
    """
    mean = draws * (good / greatest(balls, lit(1)))
    reach = 10 * sqrt(mean) + 40
    lowest = greatest(lit(0), draws + good - balls, floor(mean - reach))
    highest = least(draws, good, ceil(mean + reach))

    def state(weight: Column, best: Column) -> Column:
        return struct(weight.alias("weight"), best.alias("best"))

    def bid(height: Column, outcome: Column) -> Column:
        return struct(height.alias("height"), outcome.alias("outcome"))

    def try_outcome(so_far: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(luck, k), 12) + 0.5) / 2.0**52
        ratio = (good - k) / (k + 1) * (draws - k) / (balls - good - draws + k + 1)
        noisy = bid(so_far.weight - log(-log(uniform)), k)
        return state(so_far.weight + log(ratio), greatest(so_far.best, noisy))

    start = state(lit(0.0), bid(lit(float("-inf")), lowest))
    return aggregate(sequence(lowest, highest), start, try_outcome).best.outcome


def _with_shard(rows: DataFrame, shards: int) -> DataFrame:
    """Find by bisection the last shard whose entry in ``starts`` is not beyond ``place``."""
    rows = rows.withColumn("shard", lit(0))
    for power in reversed(range((shards - 1).bit_length())):
        further = col("shard") + 2**power
        reached = get("starts", further) <= col("place")
        rows = rows.withColumn("shard", when(reached, further).otherwise(col("shard")))
    return rows


def _starts(counts: str) -> Column:
    zero = array(lit(0).cast("bigint"))
    return aggregate(
        counts, zero, lambda sums, n: array_append(sums, array_max(sums) + n)
    )


def _array_sum(counts: Column | str) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)


def _seeded_hash(seed: int, purpose: int, *values: Column | str) -> Column:
    return xxhash64(lit(seed).cast("bigint"), lit(purpose), *values)


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Every column in a form that can be hashed, and whether it is null, which a hash skips."""
    forms = []
    for place, field in enumerate(rows.schema):
        plain = (
            isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
        )
        column = col("`" + rows.columns[place].replace("`", "``") + "`")
        forms += [column if plain else to_json(array(column)), column.isNull()]
    return forms
