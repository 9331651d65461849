"""Test that skew-safe operators match their standard equivalents and distribute hot keys across partitions."""

from __future__ import annotations

import bisect
import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, values
from tillage.operators import overlaps, timelines
from tillage.operators.as_of import as_of_join
from tillage.operators.calendars import fill_periods
from tillage.operators.joins import equi_join, lookup_join, many_to_many_join
from tillage.operators.overlaps import find_overlapping_sets
from tillage.operators.ranking import with_ranks
from tillage.operators.scratch import materialize, release, scratch_scope
from tillage.operators.sizing import RangeBoundaries


def create_stored_df(spark, rows, schema):
    """Create a DataFrame materialized on disk so that Spark has size statistics for it."""
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def make_skewed_rows(count, seed=0):
    """Generate (key, time, value) rows with nulls in every column and about a third of the rows on one hot key."""
    rng = random.Random(seed)
    keys = ["hot", "hot", "hot", None, *"abcde"]
    numbers = [None, *range(12)]
    return [
        (rng.choice(keys), rng.choice(numbers), rng.choice(numbers))
        for _ in range(count)
    ]


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def sixteen_tasks(spark_at_scale):
    """Return a session with 16 shuffle partitions and AQE disabled so that they are not coalesced or split."""
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.tillage.min_piece_rows", "50")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_hot_key_df(spark, exact_copies=False):
    is_hot, row_id = F.col("id") % 3 == 0, F.col("id")
    time = F.when(is_hot, 0).otherwise(row_id) if exact_copies else row_id
    df = spark.range(30_000, numPartitions=1)
    return materialize(
        df.select(F.when(is_hot, -1).otherwise(row_id).alias("key"), time.alias("time"))
    )


@pytest.mark.parametrize("copies", [0, 200], ids=["varied", "many copies of one row"])
def test_timeline_measures_match_native_window_functions(any_spark, copies):
    df = create_stored_df(
        any_spark,
        make_skewed_rows(300) + [("hot", 5, 5)] * copies,
        "key string, time int, value int",
    )
    value = F.col("value")
    key_window = Window.partitionBy("key")
    actual = timelines.with_window_measures(
        df,
        ["key"],
        ["time", "value"],
        number=timelines.position(),
        running=timelines.running_sum(F.zeroifnull(value)),
        before=timelines.lag_value(value),
        after=timelines.lead_value(value),
        last=timelines.forward_fill(value),
        next=timelines.backward_fill(value),
        highest=timelines.overall(F.max, value),
    )
    ordered_window = key_window.orderBy("time", "value")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    following_window = ordered_window.rowsBetween(0, 1_000)
    expected = df.withColumns(
        {
            "number": F.row_number().over(ordered_window).cast("bigint"),
            "running": F.sum(F.zeroifnull(value)).over(preceding_window),
            "before": F.lag(value).over(ordered_window),
            "after": F.lead(value).over(ordered_window),
            "last": F.last(value, ignorenulls=True).over(preceding_window),
            "next": F.first(value, ignorenulls=True).over(following_window),
            "highest": F.max(value).over(key_window),
        }
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("exact_copies", [False, True])
def test_timeline_distributes_hot_key_across_partitions(sixteen_tasks, exact_copies):
    df = make_hot_key_df(sixteen_tasks, exact_copies)
    numbered_df = timelines.with_window_measures(
        df, ["key"], ["time"], number=timelines.position()
    )
    assert largest_partition_share(numbered_df.filter("number > 0")) < 0.15


def test_range_number_matches_bisect_right(spark):
    def nulls_first_key(row):
        return [(field is not None, field) for field in row]

    rows = sorted(make_skewed_rows(60), key=nulls_first_key)
    df = create_stored_df(spark, rows, "key string, time int, value int")
    encoded = {
        row[:-1]: row[-1]
        for row in values(df.withColumn("point", RangeBoundaries.encode(*df.columns)))
    }
    for points in ([], rows[:1], rows[::15], rows[::9], rows):
        boundaries = RangeBoundaries(df.schema, [encoded[point] for point in points])
        for *row, range_number in df.withColumn(
            "number", boundaries.range_number()
        ).collect():
            assert range_number == bisect.bisect_right(
                points, nulls_first_key(row), key=nulls_first_key
            )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_equi_join(spark_at_scale, how, null_safe):
    df = create_stored_df(
        spark_at_scale, make_skewed_rows(200), "key string, time int, value int"
    )
    lookup_df = create_stored_df(
        spark_at_scale,
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("z", 5)],
        "key string, tag int",
    )
    assert_same_rows(
        *[
            join(df, lookup_df, ["key"], how, null_safe)
            for join in (lookup_join, equi_join)
        ]
    )


def test_lookup_is_broadcast_only_within_threshold(spark, spark_at_scale):
    def get_join_plan(session):
        df = make_hot_key_df(session)
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(spark_at_scale)


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("condition", [None, "time > 2 * since"])
def test_many_to_many_join_matches_equi_join(spark_at_scale, condition):
    left = create_stored_df(
        spark_at_scale, make_skewed_rows(60) * 2, "key string, time int, value int"
    )
    right = create_stored_df(
        spark_at_scale,
        make_skewed_rows(90, seed=1) + [(None, 1, 1)] * 40,
        "key string, since int, tag int",
    )
    condition = condition and F.expr(condition)
    assert_same_rows(
        *[
            join(left, right, ["key"], condition=condition)
            for join in (many_to_many_join, equi_join)
        ]
    )


@pytest.mark.parametrize("exact_copies", [False, True])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_many_to_many_join_distributes_hot_key_on_either_side(
    sixteen_tasks, hot_side, exact_copies
):
    sides = [
        make_hot_key_df(sixteen_tasks, exact_copies),
        materialize(sixteen_tasks.range(-1, 30_000).toDF("key")),
    ]
    joined_df = many_to_many_join(
        *(sides if hot_side == "left" else reversed(sides)), ["key"]
    )
    assert largest_partition_share(joined_df) < 0.15


def test_ranks_match_native_rank(any_spark):
    df = create_stored_df(
        any_spark, make_skewed_rows(200), "key string, time int, value int"
    ).dropna(subset="value")
    rank_window = Window.orderBy(F.desc("value"))
    expected = df.withColumns(
        {
            "in_key": F.rank().over(rank_window.partitionBy("key")),
            "overall": F.rank().over(rank_window),
        }
    )
    assert_same_rows(with_ranks(df, "value", in_key=["key"], overall=[]), expected)


@pytest.mark.parametrize("else_earliest", [False, True])
def test_as_of_join_matches_brute_force_lookup(any_spark, else_earliest):
    events = make_skewed_rows(150)
    versions = [
        (key, valid_from, tag or 0)
        for key, valid_from, tag in make_skewed_rows(30, seed=1)
    ]

    def get_version_as_of(key, time):
        key_versions = [
            row[1:]
            for row in versions
            if None not in (key, time, row[1]) and row[0] == key
        ]
        earliest = [
            version
            for version in key_versions
            if else_earliest and version[0] == min(key_versions)[0]
        ]
        return max(
            [version for version in key_versions if version[0] <= time] or earliest,
            default=(None, None),
        )

    actual = as_of_join(
        create_stored_df(any_spark, events, "key string, time int, value int"),
        create_stored_df(any_spark, versions, "key string, since int, tag int"),
        ["key"],
        "time",
        "since",
        else_earliest,
    )
    expected = [(*event, *get_version_as_of(*event[:2])) for event in events]
    assert_same_rows(actual, any_spark.createDataFrame(expected, actual.schema))


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0.0), (2, 0.0), (1, 0.25), (2, 0.4)]
)
def test_overlapping_sets_finds_every_pair_despite_hubs(
    spark, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr(overlaps, "FEW_HUBS", 3)
    rng = random.Random(3)
    sets = {
        name: {
            *rng.sample(range(4), rng.randrange(5)),
            *rng.sample(range(4, 60), rng.randrange(1, 6)),
        }
        for name in range(120)
    }
    members = create_stored_df(
        spark,
        [(name, item) for name, items in sets.items() for item in items],
        "name int, item int",
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), shared)
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b])) >= min_shared
        and shared / len(sets[a] | sets[b]) >= min_jaccard
    ]
    assert (
        values(find_overlapping_sets(members, "name", "item", min_shared, min_jaccard))
        == expected
    )


def test_overlapping_sets_prunes_hub_only_pairs_below_jaccard_threshold(spark):
    # A self-join of all 100,000 sets on their two hub items would produce five billion candidate pairs.
    df = spark.range(1_200_000).select(
        (F.col("id") % 100_000).alias("name"), F.col("id").alias("item")
    )
    hub_or_unique_item = F.when(
        F.col("item") < 200_000, F.floor(F.col("item") / 100_000)
    ).otherwise(F.col("item"))
    members = materialize(df.withColumn("item", hub_or_unique_item))
    assert find_overlapping_sets(
        members, "name", "item", min_shared=2, min_jaccard=0.1
    ).isEmpty()


def test_hub_grid_generates_candidate_pairs_only_for_sets_sharing_both_hubs(
    spark, monkeypatch
):
    candidates, count_hubs = [], overlaps._count_hubs
    monkeypatch.setattr(
        overlaps,
        "_count_hubs",
        lambda pairs, hubs: candidates.append(pairs) or count_hubs(pairs, hubs),
    )
    members = materialize(
        spark.range(1601).selectExpr(
            "id", "explode(array(id % 40, 40 + id % 1600 DIV 40)) AS item"
        )
    )
    assert values(
        find_overlapping_sets(members, "id", "item", min_shared=2, min_jaccard=0.1)
    ) == [(0, 1600, 2, 2, 2)]
    assert candidates[0].count() == 1


def test_fill_periods_fills_gaps_through_end_period(spark):
    totals = spark.createDataFrame(
        [("a", 1, 10), ("a", 3, 30), (None, 3, 5)], "key string, month int, sold int"
    )
    assert values(fill_periods(totals, "month", ["key"], through=F.lit(4))) == [
        (None, 3, 5),
        (None, 4, None),
        ("a", 1, 10),
        ("a", 2, None),
        ("a", 3, 30),
        ("a", 4, None),
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(spark.range(3))
    assert unscoped_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.count()


def test_retained_table_outlives_scope_until_released(spark, small_dir):
    source_df = spark.read.parquet(f"{small_dir}/retailers.parquet")
    with scratch_scope() as scope:
        retained_df = scope.keep(materialize(source_df).limit(3))
    assert retained_df.count() == 3
    release(retained_df, source_df)
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        retained_df.count()
    assert source_df.count()
