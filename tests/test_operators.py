"""Compare generic operators with brute-force results on small random tables with nulls, ties and one hot key."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby
from random import Random
from statistics import fmean, pstdev

import pytest

from stayledger.operators.checks import accepted_values, not_null, run_checks, unique
from stayledger.operators.clipping import sigma_clip
from stayledger.operators.components import connected_components
from stayledger.operators.duplicates import (
    keep_latest,
    flag_duplicates,
    find_duplicate_candidates,
    get_rows_to_upsert,
)
from stayledger.operators.history import build_scd2_history
from stayledger.operators.intervals import (
    merge_adjacent_ranges,
    count_overlaps,
    split_by_month,
)
from stayledger.operators.joins import (
    join_as_of,
    join_null_safe,
    join_skewed,
    lookup,
    explode_periods_by_month,
)
from stayledger.operators.ranking import (
    get_top_n_per_group,
    percentile_within,
    rank_within,
)
from stayledger.operators.sketches import estimate_distinct_counts, find_frequent_values
from tests.support.compare import assert_same_rows, rows

KEYS = ["hot", "hot", "hot", "a", "A", "", None]
BASE_DATE = date(2024, 1, 20)

# The lower limit forces larger test groups onto the code path for groups that do not fit in a single task.
parametrize_max_task_rows = pytest.mark.parametrize("max_task_rows", [10_000, 20])


@pytest.fixture
def random() -> Random:
    return Random(11)


def day(offset: int) -> date:
    return BASE_DATE + timedelta(offset)


def test_null_keys_match_in_null_safe_join_but_not_in_lookup(spark):
    left_df = spark.createDataFrame([(None,), ("",)], "key string")
    right_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, value int")
    assert_same_rows(join_null_safe(left_df, right_df, ["key"]), [(None, 1), ("", 2)])
    assert_same_rows(lookup(left_df, right_df, "key"), [(None, None), ("", 2)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, random, settings, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = KEYS * 50 + [str(n) for n in range(400)]
    left_df = spark.createDataFrame(
        [(random.choice(keys), n) for n in range(2000)], "key string, id int"
    )
    right_df = spark.createDataFrame(
        list(enumerate(KEYS + random.choices(keys[-400:], k=300))),
        "value int, key string",
    )
    assert_same_rows(
        join_skewed(left_df, right_df, ["key"], how, spread_by="id"),
        join_null_safe(left_df, right_df, ["key"], how),
    )


def test_flags_duplicates_after_first_occurrence(spark, random):
    records = [
        (random.choice([*KEYS, f"once {n}"]), n)
        for n in random.sample(range(-99, 99), 80)
    ]
    df = spark.createDataFrame(records, "key string, place int")
    expected = [
        (key, n, any(k == key and m < n for k, m in records)) for key, n in records
    ]
    assert_same_rows(flag_duplicates(df, ["key"], "place"), expected)
    assert_same_rows(
        find_duplicate_candidates(df, ["key"], "place"),
        [row for row in records if row[0] in KEYS],
    )


def test_keep_latest_preserves_entire_row_and_treats_null_as_oldest(spark):
    records = [
        ("a", None, 9, "x"),
        ("a", 1, 2, "y"),
        ("a", 1, 3, None),
        ("b", None, 4, "p"),
        ("b", None, 5, "q"),
    ]
    df = spark.createDataFrame(records, "key string, time int, id int, value string")
    latest_df = keep_latest(df, ["key"], ["time", "id"], copies="count(*)")
    assert_same_rows(latest_df, [("a", 1, 3, None, 3), ("b", None, 5, "q", 2)])


def test_upsert_selects_only_new_keys_and_newer_versions(spark):
    stored_df = spark.createDataFrame(
        [("older", 1), ("same", 2), ("newer", 3), (None, None)], "key string, time int"
    )
    keys = ["older", "same", "newer", "new", "new", None]
    incoming_df = spark.createDataFrame([(key, 2) for key in keys], stored_df.schema)
    upserts_df = get_rows_to_upsert(stored_df, incoming_df, ["key"], ["time"])
    assert_same_rows(
        rows(upserts_df, "key", "previous IS NULL"),
        [("older", False), ("new", True), (None, False)],
    )


def test_as_of_join(spark, random):
    history = list(
        {(key, day(random.randrange(200))) for key in "ab" for _ in range(6)}
    )
    events = [(key, day(offset)) for key in "abc" for offset in range(-5, 260, 2)] + [
        ("a", None)
    ]
    periods_df = explode_periods_by_month(
        spark.createDataFrame(history, "key string, since date"), "key", "since"
    )
    joined_df = join_as_of(
        spark.createDataFrame(events, "key string, day date"),
        periods_df,
        "key",
        "since",
        "day",
    )
    assert_same_rows(
        joined_df,
        [
            (
                key,
                as_of,
                max(
                    (
                        start
                        for k, start in history
                        if k == key and as_of and start <= as_of
                    ),
                    default=None,
                ),
            )
            for key, as_of in events
        ],
    )


@parametrize_max_task_rows
def test_rank_within_matches_window_rank(spark, random, max_task_rows):
    edge_cases = [
        None,
        0.0,
        -0.0,
        1e-9,
        -5.0,
        1e300,
        float("inf"),
        1000.0,
        1000.0,
        1000.01,
    ]
    records = [
        (
            random.choice(KEYS),
            random.choice([*edge_cases, random.uniform(990, 1010)] + [n / 7] * 5),
        )
        for n in range(900)
    ]
    df = spark.createDataFrame([*records, ("alone", 1.0)], "key string, value double")
    expected_df = df.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY value DESC NULLS LAST)"
    )
    assert_same_rows(
        rank_within(df, ["key"], "value", "place", max_task_rows), expected_df
    )


@parametrize_max_task_rows
@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_percentiles_use_nearest_rank(spark, random, percent, max_task_rows):
    groups = {
        size: sorted(random.randrange(-20, 60) / 4 for _ in range(size))
        for size in (1, 2, 100, 101, 700)
    }
    df = spark.createDataFrame(
        [(size, v) for size, values in groups.items() for v in values],
        "key int, v double",
    )
    expected = [
        (size, values[-(-size * percent // 100) - 1], size)
        for size, values in groups.items()
    ]
    assert_same_rows(
        percentile_within(df, ["key"], "v", percent, max_task_rows=max_task_rows),
        expected,
    )


def test_top_n_handles_groups_exceeding_total_shard_capacity(spark):
    df = spark.range(30_002).selectExpr("id > 1 AS key", "id")
    expected = [
        (False, 0, 1, 2),
        (False, 1, 2, 2),
        *((True, n + 1, n, 30_000) for n in (1, 2, 3)),
    ]
    assert_same_rows(get_top_n_per_group(df, ["key"], "id", 3), expected)


@parametrize_max_task_rows
def test_scd2_validity_periods_within_and_across_days(spark, random, max_task_rows):
    versions, expected = [], []
    for key, count in enumerate([1, 2, 3, 10, 40, 300]):
        timestamps = sorted(
            datetime(2024, 1, 1) + timedelta(hours=n)
            for n in random.sample(range(400), count)
        )
        history = [(ts, random.choice([None, 1, 1, 1, 2])) for ts in timestamps]
        versions += [(key, *version, 2) for version in history] + [
            (key, ts, 9, None) for ts, _ in history[::3]
        ]
        starts = [
            next(run) for _, run in groupby(history, key=lambda version: version[1])
        ]
        ends = [ts for ts, _ in starts[1:]] + [None]
        expected += [
            (key, n, s[0], end, end is None, s[1])
            for n, (s, end) in enumerate(zip(starts, ends), 1)
        ]
    random.shuffle(versions)
    df = spark.createDataFrame(
        versions, "key int, moment timestamp_ntz, state int, priority int"
    )
    periods_df = build_scd2_history(
        df, "key", "moment", ["state"], ["priority"], max_task_rows=max_task_rows
    )
    assert_same_rows(periods_df, expected)


def test_connected_components_on_path_star_and_random_graphs(spark, random):
    shuffled_nodes = random.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, n) for n in range(2000, 2900)] + [
        (5, 5),
        (7000, 7000),
        (7001, None),
    ]
    edges += [
        (random.randrange(3000, 3300), random.randrange(3000, 3300)) for _ in range(200)
    ]

    components: dict[int, set[int]] = {}
    for src, dst in (edge for edge in edges if None not in edge):
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
        ),
        expected,
    )


def test_splits_ranges_by_month_and_merges_adjacent_overlaps(spark, random):
    spans = [
        (start, start + random.choice([0, 1, 1, 3, 45]))
        for start in random.choices(range(300), k=60)
    ]
    ranges_df = spark.createDataFrame(
        [(1, day(a), day(b)) for a, b in spans], "key int, first_day date, end_day date"
    )
    overlap_counts = Counter(offset for span in spans for offset in range(*span))

    days_per_month = Counter(
        day(offset).replace(day=1) for offset in overlap_counts.elements()
    )
    assert_same_rows(
        split_by_month(ranges_df).groupBy("month").sum("days_in_month"),
        days_per_month.items(),
    )

    runs = [
        list(run)
        for over_limit, run in groupby(
            range(400), key=lambda offset: overlap_counts[offset] > 2
        )
        if over_limit
    ]
    merged_df = merge_adjacent_ranges(
        count_overlaps(ranges_df, "key").where("overlapping > 2"),
        ["key"],
        peak="max(overlapping)",
    )
    assert len(runs) > 2
    assert_same_rows(
        merged_df,
        [
            (1, day(run[0]), day(run[-1] + 1), max(map(overlap_counts.get, run)))
            for run in runs
        ],
    )


@parametrize_max_task_rows
def test_sigma_clip_matches_reference_for_single_task_and_distributed_groups(
    spark, random, max_task_rows
):
    groups = {
        "single": [8.3],
        "constant": [0.1] * 50,
        "one outlier": [7.7] * 40 + [10.0],
        "noisy": [
            round(random.gauss(8, 0.3), 1) + random.choice([0] * 30 + [2.3, -2.3])
            for _ in range(500)
        ],
        "never settles": [0.0, 1.0] * 20 + [4.0**n for n in range(1, 15)],
    }
    df = spark.createDataFrame(
        [(key, x) for key, xs in groups.items() for x in xs], "key string, value double"
    )
    clipped = {
        row[0]: row[1:]
        for row in rows(sigma_clip(df, "key", "value", 3, 10, max_task_rows))
    }
    for key, values in groups.items():
        inliers, passes = values, 0
        for _ in range(10):
            mean, threshold = fmean(inliers), 3 * pstdev(inliers) + 1e-9
            next_inliers = [x for x in inliers if abs(x - mean) <= threshold]
            inliers, passes = next_inliers, passes + (len(next_inliers) < len(inliers))
        expected = (
            len(values),
            len(values) - len(inliers),
            passes,
            fmean(inliers),
            pstdev(inliers),
        )
        assert clipped[key] == pytest.approx(expected, rel=1e-9, abs=1e-12), key
    assert clipped["never settles"][2] == 10


def test_checks_count_failing_rows_and_duplicate_values_per_column(spark):
    df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (1, "y"), (None, "z"), (None, "z")], "id int, label string"
    )
    checks = [
        not_null("id"),
        unique("id"),
        unique("label"),
        accepted_values("label", ["y", "z"]),
    ]
    expected = [
        ("not_null", "id", 2),
        ("unique", "id", 1),
        ("unique", "label", 2),
        ("accepted_values", "label", 1),
    ]
    assert_same_rows(run_checks(df, checks), expected)
    assert rows(run_checks(df.limit(0), checks[:1])) == [("not_null", "id", 0)]


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    def collect_estimates(input_df) -> dict:
        return dict(
            rows(
                estimate_distinct_counts(input_df, "key", values="value"),
                "key",
                "values",
            )
        )

    sizes = [1, 40, 3000, 60_000]
    df = spark.createDataFrame([(size,) for size in sizes], "key int").selectExpr(
        "key", "explode(transform(sequence(1, key), n -> string(n))) AS value"
    )
    baseline = collect_estimates(df.coalesce(1))
    assert baseline == pytest.approx(
        {None: max(sizes)} | {size: size for size in sizes}, rel=0.03
    )
    assert collect_estimates(df.union(df).repartition(5)) == baseline
    assert collect_estimates(df.selectExpr("0 AS key", "string(NULL) AS value")) == {
        0: 0,
        None: 0,
    }


def test_finds_frequent_values_in_high_cardinality_columns(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN NULL WHEN id % 100 = 1 THEN '' WHEN id < 150 THEN 'x' ELSE string(id) END"
    df = spark.range(20_000, numPartitions=5).selectExpr(
        f"{value_expr} AS a", "string(id) AS b"
    )
    assert_same_rows(
        find_frequent_values(df, ["a", "b"], 100),
        [("a", None, 200, 20_000), ("a", "", 200, 20_000)],
    )
