"""Tests for KPI, product, trend and segment metrics on small datasets with known results."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import ROW_SCHEMA, parse_ts, build_edge_case_df, table
from tests.compare import assert_rows_equal, assert_rows_equal_ordered, collect_rows
from tillroll import (
    Roles,
    basic_kpis,
    bind_roles,
    compute_metrics,
    growth_rates,
    kpis,
    monthly_trend,
    multi_segment,
    rank_segments,
    segment_analysis,
    summarize,
    top_products,
)
from tillroll.operators.repeats import find_duplicate_rows
from tillroll.operators.roles import count_exclusions
from tillroll.operators.trends import get_latest_per_month

EXPECTED_SUMMARY = [(185.0, 6, 37.0, 50.0, 5, 47.12, "2025-01-10 to 2025-05-02")]
EXPECTED_PRODUCTS = [
    ("A", 100.0, 1, 100.0),
    ("B", 100.0, 2, 50.0),
    ("D", 10.0, 1, 10.0),
    ("C", 0.0, 0, None),
]
EXPECTED_TREND = [
    (date(2025, 1, 31), 150.0, 2, 75.0),
    (date(2025, 2, 28), 0.0, 0, None),
    (date(2025, 3, 31), 0.0, 0, None),
    (date(2025, 4, 30), 50.0, 1, 50.0),
    (date(2025, 5, 31), -25.0, 1, -25.0),
]
EXPECTED_REGIONS = [
    ("North", 75.0, 2, 37.5, 125 / math.sqrt(2), 75 / 1.35),
    ("South", 60.0, 2, 30.0, 40 / math.sqrt(2), 60 / 1.35),
    ("West", 0.0, 0, None, None, 0.0),
]


@pytest.fixture(params=[None, math.nan], ids=["null", "nan"])
def orders(spark, request):
    return build_edge_case_df(spark, missing=request.param)


def test_summary(orders):
    summary_df = summarize(kpis(orders))
    assert summary_df.columns == [
        "total_revenue",
        "total_units",
        "avg_order_value",
        "median_order_value",
        "num_transactions",
        "revenue_std",
        "period",
    ]
    assert collect_rows(summary_df) == EXPECTED_SUMMARY


def test_top_products_break_ties_by_name_and_keep_products_without_revenue(orders):
    assert top_products(orders).columns == [
        "product",
        "total_revenue",
        "num_orders",
        "avg_revenue",
    ]
    assert collect_rows(top_products(orders)) == EXPECTED_PRODUCTS
    assert collect_rows(top_products(orders, top_n=1)) == EXPECTED_PRODUCTS[:1]
    assert collect_rows(top_products(orders, top_n=0)) == []
    with pytest.raises(ValueError, match="negative"):
        top_products(orders, top_n=-1)


def test_trend_includes_empty_months(orders):
    assert collect_rows(monthly_trend(orders)) == EXPECTED_TREND


def test_growth_rates_handle_empty_months(orders):
    growth_df = growth_rates(monthly_trend(orders)).select(
        "mom_growth_pct", "cumulative_revenue"
    )
    assert collect_rows(growth_df) == [
        (None, 150),
        (-100, 150),
        (None, 150),
        (math.inf, 200),
        (-150, 175),
    ]


def test_revenue_shares_exclude_null_segments(orders):
    result_df = segment_analysis(orders, "region")
    assert result_df.columns == [
        "region",
        "total_revenue",
        "num_orders",
        "avg_order_value",
        "revenue_std",
        "revenue_share_pct",
    ]
    assert_rows_equal_ordered(result_df, EXPECTED_REGIONS)
    assert_rows_equal(
        rank_segments(orders, "region"),
        [(*row, n) for n, row in enumerate(EXPECTED_REGIONS, 1)],
    )


def test_single_scan_metrics_match_individual_operators(orders):
    metrics = compute_metrics(orders, Roles(segments=["region", "absent"]))
    assert metrics.roles.segments == ("region",)
    assert collect_rows(metrics.summary) == EXPECTED_SUMMARY
    assert collect_rows(metrics.top_products) == EXPECTED_PRODUCTS
    assert collect_rows(metrics.monthly_trend) == EXPECTED_TREND
    assert_rows_equal_ordered(metrics.segment("region"), EXPECTED_REGIONS)


def test_metrics_are_computed_independently_per_group(spark):
    orders_df = build_edge_case_df(spark)
    shops = [None, 1, 2]
    multi_shop_df = orders_df.withColumn(
        "shop.no", F.explode(F.lit(shops))
    ).repartition(5)
    by = ["shop.no"]
    metrics = compute_metrics(multi_shop_df, Roles(segments=["region"]), by, top_n=3)
    cases = [
        (metrics.summary, EXPECTED_SUMMARY),
        (metrics.top_products, EXPECTED_PRODUCTS[:3]),
        (metrics.monthly_trend, EXPECTED_TREND),
        (metrics.segment("region"), EXPECTED_REGIONS),
        (top_products(multi_shop_df, by=by, top_n=3), EXPECTED_PRODUCTS[:3]),
        (monthly_trend(multi_shop_df, by=by), EXPECTED_TREND),
        (segment_analysis(multi_shop_df, "region", by=by), EXPECTED_REGIONS),
    ]
    for result_df, expected_per_shop in cases:
        assert_rows_equal(
            result_df, [(shop, *row) for shop in shops for row in expected_per_shop]
        )


def test_revenue_is_the_only_required_role(spark):
    metrics = compute_metrics(
        table(spark, "revenue double, date string", [(0.125, "2025-01-01")])
    )
    assert collect_rows(metrics.summary) == [
        (0.13, 0, 0.13, 0.13, 1, None, "N/A to N/A")
    ]
    assert (
        collect_rows(metrics.top_products) == collect_rows(metrics.monthly_trend) == []
    )


def test_empty_table(spark):
    metrics = compute_metrics(table(spark, ROW_SCHEMA, []), Roles(segments=["region"]))
    assert collect_rows(metrics.summary) == [
        (0.0, 0, None, None, 0, None, "N/A to N/A")
    ]
    assert all(section.isEmpty() for section in metrics.sections.values())


@pytest.mark.parametrize(
    "operator", [bind_roles, compute_metrics, kpis, monthly_trend, top_products]
)
def test_missing_revenue_error_lists_available_columns(spark, operator):
    message = "Missing required columns: revenue. Available columns: cost, item"
    with pytest.raises(ValueError, match=message):
        operator(table(spark, "cost long, item string", []))


def test_unknown_segment_raises(spark):
    with pytest.raises(ValueError, match="Segment column 'planet'"):
        segment_analysis(build_edge_case_df(spark), "planet")


def test_segments_must_be_a_list():
    with pytest.raises(TypeError):
        Roles(segments="region")


def test_roles_accept_any_column_name_and_numeric_type(spark):
    schema = "total_revenue decimal(18,4), `item.no` int, `sold at` date, units int"
    rows = [
        (Decimal("0.1"), 7, date(2024, 2, 1), 1),
        (Decimal("0.2001"), 7, date(2024, 2, 9), 2),
    ]
    roles = Roles("total_revenue", "units", "sold at", "item.no", segments=["item.no"])
    df = table(spark, schema, rows)
    metrics = compute_metrics(df, roles)
    assert metrics.top_products.columns[0] == "item.no"
    assert collect_rows(metrics.top_products) == [(7, 0.3001, 2, 0.15005)]
    assert collect_rows(top_products(df, roles)) == [(7, 0.3001, 2, 0.15005)]
    assert collect_rows(monthly_trend(df, roles)) == [
        (date(2024, 2, 29), 0.3001, 2, 0.15005)
    ]
    assert_rows_equal(
        metrics.segment("item.no"), collect_rows(segment_analysis(df, "item.no", roles))
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_regardless_of_partitioning(spark, partitions):
    range_df = spark.range(1000, numPartitions=partitions)
    df = range_df.selectExpr("0.1D AS quantity", "0.07D AS revenue")
    assert basic_kpis(df).first()[:3] == (70.0, 100, 0.07)


def test_amounts_below_fixed_point_precision_are_not_rounded(spark):
    df = table(spark, "revenue double", [(1e-9,), (2e-9,)])
    assert basic_kpis(df).first().total_revenue == pytest.approx(3e-9, rel=1e-12, abs=0)


def test_half_cents_round_away_from_zero(spark):
    df = table(
        spark,
        "sign int, revenue double",
        [(1, 1.0), (1, 1.01), (-1, -1.0), (-1, -1.01)],
    )
    kpis_df = kpis(df, by=["sign"])
    summary_df = summarize(kpis_df).select(
        "sign", "avg_order_value", "median_order_value"
    )
    assert sorted(collect_rows(summary_df)) == [(-1, -1.01, -1.01), (1, 1.01, 1.01)]


def test_units_are_truncated_toward_zero(spark):
    df = table(spark, "quantity double, revenue double", [(-1.5, None), (-1.25, 1.0)])
    assert basic_kpis(df).first().total_units == -2


def test_ranking_rounds_totals_to_cents_and_breaks_ties_by_code_point(spark):
    fullwidth_a = "\N{FULLWIDTH LATIN SMALL LETTER A}"
    rows = [("😀", 5.004), (fullwidth_a, 5.003), ("a", 5.002), ("Z", 5.001), ("", 5.0)]
    ranked_df = top_products(table(spark, "product string, revenue double", rows))
    assert [row.product for row in ranked_df.collect()] == sorted(
        product for product, _ in rows
    )


def test_revenue_shares_with_zero_total(spark):
    rows = [(1.0, 5.0), (2.0, 0.0), (3.0, -5.0), (math.nan, 1.0)]
    df = table(spark, "tier double, revenue double", rows)
    shares_df = segment_analysis(df, "tier").select("tier", "revenue_share_pct")
    assert collect_rows(shares_df) == [(1, math.inf), (2, None), (3, -math.inf)]


def test_multi_segment_aggregates_each_column_separately(orders):
    result_df = multi_segment(orders, Roles(segments=["region", "absent", "product"]))
    product_rows = [
        ("product", *row) for row in collect_rows(segment_analysis(orders, "product"))
    ]
    assert_rows_equal_ordered(
        result_df, product_rows + [("region", *row) for row in EXPECTED_REGIONS]
    )
    empty_df = multi_segment(orders, Roles(segments=["absent"]))
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


def test_custom_series_forward_fills_nulls_only_for_growth_rate(spark):
    amounts = [None, 10.0, math.nan, 15.0, 0.0, None, -4.0, -2.0]
    series_df = table(spark, "month int, plan double", list(enumerate(amounts))[::-1])
    growth_rows = growth_rates(series_df, "plan", "month").orderBy("month").collect()
    assert [row.mom_growth_pct for row in growth_rows] == [
        None,
        None,
        0,
        50,
        -100,
        None,
        -math.inf,
        -50,
    ]
    assert [row.cumulative_revenue for row in growth_rows] == [
        None,
        10,
        None,
        25,
        25,
        None,
        21,
        19,
    ]
    assert growth_rates(series_df, "absent", "month").isEmpty()


def test_keeps_latest_record_per_month_even_if_null(spark):
    rows = [
        (2, date(2025, 1, 3), None),
        (1, date(2025, 1, 31), 5.0),
        (3, date(2025, 3, 1), 7.0),
    ]
    df = table(spark, "id long, day date, plan double", rows)
    latest_df = get_latest_per_month(df, "plan", "day", "id")
    assert_rows_equal(latest_df, [(date(2025, 1, 31), None), (date(2025, 3, 31), 7.0)])


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Apia"])
def test_monthly_buckets_ignore_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    # Each of these dates does not exist in one of the time zones under test.
    rows = [(parse_ts("1994-12-31 23:59:59"), 1.0), (parse_ts("2011-12-30 12:00"), 2.0)]
    metrics = compute_metrics(table(spark, "date timestamp_ntz, revenue double", rows))
    assert metrics.summary.first().period == "1994-12-31 to 2011-12-30"
    assert metrics.monthly_trend.count() == 17 * 12 + 1


def test_counts_excluded_rows_per_column(orders):
    assert collect_rows(count_exclusions(orders, Roles(segments=["region"]))) == [
        ("date", 5, 1, 10.0),
        ("product", 5, 1, -25.0),
        ("region", 5, 1, 50.0),
        ("quantity", 5, 1, 50.0),
        ("revenue", 5, 1, 0.0),
    ]


def test_duplicate_detection_compares_raw_values(spark):
    rows = [
        (1, "a", " 2.5", math.nan),
        (9, "a", " 2.5", math.nan),
        (4, "a", " 2.5", math.nan),
        (2, "a", "2.5", math.nan),
        (3, None, "free", None),
        (5, None, "free", None),
        (6, "NA", "free", None),
    ]
    df = table(spark, "line long, item string, revenue string, score double", rows)
    assert_rows_equal(find_duplicate_rows(df, "line"), [(1, 9, 3, 5.0), (3, 5, 2, 0.0)])
