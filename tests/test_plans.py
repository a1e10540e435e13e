"""Physical plans keep the properties the analyses rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans import commerce, film


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(commerce.average_review(spark, sf001))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2018-01-01T00:00)" in plan
    assert "LessThan(order_purchase_timestamp,2019-01-01T00:00)" in plan
    assert "LeftSemi" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(commerce.review_avg_by_state(spark, sf001))
    review_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "review_id" in line]
    assert review_schema and all("review_comment_message" not in line for line in review_schema)


def test_top_k_is_bounded_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(film.top_genres(spark, sf001))
    assert "TakeOrderedAndProject" in plan_of(film.busiest_years(spark, sf001))


def test_rank_limit_below_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(film.top_genres_by_decade(spark, sf001))
    assert "WindowGroupLimit" in plan_of(film.top_actors_by_decade(spark, sf001))


def test_reviews_scanned_once_for_keyword_lift(spark, sf001):
    plan = plan_of(commerce.keyword_lift_by_state(spark, sf001))
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "order_reviews" in line]
    assert len(scans) == 1


@pytest.mark.parametrize(
    "fn",
    [
        commerce.review_avg_by_state, commerce.keyword_top_states, commerce.word_score_lift,
        commerce.category_day_sales, commerce.order_item_totals, film.common_full_name,
        film.female_majority_movies, film.genre_pair_counts, film.title_search,
    ],
)
def test_no_python_in_the_plan(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_pair_ranking_is_a_bounded_top_k(spark, sf001):
    plan = plan_of(film.director_actor_pairs(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("fn", [commerce.keyword_top_states, commerce.keyword_lift_by_category])
def test_review_text_stays_out_of_the_shuffle(spark, sf001, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    above_scan = [line for line in plan.splitlines() if "Exchange" in line or "HashAggregate" in line]
    assert above_scan and not any("review_comment" in line for line in above_scan)
