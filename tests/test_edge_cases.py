"""Hand-made inputs with answers worked out by hand.

All rows here are made up for the tests: tiny tables written to a scratch
folder, shaped to hit one rule each (NULLs, ties, thresholds, folding).
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import rounded_mean, safe_share
from quarry.functions.text import fold, keyword_hit
from quarry.functions.time import century_decade_label
from quarry.operators.relational import folded_counts, rank_within
from quarry.plans import commerce, film, procedures, reports
from quarry.sources.schemas import SCHEMAS


def write_tables(spark, tables: dict) -> str:
    root = tempfile.mkdtemp(prefix="quarry-edge-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


# ---- expressions ----------------------------------------------------------


def test_keyword_matching_is_substring_and_case_blind_but_not_accent_blind(spark):
    df = spark.createDataFrame(
        [("bomba",), ("não recomendo",), ("OTIMO",), ("ótimo",), (None,)], "m string"
    )
    got = [r.hit for r in df.select(keyword_hit(["m"]).alias("hit")).collect()]
    assert got == [True, True, True, False, False]


def test_title_alone_can_match(spark):
    df = spark.createDataFrame([("Excelente", None)], "t string, m string")
    assert df.select(keyword_hit(["t", "m"]).alias("hit")).first().hit is True


def test_decade_labels(spark):
    df = spark.createDataFrame([(y,) for y in (1899, 1900, 1909, 1910, 1999, 2000, None)], "y int")
    got = [r.d for r in df.select(century_decade_label("y").alias("d")).collect()]
    assert got == [None, "00s", "00s", "10s", "90s", None, None]


def test_folded_group_shows_smallest_spelling(spark):
    df = spark.createDataFrame([("José",), ("JOSE",), ("jose",)], "name string")
    rows = folded_counts(df, "name").collect()
    assert [(r.name, r.n) for r in rows] == [("JOSE", 3)]
    assert spark.createDataFrame([("Ação",)], "s string").select(fold("s")).first()[0] == "acao"


def test_rank_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([("g", n) for n in (9, 8, 7, 6, 5, 5, 4)], "g string, n int")
    ranks = sorted(r.rk for r in rank_within(df, ["g"], F.desc("n"), 5, "rk").collect())
    assert ranks == [1, 2, 3, 4, 5, 5]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "p decimal(12,2)")
    got = df.agg(rounded_mean(F.sum("p"), F.count("p"), scale_in=2).alias("m")).first().m
    assert got == Decimal("1.01")


def test_share_of_nothing_is_null(spark):
    df = spark.createDataFrame([(0, 0), (1, None)], "a int, b int")
    assert [r.s for r in df.select(safe_share(F.col("a"), F.col("b")).alias("s")).collect()] == [None, None]


# ---- film tables ------------------------------------------------------------


def _movies(*ids):
    return [(i, f"Movie {i}", 1990, None, None, None) for i in ids]


@pytest.fixture(scope="module")
def casts(spark):
    actors = [(1, "Ann", "Abel", "F"), (2, "Bea", "Cruz", "F"), (3, "Carl", "Dias", "M"),
              (4, "Dan", "Elm", "M")]
    roles = [
        (1, 10, "a"), (2, 10, "b"), (3, 10, "c"),  # F F M
        (1, 11, "a"), (2, 11, "b"),                # F F
        (1, 12, "a"), (3, 12, "c"),                # F M
        (3, 13, "c"), (4, 13, "d"),                # M M
    ]
    return write_tables(spark, {"movies": _movies(10, 11, 12, 13, 14), "actors": actors,
                                "movie_roles": roles})


def test_female_majority_counts(spark, casts):
    row = film.female_majority_movies(spark, casts).first()
    assert (row.n_movies, row.n_movies_mixed_cast) == (2, 1)


def test_mean_cast_size_skips_movies_without_credits(spark):
    roles = [(1, 20, "a"), (2, 20, "b"), (3, 20, "c"), (1, 21, "a")]
    root = write_tables(spark, {"movies": _movies(20, 21, 22), "movie_roles": roles})
    assert film.avg_cast_size(spark, root).first()[0] == pytest.approx(2.0)


def test_gender_counts_and_shares(spark):
    actors = [(1, "A", "X", "M"), (2, "B", "X", "M"), (3, "C", "X", "M"), (4, "D", "X", "F"),
              (5, "E", "X", None)]
    root = write_tables(spark, {"actors": actors})
    counts = {r.gender: r.n_actors for r in film.gender_counts(spark, root).collect()}
    assert counts == {"M": 3, "F": 1, None: 0}
    shares = {r.gender: r.gender_share for r in film.gender_share(spark, root).collect()}
    assert shares["M"] == pytest.approx(75.0) and shares["F"] == pytest.approx(25.0)
    assert shares.get(None) in (None, 0, 0.0)


def test_all_genders_unknown_gives_null_share(spark):
    root = write_tables(spark, {"actors": [(1, "A", "X", None), (2, "B", "Y", None)]})
    shares = [r.gender_share for r in film.gender_share(spark, root).collect()]
    assert all(s is None for s in shares)


def test_full_names_with_and_without_separator(spark):
    actors = [(1, "Ann", "Abel", "F"), (2, "Anna", "Bel", "F"), (3, "Cy", None, "M")]
    directors = [(1, "Zed", "Zulu")]
    root = write_tables(spark, {"actors": actors, "directors": directors})
    joined = {r.people: (r.full_name, r.n_name) for r in film.common_full_name(spark, root).collect()}
    assert joined["actors"][1] == 2
    spaced = [r for r in film.common_full_name(spark, root, sep=" ").collect() if r.people == "actors"]
    assert all(r.n_name == 1 for r in spaced)


def test_year_extremes_put_null_first(spark):
    movies = [(1, "A", None, None, None, None), (2, "B", 1900, None, None, None),
              (3, "C", 2000, None, None, None), (4, "D", 2000, None, None, None)]
    root = write_tables(spark, {"movies": movies})
    got = {r.extreme: (r.id, r.year) for r in film.movie_year_extremes(spark, root).collect()}
    assert got == {"oldest": (1, None), "newest": (3, 2000)}


# ---- marketplace tables -------------------------------------------------------


def _ts(*a):
    return dt.datetime(*a)


@pytest.fixture(scope="module")
def shop(spark):
    geo = [(100, "Vila", "TM", "Tane Midalo"), (200, "Porto", "XY", "Other State")]
    customers = [("c1", "u1", 100), ("c2", "u2", 100), ("c3", "u3", 200)]
    products = [("p1", "x", "varleno", 10, 1, 500), ("p2", "y", "famaga", 10, 1, 700),
                ("p3", "x", "varleno", 10, 1, 900)]
    orders = [
        ("o1", "c1", "delivered", _ts(2018, 3, 1), None, None, _ts(2018, 3, 20)),
        ("o2", "c2", "delivered", _ts(2018, 4, 1), None, None, _ts(2018, 4, 20)),
        ("o3", "c3", "delivered", _ts(2018, 5, 1), None, None, _ts(2018, 5, 20)),
        ("o4", "c1", "canceled", _ts(2018, 6, 1), None, None, _ts(2018, 6, 20)),
        ("o5", "c2", "delivered", _ts(2018, 7, 1), None, None, _ts(2018, 7, 20)),
        ("o6", "c1", "delivered", _ts(2018, 8, 1), None, None, _ts(2018, 8, 20)),
    ]

    def item(o, n, p, price):
        return (o, n, p, "s1", _ts(2018, 9, 1), Decimal(price), Decimal("1.00"))

    items = [item("o1", 1, "p1", "10.00"), item("o1", 2, "p1", "10.00"), item("o1", 3, "p1", "10.00"),
             item("o2", 1, "p1", "10.00"), item("o3", 1, "p1", "10.00"), item("o4", 1, "p1", "10.00"),
             item("o5", 1, "p3", "10.00"), item("o6", 1, "p2", "10.00")]
    payments = [("o1", 1, "credit_card", 1, Decimal("600.00")), ("o1", 2, "credit_card", 1, Decimal("600.00")),
                ("o2", 1, "credit_card", 1, Decimal("1000.00")),
                ("o5", 1, "credit_card", 1, Decimal("1000.01")),
                ("o4", 1, "credit_card", 1, Decimal("2000.00")),
                ("o6", 1, "credit_card", 1, Decimal("10.00"))]
    reviews = [("r1", "o1", 5, None, None, _ts(2018, 3, 25), _ts(2018, 3, 26)),
               ("r2", "o2", 1, None, None, _ts(2018, 4, 25), _ts(2018, 4, 26))]
    return write_tables(spark, {"geo": geo, "customers": customers, "products": products,
                                "shop_orders": orders, "order_items": items,
                                "order_payments": payments, "order_reviews": reviews,
                                "sellers": [("s1", 200)]})


def test_average_review_counts_each_order_once(spark, shop):
    assert commerce.average_review(spark, shop).first().avg_review == pytest.approx(3.0)


def test_average_review_with_no_match_is_one_null_row(spark, shop):
    rows = commerce.average_review(spark, shop, state_name="Nowhere").collect()
    assert len(rows) == 1 and rows[0].avg_review is None


def test_cohort_needs_one_payment_row_above_the_threshold(spark, shop):
    # 600 + 600 in two rows, exactly 1000.00, and 2000 on a cancelled order
    # all fail; only the delivered order with one 1000.01 payment passes.
    got = sorted(r.product_id for r in commerce.product_cohort(spark, shop).collect())
    assert got == ["p3"]


def test_cohort_follow_ups_read_the_snapshot(spark, shop):
    cohort = commerce.product_cohort(spark, shop)
    assert commerce.cohort_avg_weight(spark, shop, cohort=cohort).first()[0] == Decimal("900.00")
    assert [r.city for r in commerce.cohort_customer_cities(spark, shop, cohort=cohort).collect()] == ["Vila"]
    assert any("product_cohort" in f for f in cohort.inputFiles())


def test_seller_cities_of_the_cohort(spark, shop):
    geo = [(100, "Vila", "TM", "Tane Midalo"), (200, "Porto", "XY", "Other State")]
    root = write_tables(spark, {
        "geo": geo, "sellers": [("s1", 200), ("s2", 100)], "order_items": [
            ("o1", 1, "p1", "s1", _ts(2018, 9, 1), Decimal("1.00"), Decimal("1.00")),
            ("o2", 1, "p2", "s2", _ts(2018, 9, 1), Decimal("1.00"), Decimal("1.00")),
        ],
    })
    cohort = spark.createDataFrame([("p1",)], "product_id string")
    assert [r.city for r in commerce.cohort_seller_cities(spark, root, cohort=cohort).collect()] == ["Porto"]
    # The correlated form asks only whether some seller sold the cohort.
    every = commerce.cohort_seller_cities_correlated(spark, root, cohort=cohort)
    assert sorted(r.city for r in every.collect()) == ["Porto", "Vila"]


def test_one_row_per_state_code(spark):
    # One zip of the state has no state name; 31 reviews reach the threshold only together.
    geo = [(100, "Vila", "TM", "Tane Midalo"), (101, "Vila", "TM", None)]
    customers = [("c1", "u1", 100), ("c2", "u2", 101)]
    orders = [(f"o{c}", c, "delivered", _ts(2018, 3, 1), None, None, _ts(2018, 3, 20)) for c in ("c1", "c2")]
    reviews = [(f"r{i}", f"oc{1 + i % 2}", 5 - i % 2, "Excelente", None, _ts(2018, 3, 25), _ts(2018, 3, 26))
               for i in range(32)]
    root = write_tables(spark, {"geo": geo, "customers": customers, "shop_orders": orders, "order_reviews": reviews})
    assert [tuple(r) for r in commerce.review_avg_by_state(spark, root).collect()] == [("TM", "Tane Midalo", 4.5)]
    top = commerce.keyword_top_states(spark, root).collect()
    assert [(r.state, r.n_reviews, r.positive_mean) for r in top] == [("TM", 32, 4.5)]


def test_mean_of_many_small_values_is_not_rounded_twice(spark):
    df = spark.createDataFrame([(Decimal("14999.99"), 3_000_000), (Decimal("-0.05"), 10)], "t decimal(22,2), n long")
    got = [r.m for r in df.select(rounded_mean(F.col("t"), F.col("n"), scale_in=2).alias("m")).collect()]
    assert got == [Decimal("0.00"), Decimal("-0.01")]


@pytest.fixture(scope="module")
def films(spark):
    movies = [(1, "Dawn", 1980, None, ["Drama", "Short"], [7, 8]), (2, "Dawn", 1995, None, ["Drama"], [7]),
              (3, "Dusk", 1999, None, [], None)]
    roles = [(1, 1, "Himself"), (2, 1, "b"), (1, 2, "Himself"), (1, 2, "Himself"), (2, 9, "x"), (1, 3, "Host")]
    return write_tables(spark, {
        "movies": movies, "movie_roles": roles, "actors": [(1, "Ann", "Abel", "F"), (2, "Bo", "Cruz", "M")],
        "directors": [(7, "Di", "Rex"), (8, "Ed", "Sol")],
    })


def test_genres_and_casts_on_a_small_catalog(spark, films):
    assert [(r[0], r[1]) for r in film.top_genres(spark, films).collect()] [:2] == [("Drama", 2), ("Short", 1)]
    # The movie of 1995 itself is not before 1995.
    assert [tuple(r) for r in film.top_genres_before(spark, films, before=1995).collect()] == [("Drama", 1), ("Short", 1)]
    sizes = {r.movie_id: (r.id, r.n_actors) for r in film.cast_sizes(spark, films).collect()}
    assert sizes == {1: (1, 2), 2: (2, 1), 3: (3, 1), 9: (None, 1)}


def test_director_and_actor_pairs(spark, films):
    got = [tuple(r) for r in film.director_actor_pairs(spark, films).collect()]
    assert got == [(7, 1, 2), (7, 2, 1), (8, 1, 1), (8, 2, 1)]


def test_credits_of_an_exact_title(spark, films):
    rows = film.credits_by_title(spark, films, title="dusk").collect()
    assert len(rows) == 1  # one credit, no director
    assert len(film.credits_by_title(spark, films, title="Dawn").collect()) == 2 * 2 + 1


def test_most_credited_as_himself(spark, films):
    row = film.top_actor_by_role(spark, films).first()
    assert "Ann" in tuple(row) and "Abel" in tuple(row)


def test_order_totals_on_each_item_before_a_date(spark, shop):
    rows = commerce.order_item_totals(spark, shop, before="2018-09-02").collect()
    assert len(rows) == 8
    totals = {(r.total_order_price, r.no_of_products) for r in rows if r.order_id == "o1"}
    assert totals == {(Decimal("30.00"), 3)}
    assert {r.total_order_price for r in rows if r.order_id != "o1"} == {Decimal("10.00")}
    # Items shipped on the date itself are not before it.
    assert commerce.order_item_totals(spark, shop, before="2018-09-01").count() == 0


def test_category_totals_of_one_day(spark):
    products = [("p1", "x", "varleno", 10, 1, 500), ("p2", "y", "famaga", 10, 1, 700), ("p3", None, None, None, None, None)]
    orders = [(o, "c1", status, _ts(2018, 3, day, 23, 59), None, None, _ts(2018, 3, 20))
              for o, status, day in (("o1", "delivered", 1), ("o2", "canceled", 1), ("o3", "delivered", 2))]
    items = [(o, n, p, "s1", _ts(2018, 9, 1), Decimal(price), Decimal("1.00")) for o, n, p, price in (
        ("o1", 1, "p1", "10.00"), ("o1", 2, "p1", "0.01"), ("o1", 2, "p1", "0.01"), ("o1", 3, "p2", "7.00"),
        ("o1", 4, "p3", "3.00"), ("o1", 5, "gone", "1.00"), ("o2", 1, "p1", "5.00"), ("o3", 1, "p1", "5.00"))]
    root = write_tables(spark, {"products": products, "shop_orders": orders, "order_items": items})
    rows = commerce.category_day_sales(spark, root, day="2018-03-01").collect()
    got = [(r.order_item_id, r.product_category_name_english, r.avg_category_payment, r.category_total_sales) for r in rows]
    assert [r[3] for r in got] == sorted((r[3] for r in got), reverse=True)
    # The mean 5.005 rounds up; no category and an unknown product share one group.
    assert sorted(got) == [
        (1, "varleno", Decimal("5.01"), Decimal("10.01")), (2, "varleno", Decimal("5.01"), Decimal("10.01")),
        (3, "famaga", Decimal("7.00"), Decimal("7.00")), (4, None, Decimal("2.00"), Decimal("4.00")),
        (5, None, Decimal("2.00"), Decimal("4.00")),
    ]


def test_called_average_takes_its_arguments(spark, shop):
    call = lambda **args: [r.avg_review for r in procedures.average_review_call(spark, shop, **args).collect()]
    assert call() == [pytest.approx(3.0)]
    assert call(category="famaga") == call(year=2017) == call(state_name="Other State") == [None]


def test_movies_by_director_and_credits_of_a_year(spark, films):
    found = film.movie_by_director(spark, films, title="DAWN", last_name="rex", first_name_part="I").collect()
    assert sorted((r.id, r.director_id) for r in found) == [(1, 7), (2, 7)]
    assert film.movie_by_director(spark, films, title="Daw", last_name="rex", first_name_part="i").count() == 0
    rows = film.credits_by_title_year(spark, films, phrase="AW", year=1980).collect()
    assert sorted((r.director_name, r.role, r.actor_name) for r in rows) == [
        ("Di", "Himself", "Ann"), ("Di", "b", "Bo"), ("Ed", "Himself", "Ann"), ("Ed", "b", "Bo")]
    assert film.credits_by_title_year(spark, films, phrase="aw", year=1999).count() == 0


def test_reports_write_what_the_single_questions_answer(spark, shop, films):
    out = tempfile.mkdtemp(prefix="quarry-out-")
    states = {r.state: r for r in reports.review_challenge_report(spark, shop, out=f"{out}/reviews").collect()}
    assert (states["TM"].mean_review, states["TM"].n_reviews, states["TM"].qualifies) == (3.0, 0, False)
    assert [r.product_id for r in reports.cohort_session_report(spark, shop, out=f"{out}/cohort").collect()] == ["p3"]
    written = lambda path: [tuple(r) for r in spark.read.parquet(f"{out}/{path}").collect()]
    assert written("cohort/avg_weight") == [(Decimal("900.00"),)]
    assert (written("cohort/seller_cities"), written("cohort/customer_cities")) == ([("Porto",)], [("Vila",)])
    totals = reports.window_totals_report(spark, shop, before="2018-09-02", day="2018-03-01", out=f"{out}/totals")
    assert totals.count() == 8 and len(written("totals/category_day")) == 3
    metrics = {r.metric: r.value for r in reports.film_recap_report(spark, films, out=f"{out}/films").collect()}
    assert metrics == {
        "n_movies": 3, "multi_director_movies": 1, "max_directors": 2, "max_genres": 2, "movies_after_2000": 0,
        "movies_1990s": 2, "min_year": 1980, "max_year": 1999, "avg_cast_size": 1.25, "max_cast_size": 2,
        "n_actors": 2, "female_share": 50, "male_share": 50, "n_directors": 2, "female_majority_movies": 2,
    }
