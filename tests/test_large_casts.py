"""A movie with a very large cast costs no more than its credits."""

from __future__ import annotations

from compare import largest_output, shuffled_rows

from quarry.operators.relational import deal_rows, frequent_keys, join_spread
from quarry.plans.film import actor_career_span, director_actor_pairs
from quarry.sources.schemas import SCHEMAS


def write_catalog(spark, folder, directed, roles):
    write_tables(
        spark, folder,
        movies=[{"id": i, "name": "m", "director_ids": d} for i, d in directed.items()],
        movie_roles=[{"movie_id": m, "actor_id": a} for m, a in roles],
    )


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        full = [{f.name: row.get(f.name) for f in SCHEMAS[name].fields} for row in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_a_large_cast_does_not_meet_all_of_its_directors(spark, tmp_path):
    # Made-up catalog: movie 0 has 40 directors and 300 actors, the others one of each.
    directed = {0: list(range(40))} | {i: [i % 10] for i in range(1, 31)}
    roles = [(0, a) for a in range(300)] + [(i, i % 10) for i in range(1, 31)]
    write_catalog(spark, tmp_path, directed, roles)
    found = director_actor_pairs(spark, str(tmp_path), k=10)
    assert [tuple(r) for r in found.collect()] == [(i, i, 4) for i in range(10)]
    assert 0 < largest_output(found) < 1_000


def test_casts_are_shuffled_only_to_find_busy_actors(spark, tmp_path):
    # Made-up catalog: ten pairs share five movies each; all others meet once, or lack an id.
    directed = {i: [i % 10] for i in range(50)} | {i: [i] for i in range(50, 300)} | {300: [0, None], 301: None}
    roles = [(i, i % 10) for i in range(50)] + [(i, 20 * i + a) for i in range(50, 300) for a in range(20)]
    roles += [(i, None) for i in range(50)] + [(None, i % 10) for i in range(50)] + [(301, 0), (999, 0)]
    write_catalog(spark, tmp_path, directed, roles * 2)
    found = director_actor_pairs(spark, str(tmp_path), k=10)
    assert [tuple(r) for r in found.collect()] == [(i, i, 5) for i in range(10)]
    assert 0 < shuffled_rows(found) < 4 * len(roles)


def test_movies_of_a_career_are_counted_without_a_shuffle_of_their_own(spark, tmp_path):
    # Made-up catalog: movie 0 is listed with two years, movie 1 with none; roles and ids can be missing.
    years = [(0, 1990), (0, 1995), (1, None)] + [(i, 1900 + i) for i in range(2, 50)]
    roles = [(m, a, None) for m in range(2, 50) for a in range(100)]
    roles += [(0, 1, "x"), (0, 1, "y"), (0, 1, "y"), (1, 1, "x"), (2, 1, "x"), (3, None, "x"), (3, None, "y"), (None, 1, "x"), (1, 200, "x")]
    write_tables(
        spark, tmp_path,
        movies=[{"id": i, "name": "m", "year": y} for i, y in years],
        movie_roles=[{"movie_id": m, "actor_id": a, "role": r} for m, a, r in roles],
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many movies
    try:
        found = actor_career_span(spark, str(tmp_path))
        spans = {tuple(r) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert spans == {(a, 1902, 1949, 48, 48) for a in range(100) if a != 1} | {
        (1, 1902, 1995, 49, 53), (None, 1903, 1903, 1, 2)
    }
    assert 0 < shuffled_rows(found) < 2.5 * len(roles)


def test_a_frequent_key_is_dealt_over_tasks(spark):
    rows = spark.range(1000).selectExpr("if(id < 900, 1, id) AS key", "id AS member")
    lookup = spark.range(1, 990).selectExpr("id AS key", "id * 2 AS double")
    found = join_spread(rows, lookup, "key", "member", part_rows=100)
    assert sorted((r.key, r.member, r.double) for r in found.collect()) == sorted(
        (k, i, 2 * k) for i in range(990) for k in [1 if i < 900 else i]
    )
    frequent = frequent_keys(rows, "key", 100)
    dealt = deal_rows(rows, frequent, "key", "member").groupBy("key", "_part").count().filter("key = 1").collect()
    assert len(dealt) == 9 and max(r["count"] for r in dealt) < 200
