"""Loading: clean tables, quarantine, reruns, schema checks and the profile."""

from __future__ import annotations

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.plans.load import LOAD_KEYS, commerce_load, load_tables, read_clean, table_profile
from quarry.sources.schemas import COMMERCE_TABLES, FILM_TABLES, SCHEMAS
from quarry.sources.tables import SchemaMismatch, Tables


def test_clean_tables_have_unique_non_null_keys(spark, odd):
    out = tempfile.mkdtemp(prefix="quarry-load-")
    summary = {r.table_name: r for r in commerce_load(spark, odd, out=out).collect()}
    for name in COMMERCE_TABLES:
        clean = read_clean(spark, out, name)
        key = list(LOAD_KEYS[name])
        assert clean.count() == summary[name].rows_written
        assert clean.select(*key).distinct().count() == clean.count()
        assert clean.filter(" OR ".join(f"{k} IS NULL" for k in key)).count() == 0
        quarantined = spark.read.parquet(f"{out}/_quarantine/{name}")
        assert quarantined.count() == summary[name].rows_quarantined


def test_rerun_gives_the_same_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="quarry-load-")
    first = sorted(commerce_load(spark, odd, out=out).collect())
    before = sorted(read_clean(spark, out, "order_items").collect())
    again = sorted(commerce_load(spark, odd, out=out).collect())
    assert first == again
    assert sorted(read_clean(spark, out, "order_items").collect()) == before


def test_each_row_is_read_once(spark, odd, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        seen.add(1)
        return value

    raw = Tables.raw
    monkeypatch.setattr(Tables, "raw", lambda t, name: raw(t, name).withColumn("order_id", counted("order_id")))
    summary = load_tables(spark, odd, ("order_items",), tempfile.mkdtemp(prefix="quarry-load-")).first()
    assert seen.value == summary.rows_read > 0


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_rows_with_a_contested_or_missing_key_are_set_aside(spark, tmp_path, broadcast):
    # Made-up items: a copy, two rows that claim one key, keys that lack a part, and a plain row.
    keys = [("a", 1, "p")] * 2 + [("b", 1, "p"), ("b", 1, "q"), ("b", 1, "q"), ("b", 2, "p")]
    keys += [(None, 1, "p"), (None, 1, "q"), ("c", None, "p"), ("c", None, "p")]
    names = ("order_id", "order_item_id", "product_id")
    rows = [{f: dict(zip(names, k)).get(f) for f in SCHEMAS["order_items"].names} for k in keys]
    spark.createDataFrame(rows, SCHEMAS["order_items"]).write.parquet(f"{tmp_path}/order_items.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        summary = load_tables(spark, str(tmp_path), ("order_items",), f"{tmp_path}/out").first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert tuple(summary) == ("order_items", 10, 3, 5, 2)
    clean = read_clean(spark, f"{tmp_path}/out", "order_items").select(*names).collect()
    assert {tuple(r) for r in clean} == {("a", 1, "p"), ("b", 2, "p")}
    aside = spark.read.parquet(f"{tmp_path}/out/_quarantine/order_items").select(*names, "copies").collect()
    assert {tuple(r) for r in aside} == {
        ("b", 1, "p", 1), ("b", 1, "q", 2), (None, 1, "p", 1), (None, 1, "q", 1), ("c", None, "p", 2)
    }


def test_mistyped_column_fails_at_read(spark, odd):
    bad = tempfile.mkdtemp(prefix="quarry-bad-")
    # A made-up copy of geo whose zip prefix is stored as a number.
    geo = spark.read.parquet(f"{odd}/geo.parquet")
    geo.withColumn("zip_code_prefix", F.col("zip_code_prefix").cast("double")).write.parquet(
        f"{bad}/geo.parquet"
    )
    with pytest.raises(SchemaMismatch):
        Tables(spark, bad).raw("geo")


def test_profile_counts_match_duckdb(spark, odd):
    got = {(r.table_name, r.column_name): (r.n_rows, r.n_nulls, r.position)
           for r in table_profile(spark, odd).collect()}
    con = duckdb.connect()
    for name in COMMERCE_TABLES + FILM_TABLES:
        path = f"{odd}/{name}.parquet"
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()]
        n_rows = con.execute(f"SELECT COUNT(*) FROM read_parquet('{path}')").fetchone()[0]
        for pos, c in enumerate(cols, start=1):
            nulls = con.execute(
                f'SELECT COUNT(*) FROM read_parquet(\'{path}\') WHERE "{c}" IS NULL'
            ).fetchone()[0]
            assert got[(name, c)] == (n_rows, nulls, pos)
    types = {r.data_type for r in table_profile(spark, odd).collect()}
    assert "timestamp_ntz" in types and "array<string>" in types
