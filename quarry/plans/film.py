"""Film-catalog analyses: counts, extremes, credit lookups, shares and rankings.

A credit is a ``movie_roles`` row; repeated rows count once, but one actor
may hold several different roles in a movie and each counts.  Directors of
a movie are the ids in its ``director_ids`` list and genres the names in its
``genres`` list; both are exploded with Spark's array functions, never with
Python.

Scale notes.  ``movie_roles`` is the big table and one movie holds about a
tenth of it, so per-movie work is done as partial aggregates (map-side
combine) and never as a window over one movie's credits.  Counts are
aggregated before any lookup join (movies, actors), so the lookups see one
row per group instead of one per credit.  Rankings use ``TakeOrderedAndProject``
or a rank limit below the shuffle (see ``quarry.operators.relational``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import safe_share
from quarry.functions.text import fold
from quarry.functions.time import century_decade_label, decade
from quarry.operators.relational import folded_counts, join_spread, rank_within, top_k
from quarry.sources.tables import Tables

CREDIT = ("actor_id", "movie_id", "role")


def credits(t: Tables) -> DataFrame:
    """Credit rows without exact copies."""
    return t.clean("movie_roles", *CREDIT)


def distinct_ids(col: str) -> F.Column:
    """The distinct non-NULL elements of a list column; an empty list for NULL."""
    return F.array_distinct(
        F.filter(F.coalesce(F.col(col), F.array()), lambda x: x.isNotNull())
    )


def movie_genres(t: Tables, movies: DataFrame | None = None) -> DataFrame:
    """``(movie_id, genre)`` once per distinct genre of each movie."""
    m = movies if movies is not None else t.raw("movies")
    return m.select(F.col("id").alias("movie_id"), F.explode(distinct_ids("genres")).alias("genre"))


# --------------------------------------------------------------------------
# Counts and extremes
# --------------------------------------------------------------------------


def catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the movies, actors and directors tables."""
    t = Tables(spark, root)
    parts = [
        t.raw(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in ("movies", "actors", "directors")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def movie_year_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Oldest movie (a NULL year sorts lowest) and newest movie (largest known year)."""
    movies = Tables(spark, root).raw("movies").select("id", "name", "year")
    oldest = top_k(movies, 1, F.asc_nulls_first("year"), F.asc("id"))
    newest = top_k(movies.filter(F.col("year").isNotNull()), 1, F.desc("year"), F.asc("id"))
    return oldest.select(F.lit("oldest").alias("extreme"), "id", "name", "year").unionByName(
        newest.select(F.lit("newest").alias("extreme"), "id", "name", "year")
    )


def movie_rank_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest- and lowest-rated movie; unrated movies never appear."""
    rated = Tables(spark, root).raw("movies").filter(F.col("rank").isNotNull()).select(
        "id", "name", "rank"
    )
    high = top_k(rated, 1, F.desc("rank"), F.asc("id"))
    low = top_k(rated, 1, F.asc("rank"), F.asc("id"))
    return high.select(F.lit("highest").alias("extreme"), "id", "name", "rank").unionByName(
        low.select(F.lit("lowest").alias("extreme"), "id", "name", "rank")
    )


def rank_range(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest rating among rated movies."""
    movies = Tables(spark, root).raw("movies")
    return movies.agg(F.min("rank").alias("min_rank"), F.max("rank").alias("max_rank"))


def most_frequent_title(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The ``k`` titles (compared folded) shared by the most movies."""
    movies = Tables(spark, root).raw("movies").select("name")
    groups = folded_counts(movies, "name", count_name="title_occurrence")
    return top_k(groups, k, F.desc("title_occurrence"), F.asc("_folded")).select(
        "name", "title_occurrence"
    )


def title_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Titles (compared folded) used by more than one movie."""
    movies = Tables(spark, root).raw("movies")
    return (
        movies.groupBy(fold("name").alias("_folded"))
        .agg(
            F.min("name").alias("name"),
            F.count(F.lit(1)).alias("n_movies"),
            F.count_distinct("year").alias("n_years"),
            F.min("id").alias("min_id"),
        )
        .filter(F.col("n_movies") >= 2)
        .select("name", "n_movies", "n_years", "min_id")
    )


def multi_director_count(spark: SparkSession, root: str, more_than: int = 1) -> DataFrame:
    """Movies whose director list holds more than ``more_than`` distinct ids."""
    movies = Tables(spark, root).raw("movies")
    return movies.agg(F.count_if(F.size(distinct_ids("director_ids")) > more_than).alias("n_movies"))


def most_directors(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The ``k`` movies with the most distinct directors, ties by lowest id."""
    movies = Tables(spark, root).raw("movies").select(
        "id", "name", F.size(distinct_ids("director_ids")).cast("long").alias("n_directors")
    )
    return top_k(movies, k, F.desc("n_directors"), F.asc("id"))


def prolific_directors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` known directors credited on the most movies."""
    t = Tables(spark, root)
    per_director = (
        t.raw("movies")
        .select(F.explode(distinct_ids("director_ids")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )
    named = per_director.join(t.raw("directors"), "id").select(
        "id", "first_name", "last_name", "n_movies"
    )
    return top_k(named, k, F.desc("n_movies"), F.asc("id"))


# --------------------------------------------------------------------------
# Cast sizes
# --------------------------------------------------------------------------


def _credits_per_movie(t: Tables) -> DataFrame:
    return credits(t).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_actors"))


def avg_cast_size(spark: SparkSession, root: str) -> DataFrame:
    """Mean credits per movie, over movie ids that have credits."""
    return _credits_per_movie(Tables(spark, root)).agg(F.avg("n_actors").alias("avg_actors"))


def cast_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Credits per credited movie id, largest first; ``id`` is NULL for unknown movies.

    Counted before the lookup join, so the join sees one row per movie.
    """
    t = Tables(spark, root)
    per_movie = _credits_per_movie(t)
    movies = t.raw("movies").select(F.col("id"))
    return (
        per_movie.join(movies, per_movie["movie_id"] == movies["id"], "left")
        .select("movie_id", "id", "n_actors")
        .orderBy(F.desc("n_actors"), F.asc("movie_id"))
    )


def genres_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genre count of every movie with genres, largest first."""
    movies = Tables(spark, root).raw("movies")
    n = F.size(distinct_ids("genres")).cast("long")
    return movies.select(n.alias("n_genre")).filter(F.col("n_genre") > 0).orderBy(F.desc("n_genre"))


def movies_without_credits(spark: SparkSession, root: str) -> DataFrame:
    """Movies whose id appears in no credit row."""
    t = Tables(spark, root)
    credited = t.raw("movie_roles").select(F.col("movie_id").alias("id")).distinct()
    return t.raw("movies").select("id", "name", "year").join(credited, "id", "left_anti")


# --------------------------------------------------------------------------
# Credit lookups
# --------------------------------------------------------------------------


def _credit_sheet(t: Tables, movies: DataFrame) -> DataFrame:
    """One row per (director, credit) of each movie, padded with NULLs.

    The selected movies are few, so the credits are first cut down to them
    with a semi-join; the fan-out happens only for the matched movies.
    """
    chosen = movies.select(
        F.col("id").alias("movie_id"), "name", F.explode_outer(distinct_ids("director_ids")).alias("director_id")
    )
    roles = credits(t).join(movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    directors = t.raw("directors").select(
        F.col("id").alias("director_id"),
        F.col("first_name").alias("director_name"),
        F.col("last_name").alias("director_surname"),
    )
    actors = t.raw("actors").select(
        F.col("id").alias("actor_id"),
        F.col("first_name").alias("actor_name"),
        F.col("last_name").alias("actor_surname"),
    )
    return (
        chosen.join(directors, "director_id", "left")
        .join(roles, "movie_id", "left")
        .join(actors, "actor_id", "left")
        .select("movie_id", "name", "director_name", "director_surname", "role",
                "actor_name", "actor_surname")
    )


def credits_by_title(spark: SparkSession, root: str, title: str = "Mar Lenbida, The") -> DataFrame:
    """Every director and cast credit of the movies with exactly this title (folded)."""
    t = Tables(spark, root)
    movies = t.raw("movies").filter(fold("name") == fold(F.lit(title)))
    return _credit_sheet(t, movies)


def credits_by_title_year(
    spark: SparkSession, root: str, phrase: str = "lenbida", year: int = 1985
) -> DataFrame:
    """Every director and cast credit of movies of ``year`` whose title contains ``phrase``."""
    t = Tables(spark, root)
    movies = t.raw("movies").filter(
        fold("name").contains(fold(F.lit(phrase))) & (F.col("year") == F.lit(year))
    )
    return _credit_sheet(t, movies)


def title_search(spark: SparkSession, root: str, phrase: str = "lenbida") -> DataFrame:
    """Movies whose folded title contains the folded phrase."""
    movies = Tables(spark, root).raw("movies")
    return movies.filter(fold("name").contains(fold(F.lit(phrase))))


def movie_by_director(
    spark: SparkSession,
    root: str,
    title: str = "Mar Lenbida, The",
    last_name: str = "Torrevar",
    first_name_part: str = "vig",
) -> DataFrame:
    """Movies with this exact title directed by someone of this surname and first-name part."""
    t = Tables(spark, root)
    movies = t.raw("movies").filter(fold("name") == fold(F.lit(title))).select(
        "id", "name", "year", "rank", F.explode(distinct_ids("director_ids")).alias("director_id")
    )
    directors = t.raw("directors").filter(
        (fold("last_name") == fold(F.lit(last_name)))
        & fold("first_name").contains(fold(F.lit(first_name_part)))
    ).select(F.col("id").alias("director_id"), "first_name", "last_name")
    return movies.join(directors, "director_id").select(
        "id", "name", "year", "rank", "director_id", "first_name", "last_name"
    )


def top_actor_by_role(
    spark: SparkSession, root: str, pattern: str = "himself", k: int = 1
) -> DataFrame:
    """The ``k`` known actors credited most often in roles containing ``pattern``."""
    t = Tables(spark, root)
    plays = (
        credits(t)
        .filter(fold("role").contains(fold(F.lit(pattern))))
        .join(t.raw("movies").select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("n_plays"))
    )
    actors = t.raw("actors").select(
        F.col("id").alias("actor_id"),
        F.col("first_name").alias("actor_name"),
        F.col("last_name").alias("actor_surname"),
    )
    return top_k(plays.join(actors, "actor_id"), k, F.desc("n_plays"), F.asc("actor_id")).select(
        "actor_id", "actor_name", "actor_surname", "n_plays"
    )


# --------------------------------------------------------------------------
# Names
# --------------------------------------------------------------------------

PEOPLE = ("actors", "directors")


def common_first_name(spark: SparkSession, root: str) -> DataFrame:
    """Most common first name (folded) of actors, and of directors."""
    t = Tables(spark, root)
    parts = []
    for people in PEOPLE:
        groups = folded_counts(t.raw(people).select("first_name"), "first_name", count_name="n_name")
        best = top_k(groups, 1, F.desc("n_name"), F.asc("_folded"))
        parts.append(best.select(F.lit(people).alias("people"), "first_name", "n_name"))
    return parts[0].unionByName(parts[1])


def common_full_name(spark: SparkSession, root: str, sep: str = "") -> DataFrame:
    """Most common full name (folded) of actors, and of directors.

    The full name is ``first + sep + last``; a NULL part makes it NULL and
    the row is ignored.  With ``sep=''`` 'Ann Abel' and 'Anna Bel' merge.
    """
    t = Tables(spark, root)
    parts = []
    for people in PEOPLE:
        full = t.raw(people).select(
            F.concat("first_name", F.lit(sep), "last_name").alias("full_name")
        )
        groups = folded_counts(full, "full_name", count_name="n_name")
        best = top_k(groups, 1, F.desc("n_name"), F.asc("_folded"))
        parts.append(best.select(F.lit(people).alias("people"), "full_name", "n_name"))
    return parts[0].unionByName(parts[1])


def find_namesakes(
    spark: SparkSession, root: str, people: str = "actors", first: str = "Bipa", last: str = "Bemarle"
) -> DataFrame:
    """All people of one table with this first and last name (folded, whole strings)."""
    if people not in PEOPLE:
        raise ValueError(f"people must be one of {PEOPLE}")
    df = Tables(spark, root).raw(people)
    if "gender" not in df.columns:
        df = df.withColumn("gender", F.lit(None).cast("string"))
    return df.filter(
        (fold("first_name") == fold(F.lit(first))) & (fold("last_name") == fold(F.lit(last)))
    ).select("id", "first_name", "last_name", "gender")


# --------------------------------------------------------------------------
# Gender
# --------------------------------------------------------------------------


def gender_counts(spark: SparkSession, root: str) -> DataFrame:
    """Actors per gender value; the NULL group counts 0."""
    actors = Tables(spark, root).raw("actors")
    return actors.groupBy("gender").agg(F.count("gender").alias("n_actors"))


def gender_share(spark: SparkSession, root: str) -> DataFrame:
    """Percentage per gender among actors with a known gender.

    The denominator is a scalar subquery, so the grouped rows never gather
    in one partition for a global window.
    """
    actors = Tables(spark, root).raw("actors")
    known = actors.agg(F.count("gender")).scalar()
    return actors.groupBy("gender").agg(F.count("gender").alias("_n")).select(
        "gender", safe_share(F.col("_n"), F.when(known > 0, known)).alias("gender_share")
    )


def _gendered_credits(t: Tables) -> DataFrame:
    actors = t.raw("actors").filter(F.col("gender").isin("F", "M")).select(
        F.col("id").alias("actor_id"), "gender"
    )
    return credits(t).join(actors, "actor_id")


def female_majority_movies(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Movies whose gendered credits are more than ``threshold`` female.

    ``n_movies_mixed_cast`` counts those that also have a male credit.
    """
    t = Tables(spark, root)
    # Counted before the join with the movies, which then sees one row for each.
    per_movie = (
        _gendered_credits(t)
        .groupBy("movie_id")
        .agg(F.count_if(F.col("gender") == "F").alias("f"), F.count_if(F.col("gender") == "M").alias("m"))
        .join(t.raw("movies").select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    )
    share = F.try_divide(F.col("f").cast("double"), (F.col("f") + F.col("m")).cast("double"))
    majority = share > F.lit(threshold)
    return per_movie.agg(
        F.count_if(majority).alias("n_movies"),
        F.count_if(majority & (F.col("m") >= 1)).alias("n_movies_mixed_cast"),
    )


def gender_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Female share of gendered credits per decade of film years."""
    t = Tables(spark, root)
    movies = t.raw("movies").filter(F.col("year").isNotNull()).select(
        F.col("id").alias("movie_id"), decade("year").alias("decade")
    )
    per_decade = join_spread(_gendered_credits(t), movies, "movie_id", "actor_id").groupBy("decade").agg(
        F.count_if(F.col("gender") == "F").alias("n_f"),
        F.count_if(F.col("gender") == "M").alias("n_m"),
    )
    return per_decade.select(
        "decade", "n_f", "n_m", safe_share(F.col("n_f"), F.col("n_f") + F.col("n_m")).alias("f_share")
    )


# --------------------------------------------------------------------------
# Time
# --------------------------------------------------------------------------


def movies_in_period(
    spark: SparkSession, root: str, start_year: int = 1990, end_year: int | None = 2000
) -> DataFrame:
    """Movies with ``start_year <= year < end_year`` (no upper bound when ``end_year`` is None)."""
    movies = Tables(spark, root).raw("movies")
    cond = F.col("year") >= F.lit(start_year)
    if end_year is not None:
        cond = cond & (F.col("year") < F.lit(end_year))
    return movies.filter(cond).agg(F.count(F.lit(1)).alias("n_movies")).select(
        F.lit(start_year).cast("int").alias("start_year"),
        F.lit(end_year).cast("int").alias("end_year"),
        "n_movies",
    )


def busiest_years(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` years with the most movies, ties by year (NULL lowest)."""
    movies = Tables(spark, root).raw("movies")
    per_year = movies.groupBy("year").agg(F.count(F.lit(1)).alias("n_movies"))
    return top_k(per_year, k, F.desc("n_movies"), F.asc_nulls_first("year"))


def actor_career_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last credited year, distinct movies and credits per actor id.

    After the join an actor's credits in a movie are in one task, so the first of
    them is marked there and movies are counted without a shuffle of their own.
    """
    t = Tables(spark, root)
    movies = t.raw("movies").filter(F.col("year").isNotNull()).select(
        F.col("id").alias("movie_id"), "year"
    )
    dated = join_spread(credits(t), movies, "movie_id", "actor_id", keep_part=True)
    same_movie = Window.partitionBy("actor_id", "movie_id", "_part").orderBy("year")
    return dated.withColumn("_nth", F.row_number().over(same_movie)).groupBy("actor_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_if(F.col("_nth") == 1).alias("n_movies"),
        F.count(F.lit(1)).alias("n_credits"),
    )


# --------------------------------------------------------------------------
# Genres
# --------------------------------------------------------------------------


def _top_genres(movies: DataFrame, k: int) -> DataFrame:
    genres = F.explode_outer(
        F.when(F.size(distinct_ids("genres")) > 0, distinct_ids("genres"))
    )
    counts = movies.select(genres.alias("genre")).groupBy("genre").agg(
        F.count("genre").alias("n_movies")
    )
    return top_k(counts, k, F.desc("n_movies"), F.asc_nulls_first("genre"))


def top_genres(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most common genres; movies without genres form a NULL group of 0."""
    return _top_genres(Tables(spark, root).raw("movies"), k)


def top_genres_before(spark: SparkSession, root: str, before: int = 1920, k: int = 5) -> DataFrame:
    """``top_genres`` over movies released before ``before``."""
    movies = Tables(spark, root).raw("movies").filter(F.col("year") < F.lit(before))
    return _top_genres(movies, k)


def avg_rank_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Rated movies and their mean rating per genre."""
    movies = Tables(spark, root).raw("movies").filter(F.col("rank").isNotNull())
    return movies.select("rank", F.explode(distinct_ids("genres")).alias("genre")).groupBy(
        "genre"
    ).agg(F.count(F.lit(1)).alias("n_rated"), F.avg("rank").alias("mean_rank"))


def genre_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Movies listing both genres, per unordered pair of genre names.

    Movies are first counted per distinct sorted genre set (a partial
    aggregate), and pairs are formed once per distinct set, weighted by its
    count; the pair expansion never runs per movie.
    """
    movies = Tables(spark, root).raw("movies")
    sets = movies.select(F.array_sort(distinct_ids("genres")).alias("gs")).filter(
        F.size("gs") >= 2
    ).groupBy("gs").agg(F.count(F.lit(1)).alias("w"))
    idx = sets.select("gs", "w", F.posexplode("gs").alias("i", "genre_a"))
    pairs = idx.select(
        "w", "genre_a",
        F.explode(F.slice("gs", F.col("i") + 2, F.size("gs"))).alias("genre_b"),
    )
    return pairs.groupBy("genre_a", "genre_b").agg(F.sum("w").cast("long").alias("n_movies"))


def top_genres_by_decade(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Genres ranked within each decade of 1900-1999, keeping ties at the cut."""
    t = Tables(spark, root)
    movies = t.raw("movies").select(
        "genres", century_decade_label("year").alias("decade")
    ).filter(F.col("decade").isNotNull())
    counts = movies.select("decade", F.explode(distinct_ids("genres")).alias("genre")).groupBy(
        "decade", "genre"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return rank_within(counts, ["decade"], F.desc("_n"), n, "genre_ranking").select(
        "genre", "decade", "genre_ranking"
    )


def _decade_name_counts(t: Tables, by_gender: bool) -> DataFrame:
    movies = t.raw("movies").select(
        F.col("id").alias("movie_id"), century_decade_label("year").alias("decade")
    ).filter(F.col("decade").isNotNull())
    actors = t.raw("actors").filter(F.col("first_name").isNotNull()).select(
        F.col("id").alias("actor_id"), "first_name", "gender"
    )
    # Count credits per actor and decade before the name lookup: one row per
    # (actor, decade) reaches the actor join instead of one per credit.
    per_actor = join_spread(credits(t), movies, "movie_id", "actor_id").groupBy("decade", "actor_id").agg(
        F.count(F.lit(1)).alias("_c")
    )
    named = per_actor.join(actors, "actor_id")
    keys = ["decade", "gender"] if by_gender else ["decade"]
    return named.groupBy(*keys, fold("first_name").alias("_folded")).agg(
        F.min("first_name").alias("first_name"), F.sum("_c").alias("_n")
    )


def top_names_by_decade(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The most credited actor first names (folded) per decade of 1900-1999."""
    counts = _decade_name_counts(Tables(spark, root), by_gender=False)
    return rank_within(counts, ["decade"], F.desc("_n"), n, "name_ranking").select(
        "first_name", "decade", "name_ranking"
    )


def top_names_by_decade_gender(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Names counted per (decade, gender) but ranked per decade across genders."""
    counts = _decade_name_counts(Tables(spark, root), by_gender=True)
    return rank_within(counts, ["decade"], F.desc("_n"), n, "name_ranking").select(
        "first_name", "gender", "decade", "name_ranking"
    )


def top_actors_by_decade(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most credited actor ids per decade of film years, keeping ties."""
    t = Tables(spark, root)
    movies = t.raw("movies").filter(F.col("year").isNotNull()).select(
        F.col("id").alias("movie_id"), decade("year").alias("decade")
    )
    counts = join_spread(credits(t), movies, "movie_id", "actor_id").groupBy("decade", "actor_id").agg(
        F.count(F.lit(1)).alias("n_credits")
    )
    return rank_within(counts, ["decade"], F.desc("n_credits"), n, "actor_ranking").select(
        "decade", "actor_id", "n_credits", "actor_ranking"
    )


def director_actor_pairs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` director and actor pairs sharing the most movies.

    A pair shares a movie when the director is in its ``director_ids`` and
    the actor has a credit in it; actor ids missing from ``actors`` count.
    Nearly all pairs share a movie or two, so few are formed: first those of the
    ``k`` actors with the most movies.  The ``k``-th best of these shares ``least``
    movies, so directors and actors with fewer movies than that cannot be in the
    result.
    """
    t = Tables(spark, root)
    casts = t.clean("movie_roles", "movie_id", "actor_id")
    directors = t.raw("movies").select(
        F.col("id").alias("movie_id"), distinct_ids("director_ids").alias("directors")
    ).filter(F.size("directors") > 0)

    def shared(casts: DataFrame, directors: DataFrame) -> DataFrame:
        pairs = join_spread(casts, directors, "movie_id", "actor_id").select(
            F.explode("directors").alias("director_id"), "actor_id"
        )
        return pairs.groupBy("director_id", "actor_id").agg(F.count(F.lit(1)).alias("n_movies"))

    # The same filter in every use of the casts lets Spark build them once.
    casts = casts.filter("movie_id IS NOT NULL AND actor_id IS NOT NULL")
    careers = casts.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n"))
    leaders = F.broadcast(top_k(careers, k, F.desc("n"), F.asc("actor_id")))
    best = shared(casts.join(leaders, "actor_id", "left_semi"), directors).orderBy(F.desc("n_movies")).limit(k)
    least = best.agg(F.when(F.count(F.lit(1)) == k, F.min("n_movies")).otherwise(1)).scalar()
    directed = directors.select("movie_id", F.explode("directors").alias("director_id"))
    busy_directors = directed.groupBy("director_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    busy_actors = careers.filter(F.col("n") >= least)
    lists = directed.join(busy_directors, "director_id", "left_semi").groupBy("movie_id").agg(
        F.collect_list("director_id").alias("directors")
    )
    return top_k(
        shared(casts.join(busy_actors, "actor_id", "left_semi"), lists), k, F.desc("n_movies"), F.asc("director_id"), F.asc("actor_id")
    )


def acting_directors(spark: SparkSession, root: str) -> DataFrame:
    """Directors with a credit in their own movies, found by name.

    Directors and actors have separate ids, so a director and an actor of one
    movie are the same person when first and last names agree (folded, outer
    blanks removed).  Movie and names are joined together: a large cast is
    spread by name and never multiplied by its directors.
    """
    t = Tables(spark, root)
    names = [fold(F.trim(F.col(c))).alias(f"_{c}") for c in ("first_name", "last_name")]
    directed = t.raw("movies").select(
        F.col("id").alias("movie_id"), F.explode(distinct_ids("director_ids")).alias("director_id")
    )
    totals = directed.groupBy("director_id").agg(F.count(F.lit(1)).alias("n_directed"))
    directors = directed.join(t.raw("directors").select(F.col("id").alias("director_id"), *names), "director_id")
    actors = t.clean("movie_roles", "movie_id", "actor_id").join(
        t.raw("actors").select(F.col("id").alias("actor_id"), *names), "actor_id"
    )
    return (
        directors.join(actors, ["movie_id", "_first_name", "_last_name"])
        .groupBy("director_id", "actor_id")
        .agg(F.count(F.lit(1)).alias("n_acted"))
        .join(totals, "director_id")
        .select("director_id", "actor_id", "n_acted", "n_directed")
    )


def director_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per director and genre: movies of the director listing it, and their share.

    Directors are the ids in the movies' ``director_ids`` lists, whether or
    not ``directors`` names them; the share is over all of the director's
    movies, those without genres included.  A movie has at most a handful of
    genres, so the movie join adds a few rows per directing credit.
    """
    t = Tables(spark, root)
    movies = t.raw("movies")
    directed = movies.select(
        F.col("id").alias("movie_id"), F.explode(distinct_ids("director_ids")).alias("director_id")
    )
    totals = directed.groupBy("director_id").agg(F.count(F.lit(1)).alias("n_directed"))
    per_genre = directed.join(movie_genres(t, movies), "movie_id").groupBy(
        "director_id", "genre"
    ).agg(F.count(F.lit(1)).alias("n_movies"))
    return per_genre.join(totals, "director_id").select(
        "director_id", "genre", "n_movies", "n_directed",
        safe_share(F.col("n_movies"), F.col("n_directed")).alias("genre_share"),
    )


def approx_distinct_actors_by_decade(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct credited actors per decade (HyperLogLog++ sketch)."""
    t = Tables(spark, root)
    movies = t.raw("movies").filter(F.col("year").isNotNull()).select(
        F.col("id").alias("movie_id"), decade("year").alias("decade")
    )
    return join_spread(t.raw("movie_roles"), movies, "movie_id", "actor_id").groupBy("decade").agg(
        F.approx_count_distinct("actor_id", rsd).alias("n_actors_est")
    )


def approx_frequent_titles(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Folded titles making up at least ``share`` of all movies, with their counts.

    Counting folded titles is one partial aggregate, which already bounds
    the shuffle by the number of distinct titles per task; the counts are
    exact, which the estimate contract allows.
    """
    movies = Tables(spark, root).raw("movies")
    n_all = movies.agg(F.count(F.lit(1))).scalar()
    counts = movies.groupBy(fold("name").alias("title")).agg(F.count(F.lit(1)).alias("n_est"))
    return counts.filter(F.col("n_est") >= n_all * F.lit(share))
