"""Different spellings of a street block brought together, so that reports about one address count together.

Spellings that differ by one letter of one word share what is left of that word
after a letter is taken out. So each spelling is filed under those remainders,
and an equi-join finds the candidates without comparing all spellings. They are
then checked letter by letter, and must also lie close to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geodesic import geodesic_km
from blotter.operators.components import connected_components
from blotter.operators.filters import filter_located
from blotter.operators.nearby import cell, cells_around
from blotter.plans import sql_checks as q
from blotter.tables import load_incidents

NEAR_KM = 0.2
# Shorter words, and those with digits, tell streets and house numbers apart by a single letter.
LEAST_LETTERS = 5


def plain_form(text: str) -> Column:
    """Upper case, with each run of white space made one space and none at the ends."""
    return F.upper(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def _without(word: Column, at: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word)))


def _swapped(word: Column, at: Column) -> Column:
    """The word with the letters at `at` and after it exchanged."""
    return F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.lit(1)),
                    F.substring(word, at, F.lit(1)), F.substring(word, at + 2, F.length(word)))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one letter inserted, removed or replaced, or two adjacent ones exchanged, turn word a into b."""
    exchanged = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: _swapped(a, i) == b)
    return (F.levenshtein(a, b) == 1) | ((a != b) & (F.length(a) == F.length(b)) & exchanged)


def similar_spellings(forms: DataFrame) -> DataFrame:
    """a and b, a < b, of all distinct forms (`form`) that differ by one slip in one long word."""
    words = F.split("form", " ")
    parted = (forms.select("form", words.alias("words"), F.posexplode(words).alias("at", "word"))
              .where((F.length("word") >= LEAST_LETTERS) & ~F.col("word").rlike(r"(?U)\d"))
              .select("form", "at", "word", F.array_join(F.slice("words", F.lit(1), F.col("at")), " ").alias("before"),
                      F.array_join(F.slice("words", F.col("at") + 2, F.size("words")), " ").alias("after")))
    word = F.col("word")
    remainders = F.array_distinct(F.concat(F.array(word), F.transform(
        F.sequence(F.lit(1), F.length(word)), lambda i: _without(word, i))))
    filed = parted.withColumn("rest", F.explode(remainders))
    key = ["at", "before", "after", "rest"]
    other = filed.select(*key, F.col("form").alias("b"), F.col("word").alias("other"))
    return (filed.withColumnRenamed("form", "a").join(other, key).where("a < b")
            .where(one_slip_apart(F.col("word"), F.col("other"))).select("a", "b").distinct())


def close_pairs(pairs: DataFrame, spots: DataFrame, km: float) -> DataFrame:
    """The pairs (a, b) of forms of which some spots (form, lat, lon) lie at most `km` apart."""
    here = spots.select(F.col("form").alias("a"), "lat", "lon")
    there = spots.select(F.col("form").alias("b"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
                         cell("lat", "lon", km).alias("cell"))
    return (pairs.join(here, "a").withColumn("cell", F.explode(cells_around("lat", "lon", km)))
            .join(there, ["b", "cell"]).where(geodesic_km("lat", "lon", "to_lat", "to_lon") <= km)
            .select("a", "b").distinct())


def street_blocks(incidents: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """location, block and incidents of every distinct location, as spelled.

    Spellings are linked if they are one slip apart and lie close to each other, also through
    others. A block has the plain form that most incidents use, ties to the first. A null location has a null block.
    """
    located = filter_located(incidents.select(plain_form("location").alias("form"), "lat", "lon")).distinct()
    counted = incidents.groupBy("location").agg(F.count(F.lit(1)).alias("incidents")).withColumn(
        "form", plain_form("location"))
    forms = counted.groupBy("form").agg(F.sum("incidents").alias("n"))
    linked = connected_components(close_pairs(similar_spellings(forms.select("form")), located, km))
    grouped = forms.join(linked.withColumnRenamed("id", "form"), "form", "left").withColumn(
        "group", F.coalesce("component", "form")).select("form", "n", "group")
    named = grouped.groupBy("group").agg(F.min(F.struct(-F.col("n"), "form"))["form"].alias("block"))
    return counted.join(grouped.join(named, "group").select("form", "block"), "form", "left").select(
        "location", "block", "incidents")


def same_street_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_blocks(load_incidents(spark, data_dir).select("location", "lat", "lon"))


SAME_STREET_BLOCKS_SQL = f"""
WITH RECURSIVE {q.INCIDENTS_CTE},
spelled AS MATERIALIZED (
  SELECT location, upper(trim(regexp_replace(location, '\\s+', ' ', 'g'))) AS form, lat, lon FROM incidents),
forms AS MATERIALIZED (SELECT form, COUNT(*) AS n, string_split(form, ' ') AS words FROM spelled GROUP BY form),
differing AS (
  SELECT a.form AS a, b.form AS b, a.words AS wa, b.words AS wb,
         list_filter(range(1, len(a.words) + 1), lambda i: a.words[i] <> b.words[i]) AS slips
  FROM forms a JOIN forms b ON a.form < b.form AND len(a.words) = len(b.words)),
alike AS MATERIALIZED (
  SELECT a, b FROM differing WHERE len(slips) = 1 AND least(length(wa[slips[1]]), length(wb[slips[1]])) >= 5
    AND NOT regexp_matches(wa[slips[1]] || wb[slips[1]], '[0-9]') AND damerau_levenshtein(wa[slips[1]], wb[slips[1]]) = 1),
spots AS MATERIALIZED (SELECT DISTINCT form, lat, lon FROM spelled WHERE {q.LOCATED}),
pairs AS (
  SELECT a, b, s.lat AS lat1, s.lon AS lon1, t.lat AS lat2, t.lon AS lon2
  FROM alike JOIN spots s ON s.form = a JOIN spots t ON t.form = b),
{q.vincenty_ctes('pairs')},
links AS MATERIALIZED (SELECT a, b FROM measured WHERE km <= 0.2 UNION SELECT b, a FROM measured WHERE km <= 0.2),
reached AS (SELECT form, form AS other FROM forms UNION SELECT r.form, l.b FROM reached r JOIN links l ON r.other = l.a),
blocks AS (
  SELECT r.form, first(r.other ORDER BY f.n DESC, r.other) AS block FROM reached r JOIN forms f ON r.other = f.form
  GROUP BY r.form)
SELECT s.location, b.block, COUNT(*) AS incidents FROM spelled s JOIN blocks b ON s.form = b.form GROUP BY ALL
"""
