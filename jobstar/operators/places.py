"""Resolving free-text locations to a city and country by a dictionary of known places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def place_name(text: Column) -> Column:
    """A name as it is compared: lower case, trimmed, one space for any white space; NULL if nothing is left."""
    name = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    return F.when(name != "", name)


def _one_code(places: DataFrame, name: str) -> DataFrame:
    """Names that stand for a single country, with its code."""
    codes = places.groupBy(place_name(F.col(name)).alias("name")).agg(F.min("code").alias("code"), F.max("code").alias("other"))
    return codes.where("name is not null and code = other").select("name", "code")


def resolve_locations(postings: DataFrame, cities: DataFrame, countries: DataFrame, location: str = "location") -> DataFrame:
    """``postings`` with ``city`` and ``country_code`` of their free-text ``location``.

    ``cities`` has ``city`` and ``code``, ``countries`` has ``country`` and ``code``.  The parts
    between commas are looked up: the last one that names a single country decides the country,
    or else the first that names a city known in a single country.  The city is the first part
    known in that country, in its least known spelling.  What stays unknown is NULL.

    Each different location is resolved once, however many postings share it.
    """
    texts = postings.where(F.col(location).isNotNull()).select(F.col(location).alias("_text")).distinct()
    parts = texts.select("_text", F.posexplode(F.split("_text", ",")).alias("at", "part")).select("_text", "at", place_name(F.col("part")).alias("name"))
    parts = parts.where("name is not null")
    named = (parts.join(_one_code(countries, "country").withColumnRenamed("code", "by_country"), "name", "left")
             .join(_one_code(cities, "city").withColumnRenamed("code", "by_city"), "name", "left"))
    found = named.groupBy("_text").agg(
        F.coalesce(F.max_by("by_country", F.when(F.col("by_country").isNotNull(), F.col("at"))),
                   F.min_by("by_city", F.when(F.col("by_city").isNotNull(), F.col("at")))).alias("country_code")).where("country_code is not null")
    known = cities.groupBy(place_name(F.col("city")).alias("name"), F.col("code").alias("country_code")).agg(F.min(F.btrim("city")).alias("city"))
    in_country = (parts.join(found, "_text").join(known, ["name", "country_code"]).groupBy("_text").agg(F.min_by("city", "at").alias("city")))
    resolved = found.join(in_country, "_text", "left")
    return postings.join(resolved, postings[location] == resolved["_text"], "left").drop("_text")
