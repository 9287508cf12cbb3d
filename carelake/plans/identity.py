"""Who is who: patients who were registered under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci
from carelake.operators.components import connected_components
from carelake.session import shared_dir
from carelake.sources.raw import read_raw

#: What names are freed of before they are compared.
IGNORED = r"(?U)[\s'-]"
#: Stands before the names of nodes that are not ids, and comes after all other characters.
LAST_CHARACTER = "\U0010ffff"


def _node(kind: str, *values: Column) -> Column:
    """A node of the graph for some values in common. Lengths keep neighbouring values apart."""
    parts = [part for value in values for part in (F.length(value).cast("string"), F.lit(" "), value)]
    return F.concat(F.lit(LAST_CHARACTER), F.md5(F.concat(F.lit(kind), *parts).cast("binary")))


def _similar_names(names: DataFrame) -> DataFrame:
    """Edges between names of equal ``born`` and ``first`` whose ``last`` differs by one character."""
    # Only where there are several last names does it matter how much they differ.
    several = names.groupBy("born", "first").agg(F.min("last").alias("low"), F.max("last").alias("high")).where("low != high")
    names = names.join(several.select("born", "first"), ["born", "first"])
    place = F.explode(F.sequence(F.lit(1), F.length("last"))).alias("place")
    own, before, after = _node("name", F.col("born"), F.col("first"), F.col("last")), F.expr("left(last, place - 1)"), F.expr("substr(last, place + 1)")
    places = names.select("born", "first", "last", place)
    # Names that agree in all but one place differ by one replaced character at most.
    replaced = places.select(own.alias("a"), _node("gap", F.col("born"), F.col("first"), before, after).alias("b"))
    # A name without one of its characters counts only if somebody has that name.
    shorter = places.select(own.alias("a"), _node("name", F.col("born"), F.col("first"), F.concat(before, after)).alias("b"))
    return replaced.union(shorter.join(names.select(own.alias("b")), "b", "left_semi").select("a", "b"))


def patient_identity_groups(patients: DataFrame) -> DataFrame:
    """One ``person_id`` for all ids of a person: the smallest one, with the number of ids (``group_size``).

    Two ids are one person's if rows of theirs have the same birth date and either the same digits in SSN or the same
    first name and last names that differ by one character at most. Case, white space, apostrophes and hyphens in names
    do not count. Whoever is linked through others belongs together too. Missing or empty values match nothing.

    Ids are linked with the values they have, not with each other, so a value that very many share makes no pairs.
    """
    shared_dir(patients.sparkSession)

    def cleaned(column: str) -> Column:
        name = F.regexp_replace(F.lower(col_ci(patients, column)), IGNORED, "")
        return F.when(name != "", name).alias(column.lower())

    digits = F.regexp_replace(col_ci(patients, "SSN"), "[^0-9]", "")
    rows = patients.select(
        col_ci(patients, "Id").alias("id"), col_ci(patients, "BIRTHDATE").cast("string").alias("born"), digits.alias("digits"), cleaned("FIRST"), cleaned("LAST")
    )
    rows = rows.where("id IS NOT NULL").distinct()
    numbered = rows.where("born IS NOT NULL AND digits != ''").select(F.col("id").alias("a"), _node("ssn", F.col("born"), F.col("digits")).alias("b"))
    named = rows.dropna(subset=["born", "first", "last"])
    own_names = named.select(F.col("id").alias("a"), _node("name", F.col("born"), F.col("first"), F.col("last")).alias("b"))
    edges = numbered.union(own_names).union(_similar_names(named.select("born", "first", "last").distinct()))
    # Ids come before all other nodes, so the smallest node of a component is an id.
    found = connected_components(edges).withColumnRenamed("node", "id")
    people = rows.select("id").distinct().join(found, "id", "left").select(F.col("id").alias("patient_id"), F.coalesce("component", "id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("group_size"))
    return people.join(sizes, "person_id").select("patient_id", "person_id", "group_size")


def report_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return patient_identity_groups(read_raw(spark, source_dir, "patients"))
