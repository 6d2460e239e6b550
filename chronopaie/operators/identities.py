"""Employees who may stand on the roster under two ids.

Their hours are then split between the ids, and overtime is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopaie.functions.names import name_form


def _keys(name: Column) -> Column:
    """Hashes of ``name`` and of all that is left of it without one letter.

    Two names that differ by one letter inserted, deleted or replaced share one of these.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(
        F.concat(F.substring(name, 1, i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def split_identities(employes: DataFrame) -> DataFrame:
    """Pairs of roster ids whose names are equal but for spelling (``ecart`` 0) or one letter (1).

    Case, accents, spaces, hyphens and apostrophes don't count; first and last
    names are compared each with its like. Rows without an id (NULL or 0), or
    with a name that is NULL or has no letters, are left out. An id listed under
    several names takes the nearest of them. Pairs aren't chained.

    Distinct names are compared, not people, and only those that share a hash
    of what is left without some letter. Their number is bounded by the
    alphabet, however common a name is; people are joined to the pairs of
    names found. A name that n ids share does give all its pairs of ids.
    """
    people = employes.where(F.coalesce("id_employe", F.lit(0)) != 0).select(
        "id_employe", name_form("prenom").alias("prenom"), name_form("nom").alias("nom")
    ).where((F.col("prenom") != "") & (F.col("nom") != "")).distinct()
    # forms have no blanks, so one keeps first and last names apart
    names = people.select(F.concat_ws(" ", "prenom", "nom").alias("nom_entier")).distinct()
    # a name has more hashes than letters, which the planner doesn't count: without the hint it may broadcast them all
    keyed = names.select("nom_entier", F.explode(_keys(F.col("nom_entier"))).alias("cle")).hint("merge")
    one, other = keyed.alias("a"), keyed.alias("b")
    first_names, last_names = ([F.split_part(f"{side}.nom_entier", F.lit(" "), F.lit(part)) for side in "ab"] for part in (1, 2))
    distance = F.levenshtein(*first_names) + F.levenshtein(*last_names)
    near = one.join(other, (F.col("a.cle") == F.col("b.cle")) & (F.col("a.nom_entier") < F.col("b.nom_entier"))).where(
        distance <= 1).select(F.col("a.nom_entier").alias("nom_a"), F.col("b.nom_entier").alias("nom_b")).distinct()
    ids = people.select("id_employe", F.concat_ws(" ", "prenom", "nom").alias("nom_entier"))
    first, second = ids.toDF("id_1", "nom_a"), ids.toDF("id_2", "nom_b")
    pairs = first.join(near, "nom_a").join(second, "nom_b").select("id_1", "id_2", F.lit(1).alias("ecart")).unionByName(
        first.join(second, F.col("nom_a") == F.col("nom_b")).select("id_1", "id_2", F.lit(0).alias("ecart")).where("id_1 < id_2"))
    return pairs.where("id_1 <> id_2").groupBy(F.least("id_1", "id_2").alias("id_a"), F.greatest("id_1", "id_2").alias("id_b")).agg(
        F.min("ecart").alias("ecart"))
