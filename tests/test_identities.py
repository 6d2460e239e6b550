"""Roster ids that may be one person, against a comparison of all pairs."""

import itertools

import pytest

from chronopaie import jobs
from chronopaie.functions.names import letters_only
from chronopaie.operators.identities import split_identities

STAFF = "id_employe BIGINT, prenom STRING, nom STRING"


def distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def all_pairs(rows):
    people = {(i, letters_only(first), letters_only(last)) for i, first, last in rows if i}
    people = [p for p in people if p[1] and p[2]]
    found = {}
    for (i, first, last), (j, other_first, other_last) in itertools.combinations(people, 2):
        if i == j or abs(len(first) - len(other_first)) + abs(len(last) - len(other_last)) > 1:
            continue
        if first != other_first and last != other_last:
            continue
        apart = distance(first, other_first) + distance(last, other_last)
        if apart <= 1:
            pair = (min(i, j), max(i, j))
            found[pair] = min(apart, found.get(pair, 1))
    return sorted((*pair, apart) for pair, apart in found.items())


def test_spellings_and_single_letters(spark):
    # Made-up names: spellings of one name, one letter more, less or other, swapped and blank names.
    rows = [(1, "Jean-Paul", "D'Arc"), (2, "jean paul", "DARC"), (3, "Jean Paul", "Darcy"), (4, "Jean Pau", "Darc"),
            (5, "Jean Paol", "Darcy"), (6, "Darc", "Jean Paul"), (7, None, "Darc"), (8, "--", "Darc"), (None, "Jean Paul", "Darc"),
            (0, "Jean Paul", "Darc"), (9, "Zoé", "Li"), (10, "Zoé", "Li"), (10, "Other", "Name"), (9, "Zoé", "Li"),
            (11, "Zo", "Éli"), (12, "ﬁona", "x" * 3000), (13, "Fiona", "x" * 2999)]
    found = split_identities(spark.createDataFrame(rows, STAFF))
    assert found.columns == ["id_a", "id_b", "ecart"]
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)
    assert (9, 10, 0) in all_pairs(rows) and (12, 13, 1) in all_pairs(rows) and (1, 3, 1) in all_pairs(rows)


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_the_roster_gives_the_pairs_of_a_full_comparison(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/employes.parquet").select("id_employe", "prenom", "nom").collect()]
    assert sorted(map(tuple, jobs.split_identities(spark, path).collect())) == all_pairs(rows)


def test_hashes_of_names_are_never_broadcast(spark, sf0001):
    plan = jobs.split_identities(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [cle" in plan and "BroadcastHashJoin [cle" not in plan
