"""Places listed under several spellings, against a comparison of all pairs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import addresses, linkage
from marketlens.session import read_table
from tests.helpers import data_dir, odd_dir


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(rows):
    """Smallest id and size of each row's place."""
    keys = [
        (number and number.lower().replace(" ", ""), code and code[:2], f"{street} {town}".lower()) for _, number, street, town, code in rows
    ]
    place = list(range(len(rows)))

    def root(i):
        while place[i] != i:
            i = place[i]
        return i

    for i, a in enumerate(keys):
        for j in range(i):
            b = keys[j]
            if a[:2] == b[:2] and abs(len(a[2]) - len(b[2])) <= 2 and root(i) != root(j) and edits(a[2], b[2]) <= 2:
                place[root(i)] = root(j)
    members = {}
    for i, row in enumerate(rows):
        members.setdefault(root(i), []).append(row[0])
    return {row[0]: (min(members[root(i)]), len(members[root(i)])) for i, row in enumerate(rows)}


COLUMNS = ["id_bano", "numero_voie", "nom_voie", "nom_commune", "code_postal"]


def check(table):
    got = {r["id"]: (r["place_id"], r["listings"]) for r in addresses.same_places(table).collect()}
    assert got == brute_force([tuple(r) for r in table.select(COLUMNS).collect()])


def test_made_up_names(spark):
    rng = random.Random(7)
    names = ["", "a", "rue é", "rue des lilas", "avenue foch"]
    rows = []
    for i in range(250):
        name = list(rng.choice(names))
        for _ in range(rng.randrange(4)):
            place = rng.randrange(len(name) + 1)
            name[place : place + rng.randrange(2)] = rng.choice(["", "x", "É"])
        rows.append((f"id{i}", rng.choice(["1", "1 Bis", "1bis", None]), "".join(name), rng.choice(["b", "bc"]), rng.choice(["75001", "75", None])))
    check(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)))


@pytest.mark.parametrize("folder", [data_dir("0.001"), odd_dir()], ids=["sf0.001", "odd"])
def test_listings_without_accents(spark, folder):
    listed = read_table(spark, folder, "street_addresses").select(COLUMNS)
    plain = listed.withColumns({"id_bano": F.concat(F.lit("b-"), "id_bano"), "nom_voie": F.regexp_replace("nom_voie", "[^\\x00-\\x7F]", "")})
    check(listed.union(plain))


def test_no_pair_of_short_names_is_missed(spark):
    names = ["".join(letters) for n in range(7) for letters in itertools.product("ab", repeat=n)]
    table = spark.createDataFrame([(name, "block", name) for name in names], "node string, block string, name string")
    got = [frozenset(pair) for pair in linkage.similar_names(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {frozenset(pair) for pair in itertools.combinations(names, 2) if edits(*pair) <= 2}


def test_pieces_of_names_are_not_broadcast(spark, capsys):
    # A small table by Spark's estimate, which leaves out that every name becomes many rows.
    linkage.similar_names(spark.sql("SELECT * FROM VALUES ('1', 'a', 'rue'), ('2', 'a', 'rues') AS t(node, block, name)")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_long_chain_is_one_group(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(60)] + [("900", "800")]
    got = {r["node"]: r["first"] for r in linkage.groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {**{f"{i:03}": "000" for i in range(61)}, "800": "800", "900": "800"}
