"""Nearest places against a comparison with every place."""

import math
import random

import pytest

from marketlens.operators import addresses, places
from marketlens.plans import addresses as plans
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir

PLACE = "latitude double, longitude double"


def metres(a, b):
    (f, l), (g, m) = (map(math.radians, p) for p in (a, b))
    h = math.sin((g - f) / 2) ** 2 + math.cos(f) * math.cos(g) * math.sin((m - l) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))) + 0.5)


def check(spark, wanted, known):
    table = spark.createDataFrame([(*p, i) for i, p in enumerate(known)], PLACE + ", place int")
    found = places.nearest_places(spark.createDataFrame(wanted, PLACE), table).collect()
    got = {(r["latitude"], r["longitude"]): (r["distance_m"], r["place"]) for r in found}
    assert got == {p: min((metres(p, q), i) for i, q in enumerate(known)) for p in wanted}
    assert len(found) == len(got)


def test_near_the_date_line_and_the_poles(spark):
    rng = random.Random(2)
    known = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    known += [(rng.uniform(88, 90), rng.uniform(-180, 180)) for _ in range(20)]
    known += [(rng.uniform(-3, 3), rng.choice([-1, 1]) * rng.uniform(178, 180)) for _ in range(20)]
    wanted = [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (89.9, 179.0), (1.0, -179.99), known[5]]
    wanted += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    check(spark, wanted, known)


def test_dense_town_far_from_lonely_places(spark):
    rng = random.Random(3)
    town = [(48 + rng.randrange(300) / 1e5, 2 + rng.randrange(300) / 1e5) for _ in range(1500)]
    # Repeated points, ties by metre, and places on the other side of the globe.
    wanted = [(48.0015, 2.0015), (47.0, 1.0), (-48.0, -178.0), (10.0, 10.0), town[0]]
    check(spark, wanted, town + town[:200])


def test_coordinates_are_plain_numbers_in_range(spark):
    # Made-up coordinates.
    texts = [" 48.5 ", "-90", "90.1", "4,5", "1e1", "", None, "5.", "+5"]
    table = spark.createDataFrame([(t,) for t in texts], "c string")
    assert [r[0] for r in table.select(addresses.degrees("c", 90)).collect()] == [48.5, -90.0] + [None] * 7


@pytest.mark.parametrize("folder", [data_dir("0.001"), data_dir("0.01"), odd_dir()], ids=["sf0.001", "sf0.01", "odd"])
def test_postcode_repair(spark, folder):
    rows = assert_same_rows(plans.address_postcode_repair(spark, folder), duck(folder), plans.ADDRESS_POSTCODE_REPAIR_SQL)
    assert rows > 0


def test_no_donor(spark):
    # Made-up addresses, none with a valid code.
    rows = [("a", "1400", "1.5", "2.5"), ("b", None, None, "2.5")]
    table = spark.createDataFrame(rows, "id_bano string, code_postal string, latitude string, longitude string")
    got = sorted(map(tuple, addresses.repair_postcodes(table).collect()))
    assert got == [("a", "1400", None, None, None), ("b", None, None, None, None)]
    plan = addresses.repair_postcodes(table)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
