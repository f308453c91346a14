"""Inexact geocoding and recipient identities against comparisons of all pairs, on made-up rows."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from contractgeo.operators.identities import recipient_identities
from contractgeo.operators.inexact import geocode_inexact
from contractgeo.plans import jobs
from contractgeo.plans.chain import ContractChain


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_inexact_matches_equal_all_pairs(spark):
    rng = random.Random(7)

    def text():
        words = ["".join(rng.choices("AB é", k=rng.randint(0, 6))), rng.choice(["1", "12", ""]), "".join(rng.choices("AB", k=rng.randint(0, 4)))]
        return rng.choice([None, "", " ".join(words), " ".join(words), " ".join(words)])

    def place():
        return rng.choice(["X", "Y", None]), rng.choice(["S", "S", "T", None]), rng.choice(["1", "2", None])

    addresses = sorted({(text(), *place()) for _ in range(250)}, key=repr)
    points = [(k, text(), *place(), k / 10, -k / 10) for k in range(300)]
    points += [(k + 300, *p[1:5], k / 5, 0.0) for k, p in enumerate(points[:40])]
    a = spark.createDataFrame(addresses, "address string, city string, state string, zip string")
    p = spark.createDataFrame(points, "point_id long, address string, city string, state string, zip string, lat double, lon double")

    def digits(t):
        return [c for c in t if c.isdigit()]

    for edits in (0, 1, 2, 3):
        expected = {}
        for one in addresses:
            found = []
            for k, t, city, state, zip_code, lat, lon in points:
                same_city, same_zip = one[1] is not None and one[1] == city, one[3] is not None and one[3] == zip_code
                if None not in (one[0], t, one[2]) and one[2] == state and (same_city or same_zip) and digits(one[0]) == digits(t):
                    if (d := distance(one[0], t)) <= edits:
                        found.append((d, not (same_city and same_zip), k, lat, lon))
            best = min(found, default=None)
            expected[one] = ("Match", "Non_Exact", best[3], best[4], best[0]) if best else ("No_Match", None, None, None, None)
        assert {tuple(r)[:4]: tuple(r)[4:] for r in geocode_inexact(a, p, edits).collect()} == expected


def test_inexact_places_only_what_had_no_point(spark, sf001):
    got = jobs.geocode_inexact(spark, sf001)
    pending = ContractChain(spark, sf001).geocoded.where("match = 'No_Match'")
    assert got.count() == pending.count() and got.where("edits > 2 or (edits is null) != (lat is null)").isEmpty()
    assert not got.where("match = 'Match'").isEmpty()


def merged(rows):
    """Recipients by joining groups of rows until no two share a key."""
    def keys(r):
        name = "".join(c for c in (r[2] or "").upper() if c.isalnum())
        site = (name, *r[3:7])
        return {(k, v) for k, v in (("u", r[0]), ("d", (r[1] or "").strip()), ("s", site if all(site) else None)) if v}

    groups = []
    for r in rows:
        mine, found = [r], keys(r)
        for other in [g for g in groups if g[1] & found]:
            groups.remove(other)
            mine, found = mine + other[0], found | other[1]
        groups.append((mine, found))
    known = [g[0] for g in groups if any(k in "ud" for k, _ in g[1])]
    rest = [r for g in groups if all(k == "s" for k, _ in g[1]) for r in g[0]]
    for members in known + ([rest] if rest else []):
        ueis, duns = ({r[0] for r in members if r[0]}, {r[1].strip() for r in members if r[1] and r[1].strip()})
        names = [r[2] for r in members if r[2] is not None]
        money = [int(r[7]) for r in members if r[7] not in (None, "N/A")]
        yield (min(ueis, default=None), min(duns, default=None), min(names, key=lambda n: (-names.count(n), n), default=None),
               len(ueis), len(duns), len(members), sum(money) if money else None)


def test_identities_equal_merged_groups(spark):
    rng = random.Random(2)
    names = ["Acme, LLC", "ACME LLC", "Ab", "!", "", None, "Zed"]
    rows = [(rng.choice([None, "", *(f"U{k}" for k in range(60))]), rng.choice([None, " ", *(f" {k}\t" for k in range(80))]), rng.choice(names),
             rng.choice(["1 A ST", "2 B ST", "", None]), rng.choice(["C", None]), "S", str(rng.randrange(9)), rng.choice(["1", "5", "N/A", None]))
            for _ in range(150)]
    schema = "clean_uei string, recipient_duns string, clean_name string, clean_address string, clean_city string, clean_state string, clean_zip string, federal_action_obligation string"
    for sample in (rows, rows[:30], rows[:0]):
        got = recipient_identities(spark.createDataFrame(sample, schema)).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(((*r[:6], r[6] and Decimal(r[6]).quantize(Decimal("0.01"))) for r in merged(sample)), key=repr)


def test_actions_add_up_to_the_master(spark, sf001):
    got = jobs.recipient_identities(spark, sf001)
    assert got.agg(F.sum("actions")).first()[0] == ContractChain(spark, sf001).master.count()
    assert got.groupBy("uei", "duns").count().where("count > 1").isEmpty()
