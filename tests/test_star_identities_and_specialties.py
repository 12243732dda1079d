"""The star schema over several deliveries, providers without ids, and specialties."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caregap.operators.dedup import latest_lines
from caregap.operators.staging import stage_population, stage_ruca, stage_utilization
from caregap.plans.specialties import infer_specialties
from caregap.plans.star import MEASURES, MEMBERS, build_star_schema
from caregap.sources.feeds import Feeds


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_star_joins_back_and_keeps_its_keys(spark, sf0001, tmp_path):
    feeds = Feeds.from_folder(spark, sf0001)
    staged = stage_utilization(feeds.provider_lines, keep=("landed_at",))
    unplaced = staged.limit(3).withColumns({"state": F.lit(None).cast("string"), "zip_code": F.lit(None).cast("string"),
                                            "hcpcs_code": F.lit(None).cast("string")})
    staged = staged.unionByName(unplaced).cache()
    given = {name: {} for name in MEMBERS}
    for lines in (staged.limit(0), staged.where("year <= 2020"), staged, staged):
        current = latest_lines(lines)
        counts = {r["table_name"]: r["row_count"] for r in build_star_schema(
            current, lines, stage_ruca(feeds.ruca_zips), stage_population(feeds.county_population),
            feeds.zip_geo, str(tmp_path)).collect()}
        facts = spark.read.parquet(f"{tmp_path}/star/fact_utilization")
        assert counts["fact_utilization"] == facts.count() == current.count()
        for name, members in MEMBERS.items():
            dimension = spark.read.parquet(f"{tmp_path}/star/dim_{name}")
            keys = {tuple(r[m] for m in members): r[f"{name}_key"] for r in dimension.collect()}
            assert len(keys) == len(set(keys.values())) == dimension.count() == counts[f"dim_{name}"]
            assert given[name].items() <= keys.items()
            given[name] = keys
            facts = facts.join(dimension, f"{name}_key")
        columns = [c for members in MEMBERS.values() for c in members] + list(MEASURES)
        assert _rows(facts.select(*columns)) == _rows(current.select(*columns))
    places = {r["zip_code"]: r for r in spark.read.parquet(f"{tmp_path}/star/dim_place").collect()}
    counties = {r["zip_code"]: r["county_fips"] for r in feeds.zip_geo.collect()}
    assert all(row["county_fips"] == counties.get(code) for code, row in places.items())
    assert places[None]["classification"] is None


# Made-up providers and typing errors.
ROSTER = [
    (1, "Ann Lee", "12 Oak St", "Troy", "NY", "12180"),
    (2, "ANN LE", "12 OAKK ST", "TROY", "NY", "12180"),
    (3, "ANM LEE", "2 OAK ST", "TROY", "NY", "12180"),
    (4, "Bob Lee", "12 Oak St", "Troy", "NY", "12180"),       # another person at the address
    (5, "Ann Lee", "12 Oak St", "Ames", "IA", "50010"),       # the same name in another town
    (6, "J Fox", None, "Ames", "IA", None),
    (7, " FOX", None, "AMES", "IA", None),
    (8, None, "1 Elm St", "Ames", "IA", "50010"),
    (9, "", "1 Elm St", "Ames", "IA", "50010"),
    (10, "Ann Lee", "12 Oak St", "Troy", "NY", "12180"),
]
SCHEMA = "record_id long, provider_name string, address string, city string, state string, zip_code string"


def _spread(profiles: dict, groups: dict) -> tuple[float, float]:
    """The sum of all distances, and the share of providers that another group's mean is nearer to."""
    members = defaultdict(list)
    for npi, group in groups.items():
        members[group].append(profiles[npi])
    means = {g: {c: sum(p.get(c, 0) for p in ps) / len(ps) for c in set().union(*ps)} for g, ps in members.items()}

    def distance(p, m):
        return sum((p.get(c, 0) - m.get(c, 0)) ** 2 for c in p.keys() | m.keys())

    own = {npi: distance(profiles[npi], means[g]) for npi, g in groups.items()}
    restless = sum(min(distance(profiles[n], m) for m in means.values()) < own[n] - 1e-9 for n in groups)
    return sum(own.values()), restless / len(groups)


@pytest.mark.parametrize("seed, providers, groups", [(1, 300, 6), (2, 4, 20)])
def test_specialties_beat_groups_by_commonest_code(spark, seed, providers, groups):
    rnd = random.Random(seed)
    lines = []
    for n in range(providers):
        field = rnd.randrange(5)
        lines += [(f"{n:04d}", f"C{field * 6 + int(rnd.triangular(0, 9, 1)):02d}") for _ in range(rnd.randint(1, 25))]
    found = infer_specialties(spark.createDataFrame(lines, "npi string, hcpcs_code string"), groups).collect()
    counts = defaultdict(Counter)
    for npi, code in lines:
        counts[npi][code] += 1
    profiles = {npi: {c: n / sum(codes.values()) for c, n in codes.items()} for npi, codes in counts.items()}
    commonest = {npi: min(codes, key=lambda c: (-codes[c], c)) for npi, codes in counts.items()}
    votes = Counter(commonest.values())
    leading = sorted(votes, key=lambda c: (-votes[c], c))[:groups - 1]
    plain = {npi: leading.index(c) if c in leading else groups for npi, c in commonest.items()}

    specialties = {r["npi"]: r["specialty"] for r in found}
    assert specialties.keys() == profiles.keys() and set(specialties.values()) <= set(range(1, groups + 1))
    total, restless = _spread(profiles, specialties)
    assert restless <= 0.01 and total <= _spread(profiles, plain)[0] + 1e-9
    for group, code in {(r["specialty"], r["leading_code"]) for r in found}:
        shares = Counter()
        for npi in (n for n, g in specialties.items() if g == group):
            shares.update(profiles[npi])
        assert shares[code] >= max(shares.values()) - 1e-9


def test_no_lines_no_specialties(spark):
    assert infer_specialties(spark.createDataFrame([], "npi string, hcpcs_code string")).collect() == []
