"""Name spellings and double claims against comparing all pairs, on made-up names and claims."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_groups
from ledgerlake.plans.claims import double_claims
from ledgerlake.plans.names import compared_form, name_spellings


def groups_of(values, linked):
    """The group of each value, by comparing all pairs."""
    group = {v: {v} for v in values}
    for a in values:
        for b in values:
            if linked(a, b) and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    return group


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_groups_match_all_pairs(spark):
    random_ = random.Random(2)
    names = {"".join(random_.choice("AB C") for _ in range(random_.randint(1, 7))) for _ in range(250)}
    names = {n for n in names if n.strip()} | {"Z", "A" * 40, "A" * 41 + "Q"}
    got = {r.nombre: (r.grupo, r.variantes) for r in name_spellings(spark.createDataFrame([(n,) for n in names], "nombre string")).collect()}
    form = {n: " ".join(n.split()) for n in names}
    expected = groups_of(names, lambda a, b: one_edit(form[a], form[b]))
    assert got == {n: (min(group), len(group)) for n, group in expected.items()}


def test_case_accents_and_spaces_do_not_count(spark):
    names = ["José  Peña ", "JOSE PENA", "josé pena", "Jóse Pena X", "Łukasz", "Ana", "Eva"]
    rows = spark.createDataFrame([(n,) for n in names], "nombre string")
    forms = [r[0] for r in rows.select(compared_form("nombre")).collect()]
    assert forms[:4] == ["JOSE PENA"] * 3 + ["JOSE PENA X"]
    got = {r.nombre: r.variantes for r in name_spellings(rows).collect()}
    assert got == dict.fromkeys(names[:3], 3) | dict.fromkeys(names[3:], 1)
    assert name_spellings(rows.limit(0)).count() == 0


def test_long_chains_and_hubs_are_one_group(spark):
    chain = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 5000)]
    random.Random(1).shuffle(chain)
    got = connected_groups(spark.createDataFrame(chain, "a long, b long"))
    assert {tuple(r) for r in got.groupBy("grupo").count().collect()} == {(0, 201), (1000, 200)}


@pytest.mark.parametrize("days", [0, 1, 3, 40])
def test_double_claims_match_all_pairs(spark, days):
    random_ = random.Random(days)
    claims = {("7" if random_.random() < 0.6 else "8", random_.randint(-9, 9), dt.date(2024, 1, 1) + dt.timedelta(random_.randint(0, 60)),
               Decimal(random_.randint(1, 3))) for _ in range(300)}
    rows = spark.createDataFrame([*claims, *list(claims)[:20]], "cedula string, informe long, fecha date, valor decimal(38,2)")
    got = [tuple(r) for r in double_claims(rows, days).collect()]
    expected = {(a[0], a[3], a[1], a[2], b[1], b[2]) for a in claims for b in claims
                if a[0] == b[0] and a[3] == b[3] and a[1] < b[1] and abs((a[2] - b[2]).days) <= days}
    assert len(got) == len(set(got)) and set(got) == expected and expected
    assert double_claims(rows.where(F.lit(False)), days).count() == 0
