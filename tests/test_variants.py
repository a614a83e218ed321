"""Groups of records written differently, against comparing all pairs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from transferlake.functions.groups import connected_groups, linked_groups
from transferlake.operators import variants

SILVER = ("transaction_id string, sql_cadastro string, cep string, data_transacao date, valor_transacao decimal(18,2), "
          "nome_logradouro string, numero string, complemento string, area_construida_m2 decimal(12,2)")


def test_connected_groups_find_the_smallest_id(spark):
    rng = random.Random(2)
    links = [(k, k + 1) for k in range(300, 420)] + [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    got = {r["id"]: r["root"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: g[0] for g in linked_groups(links) if len(g) > 1 for x in g}
    assert connected_groups(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_reentered_transfers_equal_all_pairs_compared(spark):
    # Made-up transfers; each has few values per field, so that many differ in one field only.
    rng, rows = random.Random(4), []
    for k in range(150):
        pick = lambda *x: rng.choice(x)
        rows.append((f"t{k % 120:03d}", pick("001.002", "001002", None, "7"), pick("01000-000", "01000000", "-", None), dt.date(2026, 1, pick(1, 2, 3)),
                     Decimal(pick(100, 200, 300)), pick("RUA A", "RUA B", None), pick("1", "2", "3"), pick(None, "AP 1", "AP 2"), pick(None, Decimal(50), Decimal(60))))
    digits = lambda x: "".join(c for c in x or "" if c.isdigit()) or None
    plain = [(digits(r[1]), digits(r[2]), *r[3:]) for r in rows]
    links = [(a, b) for a in range(150) for b in range(a + 1) if sum(x != y for x, y in zip(plain[a], plain[b])) <= 1]
    names = ["sql_cadastro", "cep", "data_transacao", "valor_transacao", "nome_logradouro", "numero", "complemento", "area_construida_m2"]
    want = sorted((sorted({rows[k][0] for k in g}), len(g), sorted(n for i, n in enumerate(names) if len({plain[k][i] for k in g}) > 1))
                  for g in linked_groups(links) if len(g) > 1)
    got = variants.reentered_transfers(spark.createDataFrame(rows, SILVER))
    assert sorted((r.transaction_ids, r.entries, r.slipped_fields) for r in got.collect()) == want and len(want) > 3
    assert variants.reentered_transfers(spark.createDataFrame([], SILVER)).count() == 0


def test_reentered_transfers_move_each_digest_once_and_as_sixteen_bytes(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(variants, "connected_groups", lambda links: seen.append(links) or connected_groups(links))
    variants.reentered_transfers(spark.createDataFrame([("t1", "1", "1", dt.date(2026, 1, 1), Decimal(5), "RUA A", "1", None, None)], SILVER))
    assert {len(x) for r in seen[0].collect() for x in r} == {16}
    assert seen[0]._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0


def test_misspelled_neighborhoods_group_and_numbered_ones_stay_apart(spark):
    # Made-up names; the last two share no postal code with a near name.
    rows = [("VILA MARIANA", "04000-000")] * 5 + [("VILA MARIANNA", "04000000")] * 2 + [("VLA MARIANA", "4000000"), ("JARDIM ESTATE I", "04000000"),
            ("JARDIM ESTATE II", "04000000"), ("JARDIM ESTATE 2", "04000000"), ("MOOCA", "04000000"), ("VILA MARIANO", "05000000"), ("SÃO JOSE", None),
            ("SAO JOSE", None), ("DESCONHECIDO", "04000000")]
    got = variants.neighborhood_name_variants(spark.createDataFrame(rows, "bairro_normalized string, cep string"))
    assert {r.bairro_normalized: (r.preferred_name, r.rows) for r in got.collect()} == {
        "VILA MARIANA": ("VILA MARIANA", 5), "VILA MARIANNA": ("VILA MARIANA", 2), "VLA MARIANA": ("VILA MARIANA", 1),
        "SAO JOSE": ("SAO JOSE", 1), "SÃO JOSE": ("SAO JOSE", 1)}
