"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from transferlake.functions.keys import surrogate_key
from transferlake.functions.numeric import parse_date, parse_decimal, parse_rounded_int, safe_ratio
from transferlake.functions.text import canonical_name, full_canonical_name, postal_key, strip_cell
from transferlake.operators.conform import split_code_label


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_names(spark):
    cases = {
        "jd morumbi": "JARDIM MORUMBI",
        "Vl Conceição": "VILA CONCEICAO",
        "VL CONCEIÇÃO": "VILA CONCEIÇAO",
        "JD SAO  LUIS": "JARDIM SAO  LUIS",
        "JD  SAO  LUIS": "JARDIM SAO  LUIS",
        "JD. PAULISTA": "JARDIM. PAULISTA",
        "JD A JD B": "JARDIM A JD B",
        "PEDRO V": "PEDRO VILA",
        "   ": "DESCONHECIDO",
        None: "DESCONHECIDO",
        "ÇVL": "ÇVILA",
        "CJTO HAB": "CONJUNTO HAB",
    }
    got = one_col(spark, list(cases), canonical_name)
    assert got == list(cases.values())


def test_full_fold_is_stable(spark):
    values = ["Vl Conceição  Ú", "JD A JD B", "ÇVL", "vl\tpq  st", None]
    once = one_col(spark, values, full_canonical_name)
    assert once == ["VILA CONCEICAO U", "JARDIM A JARDIM B", "CVL", "VILA PARQUE SETOR", "DESCONHECIDO"]
    assert one_col(spark, once, full_canonical_name) == once


def test_postal_key(spark):
    got = one_col(spark, ["3423000", "03423-000", "03.423-000", None, "123456789"], postal_key)
    assert got == ["03423000", "03423000", "03423-00", "00000000", "12345678"]


def test_strip_cell(spark):
    # Made-up cells with odd white space for the test.
    got = one_col(spark, ["　\xa0 ab c\t\n", " x ", "   ", "", None, "a\x0bb", "\x0b"], strip_cell)
    assert got == ["ab c", "x", None, None, None, "a\x0bb", None]


def test_split_code_label(spark):
    df = spark.createDataFrame([("1.Compra e venda",), ("1. Compra e venda",), ("Doação",), (None,)], "v string")
    code, label = split_code_label(F.col("v"))
    got = [tuple(r) for r in df.select(code, label).collect()]
    assert got == [("1", "Compra e venda"), ("1", "Compra e venda"), ("", "Doação"), (None, None)]


def test_amounts_and_dates(spark):
    amounts = one_col(spark, ["0", "-5", "0.004", "1,5", "R$ 10", "1.005", "1e3", "850000", None],
                      lambda c: parse_decimal(c, 18, 2))
    assert amounts == [Decimal("0.00"), Decimal("-5.00"), Decimal("0.00"), None, None, Decimal("1.01"),
                       Decimal("1000.00"), Decimal("850000.00"), None]
    dates = one_col(spark, ["2026-01-15 00:00:00", "2026/01/15", "15/01/2026", "46037", "2026-02-30", "2026-01",
                            "2026-01-15x", "2260-01-01"], parse_date)
    assert [str(d) if d else None for d in dates] == ["2026-01-15", "2026-01-15", None, None, None, None, None,
                                                      "2260-01-01"]
    years = one_col(spark, ["1998", "1998.0", "1998.5", "1e3", "0x10", "abc"], parse_rounded_int)
    assert years == [1998, 1998, 1999, 1000, None, None]


def test_unit_price_rounding(spark):
    df = spark.createDataFrame([(Decimal("0.01"), Decimal("50")), (Decimal("2.01"), Decimal("2")),
                                (Decimal("100"), Decimal("0")), (Decimal("100"), None), (Decimal("100"), Decimal("-4"))],
                               "a decimal(18,2), m decimal(12,2)")
    got = [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("m"))).collect()]
    assert got == [0.0, 1.0, None, None, -25.0]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("00100100011", "2026-01-15", "850000.00", "JAN-2026")], "a string, b string, c string, d string")
    assert df.select(surrogate_key(*[F.col(c) for c in "abcd"])).first()[0] == "4588a6e60076b82cc8f1db0db7f5eeba"
    df2 = spark.createDataFrame([("VILA MADALENA", "2026-01")], "a string, b string")
    assert df2.select(surrogate_key(F.col("a"), F.col("b"))).first()[0] == "948b040b1d9b5c0e1d384c0dc2994fac"
