"""Typing, validation and enrichment: raw rows to the Silver fact.

Silver is one narrow plan over the raw rows: lenient casts, a validity
filter, a lookup join for the postal neighborhood and two code-table
joins. Only the postal lookup's one-name-per-code step shuffles, and it
runs on the lookup, not on the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlake import config
from transferlake.functions.keys import surrogate_key
from transferlake.functions.numeric import (
    NUMBER_TEXT,
    parse_date,
    parse_decimal,
    parse_rounded_int,
    safe_ratio,
)
from transferlake.functions.text import (
    UNICODE_WHITESPACE,
    canonical_name,
    full_canonical_name,
    postal_key,
    trim_space_separators,
)
from transferlake.session import run_timestamp

TYPED_COLUMNS = [
    "sql_cadastro", "nome_logradouro", "numero", "complemento", "bairro_raw", "referencia", "cep",
    "natureza_transacao_codigo", "natureza_transacao_descricao", "valor_transacao", "data_transacao",
    "month_year", "valor_venal_referencia", "proporcao_transmitida_pct", "valor_venal_proporcional",
    "base_calculo", "tipo_financiamento", "valor_financiado", "situacao_sql", "area_terreno_m2",
    "testada_m", "fracao_ideal", "area_construida_m2", "uso_codigo", "uso_iptu_descricao",
    "padrao_codigo", "padrao_iptu_descricao", "acc_iptu", "source_sheet", "ingested_at",
]

SILVER_COLUMNS = [
    "transaction_id", "sql_cadastro", "nome_logradouro", "numero", "complemento", "bairro_raw",
    "bairro_from_cep", "bairro_normalized", "referencia", "cep", "natureza_transacao_codigo",
    "natureza_transacao_descricao", "valor_transacao", "data_transacao", "month_year",
    "valor_venal_referencia", "proporcao_transmitida_pct", "valor_venal_proporcional", "base_calculo",
    "tipo_financiamento", "valor_financiado", "situacao_sql", "area_terreno_m2", "testada_m",
    "fracao_ideal", "area_construida_m2", "uso_codigo", "uso_desc", "uso_categoria", "padrao_codigo",
    "padrao_desc", "padrao_categoria", "acc_iptu", "price_per_m2", "source_sheet", "ingested_at",
    "created_at",
]

NAME_MODES = {"partial": canonical_name, "full": full_canonical_name}


def split_code_label(c: F.Column) -> tuple[F.Column, F.Column]:
    """Split '4. Label' into ('4', 'Label'); without a numeric prefix the code is empty text."""
    code = F.regexp_extract(c, r"^([0-9]+)\.", 1)
    label = F.regexp_replace(c, rf"^[0-9]+\.[{UNICODE_WHITESPACE}]*", "")
    return code, label


def parse_columns(raw: DataFrame) -> DataFrame:
    """Every raw row with lenient types; no row is dropped."""
    typed = {name: parse_decimal(F.col(name), p, s) for name, (p, s) in config.DECIMAL_FIELDS.items()}
    for name in config.ZERO_MEANS_UNKNOWN:
        typed[name] = F.nullif(typed[name], F.lit(0))
    code, label = split_code_label(F.col("natureza_transacao"))
    date = parse_date(F.col("data_transacao"))
    return raw.select(
        "sql_cadastro", "nome_logradouro", "numero", "complemento",
        F.col("bairro").alias("bairro_raw"), "referencia", "cep",
        code.alias("natureza_transacao_codigo"), label.alias("natureza_transacao_descricao"),
        typed["valor_transacao"].alias("valor_transacao"),
        date.alias("data_transacao"),
        F.date_format(date, "yyyy-MM").alias("month_year"),
        *[typed[c].alias(c) for c in ["valor_venal_referencia", "proporcao_transmitida_pct",
                                      "valor_venal_proporcional", "base_calculo"]],
        "tipo_financiamento",
        typed["valor_financiado"].alias("valor_financiado"),
        "situacao_sql",
        *[typed[c].alias(c) for c in ["area_terreno_m2", "testada_m", "fracao_ideal", "area_construida_m2"]],
        F.col("uso_iptu_codigo").alias("uso_codigo"), "uso_iptu_descricao",
        F.col("padrao_iptu_codigo").alias("padrao_codigo"), "padrao_iptu_descricao",
        parse_rounded_int(F.col("acc_iptu")).alias("acc_iptu"),
        "source_sheet", "ingested_at",
        # raw texts kept for rejection reasons
        F.col("valor_transacao").alias("_raw_amount"),
        F.col("data_transacao").alias("_raw_date"),
    )


def _is_valid(df: DataFrame) -> F.Column:
    return (F.col("valor_transacao") > 0) & F.col("data_transacao").isNotNull()


def type_transfers(raw: DataFrame) -> DataFrame:
    """Typed rows with a positive amount and a valid date; repeats kept."""
    parsed = parse_columns(raw)
    return parsed.where(_is_valid(parsed)).select(*TYPED_COLUMNS)


def rejected_transfer_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the typing step drops, with the first reason that applies."""
    parsed = parse_columns(raw)
    amount_text = F.col("_raw_amount")
    reason = (F.when(amount_text.isNull(), "amount_missing")
              .when(~amount_text.rlike(NUMBER_TEXT) | F.col("valor_transacao").isNull(), "amount_unparseable")
              .when(F.col("valor_transacao") <= 0, "amount_not_positive")
              .otherwise("date_invalid"))
    return (parsed.where(~F.coalesce(_is_valid(parsed), F.lit(False)))
            .select(reason.alias("reason"), "sql_cadastro",
                    F.col("_raw_amount").alias("valor_transacao"),
                    F.col("_raw_date").alias("data_transacao"), "source_sheet"))


def load_postal_lookup(postal_codes: DataFrame) -> DataFrame:
    """Postal lookup as strings: missing-value tokens to NULL, values trimmed,
    rows without a usable code dropped; repeats kept."""
    tokens = F.array(*[F.lit(t) for t in config.MISSING_VALUE_TOKENS])

    def clean(c: str) -> F.Column:
        v = F.col(c).cast("string")
        return trim_space_separators(F.when(~F.array_contains(tokens, v), v))

    cleaned = postal_codes.select(*[clean(c).alias(c) for c in config.POSTAL_COLUMNS])
    return cleaned.where(F.col("cep").isNotNull() & (F.col("cep") != ""))


def postal_name_lookup(lookup: DataFrame) -> DataFrame:
    """One neighborhood name per postal code: the smallest non-empty name in code-point order."""
    named = lookup.where(F.col("bairro").isNotNull() & (F.col("bairro") != ""))
    return named.groupBy("cep").agg(F.min("bairro").alias("bairro_from_cep"))


def code_table(codes: DataFrame, kind: str) -> DataFrame:
    """Normalize a code table to (code, label, category); one row per code."""
    prefix = "uso" if kind == "use" else "padrao"
    return codes.select(
        F.col(f"{prefix}_codigo").cast("string").alias("code"),
        F.col(f"{prefix}_descricao_canonical").cast("string").alias("label"),
        F.col(f"{prefix}_categoria").cast("string").alias("category"),
    )


def load_code_tables(use_codes: DataFrame, standard_codes: DataFrame) -> DataFrame:
    """Both code tables as (seed, code, label, category), codes kept as text."""
    return (code_table(use_codes, "use").select(F.lit("use").alias("seed"), "*")
            .unionByName(code_table(standard_codes, "standard").select(F.lit("standard").alias("seed"), "*")))


def _one_per_code(codes: DataFrame) -> DataFrame:
    # Joins must keep the fact's row count even if a table repeats a code.
    return codes.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.min("label").alias("label"), F.min("category").alias("category"))


def join_postal_names(typed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join the postal neighborhood on the normalized postal code.

    Rows without a code share one key; where the join is shuffled, adaptive
    execution splits that key's partition.
    """
    return typed.withColumn("_postal_key", postal_key(F.col("cep"))).join(lookup, "_postal_key", "left")


def enrich_transfers(typed: DataFrame, names: DataFrame, use_table: DataFrame,
                     standard_table: DataFrame, run_time, name_mode: str = "partial") -> DataFrame:
    """Silver rows from typed rows: postal neighborhood, canonical name, code labels,
    unit price, surrogate key and creation time. One output row per input row.

    ``use_table`` and ``standard_table`` are (code, label, category) tables.
    Names are cleaned in place: joining a table of all distinct names would
    shuffle the whole fact once more as soon as that table is large.
    """
    lookup = names.select(F.col("cep").alias("_postal_key"), "bairro_from_cep")
    uses = _one_per_code(use_table).select(
        F.col("code").alias("uso_codigo"), F.col("label").alias("_uso_label"),
        F.col("category").alias("uso_categoria"))
    standards = _one_per_code(standard_table).select(
        F.col("code").alias("padrao_codigo"), F.col("label").alias("_padrao_label"),
        F.col("category").alias("padrao_categoria"))
    enriched = (join_postal_names(typed, lookup)
                .join(uses, "uso_codigo", "left")
                .join(standards, "padrao_codigo", "left"))
    return enriched.select(
        surrogate_key(F.col("sql_cadastro"), F.col("data_transacao").cast("string"),
                      F.col("valor_transacao").cast("decimal(18,2)").cast("string"),
                      F.col("source_sheet")).alias("transaction_id"),
        "sql_cadastro", "nome_logradouro", "numero", "complemento", "bairro_raw", "bairro_from_cep",
        NAME_MODES[name_mode](F.coalesce("bairro_raw", "bairro_from_cep")).alias("bairro_normalized"),
        "referencia", "cep", "natureza_transacao_codigo", "natureza_transacao_descricao",
        "valor_transacao", "data_transacao", "month_year", "valor_venal_referencia",
        "proporcao_transmitida_pct", "valor_venal_proporcional", "base_calculo", "tipo_financiamento",
        "valor_financiado", "situacao_sql", "area_terreno_m2", "testada_m", "fracao_ideal",
        "area_construida_m2", "uso_codigo",
        F.coalesce(F.col("_uso_label"), F.col("uso_iptu_descricao")).alias("uso_desc"),
        "uso_categoria", "padrao_codigo",
        F.coalesce(F.col("_padrao_label"), F.col("padrao_iptu_descricao")).alias("padrao_desc"),
        "padrao_categoria", "acc_iptu",
        safe_ratio(F.col("valor_transacao"), F.col("area_construida_m2")).alias("price_per_m2"),
        "source_sheet", "ingested_at",
        run_timestamp(run_time).alias("created_at"),
    )


def build_silver(raw: DataFrame, postal_names: DataFrame, use_table: DataFrame, standard_table: DataFrame, run_time,
                 name_mode: str = "partial") -> DataFrame:
    """Silver from a written raw table."""
    return enrich_transfers(type_transfers(raw), postal_names, use_table, standard_table, run_time, name_mode)


def normalize_neighborhood_names(silver: DataFrame, name_mode: str = "partial") -> DataFrame:
    """Each distinct source name (raw, else postal) with its canonical name and row count.

    Names are counted first and normalized after, so the rule chain runs
    once per distinct name.
    """
    source = F.coalesce(F.col("bairro_raw"), F.col("bairro_from_cep"))
    counted = silver.groupBy(source.alias("source_name")).agg(F.count("*").alias("rows"))
    return counted.select("source_name", NAME_MODES[name_mode](F.col("source_name")).alias("bairro_normalized"),
                          "rows")


def postal_load_report(lookup: DataFrame) -> DataFrame:
    """Rows loaded and distinct postal codes of the cleaned lookup."""
    return lookup.agg(F.count("*").alias("rows_loaded"), F.count_distinct("cep").alias("distinct_codes"))
