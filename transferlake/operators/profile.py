"""Profiles and diagnostics of the layers: repeats, unknown codes, sheet
inventory, schema drift, name splits, layer funnel and approximations.

Every profile is a grouped aggregate or an anti-/semi-join on small
sides; none collects a group into one task. Repeated-row questions use
min/max over structs, which combine map-side even for a group of copies
holding a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferlake import config
from transferlake.functions.text import full_canonical_name
from transferlake.operators import gold
from transferlake.operators.load import is_blank_row, is_loadable_sheet
from transferlake.operators.quality import union_all


def repeated_transaction_ids(silver: DataFrame) -> DataFrame:
    """Transaction ids on two or more Silver rows, and whether those rows are identical.

    Rows are compared by digests of all their values, so that only those are shuffled.
    """
    body = [c for c in silver.columns if c != "created_at"]
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return (silver.withColumn("_digest", F.sha2(F.to_json(F.struct(*body), exact), 256)).groupBy("transaction_id")
            .agg(F.count("*").alias("occurrences"), F.min("_digest").alias("_lo"), F.max("_digest").alias("_hi"),
                 F.min("sql_cadastro").alias("sql_cadastro"), F.min("month_year").alias("month_year"),
                 F.min("source_sheet").alias("source_sheet"))
            .where(F.col("occurrences") >= 2)
            .select("transaction_id", "occurrences", (F.col("_lo") == F.col("_hi")).alias("identical"),
                    "sql_cadastro", "month_year", "source_sheet"))


def duplicate_transfer_groups(raw: DataFrame) -> DataFrame:
    """Raw (property, date, amount, sheet) texts occurring more than once."""
    keys = ["sql_cadastro", "data_transacao", "valor_transacao", "source_sheet"]
    return (raw.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("rows"))
            .where(F.col("rows") >= 2))


def unmatched_code_rows(silver: DataFrame, use_table: DataFrame, standard_table: DataFrame) -> DataFrame:
    """Silver codes the code tables do not know, with row counts and the smallest source label."""
    parts = []
    # For a code the table does not know, Silver's label is the sheet's own label text.
    for kind, col, label, table in [("use", "uso_codigo", "uso_desc", use_table),
                                    ("standard", "padrao_codigo", "padrao_desc", standard_table)]:
        known = table.select(F.col("code").alias(col)).where(F.col(col).isNotNull()).distinct()
        unknown = silver.where(F.col(col).isNotNull()).join(known, col, "left_anti")
        parts.append(unknown.groupBy(F.col(col).alias("code"))
                     .agg(F.count("*").alias("rows"), F.min(label).alias("source_label"))
                     .select(F.lit(kind).alias("code_kind"), "code", "rows", "source_label"))
    return union_all(parts)


def gold_month_orphans(monthly: DataFrame, ranking: DataFrame, unit_price: DataFrame) -> DataFrame:
    """Ranking and unit-price rows whose month is missing from the monthly table."""
    months = monthly.select("month_year").where(F.col("month_year").isNotNull()).distinct()
    parts = []
    for name, table, id_col in [("ranking", ranking, "neighborhood_month_id"),
                                ("unit_price", unit_price, "price_m2_id")]:
        parts.append(table.where(F.col("month_year").isNotNull()).join(months, "month_year", "left_anti")
                     .select(F.lit(name).alias("table_name"), F.col(id_col).alias("row_id"), "month_year"))
    return union_all(parts)


def check_count_rollup(monthly: DataFrame, ranking: DataFrame, unit_price: DataFrame) -> DataFrame:
    """Per month: neighborhood counts must add up to the city count; priced counts must not exceed it."""
    city = monthly.groupBy("month_year").agg(F.sum("transaction_count").cast("long").alias("monthly_count"))
    hoods = ranking.groupBy("month_year").agg(F.sum("transaction_count").cast("long").alias("ranking_sum"))
    priced = unit_price.groupBy("month_year").agg(F.sum("transaction_count").cast("long").alias("unit_price_sum"))
    joined = city.join(hoods, "month_year", "full").join(priced, "month_year", "full")
    up = F.coalesce(F.col("unit_price_sum"), F.lit(0).cast("long"))
    ok = F.coalesce((F.col("ranking_sum") == F.col("monthly_count")) & (up <= F.col("monthly_count")), F.lit(False))
    return joined.select("month_year", "monthly_count", "ranking_sum", up.alias("unit_price_sum"), ok.alias("ok"))


def check_sheet_row_floor(raw: DataFrame, floor: int = config.SHEET_ROW_FLOOR) -> DataFrame:
    """The row floor applied to each loaded sheet separately."""
    return (raw.groupBy("source_sheet").agg(F.count("*").alias("row_count"))
            .select("source_sheet", "row_count",
                    F.when(F.col("row_count") <= floor, "fail").otherwise("pass").alias("status")))


def null_profile(silver: DataFrame) -> DataFrame:
    """NULL count of every column, all in one pass."""
    one = silver.agg(F.count("*").alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(silver.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                              F.col("_rows").alias("rows")) for i, c in enumerate(silver.columns)])
    return one.select(F.inline(rows))


def property_key_profile(silver: DataFrame) -> DataFrame:
    """Per month: rows, distinct properties, distinct transaction ids and repeated rows."""
    return (silver.groupBy("month_year")
            .agg(F.count("*").alias("rows"), F.count_distinct("sql_cadastro").alias("distinct_properties"),
                 F.count_distinct("transaction_id").alias("distinct_transactions"))
            .select("month_year", "rows", "distinct_properties", "distinct_transactions",
                    (F.col("rows") - F.col("distinct_transactions")).alias("repeated_rows")))


def sheet_month_index(sheet: F.Column) -> F.Column:
    """Months since year 0 of a 'MMM-YYYY' sheet name (Portuguese abbreviations); NULL otherwise."""
    abbrevs = F.array(*[F.lit(m) for m in config.MONTH_ABBREVIATIONS])
    pos = F.array_position(abbrevs, F.substring(sheet, 1, 3))
    year = F.substring(sheet, 5, 4).try_cast("int")
    return F.when(sheet.rlike(r"^[A-Z]{3}-[0-9]{4}\z") & (pos > 0), year * 12 + pos.cast("int") - 1)


def sheet_month_spread(silver: DataFrame) -> DataFrame:
    """Per (sheet, transaction month): rows, total value and how many months back the month lies."""
    month_index = (F.substring("month_year", 1, 4).try_cast("int") * 12
                   + F.substring("month_year", 6, 2).try_cast("int") - 1)
    return (silver.groupBy("source_sheet", "month_year")
            .agg(F.count("*").alias("transaction_count"),
                 F.sum(F.col("valor_transacao").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_value"))
            .select("source_sheet", "month_year", "transaction_count", "total_value",
                    (sheet_month_index(F.col("source_sheet")) - month_index).cast("int").alias("months_back")))


def name_split_candidates(silver: DataFrame) -> DataFrame:
    """Canonical names that fully cleaned would coincide: the names the default cleaning splits apart."""
    per_name = (silver.where(F.col("bairro_normalized") != config.UNKNOWN_NEIGHBORHOOD)
                .groupBy("bairro_normalized").agg(F.count("*").alias("_rows")))
    full = per_name.withColumn("full_name", full_canonical_name(F.col("bairro_normalized")))
    return (full.groupBy("full_name")
            .agg(F.array_sort(F.collect_list("bairro_normalized")).alias("variants"),
                 F.sum("_rows").cast("long").alias("rows"))
            .where(F.size("variants") >= 2))


def layer_funnel(raw: DataFrame, silver: DataFrame, monthly: DataFrame, ranking: DataFrame,
                 unit_price: DataFrame) -> DataFrame:
    """Rows per layer and where Silver's neighborhood names came from."""
    def stage(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("stage"), "row_count")

    names = silver.agg(
        F.count("*").alias("silver"),
        F.count_if(F.col("bairro_raw").isNotNull()).alias("name_from_source"),
        F.count_if(F.col("bairro_raw").isNull() & F.col("bairro_from_cep").isNotNull()).alias("name_from_postal"),
        F.count_if(F.col("bairro_raw").isNull() & F.col("bairro_from_cep").isNull()).alias("name_default"))
    name_rows = names.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("stage"), F.col(n).alias("row_count"))
        for n in ["silver", "name_from_source", "name_from_postal", "name_default"]])))
    return union_all([stage("raw", raw), name_rows, stage("gold_monthly", monthly),
                      stage("gold_ranking", ranking), stage("gold_unit_price", unit_price)])


def postal_name_conflicts(lookup: DataFrame) -> DataFrame:
    """Postal codes whose lookup rows name more than one neighborhood, with the name kept."""
    named = lookup.where(F.col("bairro").isNotNull() & (F.col("bairro") != ""))
    per_name = named.groupBy("cep", "bairro").agg(F.count("*").alias("_rows"))
    return (per_name.groupBy("cep")
            .agg(F.array_sort(F.collect_list("bairro")).alias("names"), F.sum("_rows").cast("long").alias("segment_rows"))
            .where(F.size("names") >= 2)
            .select("cep", "names", F.col("names")[0].alias("chosen"), "segment_rows"))


def sheet_inventory(transfer_rows: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Every delivered sheet: whether it loads, header cells, data and blank rows, and whether it is superseded."""
    headers = sheet_headers.groupBy("drop_file", "sheet_name").agg(
        F.max("dropped_at").alias("dropped_at"), F.count("*").alias("header_cells"))
    rows = transfer_rows.groupBy("drop_file", "sheet_name").agg(
        F.count("*").alias("data_rows"), F.count_if(is_blank_row()).alias("blank_rows"))
    latest = (sheet_headers.where(is_loadable_sheet(F.col("sheet_name")))
              .groupBy("sheet_name").agg(F.max("dropped_at").alias("_latest")))
    loadable = is_loadable_sheet(F.col("sheet_name"))
    return (headers.join(rows, ["drop_file", "sheet_name"], "left").join(latest, "sheet_name", "left")
            .select("drop_file", "sheet_name", "dropped_at", loadable.alias("loadable"), "header_cells",
                    F.coalesce("data_rows", F.lit(0).cast("long")).alias("data_rows"),
                    F.coalesce("blank_rows", F.lit(0).cast("long")).alias("blank_rows"),
                    (loadable & F.coalesce(F.col("_latest") > F.col("dropped_at"), F.lit(False))).alias("superseded")))


def sheet_schema_drift(sheet_headers: DataFrame) -> DataFrame:
    """Per loadable delivered sheet: expected headers missing, unknown headers present, restricted count."""
    expected = F.array(*[F.lit(h) for h in config.EXPECTED_HEADERS])
    restricted = F.array(*[F.lit(h) for h in config.RESTRICTED_HEADERS])
    present = (sheet_headers.where(is_loadable_sheet(F.col("sheet_name")))
               .groupBy("drop_file", "sheet_name").agg(F.collect_set("header").alias("_h")))
    return present.select(
        "drop_file", "sheet_name",
        F.array_sort(F.array_except(expected, F.col("_h"))).alias("missing_headers"),
        F.array_sort(F.array_except(F.col("_h"), expected)).alias("unknown_headers"),
        F.size(F.array_intersect(F.col("_h"), restricted)).cast("int").alias("restricted_present"))


# Mis-decoded UTF-8 read as Latin-1 (Ã or Â followed by U+0080..U+00BF) or the replacement character.
GARBLED_TEXT = "[\u00c3\u00c2][\u0080-\u00bf]|\ufffd"


def check_code_values(silver: DataFrame) -> DataFrame:
    """Code-format and text-encoding checks: digit-only codes, no garbled encodings."""
    specs = [(c, "non_numeric", F.col(c).isNotNull() & (F.col(c) != "") & F.col(c).rlike("[^0-9]"))
             for c in ["uso_codigo", "padrao_codigo", "natureza_transacao_codigo"]]
    specs += [(c, "garbled", F.col(c).isNotNull() & F.col(c).rlike(GARBLED_TEXT))
              for c in ["bairro_raw", "bairro_from_cep", "nome_logradouro", "complemento"]]
    one = silver.agg(*[F.count_if(p).alias(f"_v{i}") for i, (_, _, p) in enumerate(specs)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("problem"),
                              F.col(f"_v{i}").alias("rows"),
                              F.when(F.col(f"_v{i}") > 0, "warn").otherwise("pass").alias("status"))
                     for i, (c, kind, _) in enumerate(specs)])
    return one.select(F.inline(rows))


def known_fault_profile(silver: DataFrame, sheet_headers: DataFrame, ranking: DataFrame,
                        use_table: DataFrame) -> DataFrame:
    """The known faults of a load, one row per fault."""
    lo, hi = config.PRICE_CHANGE_RANGE
    facts = silver.agg(
        F.count_if(F.col("bairro_raw").isNull()).alias("null_neighborhood_raw"),
        F.count_if(F.col("bairro_normalized") == config.UNKNOWN_NEIGHBORHOOD).alias("null_neighborhood_final"),
        F.count_if(F.col("proporcao_transmitida_pct") > 100).alias("share_above_100_rows"),
        F.count_if(F.col("price_per_m2") == 0).alias("zero_unit_price_rows"))
    fact_rows = facts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("fault"), F.col(n).cast("long").alias("observed"))
        for n in ["null_neighborhood_raw", "null_neighborhood_final", "share_above_100_rows",
                  "zero_unit_price_rows"]])))

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").cast("long").alias("observed")).select(F.lit(name).alias("fault"), "observed")

    repeated = silver.groupBy("transaction_id").count().where(F.col("count") > 1)
    known = use_table.select(F.col("code").alias("uso_codigo")).where(F.col("uso_codigo").isNotNull()).distinct()
    unknown_use = silver.where(F.col("uso_codigo").isNotNull()).join(known, "uso_codigo", "left_anti")
    kept = F.array(*[F.lit(h) for h in config.KEPT_HEADERS])
    missing = (sheet_headers.where(is_loadable_sheet(F.col("sheet_name")))
               .groupBy("drop_file", "sheet_name").agg(F.collect_set("header").alias("_h"))
               .where(F.size(F.array_except(kept, F.col("_h"))) > 0))
    extreme = ranking.where((F.col("kpi_mom_price_change_pct") < lo) | (F.col("kpi_mom_price_change_pct") > hi))
    return union_all([fact_rows, one("repeated_transaction_ids", repeated), one("unknown_use_code_rows", unknown_use),
                      one("sheets_missing_columns", missing), one("change_out_of_range_rows", extreme)])


def dedupe_silver_transactions(silver: DataFrame) -> DataFrame:
    """One Silver row per transaction id: the smallest row in column order wins.

    The winner is a min over the row struct, which combines map-side, so
    a group of copies is reduced before it is shuffled.
    """
    cols = silver.columns
    others = [c for c in cols if c != "transaction_id"]
    return (silver.groupBy("transaction_id").agg(F.min(F.struct(*others)).alias("_w"))
            .select("transaction_id", *[F.col(f"_w.{c}").alias(c) for c in others]).select(*cols))


def approx_neighborhood_medians(silver: DataFrame, rank_error: float = config.APPROX_MEDIAN_RANK_ERROR) -> DataFrame:
    """Approximate medians per (neighborhood, month) from mergeable quantile sketches."""
    # Spark bounds the rank error by 1/accuracy; a tenfold margin keeps sketches small.
    accuracy = int(round(10 / rank_error))
    return (silver.groupBy("bairro_normalized", "month_year")
            .agg(F.count("*").alias("transaction_count"),
                 F.percentile_approx(F.col("valor_transacao").cast("double"), 0.5, accuracy).alias("approx_median_price"),
                 F.percentile_approx("price_per_m2", 0.5, accuracy).alias("approx_median_price_per_m2")))


def approx_distinct_properties(silver: DataFrame, rsd: float = config.APPROX_DISTINCT_RSD) -> DataFrame:
    """Per month: exact rows and a HyperLogLog estimate of distinct property ids."""
    return (silver.groupBy("month_year")
            .agg(F.count("*").alias("rows"),
                 F.approx_count_distinct("sql_cadastro", rsd).cast("long").alias("approx_distinct_properties")))


def monthly_summary_deduplicated(silver: DataFrame, deduped_monthly: DataFrame) -> DataFrame:
    """The monthly summary over one row per id, with how many Silver rows the repeats added."""
    per_month = silver.groupBy("month_year").agg(F.count("*").alias("_silver_rows"))
    return deduped_monthly.join(per_month, "month_year", "left").select(
        "month_year", "transaction_count", "total_value_brl", "kpi_median_price", "kpi_median_price_per_m2",
        "avg_price_per_m2", (F.col("_silver_rows") - F.col("transaction_count")).alias("removed_rows"))


def decimal_text(value: F.Column) -> F.Column:
    """A number in plain decimal digits, never with an exponent, without trailing zeros."""
    text = value.cast("decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, "(\\.[0-9]*?)0+$", "$1"), "\\.$", "")


def reconcile_gold_to_silver(silver_grains: dict[str, DataFrame], gold_grains: dict[str, DataFrame],
                             keys: dict[str, list[str]], metrics: dict[str, list[str]]) -> DataFrame:
    """Differences between Gold recomputed from Silver and Gold as written.

    One row per (grain, key, metric) where one side is missing, NULL meets
    non-NULL, or doubles differ by more than 1e-9 relative.
    """
    parts = []
    for grain, fresh in silver_grains.items():
        k = keys[grain]
        written = gold_grains[grain]
        a = fresh.select(*[F.col(c).alias(f"_sk{i}") for i, c in enumerate(k)],
                         *[F.col(m).alias(f"_s_{m}") for m in metrics[grain]], F.lit(True).alias("_s"))
        b = written.select(*[F.col(c).alias(f"_gk{i}") for i, c in enumerate(k)],
                           *[F.col(m).alias(f"_g_{m}") for m in metrics[grain]], F.lit(True).alias("_g"))
        cond = [F.col(f"_sk{i}").eqNullSafe(F.col(f"_gk{i}")) for i in range(len(k))]
        joined = a.join(b, cond, "full").select(
            *[F.coalesce(F.col(f"_sk{i}"), F.col(f"_gk{i}")).alias(c) for i, c in enumerate(k)], "_s", "_g",
            *[f"_s_{m}" for m in metrics[grain]], *[f"_g_{m}" for m in metrics[grain]])
        grain_key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in k])
        for m in metrics[grain]:
            s, g = F.col(f"_s_{m}"), F.col(f"_g_{m}")
            sd, gd = s.cast("double"), g.cast("double")
            close = F.abs(sd - gd) <= F.lit(1e-9) * F.greatest(F.abs(sd), F.abs(gd), F.lit(1e-300))
            differs = (F.col("_s").isNull() | F.col("_g").isNull() | (s.isNull() != g.isNull())
                       | (s.isNotNull() & g.isNotNull() & ~close))
            parts.append(joined.where(differs).select(
                F.lit(grain).alias("grain"), grain_key.alias("grain_key"), F.lit(m).alias("metric"),
                decimal_text(s).alias("silver_value"), decimal_text(g).alias("gold_value")))
    return union_all(parts)


def reconcile_layers(silver: DataFrame, monthly: DataFrame, ranking: DataFrame, unit_price: DataFrame) -> DataFrame:
    """Recompute counts and medians at the three Gold grains from Silver and list differences."""
    placeholder_time = "1970-01-01 00:00:00"
    fresh_monthly = gold.build_monthly_summary(silver, placeholder_time)
    fresh_ranking = gold.segment_month_summary(silver)
    fresh_unit = gold.build_unit_price_summary(silver, placeholder_time)
    return reconcile_gold_to_silver(
        {"monthly": fresh_monthly, "ranking": fresh_ranking, "unit_price": fresh_unit},
        {"monthly": monthly, "ranking": ranking, "unit_price": unit_price},
        {"monthly": ["month_year"], "ranking": ["bairro_normalized", "month_year"],
         "unit_price": ["bairro_normalized", "uso_desc", "month_year"]},
        {"monthly": ["transaction_count", "kpi_median_price", "kpi_median_price_per_m2"],
         "ranking": ["transaction_count", "kpi_median_price", "kpi_median_price_per_m2"],
         "unit_price": ["transaction_count", "kpi_median_price_per_m2"]})
