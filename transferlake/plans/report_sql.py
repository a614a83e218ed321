"""DuckDB statements of what the report jobs return.

Each constant states, independently of the Spark code, what one job
returns, over the delivered tables registered as views under their own
names (transfer_rows, sheet_headers, postal_codes, use_codes,
standard_codes). The tests run both and compare. The run time and check
time are the fixed ones the report jobs use.
"""

from __future__ import annotations

from transferlake import config
from transferlake.plans.layers import DEFAULT_CHECK_TIME, DEFAULT_RUN_TIME

_WS = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = (r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})"
         r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?")


def _sub(sql: str) -> str:
    return (sql.replace("@RUN@", f"TIMESTAMP '{DEFAULT_RUN_TIME}'")
            .replace("@NOW@", f"TIMESTAMP '{DEFAULT_CHECK_TIME}'"))


def _clean(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '') AS {c}"


def _dec(c: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST({c} AS DECIMAL({p},{s})) END"


_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in config.ALL_CELL_FIELDS)

def _raw_cte(winners: str, ingested_at: str) -> str:
    return f"""
raw_winners AS ({winners}),
raw AS (
  SELECT {", ".join(_clean(c) for c in config.KEPT_FIELDS)},
         t.sheet_name AS source_sheet, {ingested_at} AS ingested_at
  FROM transfer_rows t JOIN raw_winners w ON t.sheet_name = w.sheet_name AND t.dropped_at = w.dropped_at
  WHERE NOT ({_ALL_NULL}))"""


RAW_CTE = _raw_cte("""
  SELECT sheet_name, max(dropped_at) AS dropped_at FROM sheet_headers
  WHERE regexp_full_match(sheet_name, '[A-Z]{3}-[0-9]{4}')
  GROUP BY sheet_name""", "@RUN@")

# The raw table as it stood after each drop; ingested_at is that drop's time.
REPLAYED_RAW_CTE = _raw_cte("""
  SELECT d.dropped_at AS state, h.sheet_name, max(h.dropped_at) AS dropped_at
  FROM (SELECT DISTINCT dropped_at FROM sheet_headers) d JOIN sheet_headers h ON h.dropped_at <= d.dropped_at
  WHERE regexp_full_match(h.sheet_name, '[A-Z]{3}-[0-9]{4}')
  GROUP BY d.dropped_at, h.sheet_name""", "w.state")

_typed_dec = {c: _dec(c, p, s) for c, (p, s) in config.DECIMAL_FIELDS.items()}

PARSED_CTE = f"""
parsed AS (
  SELECT sql_cadastro, nome_logradouro, numero, complemento, bairro AS bairro_raw, referencia, cep,
    regexp_extract(natureza_transacao, '^([0-9]+)\\.', 1) AS natureza_transacao_codigo,
    regexp_replace(natureza_transacao, '^[0-9]+\\.[{_WS}]*', '') AS natureza_transacao_descricao,
    {_typed_dec['valor_transacao']} AS valor_transacao,
    CASE WHEN regexp_full_match(data_transacao, '{_DATE}')
         THEN TRY_CAST(replace(substr(data_transacao, 1, 10), '/', '-') AS DATE) END AS data_transacao,
    nullif({_typed_dec['valor_venal_referencia']}, 0) AS valor_venal_referencia,
    {_typed_dec['proporcao_transmitida_pct']} AS proporcao_transmitida_pct,
    nullif({_typed_dec['valor_venal_proporcional']}, 0) AS valor_venal_proporcional,
    {_typed_dec['base_calculo']} AS base_calculo,
    tipo_financiamento,
    {_typed_dec['valor_financiado']} AS valor_financiado,
    situacao_sql,
    {_typed_dec['area_terreno_m2']} AS area_terreno_m2,
    {_typed_dec['testada_m']} AS testada_m,
    {_typed_dec['fracao_ideal']} AS fracao_ideal,
    {_typed_dec['area_construida_m2']} AS area_construida_m2,
    uso_iptu_codigo AS uso_codigo, uso_iptu_descricao, padrao_iptu_codigo AS padrao_codigo,
    padrao_iptu_descricao,
    CASE WHEN regexp_full_match(acc_iptu, '{_NUMBER}')
         THEN TRY_CAST(TRY_CAST(acc_iptu AS DECIMAL(38,0)) AS INTEGER) END AS acc_iptu,
    source_sheet, ingested_at,
    valor_transacao AS raw_amount, data_transacao AS raw_date
  FROM raw),
typed AS (
  SELECT sql_cadastro, nome_logradouro, numero, complemento, bairro_raw, referencia, cep,
    natureza_transacao_codigo, natureza_transacao_descricao, valor_transacao, data_transacao,
    strftime(data_transacao, '%Y-%m') AS month_year, valor_venal_referencia, proporcao_transmitida_pct,
    valor_venal_proporcional, base_calculo, tipo_financiamento, valor_financiado, situacao_sql,
    area_terreno_m2, testada_m, fracao_ideal, area_construida_m2, uso_codigo, uso_iptu_descricao,
    padrao_codigo, padrao_iptu_descricao, acc_iptu, source_sheet, ingested_at
  FROM parsed WHERE valor_transacao > 0 AND data_transacao IS NOT NULL)"""

_NA = ", ".join("'" + t + "'" for t in config.MISSING_VALUE_TOKENS)


def _postal_clean(c: str) -> str:
    return (f"regexp_replace(CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END, "
            f"'^[\\pZs]+|[\\pZs]+$', '', 'g') AS {c}")


POSTAL_CTE = f"""
postal AS (
  SELECT * FROM (SELECT {", ".join(_postal_clean(c) for c in config.POSTAL_COLUMNS)} FROM postal_codes)
  WHERE cep IS NOT NULL AND cep <> ''),
postal_names AS (
  SELECT cep, min(bairro) AS bairro_from_cep FROM postal
  WHERE bairro IS NOT NULL AND bairro <> '' GROUP BY cep)"""

_FOLD_FROM, _FOLD_TO = config.PARTIAL_FOLD_FROM, config.PARTIAL_FOLD_TO


def _canonical(expr: str) -> str:
    s = f"upper(translate({expr}, '{_FOLD_FROM}', '{_FOLD_TO}'))"
    s = f"trim(regexp_replace({s}, '^([^ \\t\\n\\f\\r]*)[ \\t\\n\\f\\r]+', '\\1 '), ' ')"
    for short, full in config.ABBREVIATION_RULES:
        s = (f"regexp_replace({s}, '(?s)^(.*?)(^|[^A-Za-z0-9_]){short}([^A-Za-z0-9_]|$)', "
             f"'\\1\\2{full}\\3')")
    return f"coalesce(nullif({s}, ''), '{config.UNKNOWN_NEIGHBORHOOD}')"


SILVER_CTE = f"""
uses AS (SELECT uso_codigo AS code, min(uso_descricao_canonical) AS label, min(uso_categoria) AS category
         FROM use_codes WHERE uso_codigo IS NOT NULL GROUP BY 1),
standards AS (SELECT padrao_codigo AS code, min(padrao_descricao_canonical) AS label,
                     min(padrao_categoria) AS category
              FROM standard_codes WHERE padrao_codigo IS NOT NULL GROUP BY 1),
silver AS (
  SELECT md5(concat_ws('|', coalesce(t.sql_cadastro, ''), CAST(t.data_transacao AS VARCHAR),
                       CAST(t.valor_transacao AS VARCHAR), t.source_sheet)) AS transaction_id,
    t.sql_cadastro, t.nome_logradouro, t.numero, t.complemento, t.bairro_raw, p.bairro_from_cep,
    {_canonical("coalesce(t.bairro_raw, p.bairro_from_cep)")} AS bairro_normalized,
    t.referencia, t.cep, t.natureza_transacao_codigo, t.natureza_transacao_descricao, t.valor_transacao,
    t.data_transacao, t.month_year, t.valor_venal_referencia, t.proporcao_transmitida_pct,
    t.valor_venal_proporcional, t.base_calculo, t.tipo_financiamento, t.valor_financiado, t.situacao_sql,
    t.area_terreno_m2, t.testada_m, t.fracao_ideal, t.area_construida_m2, t.uso_codigo,
    coalesce(u.label, t.uso_iptu_descricao) AS uso_desc, u.category AS uso_categoria, t.padrao_codigo,
    coalesce(s.label, t.padrao_iptu_descricao) AS padrao_desc, s.category AS padrao_categoria, t.acc_iptu,
    CASE WHEN t.area_construida_m2 IS NULL OR t.area_construida_m2 = 0 THEN NULL
         ELSE round(CAST(t.valor_transacao AS DOUBLE) / CAST(t.area_construida_m2 AS DOUBLE) * 100) / 100
    END AS price_per_m2,
    t.source_sheet, t.ingested_at, @RUN@ AS created_at
  FROM typed t
  LEFT JOIN postal_names p
    ON p.cep = lpad(regexp_replace(coalesce(t.cep, ''), '^([0-9]*)[^0-9]', '\\1'), 8, '0')
  LEFT JOIN uses u ON u.code = t.uso_codigo
  LEFT JOIN standards s ON s.code = t.padrao_codigo)"""


def _median_price(col: str) -> str:
    return (f"CAST(CAST(CAST(trunc(median(round(CAST({col} AS DOUBLE) * 100))) AS BIGINT) AS DECIMAL(18,0)) "
            f"* 0.01 AS DECIMAL(18,2))")


def _median_m2(col: str) -> str:
    return f"median(round({col} * 100)) / 100"


def _mean_m2(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38,2))) AS DOUBLE) / count({col})"


GOLD_CTE = f"""
monthly AS (
  SELECT md5(month_year) AS monthly_summary_id, month_year, count(*) AS transaction_count,
    CAST(sum(valor_transacao) AS DECIMAL(38,2)) AS total_value_brl,
    {_median_price('valor_transacao')} AS kpi_median_price,
    {_median_m2('price_per_m2')} AS kpi_median_price_per_m2,
    {_mean_m2('price_per_m2')} AS avg_price_per_m2, @RUN@ AS created_at
  FROM silver GROUP BY month_year),
ranking_base AS (
  SELECT bairro_normalized, month_year, count(*) AS transaction_count,
    {_median_price('valor_transacao')} AS kpi_median_price,
    {_median_m2('price_per_m2')} AS kpi_median_price_per_m2
  FROM silver GROUP BY bairro_normalized, month_year),
ranking_lag AS (
  SELECT *, lag(kpi_median_price) OVER w AS prev_price, lag(kpi_median_price_per_m2) OVER w AS prev_m2
  FROM ranking_base WINDOW w AS (PARTITION BY bairro_normalized ORDER BY month_year)),
ranking AS (
  SELECT md5(bairro_normalized || '|' || month_year) AS neighborhood_month_id, bairro_normalized,
    month_year, transaction_count, kpi_median_price, kpi_median_price_per_m2,
    CASE WHEN prev_price IS NULL OR prev_price = 0 OR kpi_median_price IS NULL THEN NULL
      ELSE round(CAST(kpi_median_price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) * 100 * 10000)
           / 10000 END AS kpi_mom_price_change_pct,
    CASE WHEN prev_m2 IS NULL OR prev_m2 = 0 OR kpi_median_price_per_m2 IS NULL THEN NULL
      ELSE round((kpi_median_price_per_m2 - prev_m2) / prev_m2 * 100 * 10000) / 10000
    END AS kpi_mom_price_per_m2_change_pct,
    @RUN@ AS created_at
  FROM ranking_lag),
unit_price AS (
  SELECT md5(bairro_normalized || '|' || uso || '|' || month_year) AS price_m2_id, bairro_normalized,
    uso AS uso_desc, month_year, count(*) AS transaction_count,
    {_median_m2('price_per_m2')} AS kpi_median_price_per_m2,
    {_mean_m2('price_per_m2')} AS kpi_avg_price_per_m2, @RUN@ AS created_at
  FROM (SELECT *, coalesce(uso_desc, '{config.UNKNOWN_USE}') AS uso FROM silver WHERE price_per_m2 IS NOT NULL)
  GROUP BY bairro_normalized, uso, month_year)"""

_CHAIN = "WITH " + ",".join([RAW_CTE, PARSED_CTE, POSTAL_CTE, SILVER_CTE, GOLD_CTE])


def _query(select: str) -> str:
    return _sub(_CHAIN + "\n" + select)


RAW_TRANSACTIONS_SQL = _query(f"SELECT {', '.join(config.KEPT_FIELDS)}, source_sheet, ingested_at FROM raw")
TYPED_TRANSFERS_SQL = _query("SELECT * FROM typed")
REJECTED_ROWS_SQL = _query("""
SELECT CASE WHEN raw_amount IS NULL THEN 'amount_missing'
            WHEN valor_transacao IS NULL THEN 'amount_unparseable'
            WHEN valor_transacao <= 0 THEN 'amount_not_positive'
            ELSE 'date_invalid' END AS reason,
       sql_cadastro, raw_amount AS valor_transacao, raw_date AS data_transacao, source_sheet
FROM parsed WHERE NOT coalesce(valor_transacao > 0 AND data_transacao IS NOT NULL, false)""")
POSTAL_LOOKUP_SQL = _query("SELECT * FROM postal")
POSTAL_NAMES_SQL = _query("SELECT * FROM postal_names")
CODE_TABLES_SQL = _query("""
SELECT 'use' AS seed, uso_codigo AS code, uso_descricao_canonical AS label, uso_categoria AS category FROM use_codes
UNION ALL
SELECT 'standard', padrao_codigo, padrao_descricao_canonical, padrao_categoria FROM standard_codes""")
SILVER_TRANSACTIONS_SQL = _query("SELECT * FROM silver")
NEIGHBORHOOD_NAMES_SQL = _query(f"""
SELECT coalesce(bairro_raw, bairro_from_cep) AS source_name, any_value(bairro_normalized) AS bairro_normalized,
       count(*) AS rows
FROM silver GROUP BY 1""")
MONTHLY_SUMMARY_SQL = _query("SELECT * FROM monthly")
NEIGHBORHOOD_RANKING_SQL = _query("SELECT * FROM ranking")
UNIT_PRICE_SUMMARY_SQL = _query("SELECT * FROM unit_price")

CALENDAR_CHANGE_SQL = _query("""
SELECT r.bairro_normalized, r.month_year,
  CASE WHEN p.month_year IS NULL OR p.kpi_median_price IS NULL OR p.kpi_median_price = 0
            OR r.kpi_median_price IS NULL THEN NULL
       ELSE round(CAST(r.kpi_median_price - p.kpi_median_price AS DOUBLE) / CAST(p.kpi_median_price AS DOUBLE)
                  * 100 * 10000) / 10000 END AS calendar_price_change_pct,
  CASE WHEN p.month_year IS NULL OR p.kpi_median_price_per_m2 IS NULL OR p.kpi_median_price_per_m2 = 0
            OR r.kpi_median_price_per_m2 IS NULL THEN NULL
       ELSE round((r.kpi_median_price_per_m2 - p.kpi_median_price_per_m2) / p.kpi_median_price_per_m2
                  * 100 * 10000) / 10000 END AS calendar_price_per_m2_change_pct
FROM ranking r LEFT JOIN ranking p
  ON p.bairro_normalized = r.bairro_normalized
 AND p.month_year = strftime(CAST(r.month_year || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')""")

_SUPPORTED = f"(SELECT * FROM ranking WHERE transaction_count >= {config.MIN_SUPPORT})"

DEFAULT_MONTH_SQL = _query(f"""
SELECT coalesce(max(month_year) FILTER (WHERE kpi_mom_price_change_pct IS NOT NULL), min(month_year)) AS month_year
FROM {_SUPPORTED} HAVING count(*) > 0""")

TOP_MOVERS_SQL = _query(f"""
, chosen AS (SELECT coalesce(max(month_year) FILTER (WHERE kpi_mom_price_change_pct IS NOT NULL),
                             min(month_year)) AS m FROM {_SUPPORTED})
SELECT CAST(row_number() OVER (ORDER BY kpi_mom_price_change_pct DESC, bairro_normalized) AS INTEGER) AS rank,
       bairro_normalized, month_year, transaction_count, kpi_mom_price_change_pct AS change_pct,
       kpi_median_price, kpi_median_price_per_m2
FROM {_SUPPORTED} r JOIN chosen ON r.month_year = chosen.m
WHERE kpi_mom_price_change_pct IS NOT NULL
ORDER BY kpi_mom_price_change_pct DESC, bairro_normalized LIMIT {config.TOP_MOVERS_DEFAULT}""")

RANKING_TABLE_SQL = _query(f"""
SELECT row_number() OVER (ORDER BY bairro_normalized, month_year) AS row_index, bairro_normalized, month_year,
       transaction_count, kpi_median_price, kpi_median_price_per_m2, kpi_mom_price_change_pct,
       kpi_mom_price_per_m2_change_pct
FROM {_SUPPORTED}""")

FLAG_UNRELIABLE_SQL = _query(f"""
SELECT bairro_normalized, month_year, transaction_count, kpi_mom_price_change_pct,
  transaction_count < {config.MIN_SUPPORT} AS low_support,
  coalesce(abs(kpi_mom_price_change_pct) > {config.UNRELIABLE_EXTREME_CHANGE}, false) AS extreme_change,
  coalesce(kpi_mom_price_change_pct > {config.UNRELIABLE_THIN_RISE_PCT}
           AND transaction_count < {config.UNRELIABLE_THIN_RISE_COUNT}, false) AS thin_rise
FROM ranking""")

DIMENSION_MEMBERS_SQL = _query("""
, m AS (SELECT DISTINCT 'month' AS dimension, month_year AS member FROM monthly
        UNION SELECT DISTINCT 'neighborhood', bairro_normalized FROM ranking
        UNION SELECT DISTINCT 'use', uso_desc FROM unit_price)
SELECT dimension, member, row_number() OVER (PARTITION BY dimension ORDER BY member) AS ordinal
FROM m WHERE member IS NOT NULL""")

_UP_SUPPORTED = f"(SELECT * FROM unit_price WHERE transaction_count >= {config.MIN_SUPPORT})"

TOP_BY_VOLUME_SQL = _query(f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, bairro_normalized) AS INTEGER) AS rank, bairro_normalized,
       total AS total_transactions
FROM (SELECT bairro_normalized, CAST(sum(transaction_count) AS BIGINT) AS total FROM {_UP_SUPPORTED} GROUP BY 1)
ORDER BY total DESC, bairro_normalized LIMIT {config.DRILLDOWN_DEFAULT_NEIGHBORHOODS}""")

_DRILL = f"""
, picks AS (SELECT bairro_normalized FROM (SELECT bairro_normalized, sum(transaction_count) AS total
            FROM {_UP_SUPPORTED} GROUP BY 1) ORDER BY total DESC, bairro_normalized
            LIMIT {config.DRILLDOWN_DEFAULT_NEIGHBORHOODS}),
drill AS (SELECT u.bairro_normalized,
            CASE WHEN uso_desc = '{config.UNKNOWN_USE}' THEN '{config.UNKNOWN_USE_LABEL}' ELSE uso_desc END AS uso_label,
            month_year, transaction_count, kpi_median_price_per_m2, kpi_avg_price_per_m2
          FROM {_UP_SUPPORTED} u WHERE u.bairro_normalized IN (SELECT bairro_normalized FROM picks))"""

DRILLDOWN_SERIES_SQL = _query(_DRILL + "\nSELECT * FROM drill")
LATEST_USE_SLICE_SQL = _query(_DRILL + """
SELECT bairro_normalized, uso_label, transaction_count, kpi_median_price_per_m2, kpi_avg_price_per_m2
FROM drill WHERE month_year = (SELECT max(month_year) FROM drill)""")

_TREND_CTE = """
, filled AS (
  SELECT *, last_value(kpi_median_price IGNORE NULLS) OVER w AS fp,
            last_value(kpi_median_price_per_m2 IGNORE NULLS) OVER w AS fm
  FROM monthly WINDOW w AS (ORDER BY month_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
lagged AS (SELECT *, lag(fp) OVER (ORDER BY month_year) AS pp, lag(fm) OVER (ORDER BY month_year) AS pm
           FROM filled),
trend AS (
  SELECT month_year, transaction_count, total_value_brl, kpi_median_price, kpi_median_price_per_m2,
    avg_price_per_m2,
    CASE WHEN pp IS NULL OR pp = 0 THEN NULL ELSE (CAST(fp AS DOUBLE) / CAST(pp AS DOUBLE) - 1) * 100
    END AS mom_price_pct,
    CASE WHEN pm IS NULL OR pm = 0 THEN NULL ELSE (fm / pm - 1) * 100 END AS mom_m2_pct
  FROM lagged)"""

CITY_TREND_SQL = _query(_TREND_CTE + "\nSELECT * FROM trend")

HEADLINE_KPIS_SQL = _query(_TREND_CTE + """
SELECT t.month_year, t.kpi_median_price, t.kpi_median_price_per_m2, t.mom_price_pct, t.mom_m2_pct,
       (SELECT CAST(sum(transaction_count) AS BIGINT) FROM trend) AS period_transactions
FROM trend t WHERE t.month_year = (SELECT max(month_year) FROM trend)""")

RANK_BY_LEVEL_SQL = _query(f"""
SELECT row_number() OVER (ORDER BY kpi_median_price_per_m2 DESC NULLS LAST, bairro_normalized) AS rank,
       bairro_normalized, month_year, transaction_count, kpi_median_price_per_m2, kpi_median_price
FROM ranking WHERE month_year = (SELECT max(month_year) FROM ranking)
  AND transaction_count >= {config.MIN_SUPPORT}""")

_MONTH_LABELS = ", ".join("'" + m + "'" for m in config.MONTH_NAMES)


def _pct_text(c: str) -> str:
    return f"coalesce(printf('%+.2f', {c}) || '%', '—')"


def _money(c: str) -> str:
    return f"format('{{:,}}', CAST(round_even(CAST({c} AS DOUBLE), 0) AS BIGINT))"


REPORT_EXPORT_SQL = _query(f"""
, t AS (SELECT row_number() OVER (ORDER BY bairro_normalized, month_year) AS row_index, * FROM {_SUPPORTED})
SELECT row_index, bairro_normalized AS "Bairro",
  CASE WHEN substr(month_year, 1, 4) = '{config.REPORT_LABEL_YEAR}'
       THEN ([{_MONTH_LABELS}])[CAST(substr(month_year, 6, 2) AS INTEGER)] || '/' || substr(month_year, 1, 4)
       ELSE month_year END AS "Mes",
  format('{{:,}}', transaction_count) AS "Transacoes",
  coalesce('R$ ' || {_money('kpi_median_price')}, '—') AS "Mediana_Preco",
  coalesce('R$ ' || {_money('kpi_median_price_per_m2')} || '/m²', '—') AS "Mediana_Preco_m2",
  {_pct_text('kpi_mom_price_change_pct')} AS "Variacao_Preco",
  {_pct_text('kpi_mom_price_per_m2_change_pct')} AS "Variacao_m2",
  CASE WHEN kpi_mom_price_change_pct IS NULL THEN 'none' WHEN kpi_mom_price_change_pct >= 0 THEN 'up'
       ELSE 'down' END AS "Classe_Preco",
  CASE WHEN kpi_mom_price_per_m2_change_pct IS NULL THEN 'none' WHEN kpi_mom_price_per_m2_change_pct >= 0 THEN 'up'
       ELSE 'down' END AS "Classe_m2"
FROM t""")

NEIGHBORHOOD_APPRECIATION_SQL = TOP_MOVERS_SQL


# ---------------------------------------------------------------- checks and profiles


def _check(table_name: str, name: str, source: str, observed: str, rule: str = "fail", limit: float = 0,
           fail_limit: float | None = None) -> str:
    if rule == "fail":
        status = f"CASE WHEN o > {limit} THEN 'fail' ELSE 'pass' END"
    elif rule == "warn":
        status = f"CASE WHEN o > {limit} THEN 'warn' ELSE 'pass' END"
    elif rule == "floor":
        status = f"CASE WHEN o IS NULL OR o <= {limit} THEN 'fail' ELSE 'pass' END"
    else:
        status = (f"CASE WHEN o IS NULL OR o > {fail_limit} THEN 'fail' WHEN o > {limit} THEN 'warn' "
                  f"ELSE 'pass' END")
    return (f"SELECT '{table_name}' AS table_name, '{name}' AS check_name, o AS observed, {status} AS status "
            f"FROM (SELECT CAST({observed} AS DOUBLE) AS o FROM {source})")


def _repeated(source: str, cols: list[str]) -> str:
    keys = ", ".join(cols)
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"(SELECT count(*) FROM (SELECT {keys} FROM {source} WHERE {present} GROUP BY ALL HAVING count(*) > 1))"


def _nulls(c: str) -> str:
    return f"count(*) FILTER (WHERE {c} IS NULL)"


def _violations(predicate: str) -> str:
    return f"count(*) FILTER (WHERE NOT coalesce({predicate}, true))"


_RAW_CHECKS = [
    _check("raw", "monthly_load_freshness", "raw",
           "(epoch_us(@NOW@) - epoch_us(max(ingested_at))) / 86400000000.0", "freshness",
           config.FRESHNESS_WARN_DAYS, config.FRESHNESS_FAIL_DAYS),
    _check("raw", "non_empty_table", "raw", "count(*)", "floor", 0),
    _check("raw", "min_rows_per_sheet", "raw", "count(source_sheet)", "floor", config.MIN_RAW_ROWS),
    *[_check("raw", f"not_null_{c}", "raw", _nulls(c)) for c in
      ["sql_cadastro", "natureza_transacao", "valor_transacao", "data_transacao", "source_sheet", "ingested_at"]],
    _check("raw", "not_null_bairro", "raw", _nulls("bairro"), "warn"),
    _check("raw", "bronze_composite_key_unique", "(SELECT 1)",
           _repeated("raw", ["sql_cadastro", "data_transacao", "valor_transacao", "source_sheet"]), "warn"),
]

_SILVER_CHECKS = [
    *[_check("silver", f"not_null_{c}", "silver", _nulls(c), "warn" if c == "bairro_raw" else "fail") for c in
      ["transaction_id", "sql_cadastro", "bairro_raw", "bairro_normalized", "valor_transacao", "data_transacao",
       "month_year", "source_sheet", "ingested_at"]],
    _check("silver", "unique_transaction_id", "(SELECT 1)", _repeated("silver", ["transaction_id"]), "warn"),
    _check("silver", "amount_positive", "silver", _violations("valor_transacao > 0")),
    _check("silver", "built_area_non_negative", "silver", _violations("area_construida_m2 >= 0")),
    _check("silver", "price_per_m2_positive", "silver", _violations("price_per_m2 > 0"), "warn"),
    _check("silver", "share_in_range", "silver", _violations("proporcao_transmitida_pct BETWEEN 0 AND 100"), "warn"),
    _check("silver", "construction_year_in_range", "silver", _violations("acc_iptu BETWEEN 1500 AND 2030")),
    _check("silver", "use_code_known", "silver",
           "count(*) FILTER (WHERE uso_codigo IS NOT NULL AND uso_codigo NOT IN "
           "(SELECT uso_codigo FROM use_codes WHERE uso_codigo IS NOT NULL))", "warn"),
    _check("silver", "standard_code_known", "silver",
           "count(*) FILTER (WHERE padrao_codigo IS NOT NULL AND padrao_codigo NOT IN "
           "(SELECT padrao_codigo FROM standard_codes WHERE padrao_codigo IS NOT NULL))", "warn"),
]


def _month_missing(source: str) -> str:
    return (f"count(*) FILTER (WHERE month_year IS NOT NULL AND month_year NOT IN "
            f"(SELECT month_year FROM monthly WHERE month_year IS NOT NULL))")


_GOLD_CHECKS = [
    *[_check("monthly", f"not_null_{c}", "monthly", _nulls(c)) for c in
      ["monthly_summary_id", "month_year", "transaction_count"]],
    _check("monthly", "unique_monthly_summary_id", "(SELECT 1)", _repeated("monthly", ["monthly_summary_id"])),
    _check("monthly", "count_positive", "monthly", _violations("transaction_count >= 1")),
    _check("monthly", "median_price_positive", "monthly", _violations("kpi_median_price > 0")),
    _check("monthly", "median_price_per_m2_positive", "monthly", _violations("kpi_median_price_per_m2 > 0")),
    *[_check("ranking", f"not_null_{c}", "ranking", _nulls(c)) for c in
      ["neighborhood_month_id", "bairro_normalized", "month_year", "transaction_count"]],
    _check("ranking", "unique_neighborhood_month_id", "(SELECT 1)", _repeated("ranking", ["neighborhood_month_id"])),
    _check("ranking", "month_in_monthly", "ranking", _month_missing("ranking"), "warn"),
    _check("ranking", "count_positive", "ranking", _violations("transaction_count >= 1")),
    _check("ranking", "price_change_in_range", "ranking", _violations("kpi_mom_price_change_pct BETWEEN -100 AND 500"),
           "warn"),
    *[_check("unit_price", f"not_null_{c}", "unit_price", _nulls(c)) for c in
      ["price_m2_id", "bairro_normalized", "uso_desc", "month_year", "transaction_count"]],
    _check("unit_price", "unique_price_m2_id", "(SELECT 1)", _repeated("unit_price", ["price_m2_id"])),
    _check("unit_price", "month_in_monthly", "unit_price", _month_missing("unit_price"), "warn"),
    _check("unit_price", "median_price_per_m2_positive", "unit_price", _violations("kpi_median_price_per_m2 > 0"),
           "warn"),
]

_CODE_CHECKS = []
for _t, _code, _label in [("use_codes", "uso_codigo", "uso_descricao_canonical"),
                          ("standard_codes", "padrao_codigo", "padrao_descricao_canonical")]:
    _CODE_CHECKS += [_check(_t, "not_null_code", _t, _nulls(_code)),
                     _check(_t, "unique_code", "(SELECT 1)", _repeated(_t, [_code])),
                     _check(_t, "not_null_label", _t, _nulls(_label))]

_PRIVACY = ("SELECT 'raw' AS table_name, 'privacy_' || c AS check_name, 0.0 AS observed, 'pass' AS status "
            "FROM (VALUES ('cartorio_de_registro'), ('matricula_do_imovel')) v(c)")

CHECK_RAW_SQL = _query("\n" + "\nUNION ALL ".join(_RAW_CHECKS))
CHECK_SILVER_SQL = _query("\n" + "\nUNION ALL ".join(_SILVER_CHECKS))
CHECK_GOLD_SQL = _query("\n" + "\nUNION ALL ".join(_GOLD_CHECKS))
CHECK_CODE_TABLES_SQL = _query("\n" + "\nUNION ALL ".join(_CODE_CHECKS))
PRIVACY_GUARD_SQL = _query("""
SELECT c AS column_name, false AS present, 'pass' AS status
FROM (VALUES ('cartorio_de_registro'), ('matricula_do_imovel')) v(c)""")
QUALITY_GATE_SQL = _query(", checks AS (" + "\nUNION ALL ".join(
    [_PRIVACY] + _RAW_CHECKS + _SILVER_CHECKS + _GOLD_CHECKS + _CODE_CHECKS) + """)
SELECT CASE WHEN count(*) FILTER (WHERE status = 'fail') > 0 THEN 'fail'
            WHEN count(*) FILTER (WHERE status = 'warn') > 0 THEN 'warn' ELSE 'pass' END AS status,
       count(*) AS checks, count(*) FILTER (WHERE status = 'warn') AS warnings,
       count(*) FILTER (WHERE status = 'fail') AS failures
FROM checks""")

LAST_LOADED_SQL = _query("SELECT max(ingested_at) AS last_ingested_at, count(*) AS raw_rows FROM raw")

DUPLICATE_GROUPS_SQL = _query("""
SELECT sql_cadastro, data_transacao, valor_transacao, source_sheet, count(*) AS rows FROM raw
WHERE sql_cadastro IS NOT NULL AND data_transacao IS NOT NULL AND valor_transacao IS NOT NULL
  AND source_sheet IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2""")

_SILVER_BODY = [c for c in __import__("transferlake.operators.conform", fromlist=["x"]).SILVER_COLUMNS
                if c != "created_at"]

REPEATED_IDS_SQL = _query(f"""
SELECT transaction_id, count(*) AS occurrences,
       count(DISTINCT struct_pack({", ".join(_SILVER_BODY)})) = 1 AS identical,
       min(sql_cadastro) AS sql_cadastro, min(month_year) AS month_year, min(source_sheet) AS source_sheet
FROM silver GROUP BY transaction_id HAVING count(*) >= 2""")

UNMATCHED_CODES_SQL = _query("""
SELECT 'use' AS code_kind, uso_codigo AS code, count(*) AS rows, min(uso_desc) AS source_label FROM silver
WHERE uso_codigo IS NOT NULL AND uso_codigo NOT IN (SELECT uso_codigo FROM use_codes WHERE uso_codigo IS NOT NULL)
GROUP BY uso_codigo
UNION ALL
SELECT 'standard', padrao_codigo, count(*), min(padrao_desc) FROM silver
WHERE padrao_codigo IS NOT NULL
  AND padrao_codigo NOT IN (SELECT padrao_codigo FROM standard_codes WHERE padrao_codigo IS NOT NULL)
GROUP BY padrao_codigo""")

GOLD_MONTH_ORPHANS_SQL = _query("""
SELECT 'ranking' AS table_name, neighborhood_month_id AS row_id, month_year FROM ranking
WHERE month_year IS NOT NULL AND month_year NOT IN (SELECT month_year FROM monthly)
UNION ALL
SELECT 'unit_price', price_m2_id, month_year FROM unit_price
WHERE month_year IS NOT NULL AND month_year NOT IN (SELECT month_year FROM monthly)""")

COUNT_ROLLUP_SQL = _query("""
, m AS (SELECT month_year FROM monthly UNION SELECT month_year FROM ranking UNION SELECT month_year FROM unit_price),
a AS (SELECT month_year, CAST(sum(transaction_count) AS BIGINT) AS monthly_count FROM monthly GROUP BY ALL),
b AS (SELECT month_year, CAST(sum(transaction_count) AS BIGINT) AS ranking_sum FROM ranking GROUP BY ALL),
c AS (SELECT month_year, CAST(sum(transaction_count) AS BIGINT) AS unit_price_sum FROM unit_price GROUP BY ALL)
SELECT m.month_year, a.monthly_count, b.ranking_sum, coalesce(c.unit_price_sum, 0) AS unit_price_sum,
       coalesce(b.ranking_sum = a.monthly_count AND coalesce(c.unit_price_sum, 0) <= a.monthly_count, false) AS ok
FROM m LEFT JOIN a USING (month_year) LEFT JOIN b USING (month_year) LEFT JOIN c USING (month_year)""")

SHEET_ROW_FLOOR_SQL = _query(f"""
SELECT source_sheet, count(*) AS row_count,
       CASE WHEN count(*) <= {config.SHEET_ROW_FLOOR} THEN 'fail' ELSE 'pass' END AS status
FROM raw GROUP BY source_sheet""")

NULL_PROFILE_SQL = _query("\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS rows FROM silver"
    for c in __import__("transferlake.operators.conform", fromlist=["x"]).SILVER_COLUMNS))

PROPERTY_KEY_PROFILE_SQL = _query("""
SELECT month_year, count(*) AS rows, count(DISTINCT sql_cadastro) AS distinct_properties,
       count(DISTINCT transaction_id) AS distinct_transactions,
       count(*) - count(DISTINCT transaction_id) AS repeated_rows
FROM silver GROUP BY month_year""")

_ABBREVS = ", ".join("'" + m + "'" for m in config.MONTH_ABBREVIATIONS)

SHEET_MONTH_SPREAD_SQL = _query(f"""
SELECT source_sheet, month_year, count(*) AS transaction_count,
       CAST(sum(valor_transacao) AS DECIMAL(38,2)) AS total_value,
       CAST(CASE WHEN regexp_full_match(source_sheet, '[A-Z]{{3}}-[0-9]{{4}}')
                  AND list_position([{_ABBREVS}], substr(source_sheet, 1, 3)) > 0
            THEN CAST(substr(source_sheet, 5, 4) AS INTEGER) * 12
                 + list_position([{_ABBREVS}], substr(source_sheet, 1, 3)) - 1
                 - (CAST(substr(month_year, 1, 4) AS INTEGER) * 12 + CAST(substr(month_year, 6, 2) AS INTEGER) - 1)
       END AS INTEGER) AS months_back
FROM silver GROUP BY source_sheet, month_year""")

LAYER_FUNNEL_SQL = _query("""
SELECT 'raw' AS stage, count(*) AS row_count FROM raw
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'name_from_source', count(*) FROM silver WHERE bairro_raw IS NOT NULL
UNION ALL SELECT 'name_from_postal', count(*) FROM silver WHERE bairro_raw IS NULL AND bairro_from_cep IS NOT NULL
UNION ALL SELECT 'name_default', count(*) FROM silver WHERE bairro_raw IS NULL AND bairro_from_cep IS NULL
UNION ALL SELECT 'gold_monthly', count(*) FROM monthly
UNION ALL SELECT 'gold_ranking', count(*) FROM ranking
UNION ALL SELECT 'gold_unit_price', count(*) FROM unit_price""")

POSTAL_CONFLICTS_SQL = _query("""
, named AS (SELECT * FROM postal WHERE bairro IS NOT NULL AND bairro <> '')
SELECT cep, list_sort(list_distinct(list(bairro))) AS names, min(bairro) AS chosen, count(*) AS segment_rows
FROM named GROUP BY cep HAVING count(DISTINCT bairro) >= 2""")

SHEET_INVENTORY_SQL = _query(f"""
, h AS (SELECT drop_file, sheet_name, max(dropped_at) AS dropped_at, count(*) AS header_cells
        FROM sheet_headers GROUP BY ALL),
d AS (SELECT drop_file, sheet_name, count(*) AS data_rows, count(*) FILTER (WHERE {_ALL_NULL}) AS blank_rows
      FROM transfer_rows GROUP BY ALL),
latest AS (SELECT sheet_name, max(dropped_at) AS latest FROM sheet_headers
           WHERE regexp_full_match(sheet_name, '[A-Z]{{3}}-[0-9]{{4}}') GROUP BY ALL)
SELECT h.drop_file, h.sheet_name, h.dropped_at,
       coalesce(regexp_full_match(h.sheet_name, '[A-Z]{{3}}-[0-9]{{4}}'), false) AS loadable, h.header_cells,
       coalesce(d.data_rows, 0) AS data_rows, coalesce(d.blank_rows, 0) AS blank_rows,
       coalesce(regexp_full_match(h.sheet_name, '[A-Z]{{3}}-[0-9]{{4}}') AND l.latest > h.dropped_at, false)
         AS superseded
FROM h LEFT JOIN d USING (drop_file, sheet_name) LEFT JOIN latest l USING (sheet_name)""")

_EXPECTED = ", ".join("'" + h + "'" for h in config.EXPECTED_HEADERS)
_RESTRICTED = ", ".join("'" + h + "'" for h in config.RESTRICTED_HEADERS)

SCHEMA_DRIFT_SQL = _query(f"""
, s AS (SELECT drop_file, sheet_name, list_distinct(list(header) FILTER (WHERE header IS NOT NULL)) AS hs
        FROM sheet_headers WHERE regexp_full_match(sheet_name, '[A-Z]{{3}}-[0-9]{{4}}') GROUP BY ALL)
SELECT drop_file, sheet_name,
       list_sort(list_filter([{_EXPECTED}], lambda x: NOT list_contains(hs, x))) AS missing_headers,
       list_sort(list_filter(hs, lambda x: NOT list_contains([{_EXPECTED}], x))) AS unknown_headers,
       CAST(len(list_filter([{_RESTRICTED}], lambda x: list_contains(hs, x))) AS INTEGER) AS restricted_present
FROM s""")

CODE_VALUES_SQL = _query("\nUNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'non_numeric' AS problem, n AS rows, "
     f"CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status FROM (SELECT count(*) FILTER "
     f"(WHERE {c} IS NOT NULL AND {c} <> '' AND regexp_matches({c}, '[^0-9]')) AS n FROM silver)"
     for c in ["uso_codigo", "padrao_codigo", "natureza_transacao_codigo"]]
    + [f"SELECT '{c}', 'garbled', n, CASE WHEN n > 0 THEN 'warn' ELSE 'pass' END FROM (SELECT count(*) FILTER "
       f"(WHERE {c} IS NOT NULL AND regexp_matches({c}, '[\\x{{C3}}\\x{{C2}}][\\x{{80}}-\\x{{BF}}]|\\x{{FFFD}}')) "
       f"AS n FROM silver)" for c in ["bairro_raw", "bairro_from_cep", "nome_logradouro", "complemento"]]))

_KEPT = ", ".join("'" + h + "'" for h in config.KEPT_HEADERS)

KNOWN_FAULTS_SQL = _query(f"""
SELECT 'null_neighborhood_raw' AS fault, count(*) FILTER (WHERE bairro_raw IS NULL) AS observed FROM silver
UNION ALL SELECT 'null_neighborhood_final', count(*) FILTER (WHERE bairro_normalized = '{config.UNKNOWN_NEIGHBORHOOD}')
  FROM silver
UNION ALL SELECT 'share_above_100_rows', count(*) FILTER (WHERE proporcao_transmitida_pct > 100) FROM silver
UNION ALL SELECT 'zero_unit_price_rows', count(*) FILTER (WHERE price_per_m2 = 0) FROM silver
UNION ALL SELECT 'repeated_transaction_ids', count(*) FROM
  (SELECT transaction_id FROM silver GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'unknown_use_code_rows', count(*) FROM silver WHERE uso_codigo IS NOT NULL
  AND uso_codigo NOT IN (SELECT uso_codigo FROM use_codes WHERE uso_codigo IS NOT NULL)
UNION ALL SELECT 'sheets_missing_columns', count(*) FROM
  (SELECT drop_file, sheet_name, list(header) AS hs FROM sheet_headers
   WHERE regexp_full_match(sheet_name, '[A-Z]{{3}}-[0-9]{{4}}') GROUP BY ALL)
  WHERE len(list_filter([{_KEPT}], lambda x: NOT list_contains(hs, x))) > 0
UNION ALL SELECT 'change_out_of_range_rows', count(*) FROM ranking
  WHERE kpi_mom_price_change_pct < -100 OR kpi_mom_price_change_pct > 500""")

LOAD_AUDIT_SQL = _query(f"""
, deliv AS (SELECT DISTINCT sheet_name, dropped_at FROM sheet_headers
            WHERE regexp_full_match(sheet_name, '[A-Z]{{3}}-[0-9]{{4}}')),
cnt AS (SELECT sheet_name, dropped_at, count(*) AS n FROM transfer_rows WHERE NOT ({_ALL_NULL}) GROUP BY ALL),
per AS (SELECT d.sheet_name, d.dropped_at, coalesce(c.n, 0) AS rows_inserted,
               coalesce(lag(coalesce(c.n, 0)) OVER (PARTITION BY d.sheet_name ORDER BY d.dropped_at), 0) AS rows_deleted
        FROM deliv d LEFT JOIN cnt c USING (sheet_name, dropped_at)),
drops AS (SELECT dropped_at, sum(rows_inserted - rows_deleted) AS delta FROM per GROUP BY ALL),
totals AS (SELECT dropped_at, CAST(sum(delta) OVER (ORDER BY dropped_at) AS BIGINT) AS table_rows FROM drops)
SELECT p.dropped_at, p.sheet_name AS source_sheet, CAST(p.rows_deleted AS BIGINT) AS rows_deleted,
       CAST(p.rows_inserted AS BIGINT) AS rows_inserted, t.table_rows
FROM per p JOIN totals t USING (dropped_at)""")

NEIGHBORHOOD_USE_MIX_SQL = _query("""
SELECT bairro_normalized, month_year, uso_desc, transaction_count,
       transaction_count / sum(transaction_count) OVER (PARTITION BY bairro_normalized, month_year) AS use_share,
       kpi_median_price_per_m2
FROM unit_price""")

RESALE_APPRECIATION_SQL = f"""
WITH sales AS (
    SELECT regexp_replace(sql_cadastro, '[^0-9]', '', 'g') AS property, data_transacao,
           min(valor_transacao)::DOUBLE AS amount, min(bairro_normalized) AS bairro_normalized
    FROM ({SILVER_TRANSACTIONS_SQL})
    WHERE proporcao_transmitida_pct = 100 AND regexp_matches(sql_cadastro, '[0-9]')
    GROUP BY 1, 2
    HAVING count(DISTINCT valor_transacao) = 1
), pairs AS (
    SELECT bairro_normalized, data_transacao, amount, lag(amount) OVER w AS before, lag(data_transacao) OVER w AS day_before
    FROM sales WINDOW w AS (PARTITION BY property ORDER BY data_transacao)
)
SELECT bairro_normalized, count(*) AS resale_pairs, median((amount / before - 1) * 100) AS median_change_pct,
       median(date_diff('day', day_before, data_transacao)::DOUBLE) AS median_days_between
FROM pairs WHERE day_before IS NOT NULL GROUP BY 1
"""

_TYPE_KEYS = "bairro_normalized, uso_categoria, padrao_categoria"
APPRECIATION_BY_PROPERTY_TYPE_SQL = _query(f"""
, named AS (SELECT * REPLACE (coalesce(uso_categoria, '{config.UNKNOWN_USE}') AS uso_categoria,
                              coalesce(padrao_categoria, '{config.UNKNOWN_USE}') AS padrao_categoria) FROM silver),
cubed AS (
  SELECT {_TYPE_KEYS}, month_year, grouping({_TYPE_KEYS}) AS level, count(*) AS transaction_count,
         {_median_price('valor_transacao')} AS price, {_median_m2('price_per_m2')} AS m2
  FROM named GROUP BY month_year, CUBE ({_TYPE_KEYS})),
beside AS (SELECT *, lag(price) OVER w AS price_before, lag(m2) OVER w AS m2_before
           FROM cubed WINDOW w AS (PARTITION BY {_TYPE_KEYS}, level ORDER BY month_year))
SELECT {_TYPE_KEYS}, month_year, transaction_count, price AS kpi_median_price, m2 AS kpi_median_price_per_m2,
  round(CAST(price - nullif(price_before, 0) AS DOUBLE) / CAST(price_before AS DOUBLE) * 1000000) / 10000 AS kpi_mom_price_change_pct,
  round((m2 - nullif(m2_before, 0)) / m2_before * 1000000) / 10000 AS kpi_mom_price_per_m2_change_pct
FROM beside""")

FIGURE_REVISIONS_SQL = _sub("WITH " + ",".join([REPLAYED_RAW_CTE, PARSED_CTE, POSTAL_CTE, SILVER_CTE]) + f"""
, figures AS (
  SELECT ingested_at AS state, bairro_normalized, month_year, count(*) AS n,
         {_median_price('valor_transacao')} AS price, {_median_m2('price_per_m2')} AS m2
  FROM silver GROUP BY ALL),
steps AS (SELECT dropped_at, lag(dropped_at) OVER (ORDER BY dropped_at) AS state
          FROM (SELECT DISTINCT dropped_at FROM sheet_headers))
SELECT s.dropped_at, b.bairro_normalized, b.month_year, b.n AS count_before, coalesce(a.n, 0) AS count_after,
       b.price AS median_price_before, a.price AS median_price_after,
       b.m2 AS median_price_per_m2_before, a.m2 AS median_price_per_m2_after
FROM steps s JOIN figures b USING (state)
LEFT JOIN figures a ON a.state = s.dropped_at AND a.bairro_normalized = b.bairro_normalized AND a.month_year = b.month_year
WHERE a.n IS DISTINCT FROM b.n OR a.price IS DISTINCT FROM b.price OR a.m2 IS DISTINCT FROM b.m2""")

SINGLE_SALE_INFLUENCE_SQL = _query(f"""
, sales AS (SELECT DISTINCT bairro_normalized, month_year, transaction_id FROM silver),
without AS (
  SELECT s.bairro_normalized, s.month_year, count(r.transaction_id) AS n, {_median_price('r.valor_transacao')} AS price
  FROM sales s LEFT JOIN silver r ON r.bairro_normalized = s.bairro_normalized AND r.month_year = s.month_year
       AND r.transaction_id <> s.transaction_id
  GROUP BY s.bairro_normalized, s.month_year, s.transaction_id),
beside AS (SELECT *, lag(month_year) OVER w AS month_before, lag(kpi_median_price) OVER w AS price_before
           FROM ranking WINDOW w AS (PARTITION BY bairro_normalized ORDER BY month_year)),
again AS (
  SELECT b.bairro_normalized, b.month_year, CASE WHEN w.n > 0 THEN w.price END AS price, b.price_before
  FROM beside b JOIN without w USING (bairro_normalized, month_year)
  UNION ALL
  SELECT b.bairro_normalized, b.month_year, b.kpi_median_price, CASE WHEN w.n > 0 THEN w.price END
  FROM beside b JOIN without w ON w.bairro_normalized = b.bairro_normalized AND w.month_year = b.month_before),
changes AS (SELECT bairro_normalized, month_year,
                   round(CAST(price - price_before AS DOUBLE) / CAST(price_before AS DOUBLE) * 1000000) / 10000 AS pct FROM again)
SELECT bairro_normalized, month_year, any_value(r.kpi_mom_price_change_pct) AS change_pct, min(pct) AS lowest_change_pct,
       max(pct) AS highest_change_pct, bool_or(pct IS NULL OR sign(pct) <> sign(r.kpi_mom_price_change_pct)) AS rests_on_one_sale
FROM ranking r JOIN changes USING (bairro_normalized, month_year)
WHERE r.kpi_mom_price_change_pct IS NOT NULL GROUP BY bairro_normalized, month_year""")
