"""Domain constants of the property-transfer pipeline.

Everything that must match the source workbooks and the published
reports lives here: header texts, field names, restricted columns,
name-cleaning rules, thresholds and report labels.
"""

from __future__ import annotations

# The 26 fields kept from every transaction sheet, in workbook order.
KEPT_FIELDS = [
    "sql_cadastro",
    "nome_logradouro",
    "numero",
    "complemento",
    "bairro",
    "referencia",
    "cep",
    "natureza_transacao",
    "valor_transacao",
    "data_transacao",
    "valor_venal_referencia",
    "proporcao_transmitida_pct",
    "valor_venal_proporcional",
    "base_calculo",
    "tipo_financiamento",
    "valor_financiado",
    "situacao_sql",
    "area_terreno_m2",
    "testada_m",
    "fracao_ideal",
    "area_construida_m2",
    "uso_iptu_codigo",
    "uso_iptu_descricao",
    "padrao_iptu_codigo",
    "padrao_iptu_descricao",
    "acc_iptu",
]

# Registry columns that must never be written onward.
RESTRICTED_FIELDS = ["cartorio_de_registro", "matricula_do_imovel"]

# Every cell of a sheet row: the kept fields plus the restricted ones.
ALL_CELL_FIELDS = KEPT_FIELDS + RESTRICTED_FIELDS

# Workbook header text -> field name, in workbook order (28 headers).
HEADER_TO_FIELD = {
    "N° do Cadastro (SQL)": "sql_cadastro",
    "Nome do Logradouro": "nome_logradouro",
    "Número": "numero",
    "Complemento": "complemento",
    "Bairro": "bairro",
    "Referência": "referencia",
    "CEP": "cep",
    "Natureza de Transação": "natureza_transacao",
    "Valor de Transação (declarado pelo contribuinte)": "valor_transacao",
    "Data de Transação": "data_transacao",
    "Valor Venal de Referência": "valor_venal_referencia",
    "Proporção Transmitida (%)": "proporcao_transmitida_pct",
    "Valor Venal de Referência (proporcional)": "valor_venal_proporcional",
    "Base de Cálculo adotada": "base_calculo",
    "Tipo de Financiamento": "tipo_financiamento",
    "Valor Financiado": "valor_financiado",
    "Cartório de Registro": "cartorio_de_registro",
    "Matrícula do Imóvel": "matricula_do_imovel",
    "Situação do SQL": "situacao_sql",
    "Área do Terreno (m2)": "area_terreno_m2",
    "Testada (m)": "testada_m",
    "Fração Ideal": "fracao_ideal",
    "Área Construída (m2)": "area_construida_m2",
    "Uso (IPTU)": "uso_iptu_codigo",
    "Descrição do uso (IPTU)": "uso_iptu_descricao",
    "Padrão (IPTU)": "padrao_iptu_codigo",
    "Descrição do padrão (IPTU)": "padrao_iptu_descricao",
    "ACC (IPTU)": "acc_iptu",
}
EXPECTED_HEADERS = list(HEADER_TO_FIELD)
RESTRICTED_HEADERS = [h for h, f in HEADER_TO_FIELD.items() if f in RESTRICTED_FIELDS]
KEPT_HEADERS = [h for h, f in HEADER_TO_FIELD.items() if f not in RESTRICTED_FIELDS]

# A sheet is a monthly load when its name is three capital ASCII letters,
# a hyphen and four digits (JAN-2026; also TOT-2026).
LOADABLE_SHEET_PATTERN = r"^[A-Z]{3}-[0-9]{4}\z"

# Portuguese month abbreviations used in sheet names, January first.
MONTH_ABBREVIATIONS = ["JAN", "FEV", "MAR", "ABR", "MAI", "JUN",
                       "JUL", "AGO", "SET", "OUT", "NOV", "DEZ"]

# Portuguese month names used in report labels, January first.
MONTH_NAMES = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
               "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]

# Only months of this year get a Portuguese label in the ranking report.
REPORT_LABEL_YEAR = 2026

# Decimal columns of the typed table: field -> (precision, scale).
DECIMAL_FIELDS = {
    "valor_transacao": (18, 2),
    "valor_venal_referencia": (18, 2),
    "proporcao_transmitida_pct": (5, 2),
    "valor_venal_proporcional": (18, 2),
    "base_calculo": (18, 2),
    "valor_financiado": (18, 2),
    "area_terreno_m2": (12, 2),
    "testada_m": (10, 2),
    "fracao_ideal": (10, 6),
    "area_construida_m2": (12, 2),
}

# Assessed values where 0 means "unknown".
ZERO_MEANS_UNKNOWN = ["valor_venal_referencia", "valor_venal_proporcional"]

# Cell texts the postal-lookup loader reads as missing values.
MISSING_VALUE_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
                        "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                        "NULL", "NaN", "None", "n/a", "nan", "null"]

# Column names of the postal lookup, in file order; its CSV header names
# only the first five.
POSTAL_COLUMNS = ["cep", "logradouro", "lado", "bairro", "id_cidade", "id_bairro"]

# Partial accent folding of neighborhood names: these lower-case letters
# and these capitals become their plain letter; other capitals keep
# their accent (Ç, Ú, Ü, Ä, È, Ë, Ì, Ï, Ò, Ö, Ù).
PARTIAL_FOLD_FROM = "ãâàáäêéèëíìïõôóòöúùüçÃÂÁÀÊÉÍÕÔÓ"
PARTIAL_FOLD_TO = "aaaaaeeeeiiiooooouuucAAAAEEIOOO"

# Ordered whole-word abbreviation rules for neighborhood names; the last
# one maps JARDIM onto itself.
ABBREVIATION_RULES = [
    ("CJTO", "CONJUNTO"),
    ("CONJ", "CONJUNTO"),
    ("NCL", "NUCLEO"),
    ("ST", "SETOR"),
    ("LT", "LOTEAMENTO"),
    ("CHAC", "CHACARA"),
    ("CH", "CHACARA"),
    ("PQE", "PARQUE"),
    ("PQ", "PARQUE"),
    ("JARD", "JARDIM"),
    ("JD", "JARDIM"),
    ("VL", "VILA"),
    ("V", "VILA"),
    ("JARDIM", "JARDIM"),
]

# Name used when neither the sheet nor the postal lookup names a neighborhood.
UNKNOWN_NEIGHBORHOOD = "DESCONHECIDO"

# Use label used for grouping when a row has none, and how reports show it.
UNKNOWN_USE = "UNKNOWN"
UNKNOWN_USE_LABEL = "Tipo não identificado"

# Dashboard defaults.
MIN_SUPPORT = 3
TOP_MOVERS_DEFAULT = 20
TOP_MOVERS_MIN, TOP_MOVERS_MAX = 5, 100
DRILLDOWN_DEFAULT_NEIGHBORHOODS = 3

# Quality thresholds.
FRESHNESS_WARN_DAYS = 30
FRESHNESS_FAIL_DAYS = 35
MIN_RAW_ROWS = 100
SHEET_ROW_FLOOR = 100
CONSTRUCTION_YEAR_RANGE = (1500, 2030)
SHARE_RANGE = (0, 100)
PRICE_CHANGE_RANGE = (-100, 500)

# Reliability flags for ranking rows.
UNRELIABLE_EXTREME_CHANGE = 200
UNRELIABLE_THIN_RISE_PCT = 15
UNRELIABLE_THIN_RISE_COUNT = 10

# Approximate aggregates: rank error of the approximate median and the
# relative error of the distinct-property estimate.
APPROX_MEDIAN_RANK_ERROR = 0.01
APPROX_DISTINCT_RSD = 0.01
