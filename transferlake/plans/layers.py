"""The layered tables of one load, computed lazily from the delivered tables.

``Layers`` wires the operators into Bronze (raw), Silver and Gold so
every job reads the same definitions. Nothing is materialized here;
the refresh jobs write the layers, the report jobs read the plans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from transferlake.operators import conform, gold, load
from transferlake.session import checkpoint_root
from transferlake.sources.tables import Inputs

# Columns the checks, profiles and Gold builds read; multi-branch reports
# materialize only these (long address texts stay out).
CHECKED_SILVER_COLUMNS = [
    "transaction_id", "sql_cadastro", "bairro_raw", "bairro_from_cep", "bairro_normalized", "valor_transacao",
    "data_transacao", "month_year", "source_sheet", "ingested_at", "area_construida_m2", "price_per_m2",
    "proporcao_transmitida_pct", "acc_iptu", "uso_codigo", "padrao_codigo", "uso_desc", "uso_categoria", "padrao_categoria",
]
CHECKED_RAW_COLUMNS = ["sql_cadastro", "natureza_transacao", "valor_transacao", "data_transacao", "bairro",
                       "source_sheet", "ingested_at"]

# Fixed run and check times used by the report jobs, so results are repeatable.
DEFAULT_RUN_TIME = "2026-05-10 00:00:00"
DEFAULT_CHECK_TIME = "2026-05-10 12:00:00"


@dataclass
class Layers:
    inputs: Inputs
    run_time: str = DEFAULT_RUN_TIME
    name_mode: str = "partial"
    materialize: bool = False

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, **kw) -> "Layers":
        return cls(Inputs.read(spark, tables_dir), **kw)

    @cached_property
    def raw(self) -> DataFrame:
        return load.load_transfer_sheets(self.inputs.transfer_rows, self.inputs.sheet_headers, self.run_time)

    @cached_property
    def typed(self) -> DataFrame:
        # A typed row has an amount, so it is never a blank row: typing reads
        # the loaded rows without the all-cells test and the scan keeps only
        # the columns a query needs.
        rows = load.load_transfer_sheets(self.inputs.transfer_rows, self.inputs.sheet_headers, self.run_time,
                                         skip_blank=False)
        return conform.type_transfers(rows)

    @cached_property
    def postal_lookup(self) -> DataFrame:
        return conform.load_postal_lookup(self.inputs.postal_codes)

    @cached_property
    def postal_names(self) -> DataFrame:
        return conform.postal_name_lookup(self.postal_lookup)

    @cached_property
    def code_tables(self) -> DataFrame:
        return conform.load_code_tables(self.inputs.use_codes, self.inputs.standard_codes)

    @cached_property
    def silver(self) -> DataFrame:
        return conform.enrich_transfers(self.typed, self.postal_names, self.use_table, self.standard_table,
                                        self.run_time, self.name_mode)

    @cached_property
    def silver_history(self) -> DataFrame:
        """Silver rows of every delivery, also of replaced ones, with the drop's time as ``ingested_at``."""
        rows = load.load_every_delivery(self.inputs.transfer_rows, self.inputs.sheet_headers, skip_blank=False)
        return conform.enrich_transfers(conform.type_transfers(rows), self.postal_names, self.use_table,
                                        self.standard_table, self.run_time, self.name_mode)

    @cached_property
    def use_table(self) -> DataFrame:
        return conform.code_table(self.inputs.use_codes, "use")

    @cached_property
    def standard_table(self) -> DataFrame:
        return conform.code_table(self.inputs.standard_codes, "standard")

    def _kept(self, df: DataFrame) -> DataFrame:
        # Reports that read a layer many times cut its lineage once, in the
        # shared checkpoint folder, instead of recomputing it per branch.
        if not self.materialize:
            return df
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def silver_kept(self) -> DataFrame:
        silver = self.silver.select(*CHECKED_SILVER_COLUMNS) if self.materialize else self.silver
        return self._kept(silver)

    @cached_property
    def raw_kept(self) -> DataFrame:
        raw = self.raw.select(*CHECKED_RAW_COLUMNS) if self.materialize else self.raw
        return self._kept(raw)

    @cached_property
    def monthly(self) -> DataFrame:
        return self._kept(gold.build_monthly_summary(self.silver_kept, self.run_time))

    @cached_property
    def ranking(self) -> DataFrame:
        return self._kept(gold.build_neighborhood_ranking(self.silver_kept, self.run_time))

    @cached_property
    def unit_price(self) -> DataFrame:
        return self._kept(gold.build_unit_price_summary(self.silver_kept, self.run_time))

    @cached_property
    def property_types(self) -> DataFrame:
        return self._kept(gold.build_property_type_summary(self.silver_kept))


def publish_views(lay: Layers, prefix: str = "") -> list[str]:
    """Expose the layers of a load as temporary views for SQL users; returns the view names."""
    views = {"raw": lay.raw, "postal_lookup": lay.postal_lookup, "code_tables": lay.code_tables,
             "silver": lay.silver, "gold_monthly": lay.monthly, "gold_ranking": lay.ranking,
             "gold_unit_price": lay.unit_price}
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]
