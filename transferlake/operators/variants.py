"""Records that are the same thing written differently: re-entered transfers and misspelled neighborhoods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferlake import config
from transferlake.functions.groups import connected_groups
from transferlake.functions.text import full_canonical_name

COMPARED = ["area_construida_m2", "cep", "complemento", "data_transacao", "nome_logradouro", "numero", "sql_cadastro",
            "valor_transacao"]


def _digits(c: str) -> Column:
    return F.nullif(F.regexp_replace(c, "[^0-9]", ""), F.lit(""))


def _digest(fields: list[str]) -> Column:
    """A key of these fields' values; a NULL field is left out of the text that is digested."""
    return F.unhex(F.md5(F.concat(F.lit(",".join(fields)), F.to_json(F.struct(*fields)))))


def reentered_transfers(silver: DataFrame) -> DataFrame:
    """Transfers entered more than once, also with a slip in one field.

    Two rows are entries of one transfer when at most one compared field
    differs; chains of such rows form groups. Rows that differ in one field agree
    in the digest of the seven others, so candidates meet by eight digests per
    record, and each links to the smallest record of its digest instead of to all
    others. Digests move once, and records that are neither linked nor repeated
    are left out before groups are summed up.
    """
    numbers = {c: _digits(c) for c in ("sql_cadastro", "cep")}
    rows = silver.select("transaction_id", *[numbers.get(c, F.col(c)).alias(c) for c in COMPARED])
    records = (rows.groupBy("transaction_id", *COMPARED).agg(F.count("*").alias("entries"))
               .withColumn("record", _digest(["transaction_id", *COMPARED])))
    sevens = F.array(*[_digest([c for c in COMPARED if c != left_out]) for left_out in COMPARED])
    keys = records.select("record", F.explode(sevens).alias("key"))
    links = keys.select(F.col("record").alias("a"), F.min("record").over(Window.partitionBy("key")).alias("b"))
    groups = connected_groups(links)
    slipped = [F.when((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count("*"))), F.lit(c)) for c in COMPARED]
    return (records.join(groups.withColumnRenamed("id", "record"), "record", "left")
            .where("root is not null or entries > 1")
            .groupBy(F.coalesce("root", "record").alias("root"))
            .agg(F.sort_array(F.collect_set("transaction_id")).alias("transaction_ids"), F.sum("entries").alias("entries"),
                 F.array_compact(F.array(*slipped)).alias("slipped_fields"))
            .where("entries > 1").select("transaction_ids", "entries", "slipped_fields"))


def neighborhood_name_variants(silver: DataFrame, most_edits: float = 0.25) -> DataFrame:
    """Neighborhood names that are misspelled or garbled forms of one another, with the name to prefer.

    Names are variants when they are equal once fully cleaned, or when a postal
    code occurs with both and at most ``most_edits`` of the longer one's letters
    are edited. Numbers in them must agree, so that parts I and II of an estate
    stay apart. Only distinct names are compared, and only within a postal code.
    """
    digits = F.regexp_replace("cep", "[^0-9]", "")
    code = F.when(F.length(digits) == 8, digits).when(F.length(digits) == 7, F.concat(F.lit("0"), digits))
    seen = (silver.where(F.col("bairro_normalized") != config.UNKNOWN_NEIGHBORHOOD)
            .groupBy("bairro_normalized", code.alias("code")).agg(F.count("*").alias("rows")))
    names = (seen.groupBy("bairro_normalized").agg(F.sum("rows").alias("rows"))
             .withColumn("form", full_canonical_name(F.col("bairro_normalized"))))
    numbers = F.concat_ws(",", F.regexp_extract_all("form", F.lit(r"[0-9]+|\b[IVX]+\b"), F.lit(0)))
    placed = (seen.where("code is not null").join(names.select("bairro_normalized", "form"), "bairro_normalized")
              .select("code", "form", numbers.alias("numbers")).distinct())
    longest = F.greatest(F.length("a"), F.length("b"))
    near = ((F.abs(F.length("a") - F.length("b")) <= most_edits * longest) & (F.levenshtein("a", "b") <= most_edits * longest))
    pairs = (placed.withColumnRenamed("form", "a").join(placed.withColumnRenamed("form", "b"), ["code", "numbers"])
             .where("a < b").select("a", "b").distinct().where(near))
    groups = connected_groups(pairs)
    grouped = (names.join(groups.withColumnRenamed("id", "form"), "form", "left")
               .select("bairro_normalized", "rows", F.coalesce("root", "form").alias("root")))
    preferred = (grouped.groupBy("root").agg(F.count("*").alias("names"), F.min(F.struct(
        (-F.col("rows")).alias("less"), F.col("bairro_normalized").alias("name"))).alias("best")).where("names > 1"))
    return grouped.join(preferred, "root").select("bairro_normalized", F.col("best.name").alias("preferred_name"), "rows")
