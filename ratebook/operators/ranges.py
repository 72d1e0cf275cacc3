"""Range join of code-range contracts with the items of a generic price list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.dealing import SHARE

# Procedure codes are binned by this many leading characters: the chapter and group of "d.dd.dd.ddd".
BIN_CHARS = 4


def priced_items(items: DataFrame, procedures: DataFrame) -> DataFrame:
    """Price-list items with their procedure code; unknown procedures drop out."""
    procs = procedures.select("procedure_id", "procedure_code", "inactive")
    return items.join(procs, "procedure_id", "inner")


def code_bin(code: Column | str) -> Column:
    """The bin of a code.  Bins sort like the codes in them, whatever these look like."""
    return F.substring(code, 1, BIN_CHARS)


def touched_bins(contracts: DataFrame, procedures: DataFrame, name: str) -> DataFrame:
    """Add the bins that a range touches as an array.  Reversed ranges drop out.

    The bins come from the procedure catalogue as one short array (there are
    no more than distinct code beginnings), which Spark computes when the job
    runs.  The plan is the same at every size.
    """
    bins = procedures.agg(F.collect_set(code_bin("procedure_code"))).scalar()
    touched = F.filter("__all_bins", lambda b: (b >= code_bin("code_from")) & (b <= code_bin("code_to")))
    return (
        contracts.filter(F.col("code_from") <= F.col("code_to"))
        .withColumn("__all_bins", bins)
        .withColumn(name, touched)
        .drop("__all_bins")
    )


def expand_code_ranges(contracts: DataFrame, items: DataFrame, procedures: DataFrame) -> DataFrame:
    """Each contract meets the items of its price list whose code lies in
    [code_from, code_to], compared as binary text.

    A range is first cut into the bins that it touches, so that price list and
    bin are the keys of an ordinary equi-join and the bounds a residual
    condition within one bin.  A contract is thus compared with codes near its
    range only.  A reversed range touches no bin and matches nothing.  A contract
    that was dealt out by bins has a row for each, which meets that bin only.
    """
    if SHARE in contracts.columns:
        own = F.when(F.col(SHARE) == "", F.col("__bins")).otherwise(F.array(SHARE))
    else:
        own = F.col("__bins")
    cut = touched_bins(contracts, procedures, "__bins").withColumn("__bin", F.explode(own)).drop("__bins")
    cond = [
        cut["price_list_id"] == items["item_price_list_id"],
        cut["__bin"] == code_bin(items["procedure_code"]),
        items["procedure_code"] >= cut["code_from"],
        items["procedure_code"] <= cut["code_to"],
    ]
    # The items go to the contracts, so what a contract fans out to stays in the partition of the contract.
    return cut.join(F.broadcast(items), cond, "inner").drop("__bin")


def item_side(items: DataFrame) -> DataFrame:
    """Price-list item columns renamed so they never clash with contract columns."""
    return items.select(
        F.col("item_id"),
        F.col("price_list_id").alias("item_price_list_id"),
        F.col("procedure_code"),
        F.col("inactive"),
        F.col("fee_qty").alias("item_fee_qty"),
        F.col("cost_qty").alias("item_cost_qty"),
        F.col("film_qty").alias("item_film_qty"),
        F.col("valid_to").alias("item_valid_to"),
    )
