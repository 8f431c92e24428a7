"""Customers behind the accounts: who is entered twice, what to offer them, and who is likely to renew."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewbook.config import ReportConfig
from renewbook.operators.components import connected_components
from renewbook.operators.filters import as_of_literal, included_product_predicate, non_trial_predicate
from renewbook.plans.lines import Tables, agreement_book
from renewbook.session import staged

FOLLOW_UP_DAYS = 90  # a follow-up must be live this long after an agreement's end
FEWEST_HOLDERS = 5  # accounts that must hold two products before one speaks for the other


def _links(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every account that shares ``by`` with others, linked to the smallest of them: a row an account, not a pair."""
    first = rows.groupBy(*by).agg(F.min("account_id").alias("a"), F.max("account_id").alias("last")).where("a < last")
    return rows.join(first, list(by)).select("a", F.col("account_id").alias("b")).where("a < b")


def duplicate_customers(tables: Tables) -> DataFrame:
    """For each account, the customer it belongs to and how many accounts that customer has.

    Accounts are linked by an equal code, or by an equal name and a contact
    person that agreements of both name.  Codes and names are compared without
    case and outer spaces; blank ones link nothing.
    """
    accounts = tables["account"].select("account_id", *[F.lower(F.trim(f"account_{c}")).alias(c) for c in ("code", "name")])
    people = tables["agreement"].where("person_id is not null").select("account_id", "person_id").distinct()
    by_code = _links(accounts.where("code <> ''").select("account_id", "code"), ["code"])
    by_person = _links(accounts.where("name <> ''").select("account_id", "name").join(people, "account_id"), ["name", "person_id"])
    merged = connected_components(by_code.unionAll(by_person))
    sizes = merged.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    found = merged.join(sizes, "component").withColumnRenamed("node", "account_id")
    return accounts.join(found, "account_id", "left").select(
        "account_id", F.coalesce("component", "account_id").alias("customer_id"), F.coalesce("n", F.lit(1)).cast("long").alias("accounts")
    )


def products_to_offer(tables: Tables, config: ReportConfig, offers: int = 3) -> DataFrame:
    """The products that each account of the active book most likely lacks, judged by accounts with the same products.

    A product speaks for another by the share of its holders that hold the
    other, too.  An account that holds h products needs only the h - 1 + ``offers``
    best of each one's list: h - 1 of them at most are held already.
    """
    orders = agreement_book(tables, config).select("account_id", "order_id").distinct()
    kept = tables["product"].where(included_product_predicate(config.excluded_products)).select("product_id")
    lines = tables["order_item"].select("order_id", "product_id").join(kept, "product_id", "left_semi")
    held = staged(lines.join(orders, "order_id").select("account_id", "product_id").distinct(), "held_products")
    holders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= FEWEST_HOLDERS)

    common = held.join(holders, "product_id", "left_semi")
    one, other = (common.select("account_id", F.col("product_id").alias(name)) for name in ("p", "q"))
    both = one.join(other, "account_id").where("p < q").groupBy("p", "q").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= FEWEST_HOLDERS)
    ways = F.array(F.struct("p", "q"), F.struct(F.col("q").alias("p"), F.col("p").alias("q")))
    rules = both.select("n", F.explode(ways).alias("way")).select("way.*", "n").join(holders.withColumnRenamed("product_id", "p"), "p")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n") / F.col("holders")).alias("order"), "q")))  # no longer than the catalogue
    lists = rules.groupBy(F.col("p").alias("product_id")).agg(ranked.alias("others"))

    sizes = held.groupBy("account_id").agg(F.count(F.lit(1)).cast("int").alias("h"))
    spoken = held.join(sizes, "account_id").join(lists, "product_id")
    spoken = spoken.select("account_id", F.col("product_id").alias("p"), F.inline(F.slice("others", F.lit(1), F.col("h") - 1 + offers)))
    best = spoken.groupBy("account_id", F.col("q").alias("product_id")).agg(F.min(F.struct("order", "p")).alias("by"))
    position = F.row_number().over(Window.partitionBy("account_id").orderBy("by.order", "product_id"))
    lacking = best.join(held, ["account_id", "product_id"], "left_anti").withColumn("position", position).where(F.col("position") <= offers)
    return lacking.select("account_id", "position", "product_id", (-F.col("by.order")).alias("score"), F.col("by.p").alias("held_product_id"))


def _others_live(terms: DataFrame, asked: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``asked`` with the column ``name``: how many terms of the same keys, but another agreement number, are live at ``at``.

    Starts count up and ends count down along the instants of each key, once
    for all numbers and once for the own one.  A row without account or number has none.
    """
    starts, ends = F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("step"))
    result = asked
    for by, live in (([*keys], "live_all"), ([*keys, "agreement_number"], "live_own")):
        steps = terms.where("start_ts < end_ts").select(*by, F.inline(F.array(starts, ends)))
        steps = steps.unionAll(asked.select(*by, "at", F.lit(0))).groupBy(*by, "at").agg(F.sum("step").alias("step"))
        order = Window.partitionBy(*by).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        result = result.join(steps.select(*by, "at", F.sum("step").over(order).alias(live)), [*by, "at"], "left")
    return result.withColumn(name, F.coalesce(F.col("live_all") - F.col("live_own"), F.lit(0))).drop("live_all", "live_own")


def renewal_likelihood(tables: Tables, year: int = 2025) -> DataFrame:
    """How likely each agreement that ends in ``year`` is followed by another of its account, and whether it was.

    All that is used was known when the year began.  If another agreement is
    already known to be live ``FOLLOW_UP_DAYS`` after the end, the follow-up is
    certain.  Otherwise the likelihood is the share of earlier agreements that
    were followed up, among those that ended in the same quarter and whose account
    had about as many others live when that year began.
    """
    begin, end = (as_of_literal(dt.datetime(y, 1, 1)) for y in (year, year + 1))
    counted = tables["agreement"].where(non_trial_predicate() & F.col("status").isin("Active", "Expired") & F.col("end_ts").isNotNull())
    counted = counted.select("agreement_id", "account_id", "agreement_number", "start_ts", "end_ts")
    follow_up = F.col("end_ts") + F.expr(f"INTERVAL {FOLLOW_UP_DAYS} DAY")
    rows = counted.where(F.col("end_ts") < end).withColumn("at", follow_up).withColumn("year", F.year("end_ts"))
    # Agreements as known at the start of each year in which they were live.
    years = F.sequence(F.year("start_ts") + 1, F.least(F.year("end_ts"), F.lit(year)))
    known = counted.where((F.year("start_ts") < F.year("end_ts")) & (F.year("start_ts") < year)).withColumn("year", F.explode(years))

    rows = _others_live(counted, rows, ["account_id"], "following")
    rows = _others_live(known, rows, ["account_id", "year"], "already_following")
    rows = _others_live(known, rows.withColumn("at", F.make_date("year", F.lit(1), F.lit(1)).cast("timestamp_ntz")), ["account_id", "year"], "running")
    rows = staged(rows.select(
        "agreement_id", "start_ts", "end_ts", (F.col("following") > 0).alias("followed_up"), (F.col("already_following") > 0).alias("certain"),
        F.quarter("end_ts").alias("quarter"), F.floor(F.log2(F.col("running") + 1)).alias("size"),
    ), "renewal_outcomes")

    # What happened to these no longer depends on the year itself.
    past = rows.where((F.col("end_ts") < begin - F.expr(f"INTERVAL {FOLLOW_UP_DAYS} DAY")) & (F.col("start_ts") < begin) & ~F.col("certain"))
    shares = past.groupBy("quarter", "size").agg(((F.count_if("followed_up") + 1) / (F.count(F.lit(1)) + 2)).alias("share"))
    likelihood = F.when(F.col("certain"), 1.0).otherwise(F.coalesce("share", F.lit(0.5)))
    return rows.where(F.col("end_ts") >= begin).join(shares, ["quarter", "size"], "left").select("agreement_id", "followed_up", likelihood.alias("likelihood"))
