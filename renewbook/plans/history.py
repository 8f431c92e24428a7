"""What an account's agreements show over time: prices, overlapping terms, gaps in cover, survival, accounts kept.

Whatever needs an order in time is first summed per account and day, so a very
large account is never more than its days in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewbook.config import ReportConfig
from renewbook.functions.valuation import convert_currency, fx_rate, monthly_commitment, months_between_exact, round_money, term_months
from renewbook.operators.filters import as_of_literal, non_trial_predicate
from renewbook.plans.changes import recurring_agreements
from renewbook.plans.book import month_starts
from renewbook.plans.lines import Tables
from renewbook.sources.tables import blank_to_null

MONEY_TYPE = "decimal(30,2)"
# Sketches of up to 2**16 accounts a month are exact; larger ones err by about 0.4 %.
SKETCH_BITS = 16


def last_price_before_renewal(tables: Tables, config: ReportConfig) -> DataFrame:
    """Each renewal-quote line with the last price that its account had for the product before the renewal starts.

    Prices and renewals of an account and product lie on one time line, one
    entry an instant, along which the last known price is carried forward.
    """
    rate = fx_rate("currency", config.fx_rates, config.default_rate)
    agreements = blank_to_null(tables["agreement"]).select("agreement_id", "account_id", "order_id", "quote_id", "start_ts", rate.alias("rate"))
    line = ("account_id", "product_id")
    usd = round_money(F.col("rate") * F.col("unit_price")).cast(MONEY_TYPE)
    priced = tables["order_item"].where("unit_price is not null").select("order_id", "product_id", "order_item_id", "unit_price")
    prices = priced.join(agreements, "order_id").groupBy(*line, F.col("start_ts").alias("ts")).agg(
        F.max(F.struct("order_item_id", "agreement_id", "start_ts", usd.alias("usd"))).alias("price")
    )
    quoted = (
        tables["renewal_item"].select("renewal_item_id", "renewal_quote_id", "product_id", "unit_price").dropDuplicates(["renewal_item_id"])
        .join(tables["renewal_quote"].select("renewal_quote_id", F.col("related_quote_id").alias("quote_id"), F.col("renewal_start_ts").alias("ts")), "renewal_quote_id")
        .join(agreements, "quote_id")
        .select("renewal_item_id", "agreement_id", *line, "ts", usd.alias("quoted_usd"))
    )
    asked = quoted.where("ts is not null").select(*line, "ts").distinct()
    # At one instant, renewals come before prices: only earlier prices count.
    both = asked.select(*line, "ts", F.lit(0).alias("is_price"), F.lit(None).cast(prices.schema["price"].dataType).alias("price")).unionAll(
        prices.select(*line, "ts", F.lit(1), "price")
    )
    order = Window.partitionBy(*line).orderBy("ts", "is_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn("last", F.last("price", ignorenulls=True).over(order)).where("is_price = 0").select(*line, "ts", "last")
    return quoted.join(known, [*line, "ts"], "left").select(
        "renewal_item_id", "agreement_id", F.col("last.order_item_id").alias("last_order_item_id"), F.col("last.start_ts").alias("last_start_ts"),
        "quoted_usd", F.col("last.usd").alias("last_usd"), (F.col("quoted_usd") - F.col("last.usd")).cast(MONEY_TYPE).alias("change_usd"),
    )


def paid_terms(tables: Tables) -> DataFrame:
    """Agreement rows that cover paid days, with their first and last day: not trials, active or expired, ending no earlier than they start."""
    counted = tables["agreement"].where(non_trial_predicate() & F.col("status").isin("Active", "Expired"))
    days = counted.withColumn("first_day", F.to_date("start_ts")).withColumn("last_day", F.to_date("end_ts"))
    return days.where("last_day >= first_day")


def overlapping_terms(tables: Tables, config: ReportConfig) -> DataFrame:
    """For each agreement, how many others of its account run at the same time, and their monthly USD value.

    A term overlaps all that have started by its end, less those that ended
    before its start.  Running sums over the days of an account give both, and the
    same sums over the agreement's own revisions are taken off.
    """
    value = convert_currency(monthly_commitment("contract_value", term_months("start_ts", "end_ts")), "currency", config.fx_rates, config.default_rate)
    terms = paid_terms(tables).select(
        "agreement_id", "account_id", "agreement_number", "first_day", "last_day", F.coalesce(round_money(value), F.lit(0)).cast(MONEY_TYPE).alias("usd")
    )

    def counted(keys: tuple[str, ...]) -> DataFrame:
        """Per keys and day: terms started up to the day, and terms ended before it."""
        zero, none = F.lit(0), F.lit(0).cast(MONEY_TYPE)
        events = F.array(
            F.struct(F.col("first_day").alias("day"), F.lit(1).alias("starts"), F.col("usd").alias("start_usd"), zero.alias("ends"), none.alias("end_usd")),
            F.struct(F.col("last_day").alias("day"), zero.alias("starts"), none.alias("start_usd"), F.lit(1).alias("ends"), F.col("usd").alias("end_usd")),
        )
        sums = ("starts", "start_usd", "ends", "end_usd")
        days = terms.select(*keys, F.inline(events)).groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in sums])
        up_to = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return days.select(
            *keys, "day", F.struct(F.sum("starts").over(up_to).alias("n"), F.sum("start_usd").over(up_to).alias("usd")).alias("started"),
            F.struct((F.sum("ends").over(up_to) - F.col("ends")).alias("n"), (F.sum("end_usd").over(up_to) - F.col("end_usd")).alias("usd")).alias("ended"),
        )

    result = terms
    for keys, name in ((("account_id",), "all"), (("account_id", "agreement_number"), "own")):
        days = counted(keys)
        result = result.join(days.select(*keys, F.col("day").alias("last_day"), F.col("started").alias(f"{name}_started")), [*keys, "last_day"])
        result = result.join(days.select(*keys, F.col("day").alias("first_day"), F.col("ended").alias(f"{name}_ended")), [*keys, "first_day"])

    def others(field: str) -> Column:
        return F.expr(f"(all_started.{field} - all_ended.{field}) - (own_started.{field} - own_ended.{field})")

    return result.select("agreement_id", others("n").cast("long").alias("overlapping"), others("usd").cast(MONEY_TYPE).alias("overlapping_monthly_usd"))


def paid_coverage_gaps(tables: Tables) -> DataFrame:
    """Each account's unbroken stretches of paid cover, and the days without cover up to the next."""
    starts = paid_terms(tables).groupBy("account_id", "first_day").agg(F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("account_id").orderBy("first_day")
    covered = F.max("last_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(F.col("first_day") <= F.date_add(covered, 1), 0).otherwise(1)
    stretches = (
        starts.withColumn("opens", opened).withColumn("stretch", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("account_id", "stretch")
        .agg(F.min("first_day").alias("cover_start"), F.max("last_day").alias("cover_end"), F.sum("n").alias("agreements"))
    )
    following = F.lead("cover_start").over(Window.partitionBy("account_id").orderBy("cover_start"))
    return stretches.select("account_id", "cover_start", "cover_end", "agreements", (F.datediff(following, "cover_end") - 1).alias("gap_days"))


def agreement_survival_curve(tables: Tables, config: ReportConfig) -> DataFrame:
    """Share of agreements still live after each whole number of months, per starting year.

    The product-limit estimate: an agreement that still runs counts as at risk
    up to its present age and never as ended.
    """
    counted = tables["agreement"].where(non_trial_predicate() & F.col("status").isin("Active", "Expired", "Superseded") & F.col("end_ts").isNotNull())
    whole = counted.groupBy("agreement_number").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    as_of = as_of_literal(config.as_of)
    whole = whole.where((F.col("start_ts") < as_of) & (F.col("end_ts") >= F.col("start_ts"))).withColumn("runs", F.col("end_ts") > as_of)
    until = F.when(F.col("runs"), as_of).otherwise(F.col("end_ts") + F.expr("INTERVAL 1 DAY"))
    ages = whole.select(F.year("start_ts").alias("start_year"), F.floor(months_between_exact(until, F.col("start_ts"))).cast("int").alias("months"), "runs")
    ages = ages.groupBy("start_year", "months").agg(F.count_if(~F.col("runs")).alias("ended"), F.count_if("runs").alias("running"))
    # From here on there is a row for each year and month.
    grid = ages.groupBy("start_year").agg(F.max("months").alias("last")).select("start_year", F.explode(F.sequence(F.lit(0), "last")).alias("months"))
    filled = grid.join(ages, ["start_year", "months"], "left").fillna(0, ["ended", "running"])
    order = Window.partitionBy("start_year").orderBy("months")
    at_risk = F.sum(F.col("ended") + F.col("running")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stayed = F.product(1 - F.col("ended") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.withColumn("at_risk", at_risk).select("start_year", "months", "at_risk", "ended", "running", stayed.alias("survival"))


def accounts_kept_between_months(tables: Tables, config: ReportConfig, first_month: dt.date = dt.date(2019, 1, 1), months: int = 84) -> DataFrame:
    """About how many accounts were kept, lost and won between any two months.

    Each month has one theta sketch of the accounts live at its first instant.
    Sketches can be intersected and subtracted, so any two months compare
    without a look at the accounts.
    """
    instants = [dt.datetime(first_month.year, first_month.month, 1), *month_starts(first_month, months - 1)]
    live = recurring_agreements(tables, config, instants).select(F.explode(F.sequence("first", "last")).alias("k"), "account_id")
    every = F.array(*[F.struct(F.lit(i).alias("k"), F.lit(t.date()).alias("month")) for i, t in enumerate(instants)])
    calendar = tables["agreement"].sparkSession.range(1).select(F.inline(every))
    sketches = live.unionAll(calendar.select("k", F.lit(None).cast("long"))).groupBy("k").agg(F.theta_sketch_agg("account_id", SKETCH_BITS).alias("accounts"))
    sketches = sketches.join(calendar, "k").checkpoint()  # a row for each month
    before, after = (sketches.select(F.col("k").alias(f"{s}_k"), F.col("month").alias(f"{s}_month"), F.col("accounts").alias(s)) for s in ("from", "to"))

    def estimate(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return before.join(after, F.col("from_k") < F.col("to_k")).select(
        "from_month", "to_month", estimate(F.theta_intersection("from", "to")).alias("kept"),
        estimate(F.theta_difference("from", "to")).alias("lost"), estimate(F.theta_difference("to", "from")).alias("won"),
    )
