"""What money moved when: passbooks of tickets, the yield they gave, and the periods in
which a group had paid out more than it had collected."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chitwise.functions.copies import without_copies
from chitwise.functions.expressions import KEY_OUT, MEMBER_LEVEL_GROUP, TICKET_KEY, flag, money
from chitwise.functions.ranking import running_totals_in_place

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
STEPS = 160  # of the search for a rate, each 4.5% of growth wide


def _collected(receipts: DataFrame, *more: str) -> DataFrame:
    """Distinct active receipts; rows equal in id are copies."""
    rows = receipts.filter(flag("is_active")).select("id", *TICKET_KEY, "date", "credit_value", *more)
    return rows.dropDuplicates(["id"])


def _paid_out(payouts: DataFrame) -> DataFrame:
    return payouts.filter(flag("is_active")).select(*TICKET_KEY, "installment_no", "date", "debit_value").distinct()


def ticket_passbook(receipts: DataFrame, payouts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every receipt, prize payment and account entry of each ticket in the order of their
    times, with running totals of each kind.

    Notes can be long, so every row is moved once, with its note, to the task that numbers
    its ticket.  A ticket with very many rows is numbered by several tasks.
    """
    collected = receipts.filter(flag("is_active")).select("id", *TICKET_KEY, "date", "credit_value", "remarks")
    entries = ledger.filter(flag("is_active") & ((F.col("group_id") != MEMBER_LEVEL_GROUP) | F.col("group_id").isNull()))
    account = entries.select("id", "group_id", "ticket_no", "tkt_suffix", "transaction_date", "credit", "debit", "narration")

    def kind(source: str, rows: DataFrame, key: tuple, entry_time: str, amount: Column, note: str | None, entry_id: str | None = "id", inst: str | None = None) -> DataFrame:
        return rows.select(
            *[F.col(old).alias(new) for old, new in zip(key, KEY_OUT)],
            F.col(entry_time).alias("entry_time"),
            F.lit(source).alias("source"),
            (F.col(entry_id) if entry_id else F.lit(None)).cast("long").alias("entry_id"),
            (F.col(inst) if inst else F.lit(None)).cast("int").alias("__inst"),
            amount.cast(money(2)).alias("amount"),
            (F.col(note) if note else F.lit(None)).cast("string").alias("note"),
        )

    net = F.coalesce("credit", F.lit(0)) - F.coalesce("debit", F.lit(0))
    rows = (
        kind("receipt", without_copies(collected, "id"), TICKET_KEY, "date", F.col("credit_value"), "remarks")
        .union(kind("payout", _paid_out(payouts), TICKET_KEY, "date", F.col("debit_value"), None, None, "installment_no"))
        .union(kind("account", without_copies(account, "id"), ("group_id", "ticket_no", "tkt_suffix"), "transaction_date", net, "narration"))
    )
    totals = {"paid_in": "receipt", "paid_out": "payout", "account_balance": "account"}
    rows = rows.withColumns(
        {f"__{name}": F.when(F.col("source") == source, F.col("amount")).otherwise(0).cast("decimal(28,2)") for name, source in totals.items()}
        | {"__one": F.lit(1)}
    )
    order = [F.col(c) for c in ("entry_time", "source", "entry_id", "__inst", "amount")]
    placed = running_totals_in_place(rows, list(KEY_OUT), order, {"seq": "__one"} | {name: f"__{name}" for name in totals})
    return placed.select(
        *KEY_OUT, F.col("seq").cast("bigint").alias("seq"), "entry_time", "source", "entry_id", "amount", "note",
        *[F.col(name).cast(money(2)).alias(name) for name in totals],
    )


def group_funding_gaps(receipts: DataFrame, payouts: DataFrame) -> DataFrame:
    """Runs of days on which a group had paid out more than it had collected.

    Money is first summed per group and day, so the balance runs over days, however many
    receipts a group has.  A day without receipts or payouts keeps the balance before it.
    """
    moves = _collected(receipts).select("groupid", "date", "credit_value").union(
        _paid_out(payouts).select("groupid", "date", (-F.col("debit_value")).cast("decimal(18,2)"))
    )
    daily = moves.groupBy(F.col("groupid").alias("group_id"), F.to_date("date").alias("day")).agg(F.sum("credit_value").alias("net"))
    order = Window.partitionBy("group_id").orderBy("day")
    days = daily.withColumn("balance", F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast(money(2)))
    days = days.withColumns({"short": F.col("balance") < 0, "next_day": F.lead("day").over(order)})
    starts = F.col("short") & ~F.lag("short", 1, False).over(order)
    runs = days.withColumn("run", F.sum(starts.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    gaps = runs.filter("short").groupBy("group_id", "run").agg(
        F.min("day").alias("from_day"),
        F.max_by("next_day", "day").alias("end"),
        (-F.min("balance")).cast(money(2)).alias("deepest"),
        F.min_by("day", F.struct("balance", "day")).alias("deepest_on"),
    )
    return gaps.select("group_id", "from_day", F.date_sub("end", 1).alias("to_day"), "deepest", "deepest_on")


def _worth(growth: Column, slope: bool = False) -> Column:
    """What the column ``flows`` is worth at the start if money grows by ``exp(growth)`` a
    year, or how fast that falls with the growth."""
    def add(total: Column, flow: Column) -> Column:
        now = flow["amount"] * F.exp(-flow["year"] * growth)
        return total + (now * flow["year"] if slope else now)

    return F.aggregate("flows", F.lit(0.0), add)


def _crossings(points: str, slope: bool = False) -> Column:
    """Where the worth, or its slope, changes its sign between two neighbours in ``points``,
    an array of (at, value) in order: halved fifty times, which is as exact as a double."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(points) - 1), lambda i: F.struct(F.get(points, i - 1).alias("a"), F.get(points, i).alias("b")))

    def halve(state: Column, _: Column) -> Column:
        middle = (state["low"] + state["high"]) / 2
        beyond = (_worth(middle, slope) > 0) != state["up"]
        return F.struct(
            F.when(beyond, state["low"]).otherwise(middle).alias("low"),
            F.when(beyond, middle).otherwise(state["high"]).alias("high"),
            state["up"].alias("up"),
        )

    def crossing(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        start = F.struct(a["at"].alias("low"), b["at"].alias("high"), (a["value"] > 0).alias("up"))
        halved = F.aggregate(F.sequence(F.lit(1), F.lit(50)), start, halve, lambda state: (state["low"] + state["high"]) / 2)
        return F.when(a["value"] == 0, a["at"]).when(b["value"] == 0, b["at"]).otherwise(halved)

    return F.transform(F.filter(pairs, lambda p: F.signum(p["a"]["value"]) * F.signum(p["b"]["value"]) <= 0), crossing)


def with_yearly_rate(rows: DataFrame) -> DataFrame:
    """Add ``yearly_rate``: the rate between -0.99 and 10 at which the dated amounts in
    ``flows``, an array of (year, amount), are worth nothing in total; of several the one
    closest to 0, and null without one.

    The range is cut into steps of equal growth.  First the turning points of the worth are
    found between them; between these points it only rises or only falls, so each stretch
    has one such rate at most.
    """
    low, high = log(1 + LOWEST_RATE), log(1 + HIGHEST_RATE)
    edges = F.array(*[F.lit(low + (high - low) * i / STEPS) for i in range(STEPS + 1)])

    def valued(points: Column, slope: bool = False) -> Column:
        return F.transform(points, lambda x: F.struct(x.alias("at"), _worth(x, slope).alias("value")))

    found = (
        rows.withColumn("__slopes", valued(edges, slope=True))
        .withColumn("__points", F.array_sort(F.concat(edges, F.array(F.lit(0.0)), _crossings("__slopes", slope=True))))
        .withColumn("__worths", valued(F.col("__points")))
        .withColumn("__rates", F.transform(_crossings("__worths"), F.expm1))
    )
    nearest = F.array_min(F.transform("__rates", lambda r: F.struct(F.abs(r), r.alias("rate"))))["rate"]
    return found.withColumn("yearly_rate", nearest).drop("__slopes", "__points", "__worths", "__rates")


def ticket_yield(groups: DataFrame, receipts: DataFrame, payouts: DataFrame) -> DataFrame:
    """What each ticket of a finished group paid and received, and the yearly rate at which
    both are worth the same.

    Money is first summed per ticket and day, so a ticket has one amount a day at most.
    """
    finished = groups.filter(flag("is_finished")).select(F.col("id").alias("groupid"))
    moves = _collected(receipts).select(*TICKET_KEY, "date", "credit_value", F.lit(None).cast("decimal(18,2)").alias("debit_value")).union(
        _paid_out(payouts).select(*TICKET_KEY, "date", F.lit(None), "debit_value")
    )
    daily = moves.join(finished, "groupid").groupBy(*TICKET_KEY, F.to_date("date").alias("day")).agg(
        F.sum("credit_value").alias("paid"), F.sum("debit_value").alias("received")
    )
    cents = (F.coalesce("received", F.lit(0)) - F.coalesce("paid", F.lit(0))) * 100
    tickets = daily.groupBy(*[F.col(a).alias(b) for a, b in zip(TICKET_KEY, KEY_OUT)]).agg(
        F.sum("paid").cast(money(2)).alias("paid_in"),
        F.sum("received").cast(money(2)).alias("received"),
        F.min("day").alias("first"),
        F.collect_list(F.struct("day", cents.cast("double").alias("amount"))).alias("days"),
    ).filter("paid_in is not null and received is not null")
    flows = F.transform(
        F.array_sort("days"), lambda d: F.struct((F.date_diff(d["day"], F.col("first")) / 365).alias("year"), d["amount"].alias("amount"))
    )
    return with_yearly_rate(tickets.withColumn("flows", flows)).select(
        *KEY_OUT, "paid_in", "received", (F.col("received") - F.col("paid_in")).cast(money(2)).alias("gain"), "yearly_rate"
    )
