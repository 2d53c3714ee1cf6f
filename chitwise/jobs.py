"""Ready-to-run jobs: one function per report or operator.

Each job takes a ``SparkSession`` and the folder holding the exported tables
(``<root>/<table>.parquet``), plus the report's parameters with their usual defaults,
and returns a lazy DataFrame.  Nothing is collected to the driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from chitwise.sources.tables import Tables

AS_OF = "2025-03-31"
PERIOD_START = "2025-01-01"
NOW = "2025-06-30"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _target(spark: SparkSession, what: str, table: str | None, folder: str | None) -> tuple[str, str]:
    """The name and folder of an output table; by default fresh ones below the session's
    checkpoint folder."""
    from chitwise.session import scratch_path

    folder = folder or scratch_path(spark, what)
    return table or folder.rsplit("/", 1)[-1].replace("-", "_"), folder


# --- holdings and members -------------------------------------------------------------


def current_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Current active holdings with their group and the member's latest version."""

    from chitwise.operators import holdings

    t = _t(spark, root)
    return holdings.current_holdings(t.tickets, t.chit_groups, t.members)


def holders_as_of(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Holding rows that held each ticket on ``as_of``, transfers resolved."""

    from chitwise.operators import holdings

    t = _t(spark, root)
    return holdings.holders_as_of(t.tickets, t.transfers, as_of)


def ownership_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity period of every active holding row (a history of ticket ownership)."""

    from chitwise.operators import holdings

    t = _t(spark, root)
    return holdings.ownership_history(t.tickets, t.transfers)


def latest_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Flags the current holding matched by the newest transfer of the whole table."""

    from chitwise.operators import holdings

    t = _t(spark, root)
    return holdings.latest_transfer(t.tickets, t.transfers)


# --- ledger ---------------------------------------------------------------------------


def ledger_balance(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Running-account balance per holding key at ``as_of``."""

    from chitwise.operators import ledger

    return ledger.ledger_balance(_t(spark, root).ledger_entries, as_of)


def unallocated_balance(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Member-level balances of members with a started ticket, per active area."""

    from chitwise.operators import arrears

    t = _t(spark, root)
    return arrears.unallocated_balance(t.ledger_entries, t.members, t.tickets, t.estimates, t.areas, as_of)


def member_balance_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Month-end running balance of each member over all its entries."""

    from chitwise.operators import ledger

    return ledger.member_balance_timeseries(_t(spark, root).ledger_entries)


def interest_paid(spark: SparkSession, root: str, as_of=AS_OF, group_id: int = 0) -> DataFrame:
    """Late fees already collected per current holding."""

    from chitwise.operators import ledger

    t = _t(spark, root)
    return ledger.interest_paid(t.tickets, t.ledger_entries, as_of, group_id)


def advance_credits(spark: SparkSession, root: str) -> DataFrame:
    """Instalment up to which each current holding has an advance credited."""

    from chitwise.operators import ledger

    t = _t(spark, root)
    return ledger.advance_credits(t.tickets, t.ledger_entries)


# --- schedule, receipts, fees -----------------------------------------------------------


def unpaid_instalments(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Scheduled instalments due by ``as_of`` that no receipt covers, per holding."""

    from chitwise.operators import schedule

    t = _t(spark, root)
    return schedule.unpaid_instalments(t.estimates, t.tickets, t.chit_groups, t.receipts, as_of)


def instalment_split(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Unpaid gross dues, net dues and the dividend between them, per holding."""

    from chitwise.operators import schedule

    t = _t(spark, root)
    return schedule.instalment_split(
        schedule.unpaid_instalments(t.estimates, t.tickets, t.chit_groups, t.receipts, as_of)
    )


def overdue_fee(
    spark: SparkSession,
    root: str,
    as_of=AS_OF,
    mode: str = "Y",
    prized_rate=Decimal("0.24"),
    unprized_rate=Decimal("0.12"),
) -> DataFrame:
    """Late fee on each unpaid instalment at ``as_of``."""

    from chitwise.operators import interest, schedule

    t = _t(spark, root)
    unpaid = schedule.unpaid_detail(t.estimates, t.tickets, t.chit_groups, t.receipts, as_of)
    return interest.overdue_fee(unpaid, t.payouts, as_of, mode, prized_rate, unprized_rate)


def ticket_arrears(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Unpaid net dues less the ledger balance, floored at zero, per holding."""

    from chitwise.operators import arrears

    t = _t(spark, root)
    return arrears.ticket_arrears(t.estimates, t.tickets, t.chit_groups, t.receipts, t.ledger_entries, as_of)


def receipt_totals(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Cash, highest instalment covered and receipt count per ticket key."""

    from chitwise.operators import schedule

    return schedule.receipt_totals(_t(spark, root).receipts, as_of)


def payout_totals(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Prize money paid per ticket key up to ``as_of``."""

    from chitwise.operators import schedule

    return schedule.payout_totals(_t(spark, root).payouts, as_of)


def late_interest(spark: SparkSession, root: str, as_of=AS_OF, now=NOW) -> DataFrame:
    """Days late and late interest per current holding."""

    from chitwise.operators import interest

    t = _t(spark, root)
    return interest.late_interest(t.tickets, t.chit_groups, t.auctions, t.receipts, t.bids, as_of, now)


# --- auctions and dividends -----------------------------------------------------------


def winning_bid(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The prized bid of each ticket key, optionally cut off at ``as_of``."""

    from chitwise.operators import auctions

    t = _t(spark, root)
    return auctions.winning_bid(t.bids, t.auctions, as_of)


def dividend_horizon(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Highest instalment funded by a dividend of the auctions held, per group."""

    from chitwise.operators import auctions

    return auctions.dividend_horizon(_t(spark, root).auctions, as_of)


def applied_dividend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Dividend applied to instalments already auctioned, per group."""

    from chitwise.operators import auctions

    return auctions.applied_dividend(_t(spark, root).auctions, as_of)


def prepaid_dividend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Dividend share on instalments paid beyond the dividend horizon, per ticket key."""

    from chitwise.operators import auctions

    t = _t(spark, root)
    return auctions.prepaid_dividend(t.tickets, t.chit_groups, t.auctions, t.receipts, as_of)


def unclaimed_dividend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Dividend share on auctioned instalments no receipt covers yet, per ticket key."""

    from chitwise.operators import auctions

    t = _t(spark, root)
    return auctions.unclaimed_dividend(t.tickets, t.chit_groups, t.auctions, t.receipts, t.transfers, as_of)


def auction_register(spark: SparkSession, root: str) -> DataFrame:
    """Auction results per group and instalment: auction, dividend, winner, bids."""

    from chitwise.operators import auctions

    t = _t(spark, root)
    return auctions.auction_register(t.auctions, t.bids)


def group_milestones(spark: SparkSession, root: str) -> DataFrame:
    """First and last auction of each group and the dates a statement shows."""

    from chitwise.operators import auctions

    t = _t(spark, root)
    return auctions.group_milestones(t.auctions, t.chit_groups)


# --- reports --------------------------------------------------------------------------


def area_outstanding(
    spark: SparkSession,
    root: str,
    as_of=AS_OF,
    mode: str = "Y",
    prized_rate=Decimal("0.24"),
    unprized_rate=Decimal("0.12"),
    branch_id: int = 0,
) -> DataFrame:
    """Outstanding dues report per active area at ``as_of``."""

    from chitwise.plans import reports

    return reports.area_outstanding(_t(spark, root), as_of, mode, prized_rate, unprized_rate, branch_id)


def area_collections(
    spark: SparkSession,
    root: str,
    start=PERIOD_START,
    end=AS_OF,
    gross: bool = False,
    area_ids=None,
    branch_id: int = 0,
) -> DataFrame:
    """Collections report per active area for a period."""

    from chitwise.plans import reports

    return reports.area_collections(_t(spark, root), start, end, gross, area_ids, branch_id)


def monthly_rollforward_series(spark: SparkSession, root: str, year: int = 2024, gross: bool = False) -> DataFrame:
    """Month-by-month area roll-forward for a year."""

    from chitwise.plans import reports

    return reports.monthly_rollforward_series(_t(spark, root), year, gross)


def group_position(
    spark: SparkSession, root: str, as_of=AS_OF, branch_id: int = 0, offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Paged debit, credit and dividend position per eligible group."""

    from chitwise.plans import reports

    return reports.group_position(_t(spark, root), as_of, branch_id, offset, limit)


def ticket_statement(spark: SparkSession, root: str, as_of=AS_OF, now=NOW, long_label: bool = True, **filters) -> DataFrame:
    """Statement per current ticket with optional filters."""

    from chitwise.plans import reports

    return reports.ticket_statement(_t(spark, root), as_of, now, long_label, **filters)


def ticket_search(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Current holdings narrowed by optional filters."""

    from chitwise.plans import reports

    return reports.ticket_search(_t(spark, root), **filters)


# --- period roll-forward --------------------------------------------------------------


def period_billing(spark: SparkSession, root: str, start=PERIOD_START, end=AS_OF, gross: bool = False) -> DataFrame:
    """Dues billed per ticket key for auctions held in a period."""

    from chitwise.operators import period

    t = _t(spark, root)
    return period.period_billing(t.tickets, t.auctions, start, end, gross)


def opening_arrears(spark: SparkSession, root: str, start=PERIOD_START, gross: bool = False) -> DataFrame:
    """Dues auctioned before a period and still unpaid at its start, per ticket key."""

    from chitwise.operators import period

    t = _t(spark, root)
    return period.opening_arrears(t.tickets, t.auctions, t.receipts, start, gross)


def period_receipts(spark: SparkSession, root: str, start=PERIOD_START, end=AS_OF) -> DataFrame:
    """Cash received in a period per ticket key with a current holder."""

    from chitwise.operators import period

    t = _t(spark, root)
    return period.period_receipts(t.tickets, t.receipts, start, end)


def pending_summary(spark: SparkSession, root: str, end=AS_OF, gross: bool = False) -> DataFrame:
    """Unpaid auctioned instalments at a period end per ticket key, with a range label."""

    from chitwise.operators import period

    t = _t(spark, root)
    return period.pending_summary(t.tickets, t.auctions, t.receipts, end, gross)


def ticket_status(spark: SparkSession, root: str, end=AS_OF) -> DataFrame:
    """Finished, Prized or Not Prized per current holding at a period end."""

    from chitwise.operators import period

    t = _t(spark, root)
    return period.ticket_status(t.tickets, t.chit_groups, t.members, t.auctions, t.bids, t.receipts, end)


def ticket_rollforward(spark: SparkSession, root: str, start=PERIOD_START, end=AS_OF, gross: bool = False) -> DataFrame:
    """Dues added, opening arrears, cash and closing balance per current holding."""

    from chitwise.operators import period

    t = _t(spark, root)
    return period.ticket_rollforward(
        t.tickets, t.chit_groups, t.members, t.auctions, t.receipts, start, end, gross
    ).drop("member_id")


# --- positions ------------------------------------------------------------------------


def eligible_groups(spark: SparkSession, root: str, branch_id: int = 0) -> DataFrame:
    """Groups eligible for position reports."""

    from chitwise.operators import positions

    return positions.eligible_groups(_t(spark, root).chit_groups, branch_id)


def ticket_position(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Debit, credit and dividend position per active holding in an active group."""

    from chitwise.operators import positions

    t = _t(spark, root)
    return positions.ticket_position(
        t.tickets, t.members, t.chit_groups, t.receipts, t.auctions, t.bids, t.payouts, t.transfers, as_of
    )


def statement_position(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Statement-style position per current holding."""

    from chitwise.operators import positions

    t = _t(spark, root)
    return positions.statement_position(t.tickets, t.chit_groups, t.receipts, t.payouts, t.bids, t.auctions, as_of)


# --- analytics ------------------------------------------------------------------------


def _unpaid(t: Tables, as_of) -> DataFrame:
    from chitwise.operators import schedule

    return schedule.unpaid_instalments(t.estimates, t.tickets, t.chit_groups, t.receipts, as_of)


def arrears_aging(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Unpaid instalments by age bucket and area."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.arrears_aging(_unpaid(t, as_of), t.members, as_of)


def collection_efficiency(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Net dues scheduled against cash collected per area and month."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.collection_efficiency(t.estimates, t.tickets, t.receipts, t.members, year)


def defaulter_list(spark: SparkSession, root: str, as_of=AS_OF, min_unpaid: int = 3) -> DataFrame:
    """Current holdings with at least ``min_unpaid`` unpaid instalments."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.defaulter_list(_unpaid(t, as_of), t.members, min_unpaid)


def prized_defaulters(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Holdings that won and then left later instalments unpaid."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.prized_defaulters(_unpaid(t, as_of), t.bids, t.auctions, t.payouts, as_of)


def payout_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Prize money paid to each winning ticket against what it is owed."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.payout_reconciliation(t.bids, t.auctions, t.tickets, t.chit_groups, t.payouts)


def overlapping_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of active receipts of one ticket that share an instalment."""

    from chitwise.operators import analytics

    return analytics.overlapping_receipts(_t(spark, root).receipts)


def member_portfolio(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """One profile row per member with current holdings."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.member_portfolio(
        t.members, t.tickets, _unpaid(t, as_of), t.receipts, t.bids, t.auctions, t.ledger_entries, as_of
    )


def group_lifecycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Auctions held, progress, discounts, dividends, prizes and cash per group."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.group_lifecycle_summary(t.chit_groups, t.auctions, t.bids, t.payouts, t.receipts)


def auction_discount_stats(spark: SparkSession, root: str) -> DataFrame:
    """Winning discount ratios by group size, chit value and stage."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.auction_discount_stats(t.auctions, t.bids, t.chit_groups)


def cash_flow_forecast(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Expected net instalment inflow per future month."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.cash_flow_forecast(t.estimates, t.tickets, t.chit_groups, as_of)


def collector_workload(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Unpaid holdings, members, instalments and dues per collector."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.collector_workload(_unpaid(t, as_of), t.members)


def top_overdue_members(spark: SparkSession, root: str, as_of=AS_OF, k: int = 10) -> DataFrame:
    """Top ``k`` members by unpaid net dues in each branch."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.top_overdue_members(_unpaid(t, as_of), t.chit_groups, k)


def group_directory(spark: SparkSession, root: str) -> DataFrame:
    """All groups in natural group-number order."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.group_directory(t.chit_groups, t.branches)


def ticket_labels(spark: SparkSession, root: str, long_label: bool = True) -> DataFrame:
    """Printable label per current holding."""

    from chitwise.operators import analytics

    return analytics.ticket_labels(_t(spark, root).tickets, long_label)


def branch_dashboard(spark: SparkSession, root: str, start=PERIOD_START, end=AS_OF) -> DataFrame:
    """Groups, holdings, members, period collections and arrears per branch."""

    from chitwise.operators import analytics, arrears

    t = _t(spark, root)
    arr = arrears.ticket_arrears(t.estimates, t.tickets, t.chit_groups, t.receipts, t.ledger_entries, end)
    return analytics.branch_dashboard(t.branches, t.chit_groups, t.tickets, t.receipts, arr, start, end)


def fifo_receipt_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each ticket's cash allocated to its instalments oldest first."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.fifo_receipt_allocation(t.receipts, t.tickets, t.chit_groups)


def payment_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate payment-delay quantiles per area."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.payment_delay_quantiles(t.receipts, t.estimates, t.tickets, t.members)


def distinct_payers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Receipts and approximate distinct payers per area and month."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.distinct_payers_monthly(t.receipts, t.tickets, t.members)


def audit_sample(spark: SparkSession, root: str, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Repeatable random sample of receipts at a fixed fraction."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.audit_sample(t.receipts, t.chit_groups, fraction, seed)


def late_entry_audit(spark: SparkSession, root: str, max_lag_days: int = 7) -> DataFrame:
    """Receipts and ledger entries keyed in long after their business date."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.late_entry_audit(t.receipts, t.ledger_entries, max_lag_days)


def current_members(spark: SparkSession, root: str, table: str | None = None, folder: str | None = None) -> DataFrame:
    """Merge the export's member versions into the member table, by default a fresh one,
    and return it: the latest version of each member with its version count."""

    from chitwise.operators import analytics, member_table

    t = _t(spark, root)
    table, folder = _target(spark, "members", table, folder)
    member_table.create_member_table(spark, table, folder)
    member_table.merge_members(t.members, table)
    return analytics.with_known_areas(spark.table(table), t.areas)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each data check per raw table."""

    from chitwise.operators import analytics

    t = _t(spark, root)
    return analytics.data_quality_report(t.receipts, t.ledger_entries, t.members, t.tickets, t.estimates, t.bids)


def interest_outstanding(spark: SparkSession, root: str, as_of=AS_OF, now=NOW) -> DataFrame:
    """Late interest charged but not yet collected per current holding."""

    from pyspark.sql import functions as F

    from chitwise.functions.expressions import money
    from chitwise.operators import interest, ledger

    t = _t(spark, root)
    charged = interest.late_interest(t.tickets, t.chit_groups, t.auctions, t.receipts, t.bids, as_of, now)
    collected = ledger.interest_paid(t.tickets, t.ledger_entries, as_of, 0)
    return charged.join(collected, "holding_id").select(
        "holding_id",
        F.col("total_interest").alias("charged"),
        F.col("paid_interest").alias("collected"),
        (F.col("total_interest") - F.col("paid_interest")).cast(money(2)).alias("outstanding"),
    )


# --- cash flows and the monthly close ---------------------------------------------------


def ticket_passbook(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction of each ticket in date order, with running totals."""

    from chitwise.operators import cashflows

    t = _t(spark, root)
    return cashflows.ticket_passbook(t.receipts, t.payouts, t.ledger_entries)


def group_funding_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a group had paid out more than it had collected."""

    from chitwise.operators import cashflows

    t = _t(spark, root)
    return cashflows.group_funding_gaps(t.receipts, t.payouts)


def ticket_yield(spark: SparkSession, root: str) -> DataFrame:
    """The yearly rate that each ticket of a finished group earned or cost."""

    from chitwise.operators import cashflows

    t = _t(spark, root)
    return cashflows.ticket_yield(t.chit_groups, t.receipts, t.payouts)


def monthly_ledger_close(
    spark: SparkSession, root: str, table: str | None = None, folder: str | None = None, months: list[str] | None = None
) -> DataFrame:
    """Close the running account month by month in ``table``, by default a fresh one."""

    from chitwise.operators import closing

    table, folder = _target(spark, "ledger_close", table, folder)
    return closing.close_months(_t(spark, root).ledger_entries, table, folder, months)


def group_final_settlement(spark: SparkSession, root: str, as_of=NOW) -> DataFrame:
    """One amount per current holding of a finished group that settles it."""

    from chitwise.operators import settlement

    t = _t(spark, root)
    return settlement.group_final_settlement(
        t.tickets, t.chit_groups, t.estimates, t.receipts, t.ledger_entries, t.bids, t.auctions, t.payouts, as_of
    )


def member_credit_settlement(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """How members' unallocated money would settle their unpaid instalments."""

    from chitwise.operators import settlement

    t = _t(spark, root)
    return settlement.member_credit_settlement(_unpaid(t, as_of), t.ledger_entries, as_of)


def group_position_gross(spark: SparkSession, root: str, as_of=AS_OF, branch_id: int = 0) -> DataFrame:
    """Group position with a prize paid out only for who held the ticket then."""

    from chitwise.plans import reports

    return reports.group_position_gross(_t(spark, root), as_of, branch_id)


def ticket_statement_v2(spark: SparkSession, root: str, as_of=AS_OF, now=NOW, long_label: bool = True, **filters) -> DataFrame:
    """Statement per current ticket, with eight optional filters."""

    from chitwise.plans import reports

    return reports.ticket_statement_v2(_t(spark, root), as_of, now, long_label, **filters)


# --- income and risk ------------------------------------------------------------------


def office_income(spark: SparkSession, root: str) -> DataFrame:
    """What each branch earned per month from winning discounts and late fees."""

    from chitwise.operators import portfolio_risk

    t = _t(spark, root)
    return portfolio_risk.office_income(t.chit_groups, t.auctions, t.bids, t.ledger_entries)


def vintage_arrears(spark: SparkSession, root: str, as_of=NOW, days: int = 90) -> DataFrame:
    """Instalments still unpaid after ``days``, by the starting quarter of their group."""

    from chitwise.operators import portfolio_risk

    t = _t(spark, root)
    return portfolio_risk.vintage_arrears(t.tickets, t.estimates, t.receipts, as_of, days)


def household_exposure(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """What each household still owes on tickets that won their prize."""

    from chitwise.operators import households, portfolio_risk

    t = _t(spark, root)
    homes = households.household_clusters(t.members)
    return portfolio_risk.household_exposure(homes, t.tickets, t.chit_groups, t.estimates, t.receipts, t.bids, t.auctions, as_of)


def bidding_rings(spark: SparkSession, root: str, min_shared: int = 3) -> DataFrame:
    """Pairs of members who keep meeting as bidders in the same auctions."""

    from chitwise.operators import portfolio_risk

    t = _t(spark, root)
    return portfolio_risk.bidding_rings(t.bids, t.auctions, t.tickets, t.transfers, min_shared)


# --- graph, loading and publishing ----------------------------------------------------


def household_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Members linked into households by shared phone numbers."""

    from chitwise.operators import households

    return households.household_clusters(_t(spark, root).members)


def named_tables_load(spark: SparkSession, root: str, prefix: str = "tbl_", folder: str | None = None) -> DataFrame:
    """Load every export into a named table; returns their numbers of columns and rows."""
    from chitwise.session import scratch_path
    from chitwise.sources import office

    return office.load_named_tables(spark, root, folder or scratch_path(spark, "office-tables"), prefix)


def ingest_receipts(spark: SparkSession, root: str, table: str | None = None, folder: str | None = None) -> DataFrame:
    """Load the receipts export of ``root`` into ``table``, by default a fresh one."""
    from chitwise.sources import ingest
    from chitwise.sources.tables import table_path

    return ingest.ingest_receipts(spark, table_path(root, "receipts"), *_target(spark, "receipts-clean", table, folder))


def ingest_ledger_entries(spark: SparkSession, root: str, table: str | None = None, folder: str | None = None) -> DataFrame:
    """Load the running-account export of ``root`` as a clean, validated table."""

    from chitwise.sources import ingest
    from chitwise.sources.tables import table_path

    return ingest.ingest_ledger_entries(spark, table_path(root, "ledger_entries"), *_target(spark, "ledger-clean", table, folder))


def report_snapshots(
    spark: SparkSession, root: str, year: int = 2024, table: str | None = None, folder: str | None = None, **kw
) -> DataFrame:
    """Month-end snapshots of the outstanding report written to a report table."""

    from chitwise.plans import publish

    return publish.report_snapshots(_t(spark, root), *_target(spark, "outstanding-snapshots", table, folder), year, **kw)


def report_export(
    spark: SparkSession, root: str, report: str = "area_outstanding", table: str | None = None, folder: str | None = None, **params
) -> DataFrame:
    """Run an area report and let ``table`` hold its rows, in report order."""

    from chitwise.plans import publish

    return publish.report_export(_t(spark, root), report, *_target(spark, f"{report}-export", table, folder), **params)


# --- web shop -------------------------------------------------------------------------


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per category, reading the part table as the catalog (category =
    ``p_type`` as stored, product = ``p_partkey``)."""
    from pyspark.sql import functions as F

    from chitwise.commerce import shop

    part = _t(spark, root).part
    return shop.category_counts(part.select(F.col("p_type").alias("category"), F.col("p_partkey").alias("product_id")))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order total lines, reading lineitem as the order lines."""
    from pyspark.sql import functions as F

    from chitwise.commerce import shop

    li = _t(spark, root).lineitem
    return shop.order_totals(
        li.select(
            F.col("l_orderkey").alias("order_id"),
            F.col("l_extendedprice").alias("price"),
            F.col("l_discount").alias("discount"),
            F.col("l_tax").alias("tax"),
        )
    )


# --- learned scores -------------------------------------------------------------------


def default_risk_scores(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Risk that each current holding's next instalment stays unpaid 30 days."""

    from chitwise.operators import models

    t = _t(spark, root)
    return models.default_risk_scores(
        t.tickets, t.chit_groups, t.estimates, t.receipts, t.bids, t.auctions, as_of
    )


def auction_discount_forecast(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Forecast of each running group's next winning discount ratio."""

    from chitwise.operators import models

    t = _t(spark, root)
    return models.auction_discount_forecast(t.auctions, t.bids, t.chit_groups, as_of)


def collector_visit_list(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per collector, holdings in arrears at ``as_of`` ranked by amount owed."""
    from chitwise.operators import analytics, arrears

    t = _t(spark, root)
    arr = arrears.ticket_arrears(t.estimates, t.tickets, t.chit_groups, t.receipts, t.ledger_entries, as_of)
    return analytics.collector_visit_list(arr, t.tickets, t.chit_groups, t.members)
