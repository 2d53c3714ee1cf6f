"""Who holds which ticket: current holdings, member versions, transfers and history.

A *holding* is a ``tickets`` row; the ticket key K is (groupid, tktno, tkt_suffix).
A ticket may have several holding rows over time (a transfer leaves the former
holder's row with ``active_tkt = 0``) and several suffixes when it is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.expressions import TICKET_KEY, date_lit, flag, flag_out, unset

MEMBER_COLUMNS = (
    "id",
    "name",
    "area_id",
    "area_name",
    "fcno",
    "mapped_phone",
    "is_active",
    "joined_on",
    "updated_at",
)


def latest_members(members: DataFrame) -> DataFrame:
    """One row per member id: the version with the greatest ``updated_at``.

    Versions equal in (id, updated_at) are copies, so the pick is deterministic.
    ``versions`` counts the distinct versions.  Done as one aggregate with map-side
    partial aggregation, so a member id with very many versions or copies never
    lands whole in one task.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in MEMBER_COLUMNS if c != "id"]), F.col("updated_at"))
    return (
        members.groupBy("id")
        .agg(latest.alias("m"), F.count_distinct("updated_at").alias("versions"))
        .select("id", "m.*", "versions")
    )


def current_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets rows of current holders (``active_tkt = 1``) that are active."""
    return tickets.filter(flag("active_tkt") & flag("is_active"))


def current_holdings(tickets: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Current active holdings with their group and the member's latest version.

    One row per tickets row with ``active_tkt = 1`` and ``is_active = 1`` whose group
    exists; group and member state do not filter.  Member name and area are null when
    the member has no row.
    """
    g = groups.select(
        F.col("id").alias("groupid"),
        F.col("groupno").alias("group_no"),
        F.col("emdue").alias("group_emdue"),
        "duration",
        flag_out("is_active").alias("group_active"),
        flag_out("is_finished").alias("group_finished"),
    )
    m = latest_members(members).select(
        F.col("id").alias("memberid"), F.col("name").alias("member_name"), "area_id"
    )
    return (
        current_tickets(tickets)
        .join(g, "groupid")
        .join(m, "memberid", "left")
        .select(
            F.col("id").alias("holding_id"),
            F.col("groupid").alias("group_id"),
            F.col("tktno").alias("ticket_no"),
            F.col("tkt_suffix").alias("ticket_suffix"),
            F.col("memberid").alias("member_id"),
            F.col("tkt_percentage").alias("pct"),
            "group_no",
            "group_emdue",
            "duration",
            "group_active",
            "group_finished",
            "member_name",
            "area_id",
        )
    )


def _lowest_id_transfer(transfers: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the active transfer with the lowest id."""
    pick = F.min_by(F.struct("id", "newmem_joiningdate"), F.col("id"))
    return (
        transfers.filter(flag("is_active"))
        .groupBy(*keys)
        .agg(pick.alias("t"))
        .select(*keys, F.col("t.id").alias("transfer_id"), F.col("t.newmem_joiningdate").alias("transfer_date"))
    )


def holders_as_of(tickets: DataFrame, transfers: DataFrame, as_of) -> DataFrame:
    """Which holding rows held each ticket on ``as_of``, resolving transfers.

    Candidates are active tickets rows.  For a candidate h with key K:
    T is the lowest-id active transfer on K; *exit* is an active transfer dated on or
    after ``as_of`` whose former holding is a row of K with ``active_tkt = 0``; J is the
    date of the lowest-id active transfer on K to h's member.  The first case decides:

    1. T's date missing and an exit exists: keep former holders only.
    2. A former holder with no T date and no J: drop.
    3. A former holder whose T is dated on or before ``as_of``: drop.
    4. A holder with a J: keep when J is on or before ``as_of``.
    5. Otherwise keep.
    """
    d = date_lit(as_of)
    cand = tickets.filter(flag("is_active"))
    t_key = _lowest_id_transfer(
        transfers.withColumnRenamed("old_tktno", "tktno"), list(TICKET_KEY)
    ).select(*TICKET_KEY, F.col("transfer_id").alias("t_id"), F.col("transfer_date").alias("t_date"))
    j_key = _lowest_id_transfer(
        transfers.withColumnRenamed("old_tktno", "tktno").withColumnRenamed("newmember_id", "memberid"),
        [*TICKET_KEY, "memberid"],
    ).select(*TICKET_KEY, "memberid", F.col("transfer_date").alias("j_date"))
    former = tickets.filter(unset("active_tkt")).select(F.col("id").alias("group_member_id"), *TICKET_KEY)
    exits = (
        transfers.filter(flag("is_active") & (F.col("newmem_joiningdate") >= d))
        .select("group_member_id")
        .join(former, "group_member_id")
        .select(*TICKET_KEY)
        .distinct()
        .withColumn("has_exit", F.lit(True))
    )
    current = flag_out("active_tkt")
    t_date = F.col("t_date")
    j_date = F.col("j_date")
    has_exit = F.coalesce(F.col("has_exit"), F.lit(False))
    keep = (
        F.when(t_date.isNull() & has_exit, ~current)
        .when(~current & t_date.isNull() & j_date.isNull(), F.lit(False))
        .when(~current & F.col("t_id").isNotNull() & (t_date <= d), F.lit(False))
        .when(j_date.isNotNull(), j_date <= d)
        .otherwise(F.lit(True))
    )
    return (
        cand.join(t_key, list(TICKET_KEY), "left")
        .join(j_key, [*TICKET_KEY, "memberid"], "left")
        .join(exits, list(TICKET_KEY), "left")
        .filter(keep)
        .select(
            F.col("id").alias("holding_id"),
            F.col("groupid").alias("group_id"),
            F.col("tktno").alias("ticket_no"),
            F.col("tkt_suffix").alias("ticket_suffix"),
            F.col("memberid").alias("member_id"),
            current.alias("is_current"),
        )
    )


def ownership_history(tickets: DataFrame, transfers: DataFrame) -> DataFrame:
    """Validity period of every active holding row, as a slowly changing dimension.

    ``valid_from`` is the joining date of the lowest-id active transfer of the key to
    this member when dated, else the day the row was created; ``valid_to`` is the
    joining date of the lowest-id active transfer away from this row (null while held).
    """
    into = _lowest_id_transfer(
        transfers.withColumnRenamed("old_tktno", "tktno").withColumnRenamed("newmember_id", "memberid"),
        [*TICKET_KEY, "memberid"],
    ).select(*TICKET_KEY, "memberid", F.col("transfer_date").alias("in_date"))
    away = _lowest_id_transfer(transfers, ["group_member_id"]).select(
        F.col("group_member_id").alias("id"), F.col("transfer_date").alias("valid_to")
    )
    return (
        tickets.filter(flag("is_active"))
        .join(into, [*TICKET_KEY, "memberid"], "left")
        .join(away, "id", "left")
        .select(
            F.col("id").alias("holding_id"),
            F.col("groupid").alias("group_id"),
            F.col("tktno").alias("ticket_no"),
            F.col("tkt_suffix").alias("ticket_suffix"),
            F.col("memberid").alias("member_id"),
            F.coalesce(F.col("in_date"), F.to_date("joined_at")).alias("valid_from"),
            "valid_to",
            flag_out("active_tkt").alias("is_current"),
        )
    )


def latest_transfer(tickets: DataFrame, transfers: DataFrame) -> DataFrame:
    """Flag the current holding matched by the single newest transfer of the whole table.

    The newest transfer is the one with the latest joining date (undated ones rank
    last, ties to the lowest id), active or not, found with one global aggregate; so at
    most one ticket key is flagged.
    """
    newest = transfers.agg(
        F.max_by(
            F.struct("groupid", "old_tktno", "tkt_suffix", "newmember_id", "newmem_joiningdate"),
            F.struct(F.col("newmem_joiningdate").isNotNull(), F.col("newmem_joiningdate"), -F.col("id")),
        ).alias("t")
    ).select(
        F.col("t.groupid").alias("groupid"),
        F.col("t.old_tktno").alias("tktno"),
        F.col("t.tkt_suffix").alias("tkt_suffix"),
        F.col("t.newmember_id").alias("memberid"),
        F.col("t.newmem_joiningdate").alias("transfer_date"),
        F.lit(True).alias("hit"),
    )
    # One row at most: broadcasting it is bounded by construction.
    return (
        current_tickets(tickets)
        .join(F.broadcast(newest), [*TICKET_KEY, "memberid"], "left")
        .select(
            F.col("id").alias("holding_id"),
            F.coalesce(F.col("hit"), F.lit(False)).alias("is_member_transfer"),
            F.when(F.col("hit"), F.col("transfer_date")).alias("transfer_date"),
        )
    )
