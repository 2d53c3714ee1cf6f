"""Learned scores: risk that an instalment stays unpaid, and the next auction discount.

Both learn only from what was known at ``as_of`` and fit Spark ML models, so
training runs on the executors like the rest of the job.  Feature windows are
partitioned by holding or by group, each holding at most the group's duration rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chitwise.functions.expressions import TICKET_KEY, as_date, date_lit, day_end, flag, flag_out, unset
from chitwise.operators.auctions import auction_register, winning_bid
from chitwise.operators.holdings import current_tickets
from chitwise.operators.schedule import covered_instalments, instalment_bounds
from chitwise.session import stored

LATE_AFTER_DAYS = 30


def _day(c):
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


# The features the model uses by default: the others carried no extra signal in
# held-out checks.
MODEL_FEATURES = ["f_hold", "f_mem", "f_open", "f_prev_open", "f_recent", "f_paid_ahead"]


def default_risk_scores(
    tickets: DataFrame,
    groups: DataFrame,
    estimates: DataFrame,
    receipts: DataFrame,
    bids: DataFrame,
    auctions: DataFrame,
    as_of,
    features: list[str] | None = None,
) -> DataFrame:
    """Probability that each current holding's next instalment (due within 31 days
    after ``as_of``) is still unpaid 30 days after falling due.

    An instalment is *late* when no active receipt of its ticket covering it is dated
    within 30 days after its due date.  Training examples are the holdings' instalments
    whose 30-day window closed by ``as_of``; receipts count only when both dated and
    keyed by ``as_of``.  Features, all as of the instalment's due date: the holding's
    smoothed late rate and count of instalments already judged, its late rate over the
    last three judged ones, how many earlier instalments were still uncovered, whether
    the previous one was, whether this one was already paid, the same late rate over
    all judged instalments of the holding, of the member and of the group, the stage
    of the group, whether it had won, and its share.
    """
    as_of_d = as_date(as_of)
    horizon = as_of_d + dt.timedelta(days=31)
    known_by = as_of_d - dt.timedelta(days=LATE_AFTER_DAYS)
    holds = current_tickets(tickets).join(
        groups.filter(unset("is_finished")).select(F.col("id").alias("groupid"), "duration"), "groupid"
    )
    sched = (
        estimates.filter(F.col("auctiondate") <= date_lit(horizon))
        .dropDuplicates(["groupid", "Instno"])
        .select("groupid", F.col("Instno").alias("inst"), F.col("auctiondate").alias("due"))
    )
    seen = receipts.filter(
        flag("is_active") & (F.col("date") < day_end(as_of_d)) & (F.col("entered_at") < day_end(as_of_d))
    )
    first_cover = (
        covered_instalments(seen, instalment_bounds(sched, "inst"), "date")
        .groupBy(*TICKET_KEY, "inst")
        .agg(F.min("date").alias("cover"))
    )
    won = winning_bid(bids, auctions, as_of_d).select(
        F.col("group_id").alias("groupid"),
        F.col("ticket_no").alias("tktno"),
        F.col("ticket_suffix").alias("tkt_suffix"),
        F.col("auction_date").alias("won_on"),
    )
    rows = (
        holds.join(sched, "groupid")
        .join(first_cover, [*TICKET_KEY, "inst"], "left")
        .join(won, list(TICKET_KEY), "left")
    )
    deadline = F.date_add(F.col("due"), LATE_AFTER_DAYS + 1).cast("timestamp_ntz")
    late = F.when(F.col("cover").isNotNull() & (F.col("cover") < deadline), 0.0).otherwise(1.0)
    known = (F.col("due") <= date_lit(known_by)).cast("double")
    rows = rows.withColumn("late", late).withColumn("known", known).withColumn("dn", _day(F.col("due")))
    # Many features read these rows, so they are stored once, and so are the features,
    # which are read for the fit and for the scores.
    rows = stored(rows.select("id", "inst", "memberid", "groupid", "duration", "tkt_percentage", "due", "cover", "won_on", "late", "known", "dn"), "instalments")
    rows = rows.join(_open_before(rows), ["id", "inst"])
    judged = Window.partitionBy("id").orderBy("dn").rangeBetween(Window.unboundedPreceding, -(LATE_AFTER_DAYS + 1))
    recent = Window.partitionBy("id").orderBy("dn").rangeBetween(-(LATE_AFTER_DAYS + 1) - 95, -(LATE_AFTER_DAYS + 1))
    by_due = Window.partitionBy("id").orderBy("dn")
    prev_cover = F.lag("cover", 1).over(by_due)
    prev_due = F.lag("dn", 1).over(by_due)
    prev_open = F.when(prev_due.isNull(), 0.0).when(
        prev_cover.isNull() | (prev_cover >= F.col("due").cast("timestamp_ntz")), 1.0
    ).otherwise(0.0)
    feats = (
        rows.withColumn("n_judged", F.sum("known").over(judged))
        .withColumn("n_late", F.sum(F.col("late") * F.col("known")).over(judged))
        .withColumn("r_n", F.sum("known").over(recent))
        .withColumn("r_late", F.sum(F.col("late") * F.col("known")).over(recent))
        .withColumn("f_prev_open", prev_open)
        .select(
            "id",
            "inst",
            "due",
            "late",
            "known",
            ((F.coalesce(F.col("n_late"), F.lit(0.0)) + 1) / (F.coalesce(F.col("n_judged"), F.lit(0.0)) + 2)).alias("f_rate"),
            F.log1p(F.coalesce(F.col("n_judged"), F.lit(0.0))).alias("f_n"),
            ((F.coalesce(F.col("r_late"), F.lit(0.0)) + 0.5) / (F.coalesce(F.col("r_n"), F.lit(0.0)) + 1)).alias("f_recent"),
            (F.col("inst") / F.col("duration")).cast("double").alias("f_stage"),
            F.coalesce((F.col("won_on") < F.col("due")).cast("double"), F.lit(0.0)).alias("f_won"),
            (F.col("tkt_percentage") / 100).cast("double").alias("f_pct"),
            F.log1p(F.col("open_before").cast("double")).alias("f_open"),
            "f_prev_open",
            # Already paid when it falls due (for a scored instalment: paid by as_of).
            F.coalesce((F.col("cover") < F.col("due").cast("timestamp_ntz")).cast("double"), F.lit(0.0)).alias(
                "f_paid_ahead"
            ),
        )
    )
    # Late rates over every instalment judged by as_of, per holding, member and group;
    # a training row leaves its own label out.  Plain aggregates, so a member or group
    # with a huge share of rows is combined map-side.
    judged_rows = rows.select("id", "memberid", "groupid", "late", "known")
    for level, key in (("hold", "id"), ("mem", "memberid"), ("grp", "groupid")):
        agg = judged_rows.groupBy(key).agg(
            F.sum(F.col("late") * F.col("known")).alias(f"{level}_late"), F.sum("known").alias(f"{level}_n")
        )
        feats = feats.join(rows.select("id", "inst", "memberid", "groupid").dropDuplicates(["id", "inst"]), ["id", "inst"]) if level == "hold" else feats
        feats = feats.join(agg, key, "left")
        own = F.col("late") * F.col("known")
        feats = feats.withColumn(
            f"f_{level}",
            (F.coalesce(F.col(f"{level}_late"), F.lit(0.0)) - own + 1)
            / (F.coalesce(F.col(f"{level}_n"), F.lit(0.0)) - F.col("known") + 2),
        )
    names = list(features) if features is not None else MODEL_FEATURES
    feats = stored(feats.select("id", "due", "late", "known", *names), "features")
    assemble = VectorAssembler(inputCols=names, outputCol="features")
    train = assemble.transform(feats.filter(F.col("known") == 1.0)).select("features", F.col("late").alias("label"))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    target = feats.filter((F.col("due") > date_lit(as_of_d)) & (F.col("due") <= date_lit(horizon)))
    nearest = target.groupBy("id").agg(F.min("due").alias("due"))
    scored = model.transform(assemble.transform(target.join(nearest, ["id", "due"])))
    return scored.select(F.col("id").alias("holding_id"), vector_to_array("probability")[1].alias("score"))


def _open_before(rows: DataFrame) -> DataFrame:
    """Per (holding, instalment): how many earlier instalments of the holding were
    still uncovered on this one's due date.

    That is #{i: due_i < T} - #{i: max(due_i, cover_i) < T}.  Both counts come from one
    running sum over a per-holding timeline of "due" points and "settled" events, so
    no holding is joined with itself.
    """
    points = rows.select("id", "inst", F.col("dn").alias("day"), F.lit(0).alias("kind"), F.lit(0).alias("mark"))
    settled = rows.filter(F.col("cover").isNotNull()).select(
        "id",
        F.lit(None).cast("int").alias("inst"),
        F.greatest(F.col("dn"), _day(F.to_date("cover"))).alias("day"),
        F.lit(1).alias("kind"),
        F.lit(1).alias("mark"),
    )
    timeline = points.unionByName(settled)
    upto = Window.partitionBy("id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    due_before = Window.partitionBy("id").orderBy("dn").rangeBetween(Window.unboundedPreceding, -1)
    settled_before = (
        timeline.withColumn("n_settled", F.sum("mark").over(upto))
        .filter(F.col("kind") == 0)
        .select("id", "inst", "n_settled")
    )
    counts = rows.select("id", "inst", F.count(F.lit(1)).over(due_before).alias("n_due")).join(
        settled_before, ["id", "inst"]
    )
    return counts.select(
        "id", "inst", F.greatest(F.lit(0), F.col("n_due") - F.col("n_settled")).alias("open_before")
    )


def auction_discount_forecast(auctions: DataFrame, bids: DataFrame, groups: DataFrame, as_of) -> DataFrame:
    """Forecast the winning discount ratio (discount / chit value) of each running
    group's next auction from the auctions held by ``as_of``.

    Ratios tend to fall from a group-specific level toward a floor as the group ages,
    so a linear model learns the *change* to the next ratio from the current level,
    the last step, the average of the last three steps and the stage, over every
    group's history.  The first instalment is left out of the slope history: its
    prize usually goes at a fixed commission rather than by bidding.  Predictions are
    clipped to [0, 1].
    """
    g = groups.select(F.col("id").alias("group_id"), "amount", "duration", flag_out("is_active").alias("active"))
    reg = (
        auction_register(auctions, bids)
        .filter(F.col("auction_date") <= date_lit(as_of))
        .join(g, "group_id")
        .withColumn("ratio", (F.col("winner_discount") / F.col("amount")).cast("double"))
    )
    counts = reg.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_rows"), F.max("inst_no").alias("last_inst"))
    hist = reg.filter((F.col("inst_no") > 1) & F.col("ratio").isNotNull())
    w = Window.partitionBy("group_id").orderBy("inst_no")
    lag1 = F.lag("ratio", 1).over(w)
    lag3 = F.lag("ratio", 3).over(w)
    first = F.first("ratio").over(w.rowsBetween(Window.unboundedPreceding, 0))
    first_inst = F.first("inst_no").over(w.rowsBetween(Window.unboundedPreceding, 0))
    steps = (
        hist.withColumn(
            "dall",
            F.when(F.col("inst_no") > first_inst, (F.col("ratio") - first) / (F.col("inst_no") - first_inst)).otherwise(
                F.lit(0.0)
            ),
        )
        .withColumn("d1", F.coalesce(F.col("ratio") - lag1, F.lit(0.0)))
        .withColumn("d3", F.coalesce((F.col("ratio") - lag3) / 3, F.col("ratio") - lag1, F.lit(0.0)))
        .withColumn("next_ratio", F.lead("ratio", 1).over(w))
        .withColumn("next_inst_seen", F.lead("inst_no", 1).over(w))
    )
    names = ["f_level", "f_d1", "f_d3", "f_dall", "f_stage"]

    def features(df: DataFrame, next_inst) -> DataFrame:
        return df.select(
            "*",
            F.coalesce(F.col("ratio"), F.lit(0.0)).alias("f_level"),
            F.coalesce(F.col("d1"), F.lit(0.0)).alias("f_d1"),
            F.coalesce(F.col("d3"), F.lit(0.0)).alias("f_d3"),
            F.coalesce(F.col("dall"), F.lit(0.0)).alias("f_dall"),
            (next_inst / F.col("duration")).cast("double").alias("f_stage"),
        )

    assemble = VectorAssembler(inputCols=names, outputCol="features")
    train = features(
        steps.filter(F.col("next_ratio").isNotNull() & (F.col("next_inst_seen") == F.col("inst_no") + 1)),
        F.col("inst_no") + 1,
    ).withColumn("label", F.col("next_ratio") - F.col("ratio"))
    model = LinearRegression(regParam=0.0001).fit(assemble.transform(train))
    running = (
        counts.join(g, "group_id")
        .filter(F.col("active") & (F.col("n_rows") >= 2) & (F.col("last_inst") < F.col("duration")))
        .select("group_id", "last_inst")
    )
    # The newest auction with a winning discount is the base; a group whose newest
    # auctions had no winner still gets a forecast for the instalment after them.
    newest = steps.groupBy("group_id").agg(F.max("inst_no").alias("inst_no"))
    base = steps.join(newest, ["group_id", "inst_no"]).drop("duration")
    latest = running.join(g.select("group_id", "duration"), "group_id").join(base, "group_id", "left")
    ahead = features(latest, F.col("last_inst") + 1)
    pred = model.transform(assemble.transform(ahead))
    return pred.select(
        "group_id",
        (F.col("last_inst") + 1).cast("int").alias("next_inst"),
        F.least(F.greatest(F.col("f_level") + F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("predicted_ratio"),
    )
