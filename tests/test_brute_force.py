"""Queries without a SQL statement, checked against brute-force or held-out results."""

from __future__ import annotations

import os
from decimal import Decimal

import numpy as np
import pandas as pd

from chitwise import jobs
from chitwise.sources.tables import Tables


def test_fifo_matches_sequential_allocation(spark, sf01):
    t = Tables(spark, sf01)
    tk = t.tickets.toPandas()
    g = t.chit_groups.toPandas().set_index("id")
    rc = t.receipts.toPandas()
    rc = rc[rc.is_active == 1].drop_duplicates("id").sort_values(["date", "id"])
    cur = tk[tk.active_tkt == 1].sort_values("id").groupby(["groupid", "tktno", "tkt_suffix"]).first()
    want = {}
    for key, r in cur.iterrows():
        if key[0] not in g.index:
            continue
        s = g.loc[key[0], "emdue"] * r.tkt_percentage / Decimal(100)
        dur = int(g.loc[key[0], "duration"])
        if s <= 0:
            continue
        filled = [Decimal(0)] * (dur + 1)
        paid_on = [None] * (dur + 1)
        i = 1
        mine = rc[(rc.groupid == key[0]) & (rc.tktno == key[1]) & (rc.tkt_suffix == key[2])]
        for _, x in mine.iterrows():
            left = x.credit_value
            while left > 0 and i <= dur:
                take = min(left, s - filled[i])
                filled[i] += take
                left -= take
                if filled[i] == s:
                    paid_on[i] = x.date
                    i += 1
        for n in range(1, dur + 1):
            if filled[n] > 0:
                want[(key[0], key[1], key[2], n)] = (filled[n].quantize(Decimal("0.0001")), paid_on[n])
    got = {
        (r.group_id, r.ticket_no, r.ticket_suffix, r.inst_no): (r.allocated, r.paid_on)
        for r in jobs.fifo_receipt_allocation(spark, sf01).collect()
    }
    assert set(got) == set(want)
    for k, (alloc, day) in want.items():
        assert got[k][0] == alloc, k
        assert (got[k][1] is None and day is None) or pd.Timestamp(got[k][1]) == pd.Timestamp(day), k


def _auc(y, p) -> float:
    y = np.asarray(y)
    r = pd.Series(np.asarray(p, dtype=float)).rank().values
    n1, n0 = (y == 1).sum(), (y == 0).sum()
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_risk_scores_rank_late_instalments(spark, data_root):
    # Judged on the larger export: a few hundred holdings give too noisy an AUC.
    root = os.path.join(data_root, "sf0.1")
    t = Tables(spark, root)
    scores = jobs.default_risk_scores(spark, root).toPandas()
    assert scores.score.between(0, 1).all()
    tk = t.tickets.toPandas()
    est = t.estimates.toPandas().drop_duplicates(["groupid", "Instno"])
    rc = t.receipts.toPandas()
    rc = rc[rc.is_active == 1]
    as_of = pd.Timestamp("2025-03-31")
    m = tk[tk.id.isin(scores.holding_id)].merge(est, on="groupid")
    m["auctiondate"] = pd.to_datetime(m.auctiondate)
    m = m[(m.auctiondate > as_of) & (m.auctiondate <= as_of + pd.Timedelta(days=31))]
    m = m.sort_values("auctiondate").groupby("id").first().reset_index()
    m = m[m.auctiondate <= pd.Timestamp("2025-05-31")]
    cover = m.rename(columns={"id": "holding"}).merge(rc, on=["groupid", "tktno", "tkt_suffix"])
    cover = cover[(cover.installfrom <= cover.Instno) & (cover.installto >= cover.Instno)
                  & (cover.date < cover.auctiondate + pd.Timedelta(days=31))]
    m["late"] = (~m.id.isin(cover.holding)).astype(int)
    m = m.merge(scores, left_on="id", right_on="holding_id")
    assert _auc(m.late, m.score) >= 0.65


def test_discount_forecast_beats_repeating_last(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    t = Tables(spark, root)
    f = jobs.auction_discount_forecast(spark, root).toPandas()
    assert f.predicted_ratio.between(0, 1).all()
    reg = jobs.auction_register(spark, root).toPandas().merge(
        t.chit_groups.toPandas()[["id", "amount"]].rename(columns={"id": "group_id"}), on="group_id"
    )
    reg["ratio"] = reg.winner_discount.astype(float) / reg.amount.astype(float)
    e = f.merge(reg[["group_id", "inst_no", "ratio"]], left_on=["group_id", "next_inst"], right_on=["group_id", "inst_no"])
    e = e[e.ratio.notna()]
    prev = reg[["group_id", "inst_no", "ratio"]].rename(columns={"inst_no": "last", "ratio": "r_last"})
    e = e.assign(last=e.next_inst - 1).merge(prev, on=["group_id", "last"], how="left")
    model = (e.predicted_ratio - e.ratio).abs().mean()
    naive = (e.r_last.fillna(0) - e.ratio).abs().mean()
    assert len(e) > 20 and model <= 0.9 * naive
