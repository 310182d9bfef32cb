"""Rename chains equal a sequential fold over the renames, cycles included."""

from __future__ import annotations

from riskframe import jobs
from tests.tables import change, risk, write_tables


def fold(originals, renames):
    current = {o: o for o in originals}
    count = {o: 0 for o in originals}
    for seq, old, new in sorted(renames):
        for o in originals:
            if current[o] == old:
                current[o] = new
                count[o] += 1
    return {o: (current[o], count[o]) for o in originals if count[o] > 0}


def test_chains_cycles_and_out_of_order_renames(spark):
    originals = ["A", "B", "C", "E", "X", "Y", "A "]
    renames = [(1, "A", "B"), (2, "B", "C"), (3, "C", "A"), (4, "A", "D"), (6, "X", "Y"), (5, "Y", "Z")]
    rows = [risk(i, risk_description=d) for i, d in enumerate(originals, start=1)]
    log = [change(s, "update", target_key=o, risk_description=n) for s, o, n in renames]
    log += [
        change(7, "update", target_key="E", risk_description="E"),
        change(8, "update", target_key="E", risk_description=None),
        change(9, "update", target_table="risk_register", target_key="E", risk_description="R"),
        change(6, "update", target_key="X", risk_description="Y"),
    ]
    folder = write_tables(spark, risk_data=rows, risk_changes=log)
    got = {r["original"]: (r["final_name"], r["renames"]) for r in jobs.rename_chains(spark, folder).collect()}
    assert got == fold(originals, renames)
    assert got["A"] == ("D", 4) and got["X"] == ("Y", 1) and "E" not in got
