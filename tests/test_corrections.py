"""Streamed corrections equal a full recomputation after every batch, in any order and after restarts."""

import os
import random
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from hidromet.plans import streams
from hidromet.schemas import DELIVERIES
from hidromet.streaming import corrections, runs

from helpers import as_multiset, duck_for


def made_up_deliveries(n=160, seed=5):
    """Invented deliveries of a few records: corrections, moves between periods, withdrawals and revivals."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        when = rng.choice([None, datetime(2020, 1 + i % 5, 1 + rng.randint(0, 3))])
        day = rng.choice([date(2020, 2, 29), date(2020, 4, 30), None])
        amount = rng.choice([None, Decimal(rng.randint(1, 999)) / 8])
        rows.append((i, when, rng.choice([None, *range(20)]), rng.choice([None, False, False, True]), day, rng.choice("AB"), "c", rng.choice(["ALTO", None, "ALTO"]), amount, amount))
    rng.shuffle(rows)
    return rows


@pytest.fixture
def small_fan(monkeypatch):
    monkeypatch.setattr(runs, "FAN", 2)


def test_every_batch_equals_a_full_recomputation(spark, small_fan):
    rows = made_up_deliveries()
    work = tempfile.mkdtemp(prefix="corrections-")
    table, seen = f"{work}/table", []
    os.makedirs(f"{work}/all")
    apply = corrections.apply_deliveries(table, totals=True)
    for batch_id in range(5):
        # The fourth batch brings earlier rows again.
        part = rows[batch_id * 40 : (batch_id + 1) * 40] if batch_id != 3 else rows[20:110]
        batch = spark.createDataFrame(part, DELIVERIES)
        apply(batch, batch_id)
        if batch_id == 2:
            apply(batch, batch_id)  # replayed after a stop
        seen += part
        spark.createDataFrame(sorted(set(seen), key=lambda r: r[0]), DELIVERIES).toPandas().to_parquet(f"{work}/all/consumo_entregas.parquet")
        con = duck_for(f"{work}/all")
        records = corrections.current_records(spark, table)
        want = con.sql(streams.STREAM_CONSUMPTION_CORRECTIONS_SQL).fetchall()
        assert as_multiset(records.select("id_registro", "id_entrega").collect()) == as_multiset([r[:2] for r in want])
        totals = corrections.current_totals(spark, table).collect()
        assert as_multiset(totals) == as_multiset(con.sql(streams.REFRESH_PERIOD_TOTALS_SQL).fetchall())
    aside = corrections.deliveries_without_record(spark, table)
    assert sorted(r.id_entrega for r in aside.collect()) == sorted({r[0] for r in seen if r[2] is None})


def test_restart_continues_where_the_stream_stopped(spark, data_dir, small_fan):
    source = spark.read.parquet(f"{data_dir}/odd/consumo_entregas.parquet")
    folder = tempfile.mkdtemp(prefix="corrections-r-")
    files = f"{folder}/consumo_entregas.parquet"
    for k in range(3):
        source.where(f"pmod(hash(id_entrega), 3) = {k}").write.mode("append").parquet(files)
        jobs = {"table": f"{folder}/table", "checkpoint": f"{folder}/checkpoint"}
        got = streams.refresh_period_totals(spark, folder, **jobs)
    assert as_multiset(got.collect()) == as_multiset(duck_for(f"{data_dir}/odd").sql(streams.REFRESH_PERIOD_TOTALS_SQL).fetchall())
    assert runs.stored_batches(spark, f"{folder}/table/registros") == 3


def test_each_batch_is_in_exactly_one_run_that_readers_open():
    for end in range(600):
        held = sorted(runs.runs_before(end))
        assert [b for a, z in held for b in range(a, z + 1)] == list(range(end))
        assert len(held) <= 7 * 4
