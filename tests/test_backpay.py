"""Monthly payouts on growing sources: what is paid adds up to the ledger of a single load."""

import uuid
from collections import defaultdict

from helpers import rows_of

from depotline.jobs import marts as jobs
from depotline.plans import marts
from depotline.plans.snowflake import Snowflake
from depotline.plans.warehouse import Warehouse
from depotline.session import shared_folder
from depotline.sources.tables import RawSources


def test_payouts_settle_what_changed_later(spark, small_dir):
    root = f"{shared_folder(spark)}/test-backpay-{uuid.uuid4().hex}"
    jobs.courier_backpay_run(spark, small_dir, last="2023-04-10", root=root)
    runs = jobs.courier_backpay_run(spark, small_dir, last="2023-06-10", root=root)  # goes on after April
    found = rows_of(runs)
    assert rows_of(jobs.courier_backpay_run(spark, small_dir, last="2023-06-10", root=root)) == found
    paid, expected = defaultdict(int), []
    for month in range(2, 7):
        single = Snowflake(RawSources(spark, small_dir, f"2023-{month:02d}-10 00:00:00"))
        owed = {tuple(r[k] for k in marts.LEDGER_KEY): r.courier_reward_sum for r in single.courier_ledger_spec().collect()}
        for key in {*owed, *paid}:
            amount = owed.get(key, 0) - paid[key]
            if amount and key[1] * 12 + key[2] < 2023 * 12 + month:
                expected.append((str(month), *key, amount, key[2] != month - 1))
                paid[key] += amount
    assert sorted((str(r.payout_date.month), r.courier_id, r.settlement_year, r.settlement_month, r.amount, r.back_pay)
                  for r in runs.collect()) == sorted(expected)
    # The kept sums are those of all facts.
    store = Warehouse(spark, root).store
    assert rows_of(store.read("dm_courier_months").select(sorted(store.read("dm_courier_months").columns))) == rows_of(
        marts.courier_months(single.deliveries.rows, single.orders.rows).select(sorted(store.read("dm_courier_months").columns)))
