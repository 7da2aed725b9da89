"""The polling monitor, and the jobs that seed or rebuild its history."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from pricegap.functions.changes import CHANGE, is_seed_or_change
from pricegap.functions.times import to_day, timestamp_ntz_literal
from pricegap.jobs.layout import join_catalog_with_offers
from pricegap.jobs.offers import OFFER_VIEW
from pricegap.jobs.scope import Scope
from pricegap.operators import monitor
from pricegap.operators.picks import filter_listed_variants
from pricegap.operators.skew import with_surrogate_ids
from pricegap.session import cached, run_concurrently
from pricegap.sources.tables import (
    ALERTS,
    OBSERVATIONS,
    OFFER_LOG,
    PRICE_HISTORY,
    REPLAYED_HISTORY,
    SAVED_STATES,
)
from pricegap.sources.views import MaterializedView
from pricegap.sources.warehouse import Warehouse, get_batch_names

log = logging.getLogger(__name__)

INTERVAL = timedelta(minutes=30)

STATE_VIEW = MaterializedView(SAVED_STATES, PRICE_HISTORY, monitor.saved_states)

Notifier = Callable[[DataFrame], object]


@dataclass(frozen=True)
class CycleReport:
    """Result of a monitor cycle.

    Of the ``checked`` keys, only the ``compared`` ones had new input data; the others cannot have changed.
    """

    checked: int
    compared: int
    seeded: int
    changed: int
    cn_changes: int
    price_changes: int
    stock_changes: int
    appended: DataFrame = field(repr=False, compare=False)


def alerts(history_df: DataFrame) -> DataFrame:
    """Return one alert per saved change. Both are stored in the same row, so neither exists without the other."""
    return history_df.filter(col("kind") == CHANGE).select(*ALERTS.columns)


def log_alerts(raised: DataFrame) -> None:
    """Write every alert to the driver log, fetching one partition at a time. Usable as a ``Notifier``."""
    for alert in raised.orderBy("snapshot_at", *monitor.KEY_COLUMNS).toLocalIterator():
        log.warning("%s", alert.message)


def send_pending_alerts(warehouse: Warehouse, notify: Notifier | None = None) -> int:
    """Send all undelivered alerts for saved changes, and return their count.

    Alerts are passed to ``notify``, then appended to the alerts table under the names of their source history batches.
    Only new batches are read, and delivery is at-least-once: if either step fails, the next call resends the alerts.
    """
    history_batches = warehouse.batches(PRICE_HISTORY)
    new_batch_names = get_batch_names(history_batches) - get_batch_names(
        warehouse.batches(ALERTS)
    )
    if not new_batch_names:
        return 0
    pending_df = alerts(
        warehouse.read_batches(PRICE_HISTORY, history_batches, new_batch_names)
    )
    # Deduplicate against sent alerts: an imported or replaced history has old changes in new batches.
    if warehouse.exists(ALERTS) and (
        since := pending_df.agg(F.min(to_day("snapshot_at"))).first()[0]
    ):
        pending_df = pending_df.join(
            warehouse.read_days(ALERTS, since), ["seq", "snapshot_at"], "anti"
        )
    if notify and not pending_df.isEmpty():
        notify(pending_df)
    if alert_count := warehouse.append(ALERTS, pending_df, new_batch_names).count():
        log.warning("%d new alerts are in %s", alert_count, warehouse.location(ALERTS))
    return alert_count


def run_cycle(warehouse: Warehouse, now: datetime, quiet: bool = False) -> CycleReport:
    """Compare the current state of both markets with the saved states, and append the seeds and changes.

    A cycle reads only unprocessed batches of the offer log and the price history. Unless the catalog has changed,
    it compares only the products affected by those batches. A ``quiet`` cycle only seeds keys that have no history,
    and defers any changes to the next cycle.
    """
    scope = Scope.of_next_cycle(warehouse)
    refresh_tasks = [
        partial(
            OFFER_VIEW.refresh,
            warehouse,
            logged=scope.logged[OFFER_LOG],
            only=scope.of_styles,
        ),
        partial(
            STATE_VIEW.refresh,
            warehouse,
            True,
            logged=scope.logged[PRICE_HISTORY],
            only=scope.of_products,
        ),
    ]
    offers, states, skipped_count = run_concurrently(
        warehouse.spark, [*refresh_tasks, scope.keys_outside]
    )
    listed_df = filter_listed_variants(
        join_catalog_with_offers(warehouse, offers, scope.of_products)
    )
    compared = monitor.compare_with_states(
        listed_df, states, timestamp_ntz_literal(now)
    ).drop("sizes")
    if quiet:
        compared = compared.withColumn(
            "previous", when(isnotnull("previous"), col("state"))
        )
    with cached(compared):
        counts = monitor.cycle_summary(compared).first()
        batch = f"cycle-{uuid.uuid4().hex}" if counts.seeded or counts.changed else None
        # The two writes can run in any order: if either is interrupted, the next cycle compares these products again.
        checkpoint_tasks = [] if quiet else [partial(scope.settle, compared, batch)]
        appended_df, *_ = run_concurrently(
            warehouse.spark,
            [
                partial(_append_seeds_and_changes, warehouse, compared, batch),
                *checkpoint_tasks,
            ],
        )
    totals = {
        **counts.asDict(),
        "checked": counts.checked + skipped_count,
        "compared": counts.checked,
    }
    report = CycleReport(**totals, appended=appended_df)
    log.info("%s", report)
    return report


def watch(
    warehouse: Warehouse,
    interval: timedelta = INTERVAL,
    cycles: int | None = None,
    notify: Notifier | None = None,
    clock: Callable[[], datetime] = datetime.now,
    quiet_start: bool = True,
) -> Iterator[CycleReport | None]:
    """Run cycles ``interval`` apart and deliver their alerts, indefinitely unless ``cycles`` is given.

    A failed cycle is logged and yields None, and the next cycle delivers any missed alerts. With ``quiet_start``
    the first cycle only saves seeds.
    """
    for cycle_index in count() if cycles is None else range(cycles):
        if cycle_index:
            time.sleep(interval.total_seconds())
        quiet = quiet_start and not cycle_index
        try:
            report = run_cycle(warehouse, clock(), quiet)
            if not quiet:
                send_pending_alerts(warehouse, notify)
        except Exception:
            log.exception(
                "the monitor cycle failed; the next one starts from the saved history"
            )
            report = None
        yield report


def seed_history(warehouse: Warehouse) -> DataFrame:
    """Save the first observation of each product and size that has no history, and return the appended rows."""
    history_df = warehouse.read(PRICE_HISTORY, missing_ok=True)
    return _append_history(
        warehouse,
        monitor.find_initial_observations(warehouse.read(OBSERVATIONS), history_df),
        history_df,
    )


def replay_history(warehouse: Warehouse) -> DataFrame:
    """Replay all stored observations to rebuild the history in a separate table. The live history is not modified."""
    events_df = monitor.replay_cycles(
        warehouse.read(OBSERVATIONS), keep=is_seed_or_change()
    )
    warehouse.replace({REPLAYED_HISTORY: monitor.to_history_rows(events_df)})
    return warehouse.read(REPLAYED_HISTORY)


def _append_seeds_and_changes(
    warehouse: Warehouse, compared: DataFrame, batch: str | None
) -> DataFrame:
    if batch is None:
        return PRICE_HISTORY.empty(warehouse.spark)
    existing_ids_df = warehouse.read(SAVED_STATES, missing_ok=True).select(
        col("highest_seq").alias("seq")
    )
    return _append_history(
        warehouse, compared.filter(is_seed_or_change()), existing_ids_df, batch
    )


def _append_history(
    warehouse: Warehouse,
    events_df: DataFrame,
    history_df: DataFrame,
    batch: str | None = None,
) -> DataFrame:
    return warehouse.append(
        PRICE_HISTORY,
        with_surrogate_ids(
            monitor.to_history_rows(events_df), "seq", monitor.KEY_COLUMNS, history_df
        ),
        batch,
    )
