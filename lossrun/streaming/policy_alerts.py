"""Alerts for policies that get unusually many claims within a month, raised as claims arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERTS = "policy_id BIGINT, alert_at TIMESTAMP, claim_id BIGINT, since TIMESTAMP"
_MICROSECOND = dt.timedelta(microseconds=1)

#: Policies are dealt into so many parts; each part's alerts are found together.
_PARTS = 1024


def _alerts(count: int, window: int, pause: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Finds a batch's alerts for many policies at once; its state is the claims and alerts that still matter to later claims."""

    def find(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        policies, times, ids, alerted, alerts = (np.array(part, np.int64) for part in (state.get if state.exists else [[]] * 5))
        new = np.concatenate([f[["policy_id", "at", "claim_id"]].to_numpy(np.int64) for f in frames])
        if len(policies):
            # Copies of a claim arrive next to it, so one cut off by a batch's end is not after its policy's last claim.
            last = np.searchsorted(policies, new[:, 0], "right") - 1
            after = (new[:, 1] > times[last]) | ((new[:, 1] == times[last]) & (new[:, 2] > ids[last]))
            new = new[(last < 0) | (policies[last] != new[:, 0]) | after]
        policy, at, claim = (np.concatenate([old, new[:, i]]) for i, old in enumerate((policies, times, ids)))
        fresh = np.arange(len(at)) >= len(times)
        order = np.lexsort((claim, at, policy))
        policy, at, claim, fresh = policy[order], at[order], claim[order], fresh[order]
        once = np.ones(len(at), bool)
        once[1:] = (policy[1:] != policy[:-1]) | (at[1:] != at[:-1]) | (claim[1:] != claim[:-1])
        policy, at, claim, fresh = policy[once], at[once], claim[once], fresh[once]

        newest = np.arange(count - 1, len(at))
        first = newest - count + 1
        due = newest[fresh[newest] & (policy[first] == policy[newest]) & (at[newest] - at[first] <= window)]
        last_alerts = dict(zip(alerted.tolist(), alerts.tolist(), strict=True))
        raised = []
        for own in np.split(due, np.flatnonzero(np.diff(policy[due])) + 1) if len(due) else []:
            owner, own_times = int(policy[own[0]]), at[own]
            place = int(np.searchsorted(own_times, last_alerts[owner] + pause)) if owner in last_alerts else 0
            while place < len(own):
                raised.append(own[place])
                last_alerts[owner] = int(own_times[place])
                place = max(place + 1, int(np.searchsorted(own_times, last_alerts[owner] + pause)))

        if len(at):
            now, keep = at.max(), max(1, count - 1)
            recent = at >= now - window
            recent[:-keep] &= policy[:-keep] != policy[keep:]
            last_alerts = {owner: time for owner, time in last_alerts.items() if time > now - pause}
            state.update((policy[recent].tolist(), at[recent].tolist(), claim[recent].tolist(), list(last_alerts), list(last_alerts.values())))
        raised = np.array(raised, np.int64)
        yield pd.DataFrame({"policy_id": policy[raised], "at": at[raised], "claim_id": claim[raised], "first": at[raised - count + 1]})

    return find


def run_policy_alerts(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    count: int = 5,
    window: dt.timedelta = dt.timedelta(days=30),
    pause: dt.timedelta = dt.timedelta(days=30),
) -> None:
    """Append an alert to ``output_dir`` when a policy has ``count`` claims loaded within ``window``.

    After an alert the policy raises none for ``pause``; its claims still count towards
    later ones.  Claims must arrive in loaded_at order, equal times in claim_id order, but may be
    cut into batches anywhere; within a batch their order doesn't matter.  Repeated deliveries
    count once, claims without a policy, number or load time not at all.  The alerts don't depend on batches or restarts.

    Policies are handled many at a time, since most have few claims.  The state is each policy's last
    ``count - 1`` claims no older than ``window`` and its last alert within ``pause``; older ones expire.  A
    policy's share of one batch is held by one task, at 24 bytes a claim before sorting; ``files_per_batch``
    of the source bounds it.
    """
    claims = stream.dropna(subset=["policy_id", "claim_id", "loaded_at"]).select("policy_id", "claim_id", F.unix_micros("loaded_at").alias("at"))
    found = claims.withColumn("part", F.pmod(F.hash("policy_id"), F.lit(_PARTS))).groupBy("part").applyInPandasWithState(
        _alerts(count, window // _MICROSECOND, pause // _MICROSECOND),
        "policy_id BIGINT, at BIGINT, claim_id BIGINT, first BIGINT",
        "policies ARRAY<BIGINT>, times ARRAY<BIGINT>, ids ARRAY<BIGINT>, alerted ARRAY<BIGINT>, alerts ARRAY<BIGINT>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    alerts = found.select("policy_id", F.timestamp_micros("at").alias("alert_at"), "claim_id", F.timestamp_micros("first").alias("since"))
    query = (
        alerts.writeStream.format("parquet")
        .queryName("policy_alerts")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(output_dir)
    )
    query.awaitTermination()


def read_policy_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every alert raised so far."""
    return spark.read.schema(ALERTS).parquet(output_dir)
