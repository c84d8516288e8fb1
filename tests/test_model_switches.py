"""Model switches replayed at once against a replay request by request."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from puckframe.sources import registry

REGISTRY = "workspace string, model_name string, version string, status string, registered_at timestamp"


def test_switches_match_a_replay_one_by_one(spark):
    # Made-up registry and requests: ties in time, long rows of refusals, names in the wrong case.
    day = datetime(2024, 1, 1)
    models = [("lab", "start", "1", "READY", day), ("lab", "a", "1", "READY", day), ("lab", "a", "2", "FAILED", day), ("lab", "b", "1", "READY", day), ("lab", "b", "1", "READY", day)]
    draw = random.Random(3)
    asked = [("lab", "a", "2"), ("lab", "A", "1"), ("lab", "b", "1"), (None, "a", "1")]
    requests = []
    for i in range(300):
        good = draw.random() < 0.02
        requests.append((i, day + timedelta(minutes=i // 3), *(draw.choice([("lab", "a", "1"), ("lab", "start", "1")]) if good else draw.choice(asked))))
    expected, active = {}, ("start", "1")
    for i, _, workspace, name, version in requests:
        accepted = (workspace, name, version) in {("lab", "a", "1"), ("lab", "start", "1")}
        active = (name, version) if accepted else active
        expected[i] = (accepted, *active)
    draw.shuffle(requests)
    rows = spark.createDataFrame(requests, "request_id long, requested_at timestamp, workspace string, model_name string, version string")
    found = registry.replay_model_switches(rows, spark.createDataFrame(models, REGISTRY), start_model="start").collect()
    assert {r.request_id: (r.accepted, r.active_model_name, r.active_version) for r in found} == expected and len(found) == 300
