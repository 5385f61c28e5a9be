"""A stream of action files drops what comes after its window has closed."""

import json
import os
import time

from streamlens.plans.actions import late_minute_counts


def test_late_action_is_dropped_alike_on_every_run(spark, tmp_path):
    # Actions made up for the test. The last action of minute 0 comes two files after its window has closed.
    minutes = [[0, 0], [10], [20], [0, 20], [40], [40]]
    for i, file in enumerate(minutes):
        path = tmp_path / f"part-{i}"
        path.write_text("".join(json.dumps({"userId": "u", "opt": "1", "ts": 1735689600000 + 60_000 * m}) + "\n" for m in file))
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
    runs = [sorted((r.window_start.minute, r.n) for r in late_minute_counts(spark, str(tmp_path)).collect()) for _ in range(2)]
    assert runs == [[(0, 2), (10, 1), (20, 2)]] * 2
