"""Overload episodes whose readings arrive late, twice and in any order."""

import json
import os
import tempfile

from kestrel.streaming.episodes import compact_readings, overload_episodes

BASE = 1772409600  # 2026-03-02 00:00:00 UTC
DAY = 86_400


def test_late_lines_join_and_split_episodes(spark):
    folder, work = tempfile.mkdtemp(prefix="kestrel-lines-"), tempfile.mkdtemp(prefix="kestrel-work-")
    os.mkdir(catalog := os.path.join(folder, "catalog"))
    with open(os.path.join(catalog, "types.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in [{"device_type": "hum", "rated_signal": 100.0}, {"device_type": "lux"}]))
    os.mkdir(lines := os.path.join(folder, "lines"))

    def arrive(name, readings):
        # Sensor lines made up for the test, some of them malformed.
        with open(os.path.join(lines, name), "w") as f:
            f.write("\n".join(f"d1 {kind} {signal} {BASE + at}" for at, signal, kind in readings) + "\nbroken line\n\n")

    def found():
        rows = overload_episodes(spark, lines, catalog, work=work, files_per_batch=1).collect()
        at = lambda ts: None if ts is None else int(ts.timestamp()) - BASE
        return sorted((at(r["started_at"]), at(r["ended_at"]), at(r["cleared_at"]), r["readings"], r["peak_signal"]) for r in rows)

    arrive("a", [(DAY - 1, 120, "hum"), (DAY + 5, 130, "hum"), (DAY + 9, 100, "hum"), (3, 500, "lux"), (5, 500, "vex"), (BASE * 999, 900, "hum")])
    assert found() == [(DAY - 1, DAY + 5, DAY + 9, 2, 130.0)]  # one episode over midnight
    arrive("b", [(DAY + 2, 90, "hum"), (DAY - 1, 120, "hum"), (DAY + 20, 101, "hum")])
    split = [(DAY - 1, DAY - 1, DAY + 2, 1, 120.0), (DAY + 5, DAY + 5, DAY + 9, 1, 130.0), (DAY + 20, DAY + 20, None, 1, 101.0)]
    assert found() == split
    compact_readings(spark, work)
    arrive("c", [(DAY + 2, 140, "hum")])  # a stronger reading of the same second
    assert found() == [(DAY - 1, DAY + 5, DAY + 9, 3, 140.0), split[2]]
