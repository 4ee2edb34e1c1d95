"""Made-up message logs for tests."""

from datetime import datetime, timedelta, timezone

from cupline.schemas import LOG_SCHEMA

EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)


def ts(ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def make_log(spark, rows, topic="t"):
    """A log DataFrame from (key, value[, ms[, partition]]) tuples; offsets follow row order."""
    out = []
    for i, r in enumerate(rows):
        key, value = r[0], r[1]
        ms = r[2] if len(r) > 2 else i * 1000
        part = r[3] if len(r) > 3 else 0
        out.append((key, value, topic, part, i, ts(ms)))
    return spark.createDataFrame(out, LOG_SCHEMA)
