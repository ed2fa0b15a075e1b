"""User sessions over made-up event files that arrive one after the other."""

import datetime

from rowcraft.streaming import sessions

START = datetime.datetime(2024, 1, 1)


def at(hours, micros=0):
    return START + datetime.timedelta(hours=hours, microseconds=micros)


def test_sessions_close_after_the_gap_and_survive_restarts(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    files = [
        [(1, at(0)), (1, at(11)), (2, at(11, 1)), (None, at(12)), (3, None)],
        # A microsecond less than the gap goes on; the full gap opens a new session.
        [(1, at(23, -1)), (2, at(23, 1))],
        [(1, at(30)), (2, at(36)), (2, at(36))],
        [(4, at(42, -1))],
    ]
    for number, rows in enumerate(files):
        events = [(n, ts, user, "view") for n, (user, ts) in enumerate(rows)]
        (spark.createDataFrame(events, sessions.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing))
        stream = sessions.event_stream(spark, landing)
        sessions.start_user_sessions(stream, table, checkpoint).awaitTermination()
        closed = {tuple(r) for r in sessions.read_sessions(spark, table).collect()}
        expected = [set(), {(2, at(11, 1), at(11, 1), 1)}, {(2, at(23, 1), at(23, 1), 1)}, set()][:number + 1]
        assert closed == set().union(*expected)
    # One more event, exactly the gap after the end of the first user's session.
    spark.createDataFrame([(9, at(42), 5, "view")], sessions.EVENT_SCHEMA).write.mode("append").parquet(landing)
    sessions.start_user_sessions(sessions.event_stream(spark, landing), table, checkpoint).awaitTermination()
    rows = [tuple(r) for r in sessions.read_sessions(spark, table).collect()]
    assert sorted(rows) == [(1, at(0), at(30), 4), (2, at(11, 1), at(11, 1), 1), (2, at(23, 1), at(23, 1), 1)]
