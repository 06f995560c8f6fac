"""Sessions from a stream: equal to the batch result whatever the order and lateness of lines."""

import random

from line_frames import lines_df

from tideline.operators.sessions import visitor_sessions
from tideline.operators.weblog import parse_access_log
from tideline.streaming import streams
from tideline.streaming.streams import read_visitor_sessions, visitor_sessions_stream


def test_any_order_and_lateness_give_the_batch_result(spark, tmp_path):
    # made-up visits over three days; with an hour of lateness allowed, many lines come far too late
    rng = random.Random(3)
    lines = [f'10.0.0.{rng.randint(1, 6)} - - [{rng.randint(10, 12)}/May/2024:{rng.randint(0, 23):02d}:{rng.choice((0, 15, 30, 45)):02d}:00 +0000] '
             f'"GET /{rng.choice("abc")} HTTP/1.1" 200 5 "-" "Mozilla/5.0 (X11)"' for _ in range(300)]
    for wave in range(4):
        lines_df(spark, lines[wave::4]).coalesce(1).write.parquet(f"{tmp_path}/in/w{wave}")
        visitor_sessions_stream(spark, f"{tmp_path}/in/w*", f"{tmp_path}/out", f"{tmp_path}/state", lateness_seconds=3600).awaitTermination()
        so_far = [line for w in range(wave + 1) for line in lines[w::4]]
        want = {tuple(r) for r in visitor_sessions(parse_access_log(lines_df(spark, so_far))).collect()}
        rows = read_visitor_sessions(spark, f"{tmp_path}/out").collect()
        assert {tuple(r)[:-1] for r in rows} == want and len(rows) == len(want) > 20
        end = max(r.session_end for r in rows)
        assert all(r.is_open == ((end - r.session_end).total_seconds() <= 1800) for r in rows)


def test_closed_sessions_are_left_alone_unless_a_line_is_too_late(spark, tmp_path, monkeypatch):
    searched = []
    still_closed = streams._still_closed
    monkeypatch.setattr(streams, "_still_closed", lambda *args: searched.append(args[2]) or still_closed(*args))
    # made-up visits, one a day; the last one comes two days late
    for wave, day in enumerate((10, 11, 12, 10)):
        line = f'10.0.0.1 - - [{day}/May/2024:0{wave}:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "Mozilla/5.0 (X11)"'
        lines_df(spark, [line]).write.parquet(f"{tmp_path}/in/w{wave}")
        visitor_sessions_stream(spark, f"{tmp_path}/in/w*", f"{tmp_path}/out", f"{tmp_path}/state", lateness_seconds=3600).awaitTermination()
        assert searched == ["closed"] * (wave == 3)
    assert read_visitor_sessions(spark, f"{tmp_path}/out").count() == 4
