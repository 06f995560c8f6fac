"""Page importance against steps taken line by line and a dense solve."""

from collections import Counter

import numpy as np
import pytest
from line_frames import lines_df

from tideline.operators.graph import node_importance
from tideline.operators.sessions import page_steps
from tideline.operators.weblog import parse_access_log, timed
from tideline.plans import weblog_jobs


def _solved(rows):
    """``request -> (importance, steps in, steps out)`` from parsed rows, by solving the linear system."""
    clients = {}
    for r in rows:
        clients.setdefault(r.remote_addr, []).append((r.ts, r.line_id, r.request))
    steps = Counter()
    for lines in clients.values():
        lines.sort()
        for (t0, _, a), (t1, _, b) in zip(lines, lines[1:], strict=False):
            if a != b and (t1 - t0).total_seconds() <= 1800:
                steps[a, b] += 1
    pages = sorted({r.request for r in rows})
    at = {page: i for i, page in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    for (a, b), n in steps.items():
        moves[at[b], at[a]] = n
    into, out = moves.sum(1), moves.sum(0)
    moves = np.where(out > 0, 0.85 * moves / np.maximum(out, 1) + 0.15 / len(pages), 1 / len(pages))
    values, vectors = np.linalg.eig(moves) if len(pages) < 5 else (None, None)
    if values is None:  # the fixed point x = moves x with sum 1
        system = np.vstack((moves - np.eye(len(pages)), np.ones(len(pages))))
        share = np.linalg.lstsq(system, np.append(np.zeros(len(pages)), 1), rcond=None)[0]
    else:
        share = np.real(vectors[:, np.argmax(np.real(values))])
        share = share / share.sum()
    return {page: (share[i], into[i], out[i]) for page, i in at.items()}


def _check(found, rows):
    want = _solved(rows)
    assert len(found) == len(want) == len({r[0] for r in found})
    for page, importance, steps_in, steps_out in found:
        assert importance == pytest.approx(want[page][0], abs=1e-6) and (steps_in, steps_out) == want[page][1:]
    assert sum(r[1] for r in found) == pytest.approx(1, abs=1e-8)


def test_importance_on_small_log(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    _check([tuple(r) for r in weblog_jobs.page_importance(spark, path).collect()],
           timed(weblog_jobs.access_log_parse(spark, path)).collect())


def test_same_second_silence_and_dead_ends(spark):
    # made-up visits: several pages within a second, a long silence, a repeated page, a page without steps
    def line(ip, time, page):
        return f'{ip} - - [18/Sep/2013:{time} +0000] "GET {page} HTTP/1.1" 200 5 "-" "Mozilla/5.0 (X11)"'
    lines = [line("a", "06:00:00", "/x"), line("a", "06:00:00", "/y"), line("a", "06:00:00", "/x"), line("a", "06:10:00", "/z"),
             line("a", "06:40:01", "/x"), line("b", "06:00:00", "/y"), line("b", "06:00:09", "/y"), line("c", "09:00:00", "/alone")]
    log = parse_access_log(lines_df(spark, lines))
    _check([tuple(r) for r in node_importance(page_steps(log)).collect()], timed(log).collect())


def test_empty_log(spark):
    assert node_importance(page_steps(parse_access_log(lines_df(spark, []).where("line is not null")))).collect() == []
