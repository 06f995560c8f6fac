"""Related pages against plain Python over the sessions of both logs."""

from itertools import combinations

from tideline.operators.weblog import parse_access_log, timed
from tideline.plans import weblog_jobs
from tideline.sources import read_table


def test_related_pages_equal_plain_python(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    lines = read_table(spark, path, "weblog_lines").unionByName(read_table(spark, path, "client_lines"))
    clients = {}
    for r in timed(parse_access_log(lines)).select("remote_addr", "ts", "request").collect():
        clients.setdefault(r.remote_addr, []).append((r.ts, r.request.split("?")[0]))
    visits = []
    for rows in clients.values():
        last = None
        for ts, page in sorted(rows):
            if last is None or (ts - last).total_seconds() > 1800:
                visits.append(set())
            last = ts
            if not page.startswith(("/static/", "/images/")):
                visits[-1].add(page)
    single, both = {}, {}
    for visit in visits:
        for page in visit:
            single[page] = single.get(page, 0) + 1
        for pair in combinations(sorted(visit), 2):
            both[pair] = both.get(pair, 0) + 1
    near = {}
    for (a, b), n in both.items():
        share = n / (single[a] + single[b] - n)
        near.setdefault(a, []).append((-share, b, n))
        near.setdefault(b, []).append((-share, a, n))
    want = {(page, rank, other, n, -share) for page, others in near.items()
            for rank, (share, other, n) in enumerate(sorted(others)[:10], 1)}
    rows = weblog_jobs.related_pages(spark, path).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 50
