"""A plain-Python model of the incremental ingest, written as a literal page loop.

It reads the input tables with pyarrow and applies the rules one event at a time, so it
shares no code with the Spark jobs it is compared with.
"""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

ID_RE = re.compile(r"[0-9]{1,18}")
TIME_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})")
UTC = dt.timezone.utc


def parse_instant(text):
    if text is None:
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=UTC)
    except ValueError:
        return None
    ms = int((frac or "")[:3].ljust(3, "0"))
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return base + dt.timedelta(milliseconds=ms)


def type_name(t):
    if t.endswith("Event"):
        t = t[:-5]
    return re.sub(r"([a-z])([A-Z])", r"\1_\2", t).upper()


def ascii_lower(s):
    return s.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def distinct_pages(data_dir):
    seen = {}
    for row in load(data_dir, "feed_pages"):
        seen.setdefault((row["poll_id"], row["page"]), row)
    return list(seen.values())


def events_of(page):
    out = []
    for pos, e in enumerate(page["events"] or []):
        raw_id = e["id"]
        ok_id = raw_id is not None and ID_RE.fullmatch(raw_id) is not None
        inst = parse_instant(e["created_at"])
        valid = ok_id and e["type"] is not None and inst is not None
        out.append(dict(pos=pos, raw=e, valid=valid, id=int(raw_id) if ok_id else None, instant=inst))
    return out


def stored_row(e, label):
    raw = e["raw"]
    inst = e["instant"]
    return (
        e["id"],
        (raw["repo"] or {}).get("name") if raw["repo"] else None,
        type_name(raw["type"]),
        inst,
        inst.date(),
        raw["actor"]["login"] if raw["actor"] else None,
        label,
    )


def label_of(name):
    return "meta" if name == "facebook" else name


def incremental_batch(data_dir, requests, start_cursor):
    """Rows kept per request: list of (org_rank, poll_id, page, pos, stored_row)."""
    pages = distinct_pages(data_dir)
    kept = []
    for rank, name in requests:
        polls = {}
        for p in pages:
            if ascii_lower(p["feed_org"]) == ascii_lower(name):
                polls.setdefault(p["poll_id"], []).append(p)
        cursor = start_cursor(rank, name)
        for poll_id in sorted(polls):
            first = None
            stopped = False
            for p in sorted(polls[poll_id], key=lambda r: r["page"]):
                if stopped:
                    break
                evs = [e for e in events_of(p) if e["valid"]]
                for e in evs:
                    if first is None:
                        first = e["id"]
                    kept.append((rank, poll_id, p["page"], e["pos"], stored_row(e, label_of(name))))
                if evs and cursor is not None and evs[-1]["id"] <= cursor:
                    stopped = True
            if first is not None:
                cursor = first
    return kept


def dedup(kept):
    best = {}
    for rank, poll, page, pos, row in kept:
        key = (poll, rank, -page, -pos)
        if row[0] not in best or key > best[row[0]][0]:
            best[row[0]] = (key, row)
    return {i: v[1] for i, v in best.items()}


def upsert(table_rows, batch):
    return [r for r in table_rows if r[0] not in batch] + list(batch.values())


def table_rows(data_dir):
    out = []
    for r in load(data_dir, "org_events"):
        out.append((r["id"], r["repository"], r["type"], r["createdAt"], r["date"], r["user"], r["org"]))
    return out


def saved_cursor_fn(data_dir, table):
    log = load(data_dir, "feed_cursors")
    saved = {}
    for r in log:
        if r["feed_org"] not in saved or r["poll_id"] > saved[r["feed_org"]][0]:
            saved[r["feed_org"]] = (r["poll_id"], r["latest_id"])
    highest = {}
    for r in table:
        highest[r[6]] = max(highest.get(r[6], r[0]), r[0])

    def start(rank, name):
        if name in saved:
            return saved[name][1]
        return highest.get(label_of(name))

    return start


def ingest_orgs(data_dir, requests=None):
    table = table_rows(data_dir)
    if requests is None:
        requests = [(r["org_rank"], r["feed_org"]) for r in load(data_dir, "feed_requests")]
    kept = incremental_batch(data_dir, requests, saved_cursor_fn(data_dir, table))
    return upsert(table, dedup(kept)), kept


def first_load(data_dir):
    requests = [(r["org_rank"], r["feed_org"]) for r in load(data_dir, "feed_requests")]
    kept = incremental_batch(data_dir, requests, lambda rank, name: None)
    return list(dedup(kept).values())
