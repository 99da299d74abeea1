"""Plain-Python models of the queries, row by row, used to check the Spark plans."""
import duckdb, json, re, math, collections, datetime as dt
from decimal import Decimal

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
DEC = re.compile(r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$")

def load(folder, name):
    con = duckdb.connect()
    return con.execute(f"select topic, partition, \"offset\", epoch_ms(timestamp) as ts, key, value from '{folder}/{name}.parquet'").fetchall()

def dedup(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1], r[2]), r)
    return list(seen.values())

def iso_ms(s):
    m = ISO.match(s)
    if not m: return None
    base = s[:19]
    frac = m.group(1) or ""
    zone = m.group(2)
    try:
        d = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        off = dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        d = d - sign * off
    ms = int((d - dt.datetime(1970,1,1)).total_seconds()) * 1000
    if frac: ms += int((frac[1:] + "000")[:3])
    return ms

def strict_event(v):
    if v is None: return None
    try: s = v.decode("utf-8")
    except UnicodeDecodeError: return None
    try:
        pairs = json.loads(s, object_pairs_hook=lambda kv: ("OBJ", kv), parse_float=lambda x: ("NUM", x), parse_int=lambda x: ("NUM", x), parse_constant=lambda x: (_ for _ in ()).throw(ValueError()))
    except Exception: return None
    if not (isinstance(pairs, tuple) and pairs[0] == "OBJ"): return None
    kv = pairs[1]
    if any(k not in ("id", "timestamp", "value") for k, _ in kv): return None
    d = dict(kv)
    if "id" not in d or d["id"] is None: return None
    i = d["id"]
    if isinstance(i, str): pass
    elif isinstance(i, bool): i = "true" if i else "false"
    elif isinstance(i, tuple) and i[0] == "NUM": i = i[1]
    else: return None
    t = d.get("timestamp")
    if t is None: return None
    if isinstance(t, str):
        ms = iso_ms(t)
        if ms is None: return None
    elif isinstance(t, tuple) and t[0] == "NUM":
        txt = t[1]
        if not re.match(r"^-?\d+(\.\d{1,9})?$", txt): return None
        ms = math.floor(Decimal(txt) * 1000)
        # Only instants a timestamp column can hold (years 1 to 9999).
        if not -62_135_596_800_000 <= ms <= 253_402_300_799_999: return None
    else: return None
    val = d.get("value", None)
    if val is None: x = 0.0
    elif isinstance(val, tuple) and val[0] == "NUM": x = float(val[1])
    elif isinstance(val, str) and DEC.match(val): x = float(val)
    else: return None
    return (i, ms, x)

def valid_events(folder):
    out = []
    for tp, p, o, ts, k, v in dedup(load(folder, "event_topic")):
        e = strict_event(v)
        if e: out.append(dict(partition=p, offset=o, arrival=ts, id=e[0], t=e[1], value=e[2]))
    return out


def with_high_before(evs):
    """Sort by arrival order and attach the largest earlier event time to each event."""
    order = sorted(evs, key=lambda e: (e["arrival"], e["partition"], e["offset"]))
    high = None
    for e in order:
        e["mb"] = high
        high = e["t"] if high is None else max(high, e["t"])
    return order, high


def sessions(evs, key, gap):
    """Gap sessions per key: {(key, start): (end, value sum, count)}."""
    by = collections.defaultdict(list)
    for e in evs:
        by[e[key]].append(e)
    out = {}
    for k, es in by.items():
        es.sort(key=lambda e: e["t"])
        cur = None
        for e in es:
            if cur and e["t"] - cur[1] <= gap:
                cur[1] = e["t"]
                cur[2] += e["value"]
                cur[3] += 1
            else:
                if cur:
                    out[(k, cur[0])] = (cur[1] + gap, cur[2], cur[3])
                cur = [e["t"], e["t"], e["value"], 1]
        out[(k, cur[0])] = (cur[1] + gap, cur[2], cur[3])
    return out


def strict_result(v):
    """(key, value, start_ms, end_ms, type) of a complete window result, else None."""
    if v is None:
        return None
    try:
        s = v.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        pairs = json.loads(s, object_pairs_hook=lambda kv: ("OBJ", kv), parse_float=lambda x: ("NUM", x), parse_int=lambda x: ("NUM", x), parse_constant=lambda x: (_ for _ in ()).throw(ValueError()))
    except Exception:
        return None
    if not (isinstance(pairs, tuple) and pairs[0] == "OBJ"):
        return None
    keys = [k for k, _ in pairs[1]]
    need = ["key", "value", "windowStart", "windowEnd", "windowType"]
    if any(keys.count(k) != 1 for k in need):
        return None
    d = dict(pairs[1])

    def bound(x):
        if isinstance(x, str):
            return iso_ms(x)
        if isinstance(x, tuple) and x[0] == "NUM" and re.match(r"^-?\d+(\.\d{1,9})?$", x[1]):
            ms = math.floor(Decimal(x[1]) * 1000)
            # Only instants a timestamp column can hold (years 1 to 9999).
            return ms if -62_135_596_800_000 <= ms <= 253_402_300_799_999 else None
        return None

    if not isinstance(d["key"], str) or not isinstance(d["windowType"], str):
        return None
    if not (isinstance(d["value"], tuple) and d["value"][0] == "NUM"):
        return None
    a, b = bound(d["windowStart"]), bound(d["windowEnd"])
    if a is None or b is None:
        return None
    return (d["key"], float(d["value"][1]), a, b, d["windowType"])
