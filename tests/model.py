"""A plain-Python model of the jobs, used as the brute-force check in tests.

It reads the Parquet tables with pyarrow, parses bodies with the json
module and follows the job descriptions record by record, with no Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from fractions import Fraction
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

MAIN, SECOND = "bike-share-json", "bike-share-gbfs"
DATA_FEEDS = ["system_information", "station_information", "station_status", "system_pricing_plans", "system_regions"]
INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
UTC = dt.timezone.utc
MISSING = object()


class CastError(ValueError):
    pass


def load(folder, name):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                r[k] = v.replace(tzinfo=UTC)
    return rows


def parse(body):
    try:
        return True, json.loads(body)
    except (ValueError, TypeError):
        return False, None


def text(v):
    """Field text as the jobs read it: strings as is, other values as JSON."""
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def to_int(v, name="value"):
    t = text(v)
    if t is None or t.strip() == "":
        return None
    if not INT_RE.match(t):
        raise CastError(f"{name}: {t!r}")
    return int(t)


def to_dec(v, places, name="value"):
    t = text(v)
    if t is None or t.strip() == "":
        return None
    try:
        d = Decimal(t.strip())
    except Exception as e:
        raise CastError(f"{name}: {t!r}") from e
    return d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


TRUE = {"true", "t", "yes", "y", "on", "1"}
FALSE = {"false", "f", "no", "n", "off", "0"}


def to_bool(v, name="value"):
    t = text(v)
    if t is None or t.strip() == "":
        return None
    w = t.strip().lower()
    if w in TRUE:
        return True
    if w in FALSE:
        return False
    raise CastError(f"{name}: {t!r}")


def get(d, key):
    return d.get(key, MISSING) if isinstance(d, dict) else MISSING


def epoch(ts):
    return ts.timestamp()


class Model:
    def __init__(self, folder):
        self.folder = folder
        self.fetches = load(folder, "feed_fetches")
        for f in self.fetches:
            f["ok"], f["doc"] = parse(f["body"])

    # ------------------------------------------------------------ records
    def docs(self, feeds=None, sources=None):
        for f in self.fetches:
            if not f["ok"]:
                continue
            if feeds is not None and f["feed_name"] not in feeds:
                continue
            if sources is not None and f["source_name"] not in sources:
                continue
            yield f

    def entity(self, feed, key, sources=(MAIN,)):
        for f in self.docs([feed], sources):
            data = get(f["doc"], "data")
            items = get(data, key)
            if isinstance(items, list):
                for pos, rec in enumerate(items):
                    yield f, pos, rec

    @staticmethod
    def newest(rows, key, order):
        best = {}
        for r in rows:
            k = key(r)
            if k not in best or order(r) > order(best[k]):
                best[k] = r
        return best

    def readings(self):
        rows = []
        for f, pos, rec in self.entity("station_status", "stations"):
            sid = text(get(rec, "station_id"))
            lr = to_int(get(rec, "last_reported"), "last_reported")
            rows.append({"station_id": sid, "last_reported": lr, "order": (f["fetched_at"], f["fetch_id"], pos),
                         "rec": rec, "load_batch_id": f["load_batch_id"]})
        kept = self.newest(rows, lambda r: (r["station_id"], r["last_reported"]), lambda r: r["order"])
        out = []
        for r in kept.values():
            rec = r["rec"]
            x = dict(r)
            for fld in ["num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled",
                        "is_installed", "is_renting", "is_returning"]:
                x[fld] = to_int(get(rec, fld), fld)
            types = get(rec, "num_bikes_available_types")
            for k in ["ebikecount", "mechanical_count", "ebike"]:
                x["type_" + k] = to_int(get(types, k), k)
            out.append(x)
        return out

    def station_information(self, before=None):
        rows = []
        for f, pos, rec in self.entity("station_information", "stations"):
            if before is not None and f["fetched_at"] >= before:
                continue
            rows.append((text(get(rec, "station_id")), (f["fetched_at"], f["fetch_id"], pos), rec))
        kept = self.newest(rows, lambda r: r[0], lambda r: r[1])
        return {sid: self.type_information(rec) for sid, (_, _, rec) in kept.items()}

    @staticmethod
    def type_information(rec):
        def arr(v):
            return [text(x) for x in v] if isinstance(v, list) else []
        uris = get(rec, "rental_uris")
        return {
            "station_id": text(get(rec, "station_id")), "name": text(get(rec, "name")),
            "physical_configuration": text(get(rec, "physical_configuration")),
            "lat": to_dec(get(rec, "lat"), 8, "lat"), "lon": to_dec(get(rec, "lon"), 8, "lon"),
            "address": text(get(rec, "address")), "capacity": to_int(get(rec, "capacity"), "capacity"),
            "is_charging_station": to_bool(get(rec, "is_charging_station")),
            "rental_methods": arr(get(rec, "rental_methods")), "groups": arr(get(rec, "groups")),
            "obcn": text(get(rec, "obcn")), "short_name": text(get(rec, "short_name")),
            "nearby_distance": to_dec(get(rec, "nearby_distance"), 4, "nearby_distance"),
            "ride_code_support": to_bool(get(rec, "_ride_code_support")),
            "rental_uris": None if uris is MISSING else uris,
        }

    def readings_with_capacity(self):
        cap = {k: v["capacity"] for k, v in self.station_information().items()}
        out = []
        for r in self.readings():
            if r["station_id"] in cap:
                x = dict(r)
                x["capacity"] = cap[r["station_id"]]
                out.append(x)
        return out

    def batch_systems(self):
        rows = [(f["load_batch_id"], (f["fetched_at"], f["fetch_id"]), text(get(get(f["doc"], "data"), "system_id")))
                for f in self.docs(["system_information"], [MAIN])]
        kept = self.newest(rows, lambda r: r[0], lambda r: r[1])
        return {k: v[2] for k, v in kept.items()}

    # ------------------------------------------------------------ jobs
    def station_empty_full_counts(self):
        known = set(self.station_information())
        out = defaultdict(lambda: [0, 0, 0])
        for r in self.readings():
            if r["station_id"] not in known:
                continue
            c = out[r["station_id"]]
            b, d = r["num_bikes_available"], r["num_docks_available"]
            c[0] += 1
            c[1] += b == 0
            c[2] += b is not None and b > 0 and d == 0
        return {k: {"station_id": k, "snapshots": v[0], "empty": v[1], "full": v[2]} for k, v in out.items()}

    @staticmethod
    def rate(num, den):
        if den in (0, None) or num is None:
            return None
        return (Decimal(num) / Decimal(den)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)

    @staticmethod
    def low(x, c):
        return c not in (None, 0) and x is not None and Fraction(x, c) < Fraction(1, 5)

    def action(self, b, d, c):
        if b == 0:
            return "CRITICAL_EMPTY"
        if d == 0:
            return "CRITICAL_FULL"
        if self.low(b, c):
            return "ADD_BIKES"
        if self.low(d, c):
            return "REMOVE_BIKES"
        return "OK"

    def availability_measures(self):
        out = {}
        for r in self.readings_with_capacity():
            b, d, c = r["num_bikes_available"], r["num_docks_available"], r["capacity"]
            out[(r["station_id"], r["last_reported"])] = {
                "station_id": r["station_id"], "last_reported": r["last_reported"], "capacity": c,
                "num_bikes_available": b, "num_docks_available": d, "availability_rate": self.rate(b, c),
                "utilization_pct": self.rate(None if d is None or c is None else c - d, c),
                "ebikes_available": r["type_ebikecount"] or 0,
                "mechanical_bikes_available": r["type_mechanical_count"] or 0}
        return out

    def rebalancing_classification(self):
        out = {}
        for r in self.readings_with_capacity():
            b, d, c = r["num_bikes_available"], r["num_docks_available"], r["capacity"]
            out[(r["station_id"], r["last_reported"])] = {
                "station_id": r["station_id"], "last_reported": r["last_reported"],
                "rebalancing_needed": self.low(b, c) or self.low(d, c), "rebalance_action": self.action(b, d, c)}
        return out

    def inconsistent_readings(self):
        out = {}
        for r in self.readings_with_capacity():
            if r["capacity"] is None:
                continue
            total = sum(r[f] or 0 for f in ["num_bikes_available", "num_bikes_disabled", "num_docks_available",
                                            "num_docks_disabled"])
            if total > r["capacity"]:
                out[(r["station_id"], r["last_reported"])] = {
                    "station_id": r["station_id"], "last_reported": r["last_reported"], "capacity": r["capacity"],
                    "total": total, "excess": total - r["capacity"]}
        return out

    @staticmethod
    def hour(sec):
        return (sec // 3600) % 24

    @staticmethod
    def day(sec):
        return dt.date(1970, 1, 1) + dt.timedelta(days=sec // 86400)

    @staticmethod
    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    def station_hourly_profile(self):
        groups = defaultdict(list)
        for r in self.readings_with_capacity():
            groups[(r["station_id"], self.hour(r["last_reported"]))].append(r)
        out = {}
        for (sid, h), rs in groups.items():
            rates = [r["num_bikes_available"] / r["capacity"] if r["capacity"] and r["num_bikes_available"] is not None
                     else None for r in rs]
            out[(sid, h)] = {"station_id": sid, "hour": h, "readings": len(rs), "avg_availability": self.mean(rates),
                             "empty_share": sum(r["num_bikes_available"] == 0 for r in rs) / len(rs)}
        return out

    def peak_offpeak_availability(self):
        groups = defaultdict(list)
        for r in self.readings_with_capacity():
            groups[r["station_id"]].append(r)
        out = {}
        for sid, rs in groups.items():
            def rate(r):
                return r["num_bikes_available"] / r["capacity"] if r["capacity"] and r["num_bikes_available"] is not None else None
            peak = [r for r in rs if self.hour(r["last_reported"]) in (7, 8, 9, 16, 17, 18, 19)]
            off = [r for r in rs if r not in peak]
            out[sid] = {"station_id": sid, "peak_readings": len(peak), "offpeak_readings": len(off),
                        "peak_avg_rate": self.mean([rate(r) for r in peak]),
                        "offpeak_avg_rate": self.mean([rate(r) for r in off])}
        return out

    def system_daily_availability(self):
        systems = self.batch_systems()
        groups = defaultdict(list)
        for r in self.readings():
            groups[(systems.get(r["load_batch_id"]), self.day(r["last_reported"]))].append(r)
        out = {}
        for (sys_id, d), rs in groups.items():
            b = [r["num_bikes_available"] for r in rs]
            out[(sys_id, d)] = {
                "system_id": sys_id, "day": d, "stations": len({r["station_id"] for r in rs}), "readings": len(rs),
                "empty_readings": sum(x == 0 for x in b),
                "full_readings": sum(r["num_bikes_available"] is not None and r["num_bikes_available"] > 0
                                     and r["num_docks_available"] == 0 for r in rs),
                "avg_bikes": self.mean(b)}
        return out

    def ebike_share_by_system(self):
        systems = self.batch_systems()
        groups = defaultdict(lambda: [0, 0])
        for r in self.readings():
            g = groups[(systems.get(r["load_batch_id"]), self.day(r["last_reported"]))]
            g[0] += r["num_bikes_available"] or 0
            e = r["type_ebikecount"] if r["type_ebikecount"] is not None else r["type_ebike"]
            g[1] += e or 0
        return {k: {"system_id": k[0], "day": k[1], "bikes": v[0], "ebikes": v[1],
                    "ebike_share": v[1] / v[0] if v[0] else None} for k, v in groups.items()}

    def stale_station_reports(self):
        out = {}
        for f, pos, rec in self.entity("station_status", "stations"):
            sid = text(get(rec, "station_id"))
            lr = to_int(get(rec, "last_reported"))
            o = out.setdefault(sid, {"station_id": sid, "records": 0, "stale_records": 0, "max_lag_seconds": None})
            o["records"] += 1
            if lr is not None:
                lag = math.floor(epoch(f["fetched_at"])) - lr
                o["stale_records"] += lag > 3600
                o["max_lag_seconds"] = lag if o["max_lag_seconds"] is None else max(o["max_lag_seconds"], lag)
        return out

    def new_readings_after_high_water(self):
        cut = int(dt.datetime(2026, 3, 20, tzinfo=UTC).timestamp())
        rs = self.readings()
        stored = [r["last_reported"] for r in rs if r["last_reported"] is not None and r["last_reported"] < cut]
        mark = max(stored) if stored else -2208988800
        return {(r["station_id"], r["last_reported"]): {"station_id": r["station_id"], "last_reported": r["last_reported"]}
                for r in rs if r["last_reported"] is not None and r["last_reported"] > mark}

    def ordered_by_station(self, rows):
        groups = defaultdict(list)
        for r in rows:
            groups[r["station_id"]].append(r)
        for rs in groups.values():
            rs.sort(key=lambda r: r["last_reported"])
        return groups

    def station_outage_intervals(self):
        out = {}
        for sid, rs in self.ordered_by_station(self.readings()).items():
            i = 0
            while i < len(rs):
                if rs[i]["is_renting"] == 0:
                    j = i
                    while j + 1 < len(rs) and rs[j + 1]["is_renting"] == 0:
                        j += 1
                    start = rs[i]["last_reported"]
                    end = rs[j + 1]["last_reported"] if j + 1 < len(rs) else None
                    out[(sid, start)] = {"station_id": sid, "outage_start": start, "outage_end": end, "readings": j - i + 1}
                    i = j + 1
                else:
                    i += 1
        return out

    def longest_empty_streak(self):
        out = {}
        for sid, rs in self.ordered_by_station(self.readings()).items():
            best = None
            i = 0
            while i < len(rs):
                if rs[i]["num_bikes_available"] == 0:
                    j = i
                    while j + 1 < len(rs) and rs[j + 1]["num_bikes_available"] == 0:
                        j += 1
                    cand = (j - i + 1, -rs[i]["last_reported"], rs[j]["last_reported"] - rs[i]["last_reported"])
                    if best is None or cand[:2] > best[:2]:
                        best = cand
                    i = j + 1
                else:
                    i += 1
            if best:
                out[sid] = {"station_id": sid, "streak_readings": best[0], "streak_start": -best[1], "streak_seconds": best[2]}
        return out

    def bike_flow_by_day(self):
        out = {}
        rows = [r for r in self.readings() if r["num_bikes_available"] is not None]
        for sid, rs in self.ordered_by_station(rows).items():
            for a, b in zip(rs, rs[1:]):
                delta = b["num_bikes_available"] - a["num_bikes_available"]
                k = (sid, self.day(b["last_reported"]))
                o = out.setdefault(k, {"station_id": sid, "day": k[1], "arrivals": 0, "departures": 0, "changes": 0})
                o["arrivals"] += max(delta, 0)
                o["departures"] += max(-delta, 0)
                o["changes"] += 1
        return out

    def station_history(self):
        rows = []
        for f, pos, rec in self.entity("station_information", "stations"):
            t = self.type_information(rec)
            rows.append(((f["fetched_at"], f["fetch_id"], pos), f["fetched_at"], t))
        groups = defaultdict(list)
        for r in rows:
            groups[r[2]["station_id"]].append(r)
        out = {}
        for sid, rs in groups.items():
            rs.sort(key=lambda r: r[0])
            versions = []
            for _, ts, t in rs:
                state = (t["capacity"], t["physical_configuration"])
                if not versions or versions[-1]["state"] != state:
                    versions.append({"valid_from": ts, "state": state, "station_name": t["name"]})
            for i, v in enumerate(versions):
                last = i == len(versions) - 1
                out[(sid, v["valid_from"])] = {
                    "station_id": sid, "valid_from": v["valid_from"],
                    "valid_to": None if last else versions[i + 1]["valid_from"], "is_current": last,
                    "capacity": v["state"][0], "physical_configuration": v["state"][1], "station_name": v["station_name"]}
        return out

    def plan_price_history(self):
        rows = []
        for f, pos, rec in self.entity("system_pricing_plans", "plans"):
            rows.append(((f["fetched_at"], f["fetch_id"], pos), f["fetched_at"], text(get(rec, "plan_id")),
                         to_dec(get(rec, "price"), 2)))
        groups = defaultdict(list)
        for r in rows:
            groups[r[2]].append(r)
        out = {}
        for pid, rs in groups.items():
            rs.sort(key=lambda r: r[0])
            versions = []
            for _, ts, _, price in rs:
                if not versions or versions[-1][1] != price:
                    versions.append((ts, price))
            for i, (ts, price) in enumerate(versions):
                last = i == len(versions) - 1
                out[(pid, ts)] = {"plan_id": pid, "valid_from": ts, "price": price, "is_current": last,
                                  "valid_to": None if last else versions[i + 1][0]}
        return out



    # ------------------------------------------------------------ silver and gold
    def silver_station_status(self):
        rows = []
        for f, pos, rec in self.entity("station_status", "stations"):
            rows.append((text(get(rec, "station_id")), (f["fetched_at"], f["fetch_id"], pos), rec))
        kept = self.newest(rows, lambda r: r[0], lambda r: r[1])
        out = {}
        for sid, (_, _, rec) in kept.items():
            o = {"station_id": sid, "status": text(get(rec, "status"))}
            for fld in ["num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled",
                        "last_reported", "is_installed", "is_renting", "is_returning"]:
                o[fld] = to_int(get(rec, fld), fld)
            for fld in ["traffic", "num_bikes_available_types"]:
                v = get(rec, fld)
                o[fld] = MISSING if v is MISSING else v
            out[sid] = o
        return out

    def silver_system_information(self):
        rows = [(text(get(get(f["doc"], "data"), "system_id")), (f["fetched_at"], f["fetch_id"]), get(f["doc"], "data"))
                for f in self.docs(["system_information"], [MAIN])]
        kept = self.newest(rows, lambda r: r[0], lambda r: r[1])
        out = {}
        for sid, (_, _, d) in kept.items():
            o = {k: text(get(d, k)) for k in ["system_id", "timezone", "build_version", "build_label", "build_hash",
                                              "build_number", "mobile_head_version",
                                              "mobile_minimum_supported_version", "language", "name"]}
            vc = get(d, "vehicle_count")
            o["vehicle_count"] = vc if vc is not MISSING else get(d, "_vehicle_count")
            sc = get(d, "station_count")
            o["station_count"] = to_int(sc if sc not in (MISSING, None) else get(d, "_station_count"))
            out[sid] = o
        return out

    TAX_TRUE = {"true", "t", "yes", "on", "1"}
    TAX_FALSE = {"false", "f", "no", "off", "0"}

    def silver_pricing_plans(self):
        rows = [(text(get(rec, "plan_id")), (f["fetched_at"], f["fetch_id"], pos), rec)
                for f, pos, rec in self.entity("system_pricing_plans", "plans")]
        kept = self.newest(rows, lambda r: r[0], lambda r: r[1])
        out = {}
        for pid, (_, _, rec) in kept.items():
            t = text(get(rec, "is_taxable"))
            if t is None or t.strip() == "":
                tax = None
            elif t.strip().lower() in self.TAX_TRUE:
                tax = 1
            elif t.strip().lower() in self.TAX_FALSE:
                tax = 0
            else:
                raise CastError(t)
            out[pid] = {"plan_id": pid, "name": text(get(rec, "name")), "currency": text(get(rec, "currency")),
                        "price": to_dec(get(rec, "price"), 2), "description": text(get(rec, "description")),
                        "is_taxable": tax}
        return out

    def silver_system_regions(self):
        docs = list(self.docs(["system_regions"], [MAIN]))
        f = max(docs, key=lambda f: (f["fetched_at"], f["fetch_id"]))
        return {"last_updated": to_int(get(f["doc"], "last_updated")), "ttl": to_int(get(f["doc"], "ttl")),
                "data": get(f["doc"], "data")}

    @staticmethod
    def sentence(t):
        return t[:1].upper() + t[1:].lower()

    def dim_geography(self):
        out = {}
        for sid, s in self.station_information().items():
            if not s["groups"]:
                continue
            regions, hoods = [], []
            for tag in s["groups"]:
                t = tag.strip(" ")
                low = t.lower()
                if low in ("south", "east", "west", "north"):
                    regions.append(self.sentence(t))
                elif low not in ("e-charging", "valet stations", "e-bike"):
                    hoods.append(self.sentence(t))
            out[sid] = {"station_id": sid, "region": max(regions) if regions else None,
                        "neighborhood": max(hoods) if hoods else None}
        return out

    def dim_time_rows(self, seconds):
        out = {}
        for s in seconds:
            h = self.hour(s)
            dow = (s // 86400 + 3) % 7 + 1
            ts = dt.datetime.fromtimestamp(s, UTC)
            out[ts] = {"snapshot_timestamp": ts, "snapshot_date": self.day(s), "hour_of_day": h, "day_of_week": dow,
                       "day_name": ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"][dow - 1],
                       "is_weekend": dow in (6, 7), "is_morning_peak": h in (7, 8, 9),
                       "is_evening_peak": 16 <= h <= 19, "is_peak_hour": h in (7, 8, 9) or 16 <= h <= 19}
        return out

    def dim_time(self):
        return self.dim_time_rows({s["last_reported"] for s in self.silver_station_status().values()})

    def time_keys_incremental(self):
        cut = int(dt.datetime(2026, 3, 16, tzinfo=UTC).timestamp())
        seconds = {r["last_reported"] for r in self.readings()}
        return self.dim_time_rows({s for s in seconds if s >= cut})

    def fact_station_availability(self):
        info = self.station_information()
        geo = self.dim_geography()
        out = {}
        for sid, s in self.silver_station_status().items():
            if sid not in info:
                continue
            c = info[sid]["capacity"]
            b, d = s["num_bikes_available"], s["num_docks_available"]
            types = s["num_bikes_available_types"]
            g = geo.get(sid, {})
            ts = dt.datetime.fromtimestamp(s["last_reported"], UTC)
            out[(sid, ts)] = {
                "station_id": sid, "snapshot_timestamp": ts, "num_bikes_available": b,
                "num_bikes_disabled": s["num_bikes_disabled"], "num_docks_available": d,
                "num_docks_disabled": s["num_docks_disabled"],
                "ebikes_available": to_int(get(types, "ebikecount")) or 0,
                "mechanical_bikes_available": to_int(get(types, "mechanical_count")) or 0,
                "status": s["status"], "is_installed": s["is_installed"] == 1, "is_renting": s["is_renting"] == 1,
                "is_returning": s["is_returning"] == 1, "capacity": c, "availability_rate": self.rate(b, c),
                "utilization_pct": self.rate(None if d is None or c is None else c - d, c),
                "rebalancing_needed": self.low(b, c) or self.low(d, c), "rebalance_action": self.action(b, d, c),
                "region": g.get("region"), "neighborhood": g.get("neighborhood")}
        return out

    def dim_station_two_runs(self):
        r1 = dt.datetime(2026, 3, 16, tzinfo=UTC)
        r2 = dt.datetime(2026, 3, 31, tzinfo=UTC)
        first, second = self.station_information(before=r1), self.station_information()
        out = {}
        current = {}
        for sid, s in first.items():
            current[sid] = {"station_id": sid, "valid_from": r1, "valid_to": None, "is_current": True,
                            "station_name": s["name"], "capacity": s["capacity"],
                            "physical_configuration": s["physical_configuration"]}
        for sid, s in second.items():
            cur = current.get(sid)
            if cur is None or (cur["capacity"], cur["physical_configuration"]) != (s["capacity"], s["physical_configuration"]):
                if cur is not None:
                    closed = dict(cur, valid_to=r2, is_current=False)
                    out[(sid, r1)] = closed
                current[sid] = {"station_id": sid, "valid_from": r2, "valid_to": None, "is_current": True,
                                "station_name": s["name"], "capacity": s["capacity"],
                                "physical_configuration": s["physical_configuration"]}
        for sid, v in current.items():
            out[(sid, v["valid_from"])] = v
        return out

    def upsert_two_runs(self):
        r1 = dt.datetime(2026, 3, 16, tzinfo=UTC)
        r2 = dt.datetime(2026, 3, 31, tzinfo=UTC)
        first, second = self.station_information(before=r1), self.station_information()
        out = {}
        for sid, s in first.items():
            out[sid] = dict(s, created_at=r1, updated_at=r1)
        for sid, s in second.items():
            out[sid] = dict(s, created_at=out[sid]["created_at"] if sid in out else r2, updated_at=r2)
        return out

    # ------------------------------------------------------------ documents
    def extract_feed_records(self):
        out = {}
        for f in self.docs(DATA_FEEDS):
            data = get(f["doc"], "data")
            present = next((k for k in ("stations", "plans", "regions") if isinstance(data, dict) and k in data), None)
            if present is not None:
                items = data[present]
                recs = list(enumerate(items)) if isinstance(items, list) else []
            elif data is not MISSING:
                recs = [(0, data)]
            else:
                recs = []
            for pos, rec in recs:
                out[(f["fetch_id"], pos)] = {"fetch_id": f["fetch_id"], "feed_name": f["feed_name"], "position": pos,
                                             "record": rec}
        return out

    def discover_feeds(self):
        out = {}
        for f in self.docs(["gbfs"]):
            feeds = get(get(get(f["doc"], "data"), "en"), "feeds")
            if isinstance(feeds, list):
                for pos, e in enumerate(feeds):
                    out[(f["fetch_id"], pos)] = {"fetch_id": f["fetch_id"], "position": pos,
                                                 "source_name": f["source_name"], "feed_name": text(get(e, "name")),
                                                 "feed_url": text(get(e, "url"))}
        return out

    def catalog(self):
        shown = defaultdict(list)
        for f in self.docs(["resource_show"], ["open-data-catalog"]):
            res = get(f["doc"], "result")
            shown[(f["load_batch_id"], text(get(res, "id")))].append((text(get(res, "name")), text(get(res, "url"))))
        out = set()
        for f in self.docs(["package_show"], ["open-data-catalog"]):
            for r in get(get(f["doc"], "result"), "resources") or []:
                ds = get(r, "datastore_active")
                name = text(get(r, "name"))
                if ds not in (MISSING, None, False) or name not in (MAIN, SECOND):
                    continue
                rid = text(get(r, "id"))
                for sname, url in shown.get((f["load_batch_id"], rid), []):
                    out.add((f["load_batch_id"], rid, name, sname, url))
        return out

    def select_catalog_resources(self):
        return {(b, rid): {"load_batch_id": b, "resource_id": rid, "resource_name": sn, "resource_url": url}
                for b, rid, _, sn, url in self.catalog()}

    def extract_run_feed_list(self):
        out = {}
        res = {(b, name, url) for b, _, name, _, url in self.catalog()}
        for f in self.docs(["gbfs"]):
            if (f["load_batch_id"], f["source_name"], f["api_url"]) not in res:
                continue
            feeds = get(get(get(f["doc"], "data"), "en"), "feeds")
            for e in feeds if isinstance(feeds, list) else []:
                k = (f["load_batch_id"], f["source_name"], text(get(e, "name")))
                out[k] = {"load_batch_id": k[0], "source_name": k[1], "feed_name": k[2], "feed_url": text(get(e, "url"))}
        return out

    @staticmethod
    def jtype(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) else "object"

    def profile_payloads(self):
        out = {}
        for f in self.docs():
            d = f["doc"]
            t = self.jtype(d)
            lu = get(d, "last_updated")
            integral = isinstance(lu, (int, float)) and not isinstance(lu, bool) and float(lu).is_integer()
            data = get(d, "data")
            present = next((k for k in ("stations", "plans", "regions") if isinstance(data, dict) and k in data), None)
            rc = len(data[present]) if present and isinstance(data[present], list) else None
            out[f["fetch_id"]] = {"fetch_id": f["fetch_id"], "feed_name": f["feed_name"], "root_type": t,
                                  "key_count": len(d) if t == "object" else None,
                                  "last_updated": int(lu) if integral else None,
                                  "size_kb": len(f["body"].encode("utf-8")) / 1024, "record_count": rc}
        return out

    def profile_payload_keys(self):
        out = {}
        for f in self.docs():
            if not isinstance(f["doc"], dict):
                continue
            for k, v in f["doc"].items():
                t = self.jtype(v)
                long_text = t == "string" and len(v) > 50
                out[(f["fetch_id"], k)] = {
                    "fetch_id": f["fetch_id"], "key": k, "value_type": t,
                    "item_count": len(v) if t in ("array", "object") else None,
                    "text_length": len(v) if long_text else None,
                    "value": None if t in ("array", "object") or long_text else v}
        return out

    def profile_station_fields(self):
        out = {}
        for feed in ("station_information", "station_status"):
            for f, pos, rec in self.entity(feed, "stations", sources=None):
                if not isinstance(rec, dict):
                    continue
                for k, v in rec.items():
                    o = out.setdefault((feed, k), {"feed_name": feed, "field": k, "records_with_field": 0, "types": set()})
                    o["records_with_field"] += 1
                    o["types"].add(self.jtype(v))
        for o in out.values():
            o["types"] = sorted(o["types"])
        return out

    def validate_station_records(self):
        out = {}
        by_body = defaultdict(list)
        for f, pos, rec in self.entity("station_information", "stations", sources=None):
            by_body[f["fetch_id"]].append((pos, rec))
        for fid, recs in by_body.items():
            ids = defaultdict(int)
            for _, rec in recs:
                ids[text(get(rec, "station_id"))] += 1
            for pos, rec in recs:
                sid = text(get(rec, "station_id"))
                cap = text(get(rec, "capacity"))
                blank = lambda t: t is not None and t.strip() == ""
                name = get(rec, "name")
                rules = []
                if cap is not None and not blank(cap) and not INT_RE.match(cap):
                    rules.append("capacity_not_integer")
                if blank(cap):
                    rules.append("capacity_blank")
                if blank(text(get(rec, "lat"))) or blank(text(get(rec, "lon"))):
                    rules.append("coordinate_blank")
                if name in (MISSING, None):
                    rules.append("name_missing")
                elif len(text(name)) > 255:
                    rules.append("name_too_long")
                if sid is not None and len(sid) > 10:
                    rules.append("station_id_too_long")
                if get(rec, "groups") is None:
                    rules.append("groups_null")
                if ids[sid] > 1:
                    rules.append("duplicate_in_payload")
                for rule in rules:
                    out[(fid, pos, rule)] = {"fetch_id": fid, "position": pos, "station_id": sid, "rule": rule}
        return out

    def quarantine(self):
        out = {}
        for f in self.fetches:
            reason = None
            d = f["doc"]
            checked = f["feed_name"] in DATA_FEEDS + ["gbfs"]
            lu = get(d, "last_updated")
            if not f["ok"]:
                reason = "invalid_json"
            elif not isinstance(d, dict):
                reason = "not_object"
            elif checked and get(d, "data") in (MISSING, None):
                reason = "missing_data"
            elif checked and not (isinstance(lu, int) and not isinstance(lu, bool)):
                reason = "missing_last_updated"
            if reason:
                out[f["fetch_id"]] = {"fetch_id": f["fetch_id"], "feed_name": f["feed_name"],
                                      "source_name": f["source_name"], "reason": reason}
        return out

    def latest_fetch_per_feed(self):
        kept = self.newest([f for f in self.fetches if f["ok"]], lambda f: (f["source_name"], f["api_url"]),
                           lambda f: (f["fetched_at"], f["fetch_id"]))
        return {k: {c: f[c] for c in ["source_name", "api_url", "fetch_id", "feed_name", "fetched_at", "body"]}
                for k, f in kept.items()}

    def bronze(self):
        out = {}
        for f in self.docs():
            v = get(f["doc"], "version")
            out[f["fetch_id"]] = {"id": f["fetch_id"], "feed_type": f["feed_name"], "source_name": f["source_name"],
                                  "load_batch_id": f["load_batch_id"], "file_name": f["feed_name"] + ".json",
                                  "api_url": f["api_url"], "version": text(v), "time_ingested": f["fetched_at"],
                                  "raw_payload": f["body"]}
        return out

    def flatten_system_information(self):
        paths = ["system_id", "timezone", "build_version", "build_label", "build_hash", "build_number",
                 "mobile_head_version", "mobile_minimum_supported_version", "_station_count", "station_count",
                 "language", "name", "_vehicle_count._mechanical_count", "_vehicle_count._ebike_count",
                 "vehicle_count._mechanical_count", "vehicle_count._ebike_count"]
        out = {}
        for f in self.docs(["system_information"]):
            d = get(f["doc"], "data")
            if not isinstance(d, dict):
                continue
            o = {"fetch_id": f["fetch_id"]}
            for p in paths:
                v = d
                for part in p.split("."):
                    v = get(v, part)
                o[p.replace(".", "_")] = text(v)
            out[f["fetch_id"]] = o
        return out

    # ------------------------------------------------------------ reconciliation
    def summaries(self):
        rows = load(self.folder, "feed_manifests")
        kept = self.newest([r for r in rows if r["source_name"] in (MAIN, SECOND)],
                           lambda r: (r["load_batch_id"], r["source_name"]), lambda r: (r["written_at"], r["manifest_id"]))
        out = defaultdict(dict)
        for (b, src), r in kept.items():
            out[b][src] = json.loads(r["doc"])
        return out

    @staticmethod
    def iso(t):
        v = dt.datetime.fromisoformat(t)
        return v if v.tzinfo else v.replace(tzinfo=UTC)

    def compare_manifests(self):
        out = {}
        for b, s in self.summaries().items():
            if MAIN not in s or SECOND not in s:
                continue
            lt, rt = self.iso(s[MAIN]["timestamp"]), self.iso(s[SECOND]["timestamp"])
            skew = (rt - lt) / dt.timedelta(microseconds=1) / 1e6
            out[b] = {"load_batch_id": b, "left_timestamp": lt, "right_timestamp": rt, "skew_seconds": skew,
                      "skew_minutes": skew / 60, "left_feeds_count": s[MAIN].get("feeds_count"),
                      "right_feeds_count": s[SECOND].get("feeds_count"),
                      "left_feeds": sorted(s[MAIN].get("feeds", {})), "right_feeds": sorted(s[SECOND].get("feeds", {}))}
        return out

    def left_feeds(self):
        for b, s in self.summaries().items():
            if MAIN not in s:
                continue
            right = s.get(SECOND, {}).get("feeds", {})
            for name, lf in s[MAIN].get("feeds", {}).items():
                yield b, name, lf, right.get(name)

    @staticmethod
    def url(e):
        return (e or {}).get("url") or "N/A"

    @staticmethod
    def err(e):
        v = (e or {}).get("error")
        return v if isinstance(v, str) and v.strip() else None

    def compare_endpoints(self):
        return {(b, n): {"load_batch_id": b, "feed_name": n, "left_url": self.url(lf), "right_url": self.url(rf),
                         "match": "SAME" if self.url(lf) == self.url(rf) else "DIFFERENT"}
                for b, n, lf, rf in self.left_feeds()}

    def feed_health(self):
        rows = list(self.left_feeds())
        per = defaultdict(lambda: [0, 0])
        for b, n, lf, rf in rows:
            per[b][0] += bool((lf or {}).get("has_data"))
            per[b][1] += 1
        return {(b, n): {"load_batch_id": b, "feed_name": n, "left_has_data": bool((lf or {}).get("has_data")),
                         "right_has_data": bool((rf or {}).get("has_data")), "left_error": self.err(lf),
                         "right_error": self.err(rf), "left_feeds_with_data": per[b][0], "feeds_total": per[b][1]}
                for b, n, lf, rf in rows}

    def diff(self, a, b, path=""):
        def kind(v):
            if isinstance(v, bool):
                return "bool"
            if isinstance(v, int):
                return "int"
            return type(v).__name__
        if kind(a) != kind(b):
            return [(path, a, b)]
        if isinstance(a, dict):
            out = []
            for k in sorted(set(a) | set(b)):
                p = k if path == "" else f"{path}.{k}"
                if k not in a or k not in b:
                    out.append((p, a.get(k, MISSING), b.get(k, MISSING)))
                else:
                    out.extend(self.diff(a[k], b[k], p))
            return out
        if isinstance(a, list):
            if len(a) != len(b):
                return [(path, a, b)]
            out = []
            for i, (x, y) in enumerate(zip(a, b)):
                out.extend(self.diff(x, y, f"{path}[{i}]"))
            return out
        return [] if a == b else [(path, a, b)]

    def diff_manifests(self):
        out = {}
        for b, s in self.summaries().items():
            if MAIN in s and SECOND in s:
                for p, x, y in self.diff(s[MAIN], s[SECOND]):
                    out[(b, p)] = {"load_batch_id": b, "path": p, "left_value": x, "right_value": y}
        return out

    def paired(self, feeds):
        kept = self.newest(list(self.docs(feeds, [MAIN, SECOND])),
                           lambda f: (f["load_batch_id"], f["feed_name"], f["source_name"]),
                           lambda f: (f["fetched_at"], f["fetch_id"]))
        for (b, feed, src), f in kept.items():
            if src == MAIN and (b, feed, SECOND) in kept:
                yield b, feed, f["doc"], kept[(b, feed, SECOND)]["doc"]

    def diff_source_payloads(self):
        out = {}
        for b, feed, left, right in self.paired(DATA_FEEDS):
            for p, x, y in self.diff(left, right):
                out[(b, feed, p)] = {"load_batch_id": b, "feed_name": feed, "path": p, "left_value": x,
                                     "right_value": y}
        return out

    def source_status_agreement(self):
        out = {}
        for b, _, left, right in self.paired(["station_status"]):
            def stations(doc):
                recs = get(get(doc, "data"), "stations")
                return {text(get(r, "station_id")): r for r in (recs if isinstance(recs, list) else [])}
            lft, rgt = stations(left), stations(right)
            both = set(lft) & set(rgt)
            fields = ["num_bikes_available", "num_docks_available", "last_reported"]
            eq = sum(all(json.dumps(get(lft[s], f)) == json.dumps(get(rgt[s], f)) if get(lft[s], f) is not MISSING
                         or get(rgt[s], f) is not MISSING else True for f in fields) for s in both)
            out[b] = {"load_batch_id": b, "stations_left": len(lft), "stations_right": len(rgt),
                      "stations_both": len(both), "equal_stations": eq}
        return out

    def fleet_count_reconciliation(self):
        kept = self.newest(list(self.docs(["system_information", "station_status"], [MAIN])),
                           lambda f: (f["load_batch_id"], f["feed_name"]), lambda f: (f["fetched_at"], f["fetch_id"]))
        out = {}
        for (b, feed), f in kept.items():
            if feed != "system_information" or (b, "station_status") not in kept:
                continue
            d = get(f["doc"], "data")
            vc = get(d, "vehicle_count")
            if vc is MISSING:
                vc = get(d, "_vehicle_count")
            m, e = to_int(get(vc, "_mechanical_count")), to_int(get(vc, "_ebike_count"))
            reported = None if m is None or e is None else m + e
            recs = get(get(kept[(b, "station_status")]["doc"], "data"), "stations")
            docked = sum((to_int(get(r, "num_bikes_available")) or 0) + (to_int(get(r, "num_bikes_disabled")) or 0)
                         for r in (recs if isinstance(recs, list) else []))
            out[b] = {"load_batch_id": b, "system_id": text(get(d, "system_id")), "reported_vehicles": reported,
                      "docked_bikes": docked, "difference": None if reported is None else reported - docked}
        return out

    # ------------------------------------------------------------ spatial
    def located(self):
        return {k: (float(v["lat"]), float(v["lon"]), v["capacity"]) for k, v in self.station_information().items()
                if v["lat"] is not None and v["lon"] is not None}

    @staticmethod
    def haversine(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))

    def nearest_stations(self):
        pts = self.located()
        out = {}
        for s, a in pts.items():
            ds = sorted((self.haversine(a, b), n) for n, b in pts.items() if n != s)[:3]
            for i, (d, n) in enumerate(ds, 1):
                out[(s, i)] = {"station_id": s, "rank": i, "neighbor_id": n, "distance_m": d}
        return out

    def connected_station_groups(self):
        pts = self.located()
        parent = {s: s for s in pts}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        names = sorted(pts)
        for i, s in enumerate(names):
            for t in names[i + 1:]:
                if self.haversine(pts[s], pts[t]) <= 300:
                    a, b = find(s), find(t)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
        comps = defaultdict(list)
        for s in pts:
            comps[find(s)].append(s)
        return {s: {"station_id": s, "component_id": min(m), "component_size": len(m)}
                for m in comps.values() for s in m}

    def station_density_grid(self):
        out = {}
        for sid, v in self.station_information().items():
            if v["lat"] is None or v["lon"] is None:
                continue
            k = (math.floor(v["lat"] * 100), math.floor(v["lon"] * 100))
            o = out.setdefault(k, {"cell_lat": k[0], "cell_lon": k[1], "stations": 0, "docks": 0})
            o["stations"] += 1
            o["docks"] += v["capacity"] or 0
        return out

    # ------------------------------------------------------------ live messages
    def messages(self):
        rows = load(self.folder, "station_messages")
        seen = {}
        for r in rows:
            seen.setdefault(r["msg_id"], r)
        return list(seen.values())

    @staticmethod
    def lenient(v):
        t = text(v)
        return int(t) if t is not None and INT_RE.match(t) else None

    def parsed_messages(self):
        out = []
        for m in self.messages():
            ok, p = parse(m["payload"])
            p = p if ok and isinstance(p, dict) else None
            x = dict(m, p=p)
            x["last_reported"] = self.lenient(get(p, "last_reported")) if p is not None else None
            for f in ["num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled",
                      "is_installed", "is_renting", "is_returning"]:
                x[f] = self.lenient(get(p, f)) if p is not None else None
            x["status"] = text(get(p, "status")) if p is not None else None
            out.append(x)
        return out

    def valid_messages(self):
        return [m for m in self.parsed_messages() if m["p"] is not None and m["last_reported"] is not None]

    def stream_latest_station_state(self):
        kept = self.newest(self.valid_messages(), lambda m: m["station_id"], lambda m: (m["last_reported"], m["msg_id"]))
        return {k: {c: m[c] for c in ["station_id", "msg_id", "system_id", "last_reported", "num_bikes_available",
                                      "num_docks_available", "status"]} for k, m in kept.items()}

    def stream_silver_status_upsert(self):
        rows = [m for m in self.parsed_messages() if m["p"] is not None]
        kept = self.newest(rows, lambda m: m["station_id"], lambda m: (m["received_at"], m["msg_id"]))
        return {k: dict({c: m[c] for c in ["station_id", "num_bikes_available", "num_bikes_disabled",
                                           "num_docks_available", "num_docks_disabled", "last_reported", "status",
                                           "is_installed", "is_renting", "is_returning"]}, updated_at=m["received_at"])
                for k, m in kept.items()}

    def stream_availability_windows(self):
        out = {}
        for m in self.valid_messages():
            b = m["num_bikes_available"]
            if b is None:
                continue
            ws = m["last_reported"] // 900 * 900
            o = out.setdefault((m["station_id"], ws), {"station_id": m["station_id"], "window_start": ws,
                                                       "window_end": ws + 900, "readings": 0, "_sum": 0,
                                                       "min_bikes": b, "max_bikes": b})
            o["readings"] += 1
            o["_sum"] += b
            o["min_bikes"], o["max_bikes"] = min(o["min_bikes"], b), max(o["max_bikes"], b)
        for o in out.values():
            o["avg_bikes"] = o.pop("_sum") / o["readings"]
        return out

    def stream_rebalancing_alerts(self):
        groups = defaultdict(list)
        for m in self.valid_messages():
            if m["num_bikes_available"] is not None:
                groups[m["station_id"]].append(m)
        out = {}
        for sid, ms in groups.items():
            ms.sort(key=lambda m: (m["last_reported"], m["msg_id"]))
            prev = None
            for m in ms:
                b, d = m["num_bikes_available"], m["num_docks_available"]
                state = "EMPTY" if b == 0 else "FULL" if b > 0 and d == 0 else "NORMAL"
                if state in ("EMPTY", "FULL") and state != prev:
                    out[m["msg_id"]] = {"station_id": sid, "msg_id": m["msg_id"], "alert_time": m["last_reported"],
                                        "alert": state}
                prev = state
        return out

    def stream_late_messages(self):
        out = {}
        for m in self.valid_messages():
            us = round(m["received_at"].timestamp() * 1e6) - m["last_reported"] * 1_000_000
            late = int(us / 1e6) if us >= 0 else -int(-us / 1e6)
            if late > 7200:
                out[m["msg_id"]] = {"msg_id": m["msg_id"], "station_id": m["station_id"],
                                    "received_at": m["received_at"], "lateness_seconds": late}
        return out

    def stream_invalid_messages(self):
        out = {}
        for m in self.parsed_messages():
            p = m["p"]
            reason = None
            if p is None:
                reason = "invalid_json"
            elif text(get(p, "station_id")) != m["station_id"]:
                reason = "station_mismatch"
            elif m["last_reported"] is None:
                reason = "no_report_time"
            elif m["num_bikes_available"] is None:
                reason = "bad_bike_count"
            if reason:
                out[m["msg_id"]] = {"msg_id": m["msg_id"], "station_id": m["station_id"], "reason": reason}
        return out

    def stream_system_minute_counts(self):
        out = {}
        for m in self.messages():
            minute = math.floor(m["received_at"].timestamp() // 60 * 60)
            o = out.setdefault((m["system_id"], minute), {"system_id": m["system_id"], "minute": minute,
                                                          "messages": 0, "_st": set()})
            o["messages"] += 1
            o["_st"].add(m["station_id"])
        for o in out.values():
            o["stations"] = len(o.pop("_st"))
        return out

    def stream_enriched_readings(self):
        cap = {k: v["capacity"] for k, v in self.station_information().items()}
        out = {}
        for m in self.valid_messages():
            if m["station_id"] not in cap:
                continue
            c = cap[m["station_id"]]
            b, d = m["num_bikes_available"], m["num_docks_available"]
            out[m["msg_id"]] = {"msg_id": m["msg_id"], "station_id": m["station_id"],
                                "last_reported": m["last_reported"], "capacity": c, "availability_rate": self.rate(b, c),
                                "rebalance_action": self.action(b, d, c)}
        return out
