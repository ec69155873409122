"""Models, KPIs and checks worked out row by row from the stored tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def _blank(text):
    return None if text is None or not text.strip(" ") else text.strip(" ")


def _md5(text):
    return None if text is None else hashlib.md5(text.encode()).hexdigest()


def _vehicle(row) -> str:
    return _md5("|".join("" if v is None else str(v) for v in (row["make"], row["model"], row["model_year"])))


def staged(sf_dir: str, feed: str) -> list[dict]:
    """The newest row of each key, cleaned."""
    key = {"complaints": "complaint_pk", "recalls": "recall_pk"}[feed]
    newest = {}
    for row in pq.read_table(os.path.join(sf_dir, f"raw_{feed}.parquet")).to_pylist():
        kept = newest.get(row[key])
        if kept is None or row["ingested_at"] > kept["ingested_at"]:
            newest[row[key]] = row
    found = []
    for row in newest.values():
        row = row | {c: _blank(row[c]) for c in ("make", "model", "odi_number", "state", "component") if c in row}
        row["component_raw"] = row["component"]
        row["component_norm"] = None if row["component"] is None else re.sub(r"[ \t\n\r\f\v]+", " ", row["component"]).lower()
        row["ingested_at"] = row["ingested_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        row["date_id"] = row["received_date" if feed == "complaints" else "report_date"]
        row["vehicle_id"], row["component_id"] = _vehicle(row), _md5(row["component_norm"])
        found.append(row)
    return found


class Plain:
    def __init__(self, sf_dir: str):
        self.complaints, self.recalls = staged(sf_dir, "complaints"), staged(sf_dir, "recalls")
        rows = self.complaints + self.recalls
        self.stg_complaints, self.stg_recalls = self.complaints, self.recalls
        self.dim_vehicle = [
            {"vehicle_id": _md5("|".join("" if x is None else str(x) for x in v)), "make": v[0], "model": v[1], "model_year": v[2]}
            for v in {(r["make"], r["model"], r["model_year"]) for r in rows if r["make"] is not None}
        ]
        names = {r["component_norm"] for r in rows} - {None}
        self.dim_component = [{"component_id": _md5(n), "component_name": n} for n in names]
        self.fact_complaints = [r for r in self.complaints if r["date_id"]]
        self.fact_recalls = [r for r in self.recalls if r["date_id"]]
        days = [r["date_id"] for r in self.fact_complaints + self.fact_recalls]
        span = (max(days) - min(days)).days + 1 if days else 0
        self.dim_date = [{"date_id": min(days) + dt.timedelta(i)} for i in range(span)]

    @staticmethod
    def _daily(facts: list[dict]) -> Counter:
        return Counter((r["date_id"], r["vehicle_id"], r["component_id"]) for r in facts)

    @property
    def daily_complaints(self) -> list[dict]:
        return [dict(zip(("date_id", "vehicle_id", "component_id"), k)) | {"complaint_count": n} for k, n in self._daily(self.fact_complaints).items()]

    @property
    def daily_recalls(self) -> list[dict]:
        return [dict(zip(("date_id", "vehicle_id", "component_id"), k)) | {"recall_count": n} for k, n in self._daily(self.fact_recalls).items()]

    @property
    def align_daily(self) -> list[dict]:
        """Rows without a component never meet those of the other feed."""
        recalls, found = self._daily(self.fact_recalls), []
        for row in self.daily_complaints:
            key = row["date_id"], row["vehicle_id"], row["component_id"]
            found.append(row | {"recall_count": 0 if key[2] is None else recalls.pop(key, 0)})
        for key, n in recalls.items():
            found.append(dict(zip(("date_id", "vehicle_id", "component_id"), key)) | {"recall_count": n, "complaint_count": 0})
        return found

    @staticmethod
    def _series(rows: list[dict]) -> list[list[dict]]:
        found = defaultdict(list)
        for row in rows:
            found[row["vehicle_id"], row["component_id"]].append(row)
        return [sorted(s, key=lambda r: (r["date_id"], -r["complaint_count"])) for s in found.values()]

    def _rolled(self, rows: list[dict]) -> list[list[dict]]:
        found = []
        for series in self._series(rows):
            counts = [r["complaint_count"] for r in series]
            sums = [sum(counts[max(0, i - 6) : i + 1]) for i in range(len(counts))]
            found.append(
                [
                    r
                    | {
                        "complaints_7d": sums[i],
                        "complaints_30d": sum(counts[max(0, i - 29) : i + 1]),
                        "complaints_7d_growth": sums[i] - sums[i - 7] if i >= 7 else None,
                    }
                    for i, r in enumerate(series)
                ]
            )
        return found

    @property
    def rolling_complaints(self) -> list[dict]:
        return [r for s in self._rolled(self.align_daily) for r in s]

    @property
    def complaint_trend(self) -> list[dict]:
        return [r for s in self._rolled(self.daily_complaints) for r in s]

    @property
    def calendar_kpis(self) -> list[dict]:
        found = []
        for series in self._series(self.align_daily):
            for row in series:
                ages = [((row["date_id"] - r["date_id"]).days, r["complaint_count"]) for r in series]
                week, month, before = (sum(n for a, n in ages if lo <= a <= hi) for lo, hi in ((0, 6), (0, 29), (7, 13)))
                found.append(row | {"cal_7d": week, "cal_30d": month, "cal_7d_growth": week - before})
        return found

    def _labelled(self, rows: list[dict]) -> list[dict]:
        vehicles, names = defaultdict(list), {c["component_id"]: c["component_name"] for c in self.dim_component}
        for v in self.dim_vehicle:
            vehicles[v["vehicle_id"]].append(v)
        blank = [{"make": None, "model": None, "model_year": None}]
        return [r | v | {"component": names.get(r["component_id"])} for r in rows for v in vehicles.get(r["vehicle_id"], blank)]

    @property
    def daily_quality_kpis(self) -> list[dict]:
        return self._labelled(self.rolling_complaints)

    @property
    def current_kpis(self) -> list[dict]:
        return self._labelled([s[-1] for s in self._rolled(self.align_daily)])

    @property
    def daily_volume(self) -> list[dict]:
        days = sorted(Counter(r["received_date"] for r in self.complaints if r["received_date"]).items())
        return [
            {"received_date": d, "n": n, "prev_date": p, "prev_n": m} for (d, n), (p, m) in zip(days, [(None, None), *days])
        ]

    def spikes(self, factor: float = 10) -> list[dict]:
        return [r for r in self.daily_volume if r["prev_n"] is not None and r["n"] > factor * r["prev_n"]]

    @property
    def check_not_null(self) -> list[dict]:
        columns = ("complaint_pk", "source", "source_id", "odi_number", "make", "model", "model_year", "component_raw", "component_norm")
        columns += ("incident_date", "received_date", "state", "ingested_at", "raw_payload")
        return [{"column_name": c, "nulls": sum(r[c] is None for r in self.complaints)} for c in columns]

    @property
    def check_relationship(self) -> list[dict]:
        found = []
        vehicles, names = {v["vehicle_id"] for v in self.dim_vehicle}, {c["component_id"] for c in self.dim_component}
        days = {d["date_id"] for d in self.dim_date}
        for relation in ("fact_recalls", "fact_complaints"):
            for column, keys in (("vehicle_id", vehicles), ("component_id", names), ("date_id", days)):
                lost = Counter(r[column] for r in getattr(self, relation) if r[column] is not None and r[column] not in keys)
                found += [{"relation": relation, "column_name": column, "key_value": str(k), "n_rows": n} for k, n in lost.items()]
        return found

    def failures(self) -> dict[tuple[str, str, str], int]:
        """The quality report, of whose kinds of check the keys tell."""
        found = {("stg_complaints", "volume_spike", "received_date"): len(self.spikes())}
        keys = {
            "stg_recalls": "recall_pk", "stg_complaints": "complaint_pk", "dim_vehicle": "vehicle_id",
            "dim_component": "component_id", "dim_date": "date_id", "fact_recalls": "recall_pk", "fact_complaints": "complaint_pk",
        }
        for relation, key in keys.items():
            counts = Counter(r[key] for r in getattr(self, relation))
            found[relation, "not_null", key] = counts.pop(None, 0)
            found[relation, "unique", key] = sum(n > 1 for n in counts.values())
        lost = Counter()
        for row in self.check_relationship:
            lost[row["relation"], row["column_name"]] += row["n_rows"]
        for relation in ("fact_recalls", "fact_complaints"):
            found[relation, "not_null", "vehicle_id"] = sum(r["vehicle_id"] is None for r in getattr(self, relation))
            for column in ("vehicle_id", "component_id", "date_id"):
                found[relation, "relationships", column] = lost[relation, column]
        return found
