"""Record-at-a-time version of the key, mapper and date rules, used as the
brute-force reference for the Spark expressions."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

_YMD = re.compile(r"[0-9]{4}-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12][0-9]|0[1-9]|[1-9])")


def text(v):
    """A value's text: strings as they are, other values as JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def first_truthy(r: dict, aliases):
    for a in aliases:
        v = r.get(a)
        if v:
            return v
    return None


def alias_value(r: dict, aliases):
    v = first_truthy(r, aliases)
    return v if v else r.get(aliases[-1])


def strip(s: str) -> str:
    """Python's strip: Unicode whitespace, which includes U+001C..U+001F."""
    return s.strip() if s else s


def part(v, upper=False) -> str:
    s = strip(text(v) or "")
    return s.upper() if upper else s


def sha(s: str) -> str:
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def recall_pk(r) -> str | None:
    if not isinstance(r, dict):
        return None
    rid = part(first_truthy(r, ("nhtsa_id", "NHTSA_ID")))
    if rid:
        return f"nhtsa:{rid}"
    base = "|".join(
        [
            part(first_truthy(r, ("manufacturer", "make")), True),
            part(first_truthy(r, ("component",)), True),
            part(first_truthy(r, ("report_received_date", "report_date"))),
            part(first_truthy(r, ("subject",))),
        ]
    )
    return f"hash:{sha(base)}"


def complaint_pk(r) -> str | None:
    if not isinstance(r, dict):
        return None
    cid = part(first_truthy(r, ("ODINumber", "odi_number", "odiNumber", "complaint_number")))
    if cid:
        return f"odi:{cid}"
    base = "|".join(
        [
            part(first_truthy(r, ("Make", "make")), True),
            part(first_truthy(r, ("Model", "model")), True),
            part(first_truthy(r, ("ModelYear", "model_year", "Year"))),
            part(first_truthy(r, ("Component", "component")), True),
            part(first_truthy(r, ("DateReceived", "date_received"))),
            part(first_truthy(r, ("Summary", "summary", "Description"))),
        ]
    )
    return f"hash:{sha(base)}"


def parse_date(v) -> dt.date | None:
    s = text(v)
    if s is None:
        return None
    s = strip(s)[:10]
    if not _YMD.fullmatch(s) or s.startswith("0000"):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_year(v) -> int | None:
    s = text(v)
    if s is None:
        return None
    s = strip(s)
    if not re.fullmatch(r"[0-9]+", s):
        return None
    n = int(s)
    return n if n <= 2**31 - 1 else None


def map_complaint(r: dict) -> dict:
    odi = text(alias_value(r, ("ODINumber", "odi_number")))
    return {
        "complaint_pk": complaint_pk(r),
        "source": "nhtsa",
        "source_id": odi,
        "odi_number": odi,
        "make": text(alias_value(r, ("Make", "make"))),
        "model": text(alias_value(r, ("Model", "model"))),
        "model_year": parse_year(alias_value(r, ("ModelYear", "model_year", "Year"))),
        "component": text(alias_value(r, ("Component", "component"))),
        "incident_date": parse_date(first_truthy(r, ("IncidentDate", "incident_date"))),
        "received_date": parse_date(first_truthy(r, ("DateReceived", "date_received"))),
        "state": text(alias_value(r, ("State", "state"))),
        "source_updated_at": None,
    }


def map_recall(r: dict) -> dict:
    return {
        "recall_pk": recall_pk(r),
        "source": "socrata",
        "source_id": text(r.get("nhtsa_id")),
        "make": text(alias_value(r, ("manufacturer", "make"))),
        "model": None,
        "model_year": None,
        "component": text(r.get("component")),
        "report_date": parse_date(first_truthy(r, ("report_received_date", "report_date"))),
        "source_updated_at": None,
    }
