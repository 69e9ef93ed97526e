"""A plain-Python, row-by-row version of the catalogue rules, used to cross-check the Spark plans.

It follows the written rules directly (one document at a time, one line at a time) and shares no
code with the library.
"""

from __future__ import annotations

import re

LIMITS = {"glottocode": 8, "name": 100, "level": 10, "countries": 150, "macroareas": 50, "iso639_3": 3,
          "status": 20}
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
SECTION = re.compile(r"\[(.+)\]\s*")


def glottocode(path):
    parts = path.split("/")
    return parts[-2] if len(parts) >= 2 else None


def current_documents(files):
    """files: iterable of (path, modified_at, body) -> {glottocode: (path, modified_at, body)}."""
    best = {}
    for path, mod, body in files:
        g = glottocode(path)
        cand = (mod, path, body)
        if g not in best or cand > best[g]:
            best[g] = cand
    return {g: (p, m, b) for g, (m, p, b) in best.items()}


def parse(body):
    """(entries list of (section, key, value), None) or (None, reason)."""
    if body.startswith("﻿"):
        body = body[1:]
    body = body.replace("\r\n", "\n").replace("\r", "\n")
    section = None
    seen_sections = set()
    keys = set()
    out = []
    current = None
    for line in body.split("\n"):
        s = line.strip()
        if s and s[0] in "#;":
            continue
        if s == "" or line[0].isspace():
            if current is not None:
                current[2].append(s)
            continue
        m = SECTION.fullmatch(line)
        if m:
            name = m.group(1)
            if name in seen_sections:
                return None, "duplicate_section"
            seen_sections.add(name)
            section, keys, current = name, set(), None
            continue
        positions = [i for i in (line.find("="), line.find(":")) if i >= 0]
        if not positions:
            return None, "malformed_line"
        i = min(positions)
        key, value = line[:i].strip().lower(), line[i + 1:].strip()
        if section is None:
            return None, "entry_before_section"
        if key == "":
            return None, "empty_key"
        if key in keys:
            return None, "duplicate_key"
        keys.add(key)
        current = [section, key, [value]]
        out.append(current)
    entries = []
    for sec, key, parts in out:
        value = "\n".join(parts)
        while value.endswith("\n"):
            value = value[:-1]
        entries.append((sec, key, value.replace("%%", "%")))
    return entries, None


def join_lines(v):
    return ",".join(x.strip() for x in v.split("\n") if x.strip())


def candidates(docs):
    """{glottocode: candidate dict} from current documents."""
    result = {}
    for g, (path, mod, body) in docs.items():
        entries, fault = parse(body)
        if fault:
            continue
        d = {(s, k): v for s, k, v in entries}
        level = d.get(("core", "level"))
        iso = d.get(("core", "iso639-3"))
        if level != "language" or not iso:
            continue
        lat, lon = d.get(("core", "latitude")), d.get(("core", "longitude"))
        result[g] = {
            "glottocode": g, "name": d.get(("core", "name")), "level": level,
            "countries": join_lines(d.get(("core", "countries"), "")),
            "macroareas": join_lines(d.get(("core", "macroareas"), "")),
            "latitude": float(lat) if lat is not None and NUMBER.fullmatch(lat) else None,
            "longitude": float(lon) if lon is not None and NUMBER.fullmatch(lon) else None,
            "iso639_3": iso, "status": d.get(("endangerment", "status")),
            "latitude_text": lat, "longitude_text": lon,
        }
    return result


def faults(c):
    out = []
    if c["name"] is None:
        out.append("missing_name")
    for col, n in LIMITS.items():
        if c[col] is not None and len(c[col]) > n:
            out.append(f"overlong:{col}")
    for col in ("latitude", "longitude"):
        t = c[f"{col}_text"]
        if t is not None and not NUMBER.fullmatch(t):
            out.append(f"bad_coordinate:{col}")
    return out


CATALOGUE_COLUMNS = ["glottocode", "name", "level", "countries", "macroareas", "latitude", "longitude", "iso639_3",
                     "status"]


def catalogue(files):
    cands = candidates(current_documents(files))
    return [tuple(c[k] for k in CATALOGUE_COLUMNS) for c in cands.values() if not faults(c)]


def round_half_up(n, d, scale=3):
    unit = 10 ** scale
    return ((2 * unit * n + d) // (2 * d)) / unit
