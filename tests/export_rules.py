"""A plain-Python reading of the export line rules, used as an independent check."""

from __future__ import annotations

import datetime as dt
import re

_INT = re.compile(r"[+-]?[0-9]+")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def split_csv(line: str):
    """Fields of one CSV line with a character state machine, or None when malformed."""
    fields, cur, i, n = [], [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            while True:
                if i >= n:
                    return None  # unclosed quote
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                cur.append(line[i])
                i += 1
            if i < n and line[i] != ",":
                return None  # text after a closing quote
        else:
            while i < n and line[i] != ",":
                if line[i] == '"':
                    return None  # quote inside an unquoted field
                cur.append(line[i])
                i += 1
        fields.append("".join(cur))
        cur = []
        if i >= n:
            return fields
        i += 1  # the comma


def _int64(text: str):
    if not _INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def parse(line: str):
    """(id, created_at, session_id, url) of a valid record line, else None."""
    fields = split_csv(line)
    if fields is None or len(fields) != 4:
        return None
    pid = _int64(fields[0])
    if pid is None or not _TS.fullmatch(fields[1]):
        return None
    try:
        ts = dt.datetime.strptime(fields[1], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if fields[2] == "":
        sid = None
    else:
        sid = _int64(fields[2])
        if sid is None:
            return None
    return pid, ts, sid, (fields[3] if fields[3] != "" else None)
