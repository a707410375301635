"""A plain-Python reading of file heads, written independently of the Spark parser, for tests."""

from __future__ import annotations

import csv
import re

NULLS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "n/a", "<NA>", "#N/A"}
BOOLS = {"True", "False", "true", "false", "TRUE", "FALSE"}
INT = re.compile(r"[+-]?[0-9]+")
NUM = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def parse(head, has_row, max_rows):
    """(error, names, rows) of one head: rows padded to the header width, null spellings as None."""
    if not has_row:
        return "no head", None, None
    if head is None:
        return "missing", None, None
    if head.startswith("﻿"):
        head = head[1:]
    parts = head.split("\n")
    if len(parts) < 2:
        return "no header line", None, None
    lines = [p[:-1] if p.endswith("\r") else p for p in parts[:-1]]
    lines = [line for line in lines if line.strip(" \t")]
    if not lines:
        return "no header line", None, None
    header, *data = (next(csv.reader([line])) for line in lines)
    read = data if max_rows is None else data[:max_rows]
    if any(len(r) > len(header) for r in read):
        return "too many fields", None, None
    named = [f"Unnamed: {i}" if n == "" else n for i, n in enumerate(header)]
    names = []
    for i, n in enumerate(named):
        k = named[:i].count(n)
        names.append(f"{n}.{k}" if k else n)
    rows = [[(r[j] if j < len(r) else None) for j in range(len(header))] for r in read]
    rows = [[None if (v is None or v in NULLS) else v for v in r] for r in rows]
    return None, names, rows


def is_int(v):
    return bool(INT.fullmatch(v)) and -2 ** 63 <= int(v) < 2 ** 63


def is_num(v):
    return bool(NUM.fullmatch(v)) or v.lower() in ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def dtype(vals):
    nn = [v for v in vals if v is not None]
    if not vals:
        return "object"
    if len(nn) == len(vals) and all(is_int(v) for v in nn):
        return "int64"
    if all(is_num(v) for v in nn):
        return "float64"
    if len(nn) == len(vals) and all(v in BOOLS for v in nn):
        return "bool"
    return "object"


def as_text(v, t):
    if t == "int64":
        return str(int(v))
    if t == "float64":
        return repr(float(v))
    if t == "bool":
        return "True" if v.lower() == "true" else "False"
    return v
