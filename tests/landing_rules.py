"""Plain-Python statement of the landing-line rules, used to check the Spark parser line by line."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

HEADER = "id_pedido;produto;valor_unitario;quantidade;data_criacao;uf;id_cliente"
DECLARED = ["id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "avaliacao_fraude"]


def blank(line: str) -> bool:
    return line.strip() == ""


def csv_split(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=";", quotechar='"'))


def _whole(v: str) -> bool:
    return bool(re.fullmatch(r"[+-]?\d+", v)) and -(2**63) <= int(v) < 2**63


def _time(v: str) -> dt.datetime | None:
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def csv_malformed(line: str) -> bool:
    fields = csv_split(line)
    if len(fields) != 7:
        return True
    price, qty, created, cust = fields[2], fields[3], fields[4], fields[6]
    if price and not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", price):
        return True
    if qty and not _whole(qty):
        return True
    if created and _time(created) is None:
        return True
    if cust and not _whole(cust):
        return True
    return False


def csv_record(line: str) -> tuple:
    f = [v if v != "" else None for v in csv_split(line)]
    return (
        f[0],
        f[1],
        float(f[2]) if f[2] else None,
        int(f[3]) if f[3] else None,
        _time(f[4]) if f[4] else None,
        f[5],
        int(f[6]) if f[6] else None,
    )


def json_malformed(line: str) -> bool:
    try:
        obj = json.loads(line)
    except ValueError:
        return True
    if not isinstance(obj, dict):
        return True
    v = obj.get("valor_pagamento")
    if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
        return True
    s = obj.get("status")
    if s is not None and not isinstance(s, bool):
        return True
    t = obj.get("data_processamento")
    if t is not None:
        if not isinstance(t, str):
            return True
        try:
            dt.datetime.fromisoformat(t)
        except ValueError:
            return True
        if not re.match(r"\d{4}-\d\d-\d\d[T ]\d\d:", t):
            return True
    f = obj.get("avaliacao_fraude")
    if f is not None:
        if not isinstance(f, dict):
            return True
        if f.get("fraude") is not None and not isinstance(f.get("fraude"), bool):
            return True
        sc = f.get("score")
        if sc is not None and (isinstance(sc, bool) or not isinstance(sc, (int, float))):
            return True
    return False


def json_drift(line: str) -> list[tuple[str, str]] | None:
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    keys = set(obj)
    return [(k, "missing") for k in DECLARED if k not in keys] + [(k, "extra") for k in sorted(keys - set(DECLARED))]
