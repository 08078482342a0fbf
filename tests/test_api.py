"""API traffic jobs against plain-Python parsers and hand-built exchanges."""

from __future__ import annotations

import json
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from urllib.parse import unquote_plus

import duckdb
import pytest

from sparkgate.plans import api


def _rows(data_dir, sql):
    path = os.path.join(data_dir, "api_exchanges.parquet")
    return duckdb.sql(sql.replace("EX", f"'{path}'")).fetchall()


def _body(response):
    return response.rsplit("\n", 1)[0] if "\n" in response else ""


def _json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def brute_body(request_id, response):
    obj = _json_object(_body(response))
    if obj is None:
        return (request_id, False, None, None, None, None, None)
    s = lambda k: obj.get(k) if isinstance(obj.get(k), str) else None
    return (request_id, True, obj.get("id") if _is_int(obj.get("id")) else None,
            s("status"), s("message"), s("timestamp"), s("error"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_body_parse_matches_json_module(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = sorted(brute_body(r, s) for r, s in _rows(data_dir, "SELECT request_id, response FROM EX"))
    got = sorted(tuple(r) for r in api.response_body_parse_job(spark, data_dir).collect())
    assert got == want


def _money(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        import re
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value.strip()):
            return None
        value = value.strip()
    elif not isinstance(value, (int, float)):
        return None
    try:
        d = Decimal(str(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("100000000") else None


def _customer(value):
    if _is_int(value):
        return value
    if isinstance(value, str) and value.isdigit() and value.isascii() and int(value) < 2**63:
        return int(value)
    return None


def brute_items(request_id, body):
    if body.lstrip().startswith("{"):
        obj = _json_object(body)
        if obj is None:
            return [(request_id, False, None, None, None, None, None)]
        customer, total, items = _customer(obj.get("customer_id")), _money(obj.get("total")), obj.get("items")
    else:
        pairs = []
        for part in body.split("&"):
            k, _, v = part.partition("=")
            pairs.append((unquote_plus(k), unquote_plus(v)))
        form = {}
        for k, v in pairs:
            form.setdefault(k, v)
        if "customer_id" not in form:
            return [(request_id, False, None, None, None, None, None)]
        customer, total = _customer(form["customer_id"]), _money(form.get("total"))
        try:
            items = json.loads(form["items"]) if "items" in form else None
        except ValueError:
            items = None
    if not isinstance(items, list) or not items:
        return [(request_id, True, customer, total, None, None, None)]
    out = []
    for pos, item in enumerate(items):
        pid = item.get("product_id") if isinstance(item, dict) else None
        qty = item.get("quantity") if isinstance(item, dict) else None
        out.append((request_id, True, customer, total, pos,
                    pid if _is_int(pid) else None,
                    qty if _is_int(qty) and -(2**31) <= qty < 2**31 else None))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_request_items_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = _rows(data_dir, "SELECT request_id, request_body FROM EX "
                           "WHERE method = 'POST' AND request_body IS NOT NULL")
    want = sorted((r for rid, b in rows for r in brute_items(rid, b)), key=_key)
    got = sorted((tuple(r) for r in api.order_request_items_job(spark, data_dir).collect()), key=_key)
    assert len(got) == len(want)
    assert got == want


def test_route_contract_examples(spark):
    # Routes and exchanges below are made up for the test.
    routes = spark.createDataFrame(
        [("/api/status", None, 200), ("/api/order", "POST", 201), ("/api/order", None, 405),
         ("/", None, 404)],
        "prefix string, method string, expected_status int",
    )
    ex = spark.createDataFrame(
        [(1, 1, "POST", "/api/orders/7", None, 0, 1000000, "{}\n201"),
         (2, 1, "GET", "/api/order?x=1", None, 0, 1000000, "{}\n405"),
         (3, 1, "GET", "/x", None, 0, 1000000, "oops\n500"),
         (4, 1, "GET", "nope", None, 0, None, "no status")],
        "request_id bigint, run_id bigint, method string, path string, request_body string, "
        "start_ns bigint, end_ns bigint, response string",
    )
    got = {r.request_id: (r.expected_status, r.mismatch) for r in api.route_contract_check(ex, routes).collect()}
    assert got == {1: (201, False), 2: (405, False), 3: (404, True), 4: (None, False)}
    parsed = {r.request_id: r for r in api.exchange_parse(ex).collect()}
    assert parsed[4].status_code is None and parsed[4].body == "" and parsed[4].elapsed_ms is None
    assert parsed[1].elapsed_ms == 1 and parsed[3].body == "oops"
