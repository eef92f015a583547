"""Straightforward one-change-at-a-time replays used as test oracles.

These follow the rules literally, row by row in ``seq`` order, on pandas
frames read from the test tables.  They are slow and single-process by
design; the Spark operators must give the same rows.
"""

from __future__ import annotations

import os
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

ACTIVE = {"pending", "preparing", "ready"}


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def log(root: str, name: str) -> list[dict]:
    df = load(root, name).drop_duplicates("seq").sort_values("seq")
    return [{k: (None if _isna(v) else v) for k, v in r.items()} for r in df.to_dict("records")]


def _isna(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def strip(s):
    return None if s is None else s.strip()


def blank(s):
    s = strip(s)
    return s if s else None


def fold(s: str) -> str:
    s = unicodedata.normalize("NFKD", s.strip())
    return "".join(ch for ch in s if not unicodedata.combining(ch)).casefold()


def parse_int(raw):
    if raw is None:
        return None
    s = raw.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII):
        return None
    v = int(s)
    return min(max(v, -(2 ** 31)), 2 ** 31 - 1)


def parse_money(raw):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", raw, flags=re.ASCII):
        return None
    try:
        d = Decimal(raw)
    except InvalidOperation:
        return None
    if d < 0:
        return None
    r = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if abs(r) < Decimal(10) ** 8 else None


# -- status commands ----------------------------------------------------------

def guarded_ok(cur, target):
    return (
        (target == "preparing" and cur == "pending")
        or (target == "ready" and cur == "preparing")
        or (target == "served" and cur == "ready")
        or (target == "cancelled" and cur not in ("served", "cleared", "cancelled"))
    )


def listed_ok(cur, target):
    return target in ("pending", "preparing", "ready", "served")


def replay_status(root: str, rule) -> list[tuple]:
    orders = load(root, "dine_orders")
    status = dict(zip(orders["id"], orders["status"]))
    out = []
    for c in log(root, "status_commands"):
        oid, target = c["order_id"], c["target"]
        if oid not in status:
            out.append((c["seq"], oid, target, "not_found", None))
            continue
        ok = rule(status[oid], target)
        if ok:
            status[oid] = target
        out.append((c["seq"], oid, target, "applied" if ok else "refused", status[oid]))
    return out


# -- line edits ---------------------------------------------------------------

def replay_lines(root: str) -> list[tuple]:
    items = load(root, "order_items")
    qty = dict(zip(items["id"], items["quantity"]))
    out = []
    for e in log(root, "line_ops"):
        if e["op"] not in ("set", "increase", "decrease"):
            continue
        lid, n = e["line_id"], e["quantity"]
        if lid is None or lid not in qty:
            out.append((e["seq"], lid, e["op"], "not_found", None))
            continue
        q = qty[lid]
        if n is None or n < 1:
            outcome = "invalid"
        elif e["op"] == "set":
            q, outcome = n, "applied"
        elif e["op"] == "increase":
            q, outcome = q + n, "applied"
        elif q > n:
            q, outcome = q - n, "applied"
        else:
            outcome = "too_low"
        qty[lid] = q
        out.append((e["seq"], lid, e["op"], outcome, int(q)))
    return out


# -- carts and checkouts ------------------------------------------------------

def replay_carts(root: str):
    """Returns (open carts, checkout outcomes) following the cart rules."""
    menu = load(root, "menu_items")
    menu_by_id = {r["id"]: r for r in menu.to_dict("records")}
    tables = set(load(root, "dining_tables")["id"])
    orders = load(root, "dine_orders")
    users = set(load(root, "users")["id"])
    busy = set(orders.loc[orders["status"].isin(ACTIVE), "table_id"])
    next_order = int(orders["id"].max()) + 1
    carts: dict = {}
    last_scan: dict = {}
    placed_tables: set = set()
    checkouts = []
    for e in log(root, "cart_events"):
        s, act, guest = e["session_id"], e["action"], e["channel"] == "guest"
        cart = carts.setdefault(s, {})
        if act == "scan":
            last_scan[s] = ("t", e["table_id"])
            if guest and e["table_id"] in tables:
                carts[s] = {}
        elif act == "clear":
            if guest:
                carts[s] = {}
        elif act == "logout":
            if not guest:
                carts[s] = {}
        elif act == "checkout":
            total = sum((line[1] * line[2] for line in cart.values() if line[2] > 0), Decimal("0.00"))
            t, u = e["table_id"], e["user_id"]
            if guest:
                if t is None:
                    outcome = "no_table"
                elif not cart:
                    outcome = "empty_cart"
                elif t not in tables:
                    outcome = "unknown_table"
                elif t in busy or t in placed_tables:
                    outcome = "table_busy"
                elif total == 0:
                    outcome = "zero_total"
                else:
                    outcome = "placed"
                    placed_tables.add(t)
            else:
                if u is None:
                    outcome = "no_user"
                elif not cart:
                    outcome = "empty_cart"
                elif t is None:
                    outcome = "no_table"
                elif u not in users or t not in tables or any(i not in menu_by_id for i in cart):
                    outcome = "unknown_key"
                else:
                    outcome = "placed"
            oid = next_order + e["seq"] if outcome == "placed" else None
            checkouts.append((e["seq"], s, e["channel"], outcome, oid, total))
            carts[s] = {}
        elif act == "add":
            item = menu_by_id.get(e["item_id"])
            if guest:
                scan = last_scan.get(s)
                ok = (
                    scan is not None and scan[1] in tables and scan[1] not in busy
                    and item is not None and bool(item["available"])
                )
                q = 1
            else:
                ok = item is not None
                q = parse_int(e["quantity"])
                q = q if q is not None and q >= 1 else 1
            if ok:
                if e["item_id"] in cart:
                    name, price, old, seq = cart[e["item_id"]]
                    cart[e["item_id"]] = (name, price, old + q, seq)
                else:
                    cart[e["item_id"]] = (item["name"], item["price"], q, e["seq"])
        elif act == "set":
            if e["item_id"] in cart:
                n = parse_int(e["quantity"])
                n = 1 if n is None else n
                if n <= 0:
                    del cart[e["item_id"]]
                else:
                    name, price, _, seq = cart[e["item_id"]]
                    cart[e["item_id"]] = (name, price, n, seq)
        elif act == "remove":
            cart.pop(e["item_id"], None)
    open_lines = [
        (s, item, name, price, q, seq)
        for s, cart in carts.items()
        for item, (name, price, q, seq) in cart.items()
    ]
    return open_lines, checkouts


# -- feeds --------------------------------------------------------------------

LABELS = {"Main-Course": 1, "Main Course": 1, "Appetizers": 2, "Beverages": 3, "Desserts": 4}


def validate_menu(root: str) -> list[tuple]:
    out = []
    for r in log(root, "menu_feed"):
        name = blank(r["name"])
        cid_raw, label = blank(r["category_id"]), blank(r["category"])
        price_raw, half_raw = blank(r["price"]), blank(r["half_plate_price"])
        if name is None:
            reason = "name_required"
        elif cid_raw is None and label is None:
            reason = "category_required"
        elif price_raw is None:
            reason = "price_required"
        else:
            reason = None
        cid = None
        if reason is None:
            if cid_raw is not None:
                cid = int(cid_raw) if re.fullmatch(r"[0-9]+", cid_raw, flags=re.ASCII) and int(cid_raw) < 2 ** 63 else None
            else:
                cid = LABELS.get(label)
            if cid is None:
                reason = "invalid_category"
        price = half = None
        if reason is None:
            price = parse_money(price_raw)
            half = parse_money(half_raw) if half_raw is not None else None
            if price is None or (half_raw is not None and half is None):
                reason = "invalid_price"
        ok = reason is None
        avail = r["available"] is not None and r["available"] != ""
        out.append((
            r["seq"], r["id"],
            name if ok else None, cid if ok else None, price if ok else None, half if ok else None,
            blank(r["description"]) if ok else None, blank(r["image"]) if ok else None,
            avail if ok else None, reason,
        ))
    return out


def validate_users(root: str) -> list[tuple]:
    users = load(root, "users")
    owners: dict = {}
    for uid, email in zip(users["id"], users["email"]):
        owners.setdefault(fold(email), set()).add(uid)
    accepted: dict = {}
    out = []
    for r in log(root, "user_feed"):
        name, email = blank(r["name"]), blank(r["email"])
        role = "customer" if r["role"] is None else r["role"].strip().lower()
        rid = r["id"]
        if name is None or email is None:
            reason = "missing_field"
        elif role not in ("customer", "receptionist", "manager"):
            reason = "invalid_role"
        else:
            k = fold(email)
            other_owner = any(rid is None or o != rid for o in owners.get(k, ()))
            other_feed = any(rid is None or a is None or a != rid for a in accepted.get(k, []))
            reason = "duplicate_email" if other_owner or other_feed else None
            if reason is None:
                accepted.setdefault(k, []).append(rid)
        ok = reason is None
        out.append((r["seq"], rid, name if ok else None, email if ok else None, role if ok else None, reason))
    return out


def apply_tables(root: str) -> list[tuple]:
    t = load(root, "dining_tables")
    tables = {r["id"]: [r["name"], r["status"]] for r in t.to_dict("records")}
    owners: dict = {}
    for tid, name in zip(t["id"], t["name"]):
        owners.setdefault(fold(name), set()).add(tid)
    base = int(t["id"].max()) + 1
    for r in log(root, "table_feed"):
        name, tid = blank(r["name"]), r["id"]
        if name is None or (tid is not None and tid not in tables):
            continue
        k = fold(name)
        if owners.get(k, set()) - ({tid} if tid is not None else set()):
            continue
        if tid is None:
            tid = base + r["seq"]
            tables[tid] = [name, "available"]
        else:
            tables[tid][0] = name
        owners.setdefault(k, set()).add(tid)
    return [(tid, n, s) for tid, (n, s) in tables.items()]
