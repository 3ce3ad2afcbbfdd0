"""A plain sequential model of the shop's cart handling, used to check the replay.

It serves commands one at a time in seq order, exactly as the shop's request handlers
do, with the refusal rules of the replay.  It is only meant for small inputs.
"""

import math
import re
from collections import defaultdict

_EDGE = re.compile(r"^[\s   -     　﻿]+"
                   r"|[\s   -     　﻿]+$")
_LITERAL = re.compile(r"^[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)$")


def posted_number(raw):
    if raw is None:
        return 0.0
    text = _EDGE.sub("", raw)
    if text == "":
        return 0.0
    if not _LITERAL.match(text):
        return None
    return float(text.replace("Infinity", "inf"))


def quantity_change(action, raw):
    v = posted_number(raw)
    if action == "add":
        amount = 1.0 if (v is None or v < 1) else v
        if math.isinf(amount) or amount != math.floor(amount) or amount > 2147483647:
            return "bad_quantity", None
        return "add", int(amount)
    if v is None or math.isinf(v) or v <= 0:
        return "delete", None
    if v != math.floor(v) or v > 2147483647:
        return "bad_quantity", None
    return "set", int(v)


def replay(books, carts, items, commands):
    catalog = {b["book_id"] for b in books}
    heads = {}
    for c in sorted(carts, key=lambda r: r["cart_id"]):
        if c["user_id"] is not None and c["user_id"] not in heads:
            heads[c["user_id"]] = [c["cart_id"], c["total_amount"]]
    owner = {cart_id: user for user, (cart_id, _) in heads.items()}
    lines = defaultdict(dict)
    for item in items:
        user = owner.get(item["cart_id"])
        if user is None:
            continue
        held, book, qty = lines[user], item["book_id"], item["quantity"]
        if book in held:
            held[book] = qty if held[book] is None else (held[book] if qty is None else held[book] + qty)
        else:
            held[book] = qty
    top = max([c["cart_id"] for c in carts], default=0)
    unique = {}
    for c in commands:
        unique.setdefault(c["seq"], c)
    rejects, baskets, history = {}, [], []
    for c in sorted(unique.values(), key=lambda r: r["seq"]):
        user, action, book, seq = c["user_id"], c["action"], c["book_id"], c["seq"]
        if user is None:
            rejects[seq] = "unauthenticated"
            continue
        if action == "add" and not (book is not None and book > 0 and book in catalog):
            rejects[seq] = "unknown_book"
            continue
        if user not in heads:
            top += 1
            heads[user] = [top, 0]
        held = lines[user]
        if action in ("add", "update"):
            op, amount = quantity_change(action, c["qty_raw"])
            if op == "bad_quantity":
                rejects[seq] = "bad_quantity"
            elif op == "add":
                held[book] = (held.get(book) or 0) + amount
                history.append((seq, user, book, held[book]))
            elif book is None:
                pass
            elif op == "delete":
                if book in held:
                    del held[book]
                    history.append((seq, user, book, None))
            elif book in held:
                held[book] = amount
                history.append((seq, user, book, amount))
        elif action == "remove":
            if book is not None and book in held:
                del held[book]
                history.append((seq, user, book, None))
        elif action == "clear":
            history.extend((seq, user, b, None) for b in held)
            held.clear()
            heads[user][1] = 0
        elif action == "pay":
            payable = {b: q for b, q in held.items() if b in catalog}
            if payable:
                baskets.extend((seq, user, b, q) for b, q in payable.items())
                history.extend((seq, user, b, None) for b in held)
                held.clear()
                heads[user][1] = 0
            else:
                rejects[seq] = "empty_cart"
    return {
        "lines": {(u, b): q for u, held in lines.items() for b, q in held.items()},
        "heads": {u: (cart_id, total) for u, (cart_id, total) in heads.items()},
        "rejects": rejects,
        "baskets": sorted(baskets),
        "history": sorted(history, key=lambda r: (r[0], repr(r[2]))),
    }
