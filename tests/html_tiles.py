"""Brute-force tile extraction with the standard library's HTML parser, following real element nesting."""

from __future__ import annotations

import re
from decimal import Decimal
from html.parser import HTMLParser

VOID = {"br", "img", "input", "meta", "link", "hr", "source", "wbr", "area", "base", "col", "embed", "param",
        "track"}


class Node:
    def __init__(self, tag, classes, parent):
        self.tag, self.classes, self.parent = tag, classes, parent
        self.children: list = []

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def iter(self):
        yield self
        for c in self.children:
            if isinstance(c, Node):
                yield from c.iter()

    def find(self, tag, cls):
        for n in self.iter():
            if n is not self and (tag is None or n.tag == tag) and cls in n.classes:
                return n
        return None


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root", set(), None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        classes = set((dict(attrs).get("class") or "").split())
        node = Node(tag, classes, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def _first_number(text):
    m = re.search(r"[0-9]+(\.[0-9]+)?", text.replace(",", ""))
    return Decimal(m.group(0)).quantize(Decimal("0.01")) if m else None


def tile_offers(html: str):
    """(tile_no, model, price, status, clearance) per Bluebox tile with a model."""
    out = []
    tiles = [n for n in parse(html).iter() if n.tag == "li" and "sku-item" in n.classes]
    for i, t in enumerate(tiles, start=1):
        model = t.find("span", "sku-value")
        if model is None:
            continue
        price = t.find("span", "sr-only")
        status = t.find("div", "fulfillment-fulfillment-summary")
        status_text = status.text().strip() if status is not None else None
        out.append((i, model.text().strip(), _first_number(price.text()) if price is not None else None,
                    status_text if status_text in ("Unavailable nearby", "Sold Out") else "",
                    t.find(None, "pricing-price__sale-message") is not None))
    return out


TOKEN = re.compile(r'[0-9]+"|[A-Z]+[0-9]+[A-Z]*')


def model_of(title: str):
    toks = TOKEN.findall(title)
    if len(toks) < 2:
        return None
    size = toks[0][:-1] if toks[0].endswith('"') else ""
    code = "" if toks[1].endswith('"') else toks[1]
    return size + code


def title_offers(html: str):
    """(tile_no, title, model, price, status) per Warehouse Club tile with a model."""
    out = []
    tiles = [n for n in parse(html).iter() if n.tag == "div" and "product" in n.classes]
    for i, t in enumerate(tiles, start=1):
        desc = t.find("span", "description")
        title = desc.text().strip() if desc is not None else None
        model = model_of(title) if title is not None else None
        if model is None:
            continue
        price = t.find("div", "price")
        price_v = None
        if price is not None:
            txt = price.text().replace("$", "").replace(",", "").strip()
            try:
                price_v = Decimal(txt).quantize(Decimal("0.01"))
            except Exception:
                price_v = None
        stock = t.find("p", "stock_status_msg")
        msg = stock.text().strip() if stock is not None else ""
        out.append((i, title, model, price_v, "" if msg[9:] == "Available" else "Out of Stock"))
    return out


def banner_items(html: str, channel: str):
    root = parse(html)
    if channel == "Bluebox":
        n = root.find("div", "left-side")
        toks = n.text().split() if n is not None else []
        tok = toks[2] if len(toks) >= 3 else None
    else:
        n = root.find("div", "results")
        toks = n.text().split() if n is not None else []
        tok = toks[-1] if toks else None
    return int(tok) if tok is not None and tok.isdigit() else None
