"""Expected rows of the reports over the listing fact, by plain loops over clean listings."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

FLAGS = ("has_wifi", "has_pool", "has_garden", "is_luxury", "near_subway")


def label(value):
    return "UNKNOWN" if value is None else value


def means(values):
    """(key, value, times) to the mean per key; rows without a value don't count."""
    total, n = defaultdict(float), Counter()
    for key, value, times in values:
        total[key] += (value or 0) * times
        n[key] += times * (value is not None)
    return [(*key, total[key] / n[key] if n[key] else None) for key in n]


def expected(name: str, clean: list, flags: list) -> list[tuple]:
    """Rows of report ``name``. A listing counts once for each name of its host."""
    names = defaultdict(set)
    for r in clean:
        names[r["host_id"]].add(r["host_name"])
    copies = [1 if r["host_id"] is None else len(names[r["host_id"]]) for r in clean]
    area = lambda r: (label(r["neighbourhood_group"]), label(r["neighbourhood"]))
    room = lambda r: (label(r["room_type"]),)
    by_area = sorted(means((area(r), r["price_winsor"], n) for r, n in zip(clean, copies, strict=True)), key=lambda m: (-m[2], m[:2]))
    listings = Counter(r["host_id"] for r in clean)
    hosts = sorted(((n, h, listings[h] * len(own)) for h, own in names.items() if h is not None for n in own),
                   key=lambda m: (-m[2], m[1], m[0] is None, m[0] or ""))[:20]
    by_id = {f["id"]: f for f in flags}
    if name == "avg_price_by_area":
        return by_area
    if name == "top_priced_areas":
        return [(i, *row) for i, row in enumerate(by_area[:20], start=1)]
    if name == "room_type_offer":
        return list((Counter(room(r)[0] for r, n in zip(clean, copies, strict=True) for _ in range(n))).items())
    if name == "room_type_revenue_proxy":
        return means((room(r), r["revenue_proxy"], n) for r, n in zip(clean, copies, strict=True))
    if name == "avg_price_by_area_room":
        return means((area(r) + room(r), r["price_winsor"], n) for r, n in zip(clean, copies, strict=True))
    if name == "top_hosts":
        return hosts
    if name == "host_price_stats":
        prices = defaultdict(list)
        for r in clean:
            if r["host_name"] is not None and r["host_id"] in {h for _, h, _ in hosts[:10]}:
                prices[r["host_id"], r["host_name"]].append(r["price_winsor"])
        quartiles = lambda p: statistics.quantiles(p, n=4, method="inclusive") if len(p) > 1 else p * 3
        return [(*key, len(p), min(p), *quartiles(p), max(p), sum(p) / len(p)) for key, p in prices.items()]
    if name == "core_listing_text_features":
        return [(r["id"], *(None if r["id"] is None else by_id[r["id"]][f] for f in FLAGS)) for r, n in zip(clean, copies, strict=True) for _ in range(n)]
    if name == "price_vs_text_features":  # every copy in the fact meets every copy in the table of flags
        return means((room(r) + tuple(by_id[r["id"]][f] for f in ("has_wifi", "has_pool", "is_luxury")), r["price_winsor"], n * n)
                     for r, n in zip(clean, copies, strict=True) if r["id"] is not None)
    raise KeyError(name)
