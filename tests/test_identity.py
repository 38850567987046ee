"""Relisted listings, label spellings and received reviews against plain walks over small rows."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from lodgeflow.operators.groups import linked_groups
from lodgeflow.plans import identity, trends
from lodgeflow.session import materialize


def first_lines(raw):
    lines = {}
    for r in sorted(raw, key=lambda r: -r["src_line"]):
        if r["id"] is not None:
            lines[r["snapshot_date"], r["id"]] = r
    return lines


def expected_relistings(raw):
    stays = defaultdict(list)
    for (day, i), r in sorted(first_lines(raw).items(), key=lambda x: x[0]):
        stays[i].append((day, r))
    words = lambda r: {w for w in re.findall(r"[^\W_]+", (r["name"] or "").lower())}
    out = {}
    for b, lines in stays.items():
        first, rb = lines[0]
        best = None
        for a, others in stays.items():
            last, ra = others[-1]
            wa, wb = words(ra), words(rb)
            same = all(ra[c] is not None and ra[c] == rb[c] for c in ("host_id", "neighbourhood"))
            if last < first and same and wa and wb and 5 * len(wa & wb) >= 3 * len(wa | wb):
                best = max(best or (0,), (len(wa & wb) / len(wa | wb), last, -a))
        if best:
            out[b] = (-best[2], first, best[0])
    start = lambda i: start(out[i][0]) if i in out else i
    return {(b, a, start(b), first, s) for b, (a, first, s) in out.items()}


def made_up_lines(n=400):
    rng = random.Random(2)
    title = lambda: " ".join(rng.choices(["Sunny", "loft", "LOFT", "by", "the", "park", "é7", "no_1", "!!"], k=rng.randint(0, 5)))
    return [{"snapshot_date": dt.date(2026, 1, rng.randint(1, 7)), "src_line": i, "id": rng.choice([None, *range(300)]), "name": rng.choice([None, title(), title()]),
             "host_id": rng.choice([None, 1, 1, 2]), "neighbourhood": rng.choice([None, "a", "a", "b"])} for i in range(n)]


def test_relisted_listings_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_lines()
    raw = spark.createDataFrame(rows, "snapshot_date date, src_line long, id long, name string, host_id long, neighbourhood string")
    got = {tuple(r) for r in identity.relisted(raw).collect()}
    assert got == expected_relistings(rows) and any(r[1] != r[2] for r in got)
    assert identity.relisted(raw.limit(0)).count() == 0


def test_listings_in_every_copy_are_not_compared(spark, monkeypatch):
    stored = {}

    def store(rows, purpose):
        stored[purpose] = materialize(rows, purpose)
        return stored[purpose]

    monkeypatch.setattr(identity, "materialize", store)
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    lines = [(d, i, i, "Loft", 1, "a") for d in days for i in range(50)] + [(days[0], 60, 60, "Attic", 1, "a"), (days[2], 61, 61, "attic", 1, "a")]
    raw = spark.createDataFrame(lines, "snapshot_date date, src_line long, id long, name string, host_id long, neighbourhood string")
    assert [tuple(r)[:3] for r in identity.relisted(raw).collect()] == [(61, 60, 60)]
    assert stored["listing_stays"].rows == 2


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    if len(a) == len(b):
        return i < len(a) and a[i + 1:] == b[i + 1:] and not (a[i] + b[i]).isdecimal() and not a[i].isdecimal() and not b[i].isdecimal()
    return any(b[:j] + b[j + 1:] == a and not b[j].isdecimal() for j in range(len(b)))


def test_label_proposals_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    spell = lambda: "".join(rng.choice(o) for o in ("Rr", "ií", ["v", "w"], ["e", "e", ""], "r", ["  ", " ", ""], ["1", "2"], ["", " ", "x"]))
    rows = [(spell(), rng.choice(["Aa", "aa", None, "ab", "Zone 10", "Zone 11", "Zones 11"]), "Old  Town") for _ in range(300)]
    raw = spark.createDataFrame(rows, "neighbourhood_group string, neighbourhood string, room_type string")
    got = {(r.column_name, r.label): (r.lines, r.proposed_label) for r in identity.label_proposals(raw).collect()}
    for at, column in enumerate(identity.LABEL_COLUMNS):
        values = [r[at] for r in rows if r[at] is not None]
        labels, group = sorted(set(values)), {v: v for v in values}
        for a in labels:
            for b in labels:
                x, y = identity.plain_form(a), identity.plain_form(b)
                if x == y or (min(len(x), len(y)) >= 5 and len(y) - len(x) in (-1, 0, 1) and one_edit(x, y)):
                    old, new = group[a], group[b]
                    group = {v: new if g == old else g for v, g in group.items()}
        for v in labels:
            same = [w for w in labels if group[w] == group[v]]
            assert got.pop((column, v)) == (values.count(v), min(same, key=lambda w: (-values.count(w), w)))
    assert not got and identity.plain_form(" Ríver \t SIDE ") == "river side"


def test_groups_of_chains_and_stars(spark):
    order = random.Random(1).sample(range(200), 200)
    links = list(zip(order, order[1:], strict=False)) + [(300, i) for i in range(301, 340)] + [(400, 400)]
    roots = {r.node: r.root for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(200)} | {i: 300 for i in range(300, 340)} | {400: 400}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_received_reviews_sum_to_highest_minus_first(spark, data_root, scale):
    raw = spark.read.parquet(f"{data_root}/{scale}/listings_raw.parquet").collect()
    highest, want = {}, defaultdict(lambda: [0, 0, 0])
    for (day, i), r in sorted(first_lines([r.asDict() for r in raw]).items(), key=lambda x: x[0]):
        now = r["number_of_reviews"]
        if now is None:
            continue
        if i in highest:
            cell = want[day, "UNKNOWN" if r["neighbourhood_group"] is None else r["neighbourhood_group"]]
            cell[0] += 1
            cell[1] += max(0, now - highest[i])
            cell[2] += now < highest[i]
        highest[i] = max(now, highest.get(i, now))
    got = {(r[0], r[1]): list(r[2:]) for r in trends.reviews_received_report(spark, f"{data_root}/{scale}").collect()}
    assert got == want
