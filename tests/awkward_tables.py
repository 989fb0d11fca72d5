"""Small edge-case input tables with ties, duplicates, nulls and boundary values.

All data is synthetic, including the misspelled and malformed text.
"""

import json
import random
import unicodedata
from datetime import date, datetime, time, timedelta

from cratewise.sources import schemas

NAN = float("nan")


def _make_region(
    name, region_no, prefix, planned_dcs, base_orders, lat_min, lon_min, *cities
):
    return {
        "region": name,
        "region_no": region_no,
        "prefix": prefix,
        "planned_dcs": planned_dcs,
        "base_orders": base_orders,
        "lat_min": lat_min,
        "lat_max": lat_min + 2,
        "lon_min": lon_min,
        "lon_max": lon_min + 2,
        "places": [{"department": f"Alto {city}", "city": city} for city in cities],
    }


def _labels(kind, *names):
    return [{"label": name, "kind": kind, "weight": 1 / len(names)} for name in names]


CONFIGURATION = {
    schemas.REGIONS: [
        _make_region("Súr", 7, "SUR", 20, 90, -4.0, 10.0, "Ébano"),
        _make_region("North", 3, "NOR", 30, 200, 10.0, 20.0, "Alder", "Birch", "Cedar"),
        _make_region("O'West", 9, "WES", 0, 50, 30.0, -30.0, "Fir"),
    ],
    schemas.BRANDS: [
        {"brand": "Té Ñu", "category": "Tea", "weight": 0.5},
        {"brand": "H2-Pop", "category": "Soda", "weight": 0.3},
        {"brand": "Ámbar", "category": "Soda", "weight": 0.2},
    ],
    schemas.LABELS: [
        *_labels("dc_type", "Mega-Hub", "Fábrica"),
        *_labels("channel", "Kiosk", "BAR-Café"),
        *_labels("category", "Tea", "Soda", "Milk"),
        *_labels("promo_name", "Spring", "Autumn"),
    ],
}

_CENTER_IDS = [f"DC-NOR-{n:04d}" for n in range(1, 9)] + [
    "dc-nor-0001",
    "DC-NOR-0001 ",
    "Ñ",
    "😀",
    "",
]
_REGIONS = (
    ["North"] * 5 + ["Súr"] * 4 + ["north", "SÚR", "North ", "ALL", "XX", "", None]
)
_EDGE_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2023-02-28 2023-03-01 2023-12-31 2024-01-01 2024-02-28 2024-02-29 2024-03-01 2025-02-28 "
        "2025-03-01 2025-09-03 2025-09-04 2025-09-30 2025-10-01 2026-03-31 2026-04-13 2026-04-14"
    ).split()
]
_EDGE_LOADS = [
    datetime(2026, month, 1) - timedelta(microseconds=offset)
    for month in (1, 3, 4)
    for offset in (0, 1)
]


def with_row_ids(records, first_row_id=1):
    """Return the records with sequential ``row_id`` values and a default ``loaded_at`` where missing."""
    return [
        {
            "loaded_at": datetime(2026, 1, 1) + timedelta(minutes=i),
            **record,
            "row_id": first_row_id + i,
        }
        for i, record in enumerate(records)
    ]


def make_records(columns, *rows):
    """Build records with row IDs from space-separated column names and rows of matching values."""
    return with_row_ids(dict(zip(columns.split(), row, strict=True)) for row in rows)


def make_edge_case_tables(seed=7):
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        **CONFIGURATION,
        schemas.CENTERS: _assign_random_row_ids(rng, _make_centers(rng)),
        schemas.SALES: _assign_random_row_ids(rng, _make_sales(rng)),
        schemas.PURCHASES: _assign_random_row_ids(rng, _make_purchases(rng)),
        schemas.PROMOTIONS: _assign_random_row_ids(rng, _make_promotions(rng)),
        schemas.DOCUMENTS: _make_documents(rng),
        schemas.TOGGLES: _make_toggles(rng),
    }


def _assign_random_row_ids(rng, records):
    """Assign non-contiguous row IDs that extend beyond 32 bits and are independent of file order."""
    row_ids = rng.sample(range(1, 2**40), len(records))
    return [{**record, "row_id": row_id} for record, row_id in zip(records, row_ids)]


def _random_name_variant(rng, *names):
    name = rng.choice(names)
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = decomposed.encode("ascii", "ignore").decode()
    variants = [
        name.lower(),
        name.upper(),
        f" {name} ",
        decomposed,
        decomposed.upper(),
        unaccented,
    ]
    return rng.choice([name] * 14 + variants + [f"{name}\t", "ALL", "OTHER", "", None])


def _random_date(rng, start, num_days):
    if rng.random() < 0.15:
        return rng.choice([*_EDGE_DAYS, None, None, None])
    return start + timedelta(days=rng.randrange(num_days))


def _random_load_time(rng, event_date):
    if event_date is None or rng.random() < 0.3:
        return rng.choice(_EDGE_LOADS)
    return datetime.combine(event_date, time(6)) + timedelta(
        days=rng.choice([1, 1, 1, 20, 400])
    )


def _make_centers(rng):
    code_formats = [
        "NOR{:03d}",
        "SUR{}",
        "NOR9999{}",
        "nor{:03d}",
        "XXX{:03d}",
        "NOR{:03d}\n",
        "SUR-{}",
    ]
    return [
        {
            "dc_id": rng.choice(_CENTER_IDS) if i % 4 else f"DC-SUR-{i:04d}",
            "dc_code": rng.choice(code_formats).format(i),
            "dc_name": rng.choice(["Depot", "x" * 500, None]),
            "dc_type": _random_name_variant(rng, "Mega-Hub", "Fábrica", "Kiosk"),
            "region": rng.choice(_REGIONS),
            "opened_date": rng.choice([date(2000, 2, 29), *_EDGE_DAYS[-4:], None]),
            "latitude": rng.choice(
                [10.0, 11.25, 12.0, -3.0, 0.0, 0.0, 91.0, -90.0, None]
            ),
            "longitude": rng.choice(
                [20.0, 21.0, 22.0, 11.5, 0.0, 0.0, 180.0, -179.5, None]
            ),
            "is_24h": rng.choice([True, True, False, None]),
            "dock_count": rng.choice([1, 48, 0, 49, -3, 12, None]),
            "monthly_capacity_units": rng.choice([5000, 900, 0, -1, None]),
        }
        for i in range(1, 61)
    ]


def _make_sales(rng):
    def make_report(center_id, day, orders):
        return {
            "sale_date": day,
            "dc_id": center_id,
            "orders_delivered": orders,
            "orders_cancelled": rng.choice([0, 1, 4, None]),
            "units_sold": rng.choice([0, -5, None, *range(10, 900, 70)]),
            "revenue_cop": rng.choice(
                [0.0, -1000.0, None, 5.0, 15.0, 25.0, 7000.0, 123457.0]
            ),
            "discount_cop": rng.choice([0.0, 3.0, None]),
            "cogs_cop": rng.choice([2.0, 600.0, None]),
            "fill_rate_pct": rng.choice(
                [0.0, 0.5, 0.7, 0.899, 0.9, 0.95, 1.0, 1.2, -0.1, NAN, None]
            ),
            "returns_units": rng.choice([0, 2, None]),
            "loaded_at": _random_load_time(rng, day),
        }

    order_counts = [None, 0, -2, 2, 2, 10, 900, *range(40, 60)]
    center_ids = [*_CENTER_IDS, "DC-ZZ-9000"]
    reports = [
        make_report(
            rng.choice(center_ids),
            _random_date(rng, date(2025, 11, 10), 165),
            rng.choice(order_counts),
        )
        for _ in range(2500)
    ]
    march_days = [date(2026, 3, 1) + timedelta(days=offset) for offset in range(30)]
    reports += [
        make_report("CLOSED-SUNDAYS", day, 0 if day.weekday() == 6 else 30)
        for day in march_days
    ]
    reports += [
        make_report("FADING", day, max(0, 40 - 6 * offset))
        for offset, day in enumerate(march_days)
    ]
    reports += [make_report("IDLE", day, 0) for day in march_days]
    return [
        *reports,
        make_report("ONE-DAY", march_days[9], 5),
        make_report("UNDATED", None, 5),
    ]


def _make_purchases(rng):
    outlet_ids = [f"POS-NOR-{i:07d}" for i in range(40)]
    outlet_ids += [
        "POS-XX-0000000",
        "POS-NOR-0000001\n",
        "pos-nor-0000001",
        "POS-SUR-000001",
        "",
        "😀",
    ]
    purchases = []
    for _ in range(1800):
        day, outlet_index = _random_date(rng, date(2026, 1, 20), 70), rng.randrange(
            len(outlet_ids)
        )
        center_ids = [
            _CENTER_IDS[(outlet_index % 5 * 3 + offset) % 13]
            for offset in (0, 0, 0, outlet_index % 3)
        ]
        purchases.append(
            {
                "activity_date": day,
                "pos_id": outlet_ids[outlet_index],
                "dc_id": rng.choice([*center_ids * 4, "DC-ZZ-9000", None]),
                "region": rng.choice(_REGIONS),
                "channel": _random_name_variant(rng, "Kiosk", "BAR-Café"),
                "brand": _random_name_variant(rng, "Té Ñu", "H2-Pop", "Ámbar"),
                "category": rng.choice(["Tea", "Soda", "soda", None]),
                "units_purchased": rng.choice([1, 6, 24, 100, 0, -50, None]),
                "ticket_value_cop": rng.choice(
                    [100.0, 100.0, 2500.0, 0.0, -70.0, None]
                ),
                "promo_applied": rng.choice([True, False, None]),
                "sku_count": rng.choice([1, 2, None]),
                "loaded_at": _random_load_time(rng, day),
            }
        )
    purchases.append({"pos_id": outlet_ids[0], "loaded_at": _EDGE_LOADS[0]})
    duplicates = rng.sample(purchases, 60) + purchases[-2:] * 9
    return purchases + [
        {**purchase, "loaded_at": rng.choice(_EDGE_LOADS)} for purchase in duplicates
    ]


def _make_promotions(rng):
    promotions = []
    for i in range(120):
        start_date = (
            _random_date(rng, date(2026, 1, 1), 100) if i else date(2025, 10, 29)
        )
        end_dates = [
            (start_date or date(2026, 3, 1)) + timedelta(days=days)
            for days in (0, 5, 14, 30, -10)
        ]
        promotions.append(
            {
                "promo_id": f"PROMO-2026-{i:03d}",
                "promo_name": rng.choice(["Spring", None]),
                "start_date": start_date,
                "end_date": rng.choice(
                    [*end_dates, date(2026, 4, 13), date(9999, 12, 31), None]
                ),
                "region": rng.choice(["ALL", "ALL", "North", "Súr", "XX", None]),
                "brand": "Ámbar",
                "discount_type": rng.choice(
                    ["percentage", "Percentage", "rebate", None]
                ),
                "discount_value": rng.choice([10.0, 100.0, 100.5, None]),
                "target_channel": rng.choice(
                    ["ALL", "ALL", "ALL", "Kiosk", "kiosk", None]
                ),
                "target_brand": rng.choice(["ALL", "ALL", "Té Ñu", "Ámbar", "", None]),
                "units_moved": 5000,
                "budget_cop": rng.choice([1e6, 250.0, 0.0, NAN, None]),
            }
        )
    return promotions


def _make_documents(rng):
    def inject_missing_values(record):
        retained_fields = {
            key: value for key, value in record.items() if rng.random() > 0.05
        }
        return {
            key: None if rng.random() < 0.06 else value
            for key, value in retained_fields.items()
        }

    def make_step(step_number):
        fields = {
            "id": f"s{rng.randrange(9)}",
            "stepNumber": step_number,
            "title": 'say "hi"\n\\ 😀',
        }
        return inject_missing_values(
            {**fields, "tips": rng.choice([[], ["a", ""]]), "extra": {"id": "x"}}
        )

    def make_track():
        text_fields = dict.fromkeys(
            ("title", "subtitle", "description", "icon", "color"), "é ✓"
        )
        return inject_missing_values(
            {
                "id": rng.choice(["a", "b", "c", "A", ""]),
                **text_fields,
                "estimatedMinutes": 45,
                "participantCount": rng.randrange(3),
                "steps": [make_step(i) for i in range(rng.choice([0, 3, 8]))],
                "faq": [
                    inject_missing_values({"question": "?", "answer": "!"})
                    for _ in range(rng.randrange(3))
                ],
                "Title": "another key",
            }
        )

    bodies = [
        json.dumps(
            {"tracks": [make_track() for _ in range(5)]},
            indent=i % 2 or None,
            ensure_ascii=i < 6,
        )
        for i in range(12)
    ]
    valid_json = bodies[0]
    bodies += [
        None,
        "",
        " ",
        "null",
        "{}",
        "[]",
        '{"tracks": null}',
        '{"tracks": []}',
        f"[{valid_json}]",
    ]
    bodies += [
        valid_json[:-1],
        valid_json[:-2],
        valid_json[:300],
        valid_json + "}",
        valid_json + " x",
        f"{valid_json},{valid_json}",
    ]
    bodies += [
        valid_json + valid_json,
        "{'tracks': [{'id': 'a'}]}",
        f"\n {valid_json}\n",
    ]
    return [{"doc_id": doc_id, "body": body} for doc_id, body in enumerate(bodies)]


def _make_toggles(rng):
    toggles = [
        {
            "toggle_id": i,
            "user_id": rng.choice([1, 1, 2, 2**33, None]),
            "doc_id": rng.randrange(rng.choice([3, 12, 32])),
            "track_id": rng.choice(["a", "a", "b", "A", "", "zz"]),
            "step_id": rng.choice(["s0", "s1", "s2", "S1", "ñ", "😀", "", "", None]),
            "toggled_at": rng.choice([datetime(2026, 3, 8, 2, i % 60), None]),
            "loaded_at": rng.choice(_EDGE_LOADS),
        }
        for i in range(1500)
    ]
    return toggles + rng.choices(toggles, k=200)
