"""Generate low-cardinality random tables with many ties, nulls, duplicates and boundary values.

All rows are synthetic test data, including the malformed text and documents.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from bidtrail import schemas
from tests import made_up
from tests.helpers import make_arrow_table, read_parquet_rows

SELLERS = ["Ash", "Ash", "Ash", "Ash ", "ash", "Écho", "\U0001d504", "Ａ", " "]
MISSING_SELLERS = [None, "", "\xa0　"]
SALES = ["7", "8", "9", "20010"]
PRINTED_IDS = [
    *SALES,
    *SALES,
    "007",
    "+8",
    "",
    "x9",
    " 9",
    str(2**64),
    str(2**64 - 1),
    "000",
]
LOT_IDS = ["1", "2", "3", "10", "30001", ""]
BIDS = [
    None,
    None,
    0.0,
    2e-16,
    4e-16,
    6e-16,
    1.0,
    1.0 + 2**-52,
    5.0,
    5.0,
    12.5,
    40.0,
    40.0,
    900.0,
]
TITLES = [
    None,
    "",
    "Oven",
    " oven　",
    "OVEN",
    "Two ovens",
    "Lathe, lathe & oven2",
    "Hingé",
]
DESCRIPTIONS = [
    None,
    "",
    "<p>An <b class='lathe'>oven</b>hinge &amp; \U0001d504oven 'x' </p>",
]
LOCATIONS = [None, "", "Örby, NV", "ÖRBY ,\xa0nv, Far", ", NV", "Örby"]
DATES = [None, "soon", "Fri 04-APR-2025 18:00", "31-Feb-2025", "01-Jan-1899"]
DATES += ["1-Xyz-2025 29-feb-2024"]
COUNTDOWNS = [
    None,
    -5,
    0,
    1,
    3600,
    3661,
    86_400,
    90_000,
    31_536_000,
    31_536_001,
    2**63 - 1,
]


def write_tables(output_dir: Path, seed: int, mixed_with: Path) -> None:
    gen = _RowGenerator(seed)
    tables = {
        "raw_pages": (schemas.RAW_PAGES, gen.with_copies(gen.pages())),
        "sale_sightings": (
            schemas.SALE_SIGHTINGS,
            gen.with_copies(gen.sale_sightings()),
        ),
        "lot_sightings": (schemas.LOT_SIGHTINGS, gen.with_copies(gen.lot_sightings())),
        "detail_sightings": (
            schemas.DETAIL_SIGHTINGS,
            gen.with_copies(gen.detail_sightings()),
        ),
        "stored_sales": (schemas.SALES, gen.sales()),
        "lots": (schemas.LOTS, gen.lots()),
        "lot_prices": (schemas.LOT_PRICES, gen.with_copies(gen.prices())),
        "chosen_sales": (schemas.CHOSEN_SALES, gen.with_copies(gen.chosen_sales())),
        "lot_dumps": (schemas.LOT_DUMPS, gen.dumps()),
        "legacy_export": (schemas.LEGACY_EXPORT, gen.with_copies(gen.legacy_rows())),
    }
    for name, (schema, rows) in tables.items():
        rows = [*rows, *read_parquet_rows(mixed_with, name)]
        gen.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")


class _RowGenerator(random.Random):
    def with_copies(self, rows):
        return [row for row in rows for _ in range(self.choice([1, 1, 1, 1, 2, 3]))]

    def times(self, run_id, time_col="seen_at"):
        jitter = self.choice([0, 0, 0, 1e-6, 0.5, 60, 61, 120, 120.000001, -5 * 3600])
        event_time = datetime(2025, 4, 2) + timedelta(hours=4 * run_id, seconds=jitter)
        delay = self.choice([0, 0, 5, 5, 600, 600.000001, 2 * 86_400])
        return {
            time_col: event_time,
            "landed_at": event_time + timedelta(seconds=delay),
        }

    def images(self):
        return [f"p{self.randrange(90)}" for _ in range(self.choice([0, 0, 1, 2, 3]))]

    def listing(self, auction_id):
        return {
            "auction_id": auction_id,
            "title": self.choice([None, "Yard", "Yard", "Yard", 'It\'s "on"  ']),
            "date": self.choice(DATES[:1] * 20 + DATES),
            "state": self.choice([None, "North", "North", "North"]),
            "auctioneer": self.choice(["Ash"] * 9 + SELLERS + MISSING_SELLERS),
            "is_live": self.random() < 0.8,
            "details_url": "d",
            "lots_url": "l",
        }

    def sales(self):
        for auction_id in sorted(set(PRINTED_IDS) - {"9"}):
            metadata = {"scraped_at": self.choice([None, datetime(2025, 3, 30, 2, 30)])}
            flags = {"is_live": auction_id in SALES or self.choice([None, False, True])}
            yield self.listing(auction_id) | metadata | flags | {
                "date": self.choice(DATES)
            }

    def sale_sightings(self):
        for run_id, page_pos in product(range(1, 16), range(1, 8)):
            metadata = {
                "run_id": run_id,
                "crawler_id": run_id % 2,
                "page_pos": page_pos,
            }
            yield self.listing(self.choice(PRINTED_IDS)) | metadata | self.times(run_id)

    def lot_sightings(self):
        for run_id, auction_id in product(range(1, 16), SALES):
            for page_pos in range(1, self.choice([0, 5, 9, 12])):
                yield self.times(run_id) | {
                    "run_id": run_id,
                    "auction_id": auction_id,
                    "page_pos": page_pos,
                    "lot_id": self.choice(LOT_IDS),
                    "auctioneer": self.choice(SELLERS + SELLERS[:5] + MISSING_SELLERS),
                    "lot_number": self.choice([None, "1", "1A"]),
                    "title": self.choice(TITLES),
                    "current_bid": self.choice(BIDS),
                    "seconds_remaining": self.choice(COUNTDOWNS),
                    "image_url": self.choice([None, "cover"]),
                    "url": f"link {run_id}.{page_pos}",
                }

    def detail_sightings(self):
        for run_id, auction_id, lot_id in product(range(1, 16), SALES, LOT_IDS):
            if self.random() < 0.7:
                yield self.times(run_id) | {
                    "run_id": run_id,
                    "auction_id": auction_id,
                    "lot_id": lot_id,
                    "description": self.choice([None, None, *DESCRIPTIONS]),
                    "location": self.choice([None, *LOCATIONS]),
                    "lot_images": self.choice([[], self.images()]),
                }

    def lot_keys(self, fraction):
        keys = product(sorted(set(SELLERS)), SALES, LOT_IDS)
        return [
            dict(zip(schemas.LOT_ID_COLUMNS, key))
            for key in keys
            if self.random() < fraction
        ]

    def lots(self):
        for key in self.lot_keys(0.55):
            yield key | {
                "title": self.choice(TITLES),
                "lot_number": self.choice([None, "1"]),
                "image_url": self.choice([None, "cover", "stock"]),
                "description": self.choice([None, *DESCRIPTIONS]),
                "location": self.choice(LOCATIONS),
                "lot_images": self.choice(
                    [None, self.images(), [*self.images(), "stock"]]
                ),
                "scraped_at": self.choice(
                    [None, datetime(2025, 3, 9), datetime(2025, 3, 10)]
                ),
            }

    def prices(self):
        intervals = [0, 0, 1, 299, 300, 600, 600, 601, 900, 3600, 86_400, 8 * 86_400]
        for key in self.lot_keys(0.7):
            scraped_at = self.choice(
                [datetime(2025, 2, 28, 23, 50), datetime(2025, 3, 30, 1, 50)]
            )
            for _ in range(self.choice([1, 3, 9, 20])):
                scraped_at += timedelta(seconds=self.choice(intervals))
                yield key | {"bid": self.choice(BIDS), "scraped_at": scraped_at}

    def chosen_sales(self):
        lists = {"watch": ["7", "8", "20010", "404"], "purge": ["7", "9", "404"]}
        return [
            {"auction_id": i, "list_name": name}
            for name, ids in lists.items()
            for i in ids
        ]

    def pages(self):
        for run_id in range(1, 13):
            sellers = ["Ash"] * 6 + ["Ash ", None, "&nbsp;"]
            items = [
                made_up.sale_item(
                    raw_id, self.choice(sellers), f"Run {run_id}", run_id % 5 > 0
                )
                for raw_id in self.choices(
                    PRINTED_IDS, k=self.choice([0, 9, 9, 12, 12])
                )
            ]
            yield from self.attempts(made_up.sale_list(run_id, *items))
            for auction_id in [*SALES, None]:
                bids = [
                    "",
                    "$5",
                    "5.",
                    "1,200",
                    "0",
                    "0.0000000000000002",
                    "0.0000000000000004",
                ]
                cards = [
                    made_up.lot_card(
                        lot_id, self.choice(bids), self.choice(["", "Anvil", "Vice"])
                    )
                    for lot_id in self.choices(LOT_IDS, k=self.choice([0, 3, 6, 8]))
                ]
                yield from self.attempts(made_up.lot_list(run_id, auction_id, *cards))
                for lot_id in self.sample([*LOT_IDS, None], 4):
                    text = self.choice([None, f"Text {run_id}"])
                    location = self.choice(LOCATIONS)
                    body = made_up.detail_body(
                        text, self.choice([[], self.images()]), location
                    )
                    yield from self.attempts(
                        made_up.make_detail_page(run_id, auction_id, lot_id, body)
                    )

    def attempts(self, page):
        in_outage = page["run_id"] == 7
        statuses = [200] * (0 if in_outage else 12) + [399, 400, 503, None]
        for _ in range(self.choice([0, 1, 1, 1, 1, 1, 2, 2, 3])):
            yield page | self.times(page["run_id"], "fetched_at") | {
                "fetch_id": self.getrandbits(62),
                "crawler_id": 100 + page["run_id"] % 2,
                "http_status": self.choice(statuses),
                "html": self.choice([page["html"]] * 18 + ["", None]),
            }

    def dumps(self):
        edge_values = [
            None,
            5,
            1.5,
            "5",
            True,
            [],
            ["a"],
            ["a", None],
            [None],
            [1],
            {"a": "b"},
        ]
        fields = [
            "lot_id",
            "url",
            "title",
            "location",
            "current_bid",
            "lot_images",
            "unknown",
        ]
        for dump_id in range(10**6, 10**6 + 200):
            lots = [
                made_up.lot(auction_id=self.choice(PRINTED_IDS), url="u")
                for _ in range(2)
            ]
            lots[1][self.choice(fields)] = self.choice(edge_values)
            document = {
                "total_lots": self.choice([2] * 12 + [2.0, 3, "2", None, True]),
                "lots": self.choice(
                    [lots] * 14 + [[lots[0], None], [lots[0], 1], lots[0], None]
                ),
            }
            text = json.dumps(document, indent=self.choice([None, 2]))
            malformed = [
                None,
                "",
                text[:-1],
                f"{text} x",
                f"log\n{text}",
                f"[{text}]",
                text * 2,
            ]
            malformed += [
                f"{text},{text}",
                f"{text}]}}",
                text.replace('"', "'"),
                "null",
            ]
            body = self.choice([text] * 30 + [f"\n {text}\t"] * 3 + malformed)
            yield {"dump_id": dump_id, "dumped_at": datetime(2025, 1, 1), "body": body}

    def legacy_rows(self):
        flags = [None, "", "T", "　true\n", "1", "0", "False", "yes", "t rue", "1.0"]
        bids = [None, "", "5", "-.5", "+5.", ".", "1e3", "1E+999"]
        bids += ["5 ", "5\n", "5d", "1,5", "５", "inf"]
        timestamps = [
            None,
            "2024-02-29 23:59:59",
            "2025-03-30 02:30:00",
            "2023-02-29 00:00:00",
        ]
        timestamps += [
            "1899-12-31 23:59:59",
            "9999-12-31 23:59:59",
            "2024-01-01 24:00:00",
        ]
        timestamps += [
            "2024-01-01 10:00:60",
            "2024-1-01 10:00:00",
            "2024-01-01 10:00:00\n",
        ]
        key_values = [SELLERS + MISSING_SELLERS, [None, "", "7"], [None, "1"]]
        column_values = [*key_values, flags, flags, bids, timestamps]
        for _ in range(200):
            yield dict(
                zip(schemas.LEGACY_EXPORT.names, map(self.choice, column_values))
            )
