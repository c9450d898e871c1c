"""A small shop dataset of edge cases. All data, including the malformed text, is synthetic.

Values have low cardinality, so ties, duplicates and boundary values are common. Keys are skewed:
one device, one user and one SKU each account for about a third of the rows.
"""

import json
from decimal import Decimal
from random import Random

from tests.rows import DAY, HOUR, change, log_line, ms, rule, time_text

LAST_VALID_MS = 4_102_444_799_999
_EDGE_CASE_EPOCH_MS = [None, -1, 0, LAST_VALID_MS, LAST_VALID_MS + 1, ms(0) * 1000]
_INVALID_TIMES = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2024-02-20T12:00:00",
    "2023-02-29 12:00:00",
    "2024-02-20 24:00:00",
    "2024-02-20 12:00:00\n",
    "2024-2-20 12:00:00",
    "1969-12-31 23:59:59",
    "2100-01-01 00:00:00",
]
# The bounds of the valid range, and a time in the DST gap of the test session's time zone.
_BOUNDARY_TIMES = ["1970-01-01 00:00:00", "2099-12-31 23:59:59", "2024-03-10 02:30:00"]
_INVALID_IDS = [None, "", "undefined", "-3", "03", "3 ", "3\n", "３", "1" * 19]
_PAGES = ["good_detail"] * 3 + [
    "cart",
    "cart",
    "trade",
    "trade",
    "payment",
    "good_list",
    None,
]
_SEARCHES = [
    "Tea tea",
    " green\tTEA ",
    "绿茶\u3000Éclair",
    "绿茶红茶",
    "红茶",
    "a,b",
    " ",
    "",
    None,
]
_SKU_COLUMNS = "id,sku_name,price,spu_id,tm_id,category3_id"
_EVENT_TABLES = ["cart_info", "favor_info", "order_refund_info", "comment_info"]

_MALFORMED_LINES = [
    None,
    "",
    " \t\r\n",
    "\u3000",
    "null",
    "17",
    "<html>",
    '[{"common":{"mid":"a"}}]',
    '{"common":{"mid":"a"}',
    '{"common":{"mid":"a"}} tail',
    '{"common":{"mid":"a"}}]}',
    '{"common":{"mid":"a"}},{"seal":1}',
    '{"common":{"mid":"a"},}',
    "{'common':{'mid':'a'}}",
    '{"common":{"mid":"a"},"ts":NaN}',
    '{"Common":{"mid":"a"}}',
    '{"common":"{}"}',
    '{"common":{}}',
    '{"common":{"mid":true}}',
    '{"common":{"mid":["a"]}}',
]
_IRREGULAR_LINES = [
    ' {"common":{"mid":""},"start":{}}\n',
    '{"common":{"mid":7,"is_new":1,"uid":12},"start":{"new":null},"page":{"page_id":"x"}}',
    '{"common":{"mid":"true","ch":false,"ar":"{x","vc":{"a":1}},"page":5,"ts":"1708401600000"}',
    '{"common":{"\\u006did":"b","a/b~":null},"page":{},"displays":{},"actions":"","ts":1.5}',
    '{"common":{"mid":"b"},"page":{"item":12,"during_time":"-7"},"ts":1708401600000,'
    '"displays":[1,null,{"item":[],"order":"2","pos_id":3000000000},{"item":"[1]"}]}',
    '{"common":{"mid":"b"},"start":{"loading_time":"fast"},"displays":[{"item":"1"}]}',
    '{"common":{"mid":"b"},"start":[1],"ts":true}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the rows of every input table, in arrival order."""
    generator = _DataGenerator(seed)
    facts = generator.facts()
    return {
        **facts,
        **generator.dimensions(),
        "page_log": generator.page_log(),
        "app_log": generator.app_log(),
        "db_changes": generator.db_changes(),
        "table_process": _build_routing_rules(facts),
    }


def _build_routing_rules(facts: dict[str, list[dict]]) -> list[dict]:
    columns = {name: ",".join(rows[0]) for name, rows in facts.items()}
    columns |= dict.fromkeys(_EVENT_TABLES, columns.pop("sku_events"))
    rules = [
        rule(0, table, "kafka", f"dwd_{table}", names)
        for table, names in columns.items()
    ]
    rules += [
        rule(0, "sku_info", "hbase", "dim_sku_info", _SKU_COLUMNS),
        rule(
            0,
            "sku_info",
            "hbase",
            "dim_sku_info",
            "id,price,,price,weight",
            on="update",
        ),
        rule(0, "sku_info", "kafka", "never", "id", on="delete"),
        rule(
            0,
            "sku_info",
            "hbase",
            "by name/名",
            "sku_name, id",
            on="read",
            sink_pk="sku_name",
        ),
        rule(0, "user_info", "hbase", "dim_user_info", "id,gender", sink_extend=" x"),
        rule(0, "user_info", "hbase", "dim_user_info", "id,gender", op="d", at=10),
        rule(0, "user_info", "hbase", "dim_user_info", "id,birthday", at=DAY),
        rule(0, "user_info", "clickhouse", "", "nothing", on="update", at=DAY),
        rule(0, "user_info", "clickhouse", "01", "id", on="update", at=10),
        rule(0, "user_info", "clickhouse", "", "", on="read"),
        rule(0, "order_info", "Kafka", "unusable", "id", on="update"),
        rule(0, "order_info", "kafka", "unusable", None, on="read"),
        rule(0, "base_trademark", None, None, "id"),
        rule(
            0, "base_trademark", "hbase", "dim_base_trademark", "id", on="read", op="d"
        ),
    ]
    return [row | {"seq": seq} for seq, row in enumerate(rules)]


class _DataGenerator(Random):
    def rarely(self, default, edge_cases=(None,), chance=0.08):
        return self.choice(edge_cases) if self.random() < chance else default

    def hot_id(self, max_id=9):
        return self.rarely(1 if self.random() < 0.3 else self.randint(1, max_id))

    def money(self):
        return self.rarely(
            Decimal(self.choice(["0.00", "5.00", "10.00", "19.99", "-5.00"]))
        )

    def start_time(self):
        """Return an offset in seconds from noon, on one of 12 days, often just before midnight."""
        return self.randrange(12) * DAY + self.choice([0, 7, HOUR, 12 * HOUR - 5])

    def delivered(self, rows, numbered=False):
        """Simulate duplicate delivery and late, out-of-order arrival for a few rows."""
        rows = rows + self.sample(rows, len(rows) // 12)
        order = sorted(range(len(rows)), key=lambda n: n + self.rarely(0, (9, 40, 200)))
        return [
            rows[n] | ({"seq": 3 * seq} if numbered else {})
            for seq, n in enumerate(order)
        ]

    def subject(self):
        item = self.rarely(str(self.hot_id() or 2), _INVALID_IDS)
        return {"item": item, "item_type": self.rarely("sku_id", ("activity_id", None))}

    def page_record(self, mid, event_time, is_entry):
        page = {
            "page_id": self.choice(_PAGES),
            "last_page_id": (
                self.choice([None, ""]) if is_entry else self.rarely("home", (" ",))
            ),
            "during_time": self.rarely(self.randrange(5000), (None, -9)),
            "source_type": self.rarely("query"),
            **self.subject(),
        }
        if page["page_id"] == "good_list":
            page |= {"item": self.choice(_SEARCHES), "item_type": "keyword"}
        displays = [
            self.rarely(
                {
                    "display_type": self.rarely("ad"),
                    "display_order": n,
                    **self.subject(),
                }
            )
            for n in range(self.randrange(4))
        ]
        actions = [
            self.rarely(
                {
                    "action_id": "cart_add",
                    "ts": self.rarely(ms(event_time + 6), _EDGE_CASE_EPOCH_MS),
                }
            )
            for _ in range(self.randrange(2))
        ]
        return {
            "mid": self.rarely(mid, chance=0.02),
            "uid": (
                self.hot_id(14)
                if mid == "default"
                else self.rarely(20 + len(mid), (None, 24))
            ),
            "ar": self.rarely("1"),
            "ch": self.choice(["web", "Web", "store", None]),
            "is_new": self.choice(["0", "1", "1", None]),
            "vc": self.rarely("v1", ("", None)),
            "page": self.rarely(page, chance=0.02),
            "displays": self.rarely(displays),
            "actions": self.rarely(
                [action and action | self.subject() for action in actions]
            ),
            "ts": self.rarely(ms(event_time), _EDGE_CASE_EPOCH_MS, chance=0.03),
        }

    def page_log(self, visits=90):
        records = []
        for _ in range(visits):
            mid = self.choice(["default", "default", "", "a", "A ", "abc"])
            event_time = self.start_time()
            for step in range(self.choice([1, 1, 2, 4, 14])):
                records.append(
                    self.page_record(mid, event_time, step == 0 and self.random() < 0.9)
                )
                event_time += self.rarely(
                    self.choice([0, 1, 9.999, 10]), (1800, 1800.001), chance=0.15
                )
        return self.delivered(
            sorted(records, key=lambda row: row["ts"] or 0), numbered=True
        )

    def app_log(self):
        lines = _MALFORMED_LINES + _IRREGULAR_LINES
        for row in self.page_log(visits=50):
            record = {
                key: row.pop(key) for key in ("page", "displays", "actions", "ts")
            }
            record["common"] = row | {"os": self.rarely("os")}
            if self.random() < 0.25:
                record["start"] = {
                    "loading_time": self.rarely(
                        self.randrange(30), (None, -1, "12"), chance=0.2
                    ),
                    "open_ad_id": self.choice([None, 4]),
                    "open_ad_skip_ms": self.choice([None, 0, 8]),
                }
            text = json.dumps(record).replace("display_order", "order")
            lines.insert(self.randint(len(lines) - 20, len(lines)), text)
        received_ms = [
            self.rarely(ms(n * 999), (-1, 0, 2**62)) for n in range(len(lines))
        ]
        return [
            log_line(n, text) | {"received_ms": received_ms[n]}
            for n, text in enumerate(lines)
        ]

    def facts(self):
        headers, lines, payments, events = [], [], [], []
        for order_id in range(80):
            order_time, user_id = self.start_time(), self.hot_id()

            def make_create_time(offsets, order_time=order_time, order_id=order_id):
                if order_id < len(_BOUNDARY_TIMES):
                    return {"create_time": _BOUNDARY_TIMES[order_id]}
                timestamp = time_text(order_time + self.choice(offsets))
                return {"create_time": self.rarely(timestamp, _INVALID_TIMES)}

            headers.append(self.header(order_id, user_id) | make_create_time([0]))
            for _ in range(40 if order_id == 5 else self.choice([0, 1, 2, 2, 4])):
                lines.append(
                    self.line(len(lines), order_id)
                    | make_create_time([0, 0, 0, -5, 5, -6, 6])
                )
            for _ in range(self.choice([0, 1, 1, 2])):
                payment = self.payment(len(payments), order_id)
                payments.append(payment | make_create_time([0, 60, 900, -1, 901]))
            for table in self.choices([*_EVENT_TABLES, "cart_info", "other"], k=3):
                event_id = sum(event["source_table"] == table for event in events)
                event = self.sku_event(event_id, table, order_id, user_id)
                events.append(event | make_create_time([0, 1, -DAY, -DAY - 1]))
        tables = {
            "order_info": headers,
            "order_detail": lines,
            "payment_info": payments,
        }
        tables["sku_events"] = events
        return {name: self.delivered(rows) for name, rows in tables.items()}

    def header(self, order_id, user_id):
        amount_cols = [
            "total_amount",
            "feight_fee",
            "coupon_reduce_amount",
            "original_total_amount",
        ]
        amount_cols.append("activity_reduce_amount")
        return {
            "id": order_id,
            "user_id": user_id,
            "province_id": self.hot_id(4),
            "order_status": self.rarely("1001", ("1099", "01001", None)),
            "expire_time": "later",
            **{name: self.money() for name in amount_cols},
        }

    def line(self, detail_id, order_id):
        split_cols = [
            "split_total_amount",
            "split_coupon_amount",
            "split_activity_amount",
        ]
        amount_cols = ["order_price", *split_cols]
        return {
            "id": detail_id,
            "order_id": self.rarely(order_id, (None, 999)),
            "sku_id": self.hot_id(16),
            "sku_num": self.rarely(self.randint(1, 3), (None, 0, -1)),
            "sku_name": self.rarely("old name", ("", None), chance=0.3),
            **{name: self.money() for name in amount_cols},
        }

    def payment(self, payment_id, order_id):
        return {
            "id": payment_id,
            "order_id": self.rarely(order_id, (None, 999)),
            "user_id": self.hot_id(),
            "total_amount": self.money(),
            "payment_type": self.choice(["1101", "1102", None]),
            "callback_time": self.rarely("confirmed", chance=0.3),
        }

    def sku_event(self, event_id, table, order_id, user_id):
        return {
            "id": event_id,
            "source_table": table,
            "user_id": user_id,
            "sku_id": self.hot_id(),
            "order_id": self.rarely(order_id),
            "refund_amount": self.money(),
            "refund_reason_type": self.rarely("1301"),
            "appraise": self.choice(["1201", "1204", None]),
        }

    def user(self, user_id):
        birthdays = [
            "1999-02-26",
            "1974-03-01",
            "1985-01-01",
            "2024-03-01",
            "2030-01-01",
        ]
        birthday = self.rarely(
            self.choice(birthdays), ("1899-12-31", "1999-2-3", None), chance=0.3
        )
        return {
            "id": user_id,
            "birthday": birthday,
            "gender": self.choice(["F", "m", "", None]),
        }

    def sku(self, sku_id):
        foreign_keys = {
            name: self.hot_id(4) for name in ("spu_id", "tm_id", "category3_id")
        }
        name = self.rarely(self.choice(['new "name"\n', "名"]), ("", None), chance=0.3)
        return {"id": sku_id, "sku_name": name, "price": self.money(), **foreign_keys}

    def dimensions(self):
        table_sizes = {"base_province": 3, "base_trademark": 3, "base_category3": 2}
        keys = [
            (table, n + 1) for table, size in table_sizes.items() for n in range(size)
        ]
        keys += [("base_dic", code) for code in (1001, 1101, 1201)]
        spu_names = ["Green tea TEA", None, "绿茶\u3000tea,"]
        return {
            "dim_user_info": [self.user(n) for n in range(1, 8)],
            "dim_sku_info": [self.sku(n) for n in range(1, 15) if n != 3],
            "dim_spu_info": [
                {"id": n, "spu_name": name} for n, name in enumerate(spu_names, 1)
            ],
            "dim_base": [
                dict(
                    id=n,
                    base_table=table,
                    dim_name=self.rarely(f"{table} {n}"),
                    iso_code="X",
                )
                | dict(area_code=f"A{n}", iso_3166_2=f"X-{n}")
                for table, n in keys
            ],
        }

    def image(self, row):
        """Return a CDC row image with string values and occasional missing or corrupt fields."""
        fields = {
            key: value if value is None else str(value) for key, value in row.items()
        }
        corrupted = {
            key: self.rarely(text, _INVALID_IDS, chance=0.03)
            for key, text in fields.items()
        }
        return {key: text for key, text in corrupted.items() if self.random() > 0.02}

    def db_changes(self):
        records = [
            change(0, row.get("source_table", table), after=self.image(row))
            for table, rows in self.facts().items()
            for row in rows
        ]
        factories = {
            "sku_info": lambda n: self.sku(n) | {"weight": n},
            "user_info": lambda n: self.user(n) | {"email": "nobody@example.com"},
            "order_info": lambda n: dict(
                id=n, order_status=self.rarely(self.randint(1001, 1007))
            ),
            "base_trademark": lambda n: {"id": n},
        }
        latest_images = {}
        for _ in range(250):
            key = table, row_id = self.choice([*factories, "sku_info"]), self.hot_id()
            op = self.choice("cuuudr")
            before = latest_images.get(key)
            after = self.rarely(
                self.image(factories[table](row_id)), (before, None), chance=0.2
            )
            latest_images[key] = self.rarely(after)
            event_time = self.choice(
                [0, 10, 12 * HOUR - 0.001, 12 * HOUR, self.start_time()]
            )
            record = change(
                0, table, op, None if op == "d" else after, before, event_time
            )
            topics = [
                "s",
                "s.shop",
                "s.shop.",
                f"s.shop_test.{table}",
                f".shop.{table}.x",
            ]
            edge_cases = [
                *({"topic": topic} for topic in topics),
                {"op": "t"},
                {"op": None},
            ]
            edge_cases += [{"ts_ms": -5}, {"ts_ms": 2**62}]
            records.append(record | self.rarely({}, edge_cases, chance=0.15))
        self.shuffle(facts := records[:-250])
        return self.delivered(facts[::2] + records[-250:] + facts[1::2], numbered=True)
