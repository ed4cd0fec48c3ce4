"""A small card migration dataset in which nearly every row is an edge case.

All names, notes and payloads are synthetic, and any corruption is deliberate. Values are
sampled from short lists so that ties, duplicates and near matches are common.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tieout.jobs.tables import ASSETS_RULE

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")


def _struct_array(fields: Mapping[str, pa.DataType]) -> pa.DataType:
    return pa.list_(pa.struct(fields))


def _reverse_fields(fields: Mapping[str, pa.DataType]) -> dict[str, pa.DataType]:
    return dict(reversed(fields.items()))


_ADDRESS = {"street": TEXT, "city": TEXT, "postcode": TEXT}
_HOUSING = {"housing_type": TEXT, "monthly_payment": LONG, "reported_ts": TIME}
_MAPPED_TYPES = [TEXT, TEXT, TEXT, TEXT, TIME, LONG, LONG]
_INCOME = dict(zip(ASSETS_RULE.mapping, _MAPPED_TYPES)) | {"annual_income": LONG}
_ASSET = dict(zip(ASSETS_RULE.mapping.values(), _MAPPED_TYPES))
_TARGET_ASSETS = _struct_array(_reverse_fields(_ASSET) | {"currency_code": TEXT})
_EMPLOYER = {"employer_name": TEXT, "sector": TEXT}
_APPLICANT = {
    "full_name": TEXT,
    "employer": pa.struct(_EMPLOYER),
    "contact_order": pa.list_(TEXT),
}
_DECISION = {"step_name": TEXT, "outcome": TEXT, "reason_codes": pa.list_(TEXT)}
_ACCOUNT = {
    "acct_id": LONG,
    "portfolio_id": LONG,
    "holder_id": LONG,
    "holder_name": TEXT,
    "acct_status": TEXT,
    "open_date": pa.date32(),
    "credit_limit": INT,
    "balance": pa.decimal128(12, 2),
    "apr": pa.float64(),
    "paperless": pa.bool_(),
    "card_token": pa.binary(),
    "updated_ts": TIME,
    "agent_notes": TEXT,
    "tags": pa.list_(TEXT),
    "address": pa.struct(_ADDRESS),
    "housing": _struct_array(_HOUSING),
    "income": _struct_array(_INCOME),
    "assets": _struct_array(_ASSET),
}
_POSTING = {
    "acct_id": LONG,
    "posting_seq": LONG,
    "posted_ts": TIME,
    "posting_type": TEXT,
    "amount": pa.decimal128(12, 2),
    "currency_code": TEXT,
    "fx_rate": pa.float64(),
    "memo": TEXT,
}
_APPLICATION = {
    "app_ref": TEXT,
    "acct_id": LONG,
    "submitted_ts": TIME,
    "applicant": pa.struct(_APPLICANT),
    "decisions": _struct_array(_DECISION),
    "bureau_scores": pa.list_(INT),
    "form_fields": pa.map_(TEXT, TEXT),
}
_OLD_INCOME = {
    name: dtype
    for name, dtype in _INCOME.items()
    if name not in ("strategy_name", "untaxed_income_amount")
}

TABLE_SCHEMAS = {
    "portfolios": {"portfolio_id": LONG, "portfolio_name": TEXT, "wave": INT},
    "legacy_accounts": _ACCOUNT | {"branch_code": TEXT},
    "target_accounts": {
        **_ACCOUNT,
        "credit_limit": LONG,
        "balance": pa.decimal128(18, 2),
        "address": pa.struct(_reverse_fields(_ADDRESS) | {"delivery_zone": TEXT}),
        "housing": _struct_array(_reverse_fields(_HOUSING)),
        "income": _struct_array(
            {n: t for n, t in _INCOME.items() if not n.endswith("_amount")}
        ),
        "assets": _TARGET_ASSETS,
        "load_id": LONG,
        "loaded_ts": TIME,
    },
    "legacy_postings": _POSTING,
    "target_postings": _POSTING | {"amount": pa.decimal128(18, 4), "loaded_ts": TIME},
    "legacy_applications": _APPLICATION | {"income": _struct_array(_OLD_INCOME)},
    "target_applications": {
        **_APPLICATION,
        "applicant": pa.struct(
            _reverse_fields(_APPLICANT)
            | {"employer": pa.struct(_reverse_fields(_EMPLOYER))}
        ),
        "decisions": _struct_array(_reverse_fields(_DECISION)),
        "bureau_scores": pa.list_(LONG),
        "assets": _TARGET_ASSETS,
    },
    "account_changes": {
        "change_id": LONG,
        "acct_id": LONG,
        "change_type": TEXT,
        "changed_ts": TIME,
        "arrived_ts": TIME,
        **{
            name: _ACCOUNT[name]
            for name in ("acct_status", "credit_limit", "income", "assets")
        },
    },
    "asset_messages": {
        "message_id": LONG,
        "acct_id": LONG,
        "published_ts": TIME,
        "payload": TEXT,
    },
    "renumberings": {"old_acct_id": LONG, "new_acct_id": LONG, "renumbered_ts": TIME},
    "pair_reviews": {
        "review_id": LONG,
        "acct_id": LONG,
        "reviewed_ts": TIME,
        "is_defect": pa.bool_(),
    },
}

# 02:30 on this date falls in the daylight saving time gap in America/New_York.
BASE_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 123456)
_OFFSET_SECONDS = [0, 0.0005, 0.9, 1, 3600, -18000, 86400, 86400.000001, 200000]
_EDGE_CASE_VALUES = {
    TEXT: [
        "",
        "a",
        "A",
        " a ",
        "ab",
        "é",
        "e\u0301",
        "?",
        "ß",
        "SS",
        '"\\\n',
        "\U0001d11e",
    ],
    INT: [0, 1, 2**31 - 1],
    LONG: [0, 1, -5, 2**63 - 1],
    TIME: [BASE_TIMESTAMP + timedelta(seconds=offset) for offset in _OFFSET_SECONDS],
    pa.date32(): [date(1999, 12, 31), date(2020, 2, 29)],
    pa.float64(): [0.0, -0.0, 1.0, 1.0000005, 1.5, math.nan, math.inf],
    pa.bool_(): [True, False],
    pa.binary(): [b"", b"\x00", b"\xff"],
    pa.decimal128(12, 2): [
        Decimal(text) for text in ("0", "1", "1.01", "-1", "9999999999.99")
    ],
    pa.decimal128(18, 2): [Decimal(text) for text in ("0", "1", "9999999999999999.99")],
    pa.decimal128(18, 4): [
        Decimal(text) for text in ("0", "1", "1.01", "1.0101", "-1")
    ],
}
_INCOME_SOURCES = ["CUSTOMER_PROVIDED"] * 4 + [
    "customer_provided",
    "CUSTOMER_PROVIDED ",
    "MODELED",
    None,
]
_INVALID_PAYLOADS = [
    None,
    "",
    "[]",
    "{}",
    '{"assets":[{}',
    '{"assets":[]} and more',
    '{"Assets":[]}',
    '{"assets":{}}',
    '{"assets":[null]}',
    '{"assets":[{"assets_amount":"7"}]}',
    '{"assets":[{"untaxed_income_amount":7.0}]}',
    '{"assets":[{"assets_reported_utc_timestamp":"2025-02-30T00:00:00"}]}',
]


class EdgeCaseGenerator:
    """Seeded random generator of edge-case values and rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self) -> datetime:
        return self.random.choice(_EDGE_CASE_VALUES[TIME])

    def value(self, dtype: pa.DataType, name: str = ""):
        if name == "incm_source":
            return self.random.choice(_INCOME_SOURCES)
        if self.chance(0.4 if name.endswith("_amount") or name == "assets" else 0.15):
            return None
        if pa.types.is_map(dtype):
            keys = self.random.sample(["", "a", "A", "b"], self.random.randrange(4))
            return [(key, self.value(dtype.item_type)) for key in keys]
        if pa.types.is_list(dtype):
            items = [
                self.value(dtype.value_type) for _ in range(self.random.randrange(3))
            ]
            return items + items[: self.random.randrange(2)]
        if pa.types.is_struct(dtype):
            all_null = self.chance(0.15)
            return {
                f.name: None if all_null else self.value(f.type, f.name) for f in dtype
            }
        return self.random.choice(_EDGE_CASE_VALUES[dtype])

    def row(self, table: str, **overrides) -> dict:
        return {
            name: self.value(dtype, name)
            for name, dtype in TABLE_SCHEMAS[table].items()
        } | overrides

    def damaged(self, value, dtype: pa.DataType):
        """Return ``value`` with one random mutation, often in a nested field or element."""
        if value and pa.types.is_struct(dtype) and self.chance(0.7):
            field = self.random.choice(list(dtype))
            return value | {field.name: self.damaged(value.get(field.name), field.type)}
        if value and pa.types.is_list(dtype) and self.chance(0.8):
            mutated = [self.damaged(value[0], dtype.value_type), *value[1:]]
            return self.random.choice(
                [mutated, mutated, value[::-1], value[1:], value + value[:1]]
            )
        if value and dtype == TIME and self.chance(0.5):
            return value + timedelta(microseconds=300)
        return self.value(dtype)

    def moved(
        self, row: dict, table: str, error_rate: float, protected: tuple[str, ...]
    ) -> dict:
        """Simulate migrating ``row``: reverse arrays and randomly corrupt unprotected columns."""
        migrated = {}
        for name, dtype in TABLE_SCHEMAS[table].items():
            value = row[name][::-1] if isinstance(row[name], list) else row[name]
            corrupt = name not in protected and self.chance(
                4 * error_rate if name == "assets" else error_rate
            )
            migrated[name] = self.damaged(value, dtype) if corrupt else value
        return migrated

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + [row for row in rows if self.chance(0.1)]
        return self.random.sample(rows, len(rows))


def expected_assets(row: dict) -> list:
    """Apply the assets rule in plain Python, as a reference implementation."""
    return row.get("assets") or [
        {new: item.get(old) for old, new in ASSETS_RULE.mapping.items()}
        for item in row["income"] or []
        if item
        and item["incm_source"] == "CUSTOMER_PROVIDED"
        and any(item.get(name) is not None for name in ASSETS_RULE.any_not_null)
    ]


def _accounts(make: EdgeCaseGenerator) -> tuple[list[dict], list[dict]]:
    """Generate legacy and target accounts.

    Portfolios 1 to 3 have every defect type. The many small ones have valid keys and few defects.
    """
    legacy, target = [], []
    for i in range(-5, 400):
        is_dirty = i < 250
        portfolio = i % 3 + 1 if is_dirty else 10 + i % 50
        key = None if is_dirty and make.chance(0.03) else i
        row = make.row("legacy_accounts", acct_id=key, portfolio_id=portfolio)
        row_counts = [0, 1, 1, 1, 1, 1, 1, 2, 4] if is_dirty else [1] * 15 + [2]
        protected = ("acct_id", "portfolio_id", "load_id", "loaded_ts")
        for version in range(make.random.choice(row_counts)):
            legacy.append(
                make.moved(row, "legacy_accounts", 0.05 * min(version, 1), protected)
            )
        for _ in range(make.random.choice(row_counts)):
            assets_source = (
                make.random.choice(legacy)
                if legacy and is_dirty and make.chance(0.1)
                else row
            )
            loaded = row | {
                "portfolio_id": 99 if is_dirty and make.chance(0.02) else portfolio,
                "assets": expected_assets(assets_source),
                "load_id": make.random.randrange(60),
                "loaded_ts": make.moment(),
            }
            target.append(
                make.moved(
                    loaded, "target_accounts", 0.06 if is_dirty else 0.02, protected
                )
            )
    return legacy, target


def _generate_postings(make: EdgeCaseGenerator) -> tuple[list[dict], list[dict]]:
    sequence_numbers = [
        base + i for base in (-3, 2**14 - 3, 2**39 - 3, 2**62) for i in range(6)
    ]
    legacy, target = [], []
    for acct_id in range(-8, 12):
        for posting_seq in make.random.sample(sequence_numbers, 18):
            row = make.row(
                "legacy_postings",
                acct_id=acct_id,
                posting_seq=posting_seq,
                posted_ts=make.moment(),
            )
            legacy += [row] * make.chance(0.95)
            for _ in range(make.random.choice([0, 0, 1, 1, 1, 1, 2, 3])):
                loaded = row | {"loaded_ts": make.moment()}
                target.append(
                    make.moved(loaded, "target_postings", 0.08, ("loaded_ts",))
                )
    return make.with_copies(legacy), make.with_copies(target)


def _generate_applications(make: EdgeCaseGenerator) -> tuple[list[dict], list[dict]]:
    legacy = [make.row("legacy_applications", app_ref=f"AP-{i}") for i in range(120)]
    target = []
    for row in legacy[3:]:
        ref = row["app_ref"].lower() if make.chance(0.05) else row["app_ref"]
        loaded = row | {"app_ref": ref, "assets": expected_assets(row)}
        target.append(make.moved(loaded, "target_applications", 0.12, ("app_ref",)))
    return legacy, target


def _generate_messages(make: EdgeCaseGenerator, accounts: list[dict]) -> list[dict]:
    messages = []
    for message_id in range(200):
        account = make.random.choice(accounts)
        body = {"layout": 2, "assets": account["assets"] or []}
        payload = json.dumps(
            body, default=datetime.isoformat, ensure_ascii=make.chance(0.5)
        )
        messages.append(
            {
                "message_id": message_id,
                "acct_id": account["acct_id"] or 1000,
                "published_ts": make.moment(),
                "payload": (
                    make.random.choice(_INVALID_PAYLOADS)
                    if make.chance(0.25)
                    else payload
                ),
            }
        )
    return make.with_copies(messages)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    make = EdgeCaseGenerator(seed)
    randrange = make.random.randrange
    tables = {}
    for name, generate in (
        ("accounts", _accounts),
        ("postings", _generate_postings),
        ("applications", _generate_applications),
    ):
        tables[f"legacy_{name}"], tables[f"target_{name}"] = generate(make)

    tables["portfolios"] = [
        {"portfolio_id": i, "portfolio_name": f"P{i}", "wave": i % 2 + 1}
        for i in range(1, 55)
    ]
    tables["asset_messages"] = _generate_messages(make, tables["target_accounts"])
    tables["account_changes"] = make.with_copies(
        [
            make.row(
                "account_changes",
                change_id=i,
                acct_id=randrange(-20, 150),
                change_type=make.random.choice("IUUUDd"),
                changed_ts=make.moment(),
                arrived_ts=make.moment(),
            )
            for i in range(300)
        ]
    )
    chain = make.random.sample(range(500, 520), 20)
    edges = [(randrange(-5, 300), randrange(-5, 300)) for _ in range(180)]
    edges += [*zip(chain, chain[1:]), (600, 600), (601, 602), (602, 601), (603, 601)]
    tables["renumberings"] = make.with_copies(
        [
            {"old_acct_id": a, "new_acct_id": b, "renumbered_ts": make.moment()}
            for a, b in edges
        ]
    )
    tables["pair_reviews"] = [
        make.row(
            "pair_reviews",
            review_id=i,
            acct_id=randrange(250),
            reviewed_ts=datetime(2025, 4, randrange(14, 18)),
        )
        for i in range(200)
    ]
    return tables


def write_file(data_dir: Path, table: str, rows: list[dict], part: int = 0) -> None:
    """Write ``rows`` as one Parquet part file of a table."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table]))
    pq.write_table(arrow_table, path / f"part-{part}.parquet")


def write(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table as two Parquet files; tables missing from ``tables`` are written empty."""
    for table in TABLE_SCHEMAS:
        for part in range(2):
            write_file(data_dir, table, tables.get(table, [])[part::2], part)
    return str(data_dir)
