"""Generate small input tables covering edge cases that are rare in real data.

All data, including names, addresses, chat turns and malformed files, is synthetic.
The tables have key skew (one hot key holds a third of each table), orphaned foreign keys,
tied and boundary timestamps, and adversarial strings.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from casemill import schemas
from casemill import vocabulary as V
from tests.support import write_tables

TEXTS = [
    None,
    "",
    " \t\xa0",
    "NULL",
    "\\N",
    '"',
    'say "hi", twice\r\nthen\nleave\r',
    "back\\slash\\",
    "#hash",
    "Minor OUTAGE & more",
    "Unimportant",
    "billing\u2003\n error",
    "bil*ling error",
    "billing & error",
    "A question?",
    "whatever, bad bad good",
    "unhappy \U0001f621 but great",
    "cafe\u0301 café ½ 包裹",
    "\x1cedge\x1f",
    "x " * 9000,
]
GOOD_DATES = [
    "2025-06-01",
    " 2025-06-02T10:00:00 ",
    "2025-03-09 02:30:00",
    "2025-06-03T23:30:00.5-01:00",
    "05/30/2025",
    "2025-07-01T12:00:00Z",
    "2025-07-01T12:00:00.000001",
    "2025-06-01T00:10:00+05:30",
    "1970-01-01",
    "2031-01-01",
    "2025-05-30T02:00:00",
    "2025-06-02T01:00:00-00:30",
    "1500-03-01",
]
BAD_DATES = [
    None,
    "",
    " ",
    "n/a",
    "2025-02-30",
    "2025-6-1",
    "2025-06-01T24:00:00",
    "13/01/2025",
    "2025-06-01\n",
]
STATUSES = [*V.STATUSES, "RESOLVED", "closed", "Resolved ", "Escalated"]
LABELS = {
    "age_group": ["18-25", "65+", "SENIOR", "Young Adult", "under 18 years", "", None],
    "gender": ["Male", "f", "Non-Binary", "PREFER NOT TO SAY", "gender-fluid", None],
    "region": [
        "North",
        "north",
        "NorthWest",
        " north",
        "d'ORREL 7b",
        "övre tal",
        "",
        None,
    ],
    "customer_type": [
        "Premium",
        "Standard",
        "Standard",
        "Basic",
        "VIP",
        "standard",
        None,
    ],
}
HOURS = [
    None,
    *map(Decimal, ("0.00", "0.50", "5.00", "7.00", "23.00", "25.01", "700.25")),
]


class _FakeDataGenerator(random.Random):
    def key(self, prefix: str, count: int) -> str | None:
        keys = [None, "", *(f"{prefix}{n}" for n in range(count))]
        return f"{prefix}0" if self.random() < 0.33 else self.choice(keys)

    def number(self, upper_bound: int) -> int:
        return 1 if self.random() < 0.33 else self.randrange(-3, upper_bound)

    def date_text(self, bad_date_rate: float) -> str | None:
        return self.choice(BAD_DATES if self.random() < bad_date_rate else GOOD_DATES)

    def time(self) -> datetime:
        """Return a timestamp, usually on a six-hour grid so ties and gaps of exactly 24 and 720 hours are common."""
        edge_cases = [
            datetime(2024, 6, 1),
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 6, 30, 12),
            datetime(2025, 8, 1),
        ]
        grid_timestamp = datetime(2025, 4, 20) + timedelta(
            hours=6 * self.randrange(295)
        )
        return self.choice(edge_cases) if self.random() < 0.15 else grid_timestamp

    def customer(self, bad_date_rate: float = 0.2) -> dict:
        return {name: self.choice(values) for name, values in LABELS.items()} | {
            "customer_uuid": self.key("k", 60),
            "first_name": self.choice(
                [" ann lee", "o'brien\u00a0", "JEAN-LUC", "éLO", "", None]
            ),
            "last_name": self.choice(["mc donald", "Ørv", "x2y", "Lee", "Lee", None]),
            "email": self.choice(
                [
                    f" A{self.randrange(150)}@Mail.example\t",
                    "a@b@c",
                    "none",
                    "",
                    None,
                    "b@",
                ]
            ),
            "phone": self.choice(
                [f"+9 (55) 01-{self.randrange(150):03} ext", "12-34", "١٢٣ 4", None]
            ),
            "registration_date": self.choice(
                ["2024-07-01", "2024-06-30", self.date_text(bad_date_rate)]
            ),
            "created_at": self.date_text(bad_date_rate),
        }

    def complaint(self, bad_date_rate: float = 0.15) -> dict:
        return {
            "complaint_uuid": self.key("c", 200),
            "customer_uuid": self.key("k", 70),
            "complaint_type": self.choice(
                [*V.TYPE_CATEGORIES, " Service Issues", "other", None]
            ),
            "complaint_text": self.choice(TEXTS),
            "severity": self.choice(
                [*V.SEVERITIES, *V.SEVERITIES, "HIGH", " Low\t", "P1", "", None]
            ),
            "complaint_date": self.date_text(bad_date_rate),
            "status": self.choice([*STATUSES, " ", None]),
            "priority": self.choice([1, 2, 3, 4, 9, -(2**31), None]),
            "channel": self.choice(["Web", "WEB ", "Phone", None]),
            "created_at": self.date_text(bad_date_rate),
        }

    def document(self) -> str:
        customers = [self.customer(0.02) for _ in range(self.randrange(6))]
        complaints = [self.complaint(0.02) for _ in range(self.randrange(8))]
        for record in complaints:
            record["priority"] = self.choice(
                [record["priority"], "2", 2.5, 2**31, True, [1], {"a": 1}]
            )
            record.pop(self.choice([*record, *[None] * 20]), None)
        counts = {"total_customers": len(customers), "num_complaints": len(complaints)}
        metadata = self.choice(
            [
                counts,
                counts,
                counts | {"total_complaints": 99},
                {"num_customers": "1"},
                None,
                7,
            ]
        )
        payload = {
            "complaints": complaints,
            "extra": [{"a": None}],
            "customers": customers,
            "metadata": metadata,
        }
        return json.dumps(
            payload, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )

    def csv_file(self, make_record, columns: list[str]) -> str | None:
        buffer = io.StringIO()
        line_ending = self.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(columns)
        for _ in range(self.randrange(12)):
            values = list(map(make_record().get, columns))
            writer.writerow(
                self.choice([values] * 8 + [values[:3], values + ["more"], []])
            )
        content = buffer.getvalue()
        return self.choice(
            [content] * 8
            + [content.removesuffix(line_ending), content + '"open', "", None]
        )


def _generate_documents(fake: _FakeDataGenerator) -> list[dict]:
    valid = '{"customers": [{}], "complaints": []}'
    malformed = [
        None,
        "",
        "null",
        f"[{valid}]",
        valid[:-1],
        valid + " x",
        f"{valid},{valid}",
        valid.replace('"', "'"),
    ]
    malformed += [
        valid.replace("[{}]", value)
        for value in ("[null]", "[1]", '[""]', "[[]]", "{}", "null")
    ]
    bodies = [fake.document() for _ in range(30)] + malformed + [valid] * 20
    return [
        {
            "file_name": f"desk/{i}.json",
            "landed_at": datetime(2025, 6, fake.randint(1, 4)),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _generate_chat_calls(fake: _FakeDataGenerator) -> list[dict]:
    choice = {"message": {"content": ' "Hi"\n\u2728'}, "finish_reason": "length"}
    usage = {"prompt_tokens": 3, "completion_tokens": 2**40, "total_tokens": 5}
    payloads = [
        {
            "model": "m1",
            "choices": [choice, {"message": {"content": "second"}}],
            "usage": usage,
        },
        {
            "model": "M1",
            "choices": [],
            "usage": {
                "prompt_tokens": "3",
                "completion_tokens": 2.5,
                "total_tokens": None,
            },
        },
        {
            "model": "m1",
            "choices": [{"message": {"content": None}, "finish_reason": "stop"}],
        },
        {"model": "m2", "choices": "none", "usage": [1]},
        {"error": {"message": "busy"}},
        [choice],
    ]
    responses = [
        *map(json.dumps, payloads),
        json.dumps(payloads[0])[:-1],
        json.dumps(payloads[0]) + "}",
        "",
        None,
    ]
    calls = [
        {
            "call_id": n,
            "called_at": fake.time(),
            "prompt": fake.choice(TEXTS),
            "response": response,
        }
        for n, response in enumerate(responses * 4)
    ]
    return calls + calls[:1] * 20


def _generate_warehouse(fake: _FakeDataGenerator) -> dict[str, list[dict]]:
    registration_dates = [None, date(2024, 7, 1), date(2024, 6, 30), date(2025, 6, 15)]
    customers = [
        fake.customer()
        | {
            "customer_id": n,
            "customer_uuid": f"k{3 * n}",
            "registration_date": fake.choice(registration_dates),
        }
        | {"created_at": fake.choice([None, fake.time()])}
        for n in range(-2, 20)
    ]
    complaints = [
        fake.complaint()
        | {
            "complaint_id": n,
            "complaint_uuid": f"c{4 * n + 1}",
            "customer_id": fake.number(24),
        }
        | {
            "type_id": fake.choice([1, 1, 1, 3, 7, 99]),
            "severity_id": fake.choice([1, 2, 2, 3, 4, 99]),
        }
        | {"complaint_text": fake.choice(TEXTS[1:]), "complaint_date": fake.time()}
        | {
            "resolution_time_hours": fake.choice(HOURS),
            "created_at": fake.choice([None, fake.time()]),
        }
        for n in range(-2, 300)
    ]
    resolutions = []
    for n in range(600):
        complaint_id = fake.number(310)
        filed_at = complaints[min(complaint_id + 2, len(complaints) - 1)][
            "complaint_date"
        ]
        resolutions.append(
            {
                "resolution_id": 2**33 * n,
                "complaint_id": complaint_id,
                "resolution_status": fake.choice(STATUSES),
            }
            | {
                "resolution_date": fake.choice(
                    [
                        None,
                        *(filed_at + timedelta(hours=h) for h in (-30, 0, 6, 24, 25)),
                    ]
                )
            }
            | {
                "resolution_time_hours": fake.choice(HOURS),
                "resolver_name": fake.choice(["Al", "AL", "Bo", None]),
            }
            | {"customer_satisfaction_score": fake.choice([None, 1, 2, 5])}
            | {"created_at": fake.choice([None, fake.time(), fake.time()])}
        )
    return {
        "stored_customers": customers,
        "stored_complaints": complaints,
        "stored_resolutions": resolutions,
    }


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    fake = _FakeDataGenerator(seed)

    def generate_raw_records(make_record, count: int) -> list[dict]:
        timestamps = [datetime(2025, 6, fake.randint(1, 6), 2) for _ in range(count)]
        return [
            {"record_no": 2**32 + 7 * n, "extracted_at": ts} | make_record()
            for n, ts in enumerate(timestamps)
        ]

    uploads = [
        {"upload_id": n, "uploaded_at": fake.time()}
        | {"customers_csv": fake.csv_file(fake.customer, schemas.SHORT_CUSTOMER.names)}
        | {
            "complaints_csv": fake.csv_file(
                fake.complaint, schemas.SHORT_COMPLAINT.names
            )
        }
        for n in range(40)
    ]
    tables = _generate_warehouse(fake) | {
        "raw_customers": generate_raw_records(fake.customer, 150),
        "raw_complaints": generate_raw_records(fake.complaint, 500),
        "extract_files": _generate_documents(fake),
        "csv_uploads": uploads,
        "chat_calls": _generate_chat_calls(fake),
    }
    for rows in tables.values():
        fake.shuffle(rows)
    for i, row in enumerate(tables["stored_resolutions"][::2]):
        row["resolution_notes"] = f"Called back, note {i}."
    tables["erasure_requests"] = [
        {"request_id": i, "customer_uuid": uuid, "requested_at": datetime(2025, 6, 1)}
        for i, uuid in enumerate(["k3", "k3", "K0", "k7", " k6", "", None, "nobody"])
    ]
    return write_tables(output_dir, **tables)
