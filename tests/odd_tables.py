"""Generate small input tables with frequent edge cases, skewed toward one feed and one id.

All names, emails and corrupted lines are synthetic test data.
"""

import json
import random
from datetime import timedelta

from tests.support import DAY, at

IDS = ["1"] * 8 + [
    "7",
    "007",
    "10",
    "9",
    "7 ",
    "é",
    "😀",
    "",
    None,
    *map(str, range(20, 32)),
]
NAMES = ["Ada"] * 3 + [
    'O"Brien, {Jr}',
    "Male",
    "Female Male",
    "}",
    "\\",
    " ",
    "",
    None,
    "ヴェル",
]
GENDERS = ["Male", "Male", "Female", "Female", "male", "Male ", "", None]
COUNTRIES = [
    *(
        "Peru",
        "peru",
        "PERU",
        "Kenya",
        "Kenya",
        "north VEL-MOR",
        "North Velmor",
        " north  velmor",
    ),
    *("åland", "ÅLAND", "Aland", "Ke.nya\t", "-", "", None),
]
DATES = [
    *("23/03/2018", "5/6/2018", "29/02/2020", "29/02/2019", "31/04/2023", "01/01/0001"),
    *("10/10/1582", "01/01/0000", "31/12/9999", "23/03/18", "2018-03-23", "2019-02-29"),
    *("23/03/2018\n", " 23/03/2018", "٢٣/03/2018", "", None),
]
IP_ADDRESSES = [
    *(
        "10.1.2.3",
        "10.1.2.3",
        "0.0.0.0",
        "255.255.255.255",
        "192.0.2.44",
        "256.1.1.1",
        "10.1.2",
    ),
    *("010.1.2.3", "10.1.2.3\n", "000.00.00.000", "::1", "", None),
]
LOG_TIMESTAMPS = [
    *(
        "20240230120000",
        "20240301240000",
        "20240301120060",
        "20241301120000",
        "20240300120000",
    ),
    *("00000101000000", "2024030112000", "20240301120000 ", "+2024030112000", ""),
]

# Day offsets from 2024-03-01, covering the leap day and a daylight saving time (DST) transition.
DAY_OFFSETS = [-5, -2, -1, -1, 0, 0, 0, 1, 3, 4, 9, 9]


def generate_tables(seed=1):
    rng = random.Random(seed)
    return {
        "customer_records": _generate_customer_records(rng),
        "publish_log": _generate_publish_log(rng),
        "processed_ledger": _generate_processed_ledger(rng),
        "source_documents": _generate_source_documents(rng),
        "topic_messages": _generate_topic_messages(rng),
        "landing_lines": [
            (
                seq,
                _random_feed_id(rng),
                _random_timestamp(rng),
                rng.choice("aab"),
                _random_json_line(rng),
            )
            for seq in _random_seqs(rng, 200)
        ],
        "daily_lines": _generate_daily_lines(rng),
        "topic_fetches": _generate_topic_fetches(rng),
    }


def _random_seqs(rng, count):
    return rng.sample(range(-1_000, 2**40), count)


def _random_feed_id(rng):
    return rng.choice([1, 1, 1, 2, -3])


def _random_timestamp(rng):
    """Return a timestamp near midnight or the DST gap, with frequent ties between calls."""
    base_seconds = rng.choice([0, 0, 0, DAY, 9_000, 10_800])
    seconds = rng.choice(DAY_OFFSETS) * DAY + base_seconds + rng.randrange(-30, 30)
    return at(seconds + rng.choice([0, 0, 0.000001, 0.999999]))


def _random_email(rng):
    email = f"u{rng.randrange(900)}@mail.example"
    return rng.choice([email, f" {email.upper()} ", "n/a", "", None, None, None])


def _fields(rng):
    return {
        "id": rng.choice(IDS),
        "first_name": rng.choice(NAMES),
        "last_name": "Moss",
        "email": _random_email(rng),
        "gender": rng.choice(GENDERS),
        "ip_address": rng.choice(IP_ADDRESSES),
        "date": rng.choice(DATES),
        "country": rng.choice(COUNTRIES),
    }


def _generate_customer_records(rng):
    rows, fields = [], _fields(rng)
    for seq in _random_seqs(rng, 600):
        fields = fields if rng.random() < 0.4 else _fields(rng)
        metadata = {
            "seq": seq,
            "feed_id": _random_feed_id(rng),
            "ingest_ts": _random_timestamp(rng),
        }
        rows.append({**fields, **metadata, "date_text": fields["date"]})
    # Add a feed and a day whose customer fields are all null.
    return [*rows, {"seq": 2**41, "feed_id": 50, "ingest_ts": at(20 * DAY)}]


def _generate_publish_log(rng):
    rows = []
    for seq in _random_seqs(rng, 700):
        timestamp = _random_timestamp(rng)
        timestamp_text = (
            rng.choice(LOG_TIMESTAMPS)
            if rng.random() < 0.1
            else f"{timestamp:%Y%m%d%H%M%S}"
        )
        status = rng.choice(
            ["SUCCESS"] * 6 + ["FAILURE"] * 4 + ["success", "TIMEOUT", ""]
        )
        line = f"[id]={rng.choice(IDS) or ''}:{status}:{timestamp_text}"
        edge_cases = [f"{line}\r", f"{line}\r\r", f"{line}:retry", line[5:], line[:9]]
        edge_cases += ["", " \t\r", "::"]
        line = rng.choice(edge_cases) if rng.random() < 0.15 else line
        rows.append((seq, _random_feed_id(rng), timestamp.date(), line))
    # Add single-line feeds: a blank line, an invalid timestamp, and an unrecovered failure from another day.
    day = at(0).date()
    single_line_feeds = [
        (51, " "),
        (52, "[id]=1:SUCCESS:soon"),
        (53, "[id]=1:FAILURE:20240310235950"),
    ]
    return [
        *rows,
        *((2**41 + feed_id, feed_id, day, line) for feed_id, line in single_line_feeds),
    ]


def _generate_processed_ledger(rng):
    layouts = [
        ("ID:STATUS", "{}:DONE"),
        ("X:ID:ID\r", "x:{}:9\r"),
        ("id:status", "{}:x"),
        ("ID", "{}"),
    ]
    rows = []
    for file_index in range(14):
        header, entry_template = layouts[file_index % len(layouts)]
        num_entries = 150 if file_index == 1 else rng.choice([0, 5, 20])
        entries = [
            entry_template.format(rng.choice(IDS) or "") for _ in range(num_entries)
        ]
        lines = [" ", header, *entries, *(["short", "ID", ""] if entries else [])]
        file_key = (
            _random_feed_id(rng),
            _random_timestamp(rng).date(),
            f"{file_index}.dat",
        )
        rows += [
            (file_index * 1_000 + i, *file_key, line) for i, line in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows


def _random_json_object(rng):
    fields = _fields(rng)
    schema_variants = [
        {"id": 7},
        {"id": 2**63 - 1},
        {"id": {"a": [1, None]}},
        {"gender": False, "score": 1.5, "tags": ["x"]},
        {"billing": {"id": 99, "country": "Togo"}},
        {"Country": "Togo", "DATE": "2020-01-31"},
    ]
    if rng.random() < 0.4:
        overrides = rng.choice(schema_variants)
        fields = (
            {**overrides, **fields, **overrides}
            if rng.random() < 0.5
            else {**fields, **overrides}
        )
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.9
    }
    return json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)


def _random_json_line(rng):
    text = _random_json_object(rng)
    other = _random_json_object(rng)
    edge_cases = [
        *(
            f"{text},",
            f"{text}\r",
            f" \t{text}",
            f"{text}{other}",
            f"{text} , {other},{text}",
        ),
        *(
            f"{text} oops {other}",
            f"{text}{other[:-2]}",
            f",{text}",
            f"[{text}]",
            f"{text}\r,",
        ),
        *(text[:-1], text[3:], "{}", "oops\r", "7", "null", "]", "", " \r"),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.45 else text


def _generate_daily_lines(rng):
    file_names = ["a.json"] * 5 + ["b (copy).json", "c.JSON", "d.json.tmp"]
    rows = [
        (
            seq,
            _random_feed_id(rng),
            _random_timestamp(rng).date(),
            rng.choice(file_names),
            _random_json_line(rng),
        )
        for seq in _random_seqs(rng, 300)
    ]
    return [*rows, (2**41, 50, at(0).date(), "blank.json", "")]


def _generate_source_documents(rng):
    def random_json_array():
        non_objects = ["7", "null", "[]", '"deleted"', json.dumps('{"id": 5}')]
        elements = [
            rng.choice(non_objects) if rng.random() < 0.2 else _random_json_object(rng)
            for _ in range(rng.randrange(1, 12))
        ]
        return " [\n" + ",\n".join(elements) + "]\n"

    bodies = [random_json_array() for _ in range(20)] + [random_json_array()] * 12
    bodies += [
        None,
        None,
        "",
        " \n",
        "[]",
        "[]",
        "[1]",
        "null",
        "{}",
        random_json_array()[:-9],
        f"{random_json_array()}[]",
    ]
    documents = zip(_random_seqs(rng, len(bodies)), bodies)
    return [
        (seq, _random_feed_id(rng), _random_timestamp(rng), body)
        for seq, body in documents
    ]


def _generate_topic_messages(rng):
    rows = []
    partitions = [("customer_feed", 0, 150), ("customer_feed", 5, 40), ("x", 0, 9)]
    for topic, partition, count in partitions:
        offset, value = rng.choice([0, 2**40]), b""
        for _ in range(count):
            offset += rng.choice([1, 1, 1, 1, 2, 50])
            multiline_json = _random_json_object(rng).replace(", ", ",\n", 1).encode()
            edge_cases = [
                None,
                b"",
                b"\xff\xfe",
                b'{"id": "\xed\xa0\x80"}',
                multiline_json,
                value,
                value,
            ]
            value = (
                rng.choice(edge_cases)
                if rng.random() < 0.3
                else _random_json_line(rng).encode()
            )
            key = rng.choice([None, None, None, b"", b"k", b"\xc3"])
            row = (offset, partition, topic, _random_timestamp(rng), 0, key, value)
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def _generate_topic_fetches(rng):
    rows = []
    for seq in _random_seqs(rng, 300):
        topic_partition = rng.choice(
            [("customer_feed", 0)] * 4 + [("customer_feed", 5), ("x", 0)]
        )
        appended_at = _random_timestamp(rng)
        fetched_at = appended_at + timedelta(
            seconds=rng.choice([-90, 0, 1, 30, 4_000, 2 * DAY])
        )
        rows.append(
            (
                seq,
                *topic_partition,
                rng.randrange(200),
                appended_at,
                fetched_at.replace(microsecond=0),
            )
        )
    return rows
