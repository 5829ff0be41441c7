"""A small dataset covering every table with many edge cases. All posts, names and corrupt records are synthetic."""

import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

SYNTHETIC = "made-up"

# An hour boundary in epoch seconds. Both the message feed and the snapshots span it.
BASE_EPOCH_SECONDS = 1_700_002_800

KEYWORDS = "malware| patch |Phishing|phishing\r||zero-day|supply chain|c++|(x)|a\\E|it's|malware".split(
    "|"
)
STOPWORDS = ["the", " a\t", "The", "", "it's", "of"]
ACCOUNTS = ["Alba", "alba", "ALBA", "brixo", "Élan", "élan", " padded", "", "corvid"]
WATCHLIST = ["alba", "Alba\r", " ÉLAN ", "", "silent", "padded"]
THEMES = [
    "malware hits the bank servers overnight",
    "patch fixes a zero-day in the mail client",
    "Phishing wave targets payroll staff",
    "supply chain implant found in c++ builds",
    "sunny weekend for the harbour market",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's",
    "malware",
    "#malware Malware malware! dispatch",
    "no\xa0malware\xa0boundary \xa0 wide\u3000 \u3000gap",
    "supply\tchain supply  chain",
    "malware\t\ttabs\x0b\x0cand\r\nlines\r \x01edge\x02 nul\x00inside",
    "patch https://made.test/a-b\nglued HTTPS://LOUD.test 5%off 24/7 - --",
    "https://only.test/link",
    'patch "quoted", back\\slash\\" and \'single\' ""',
    "(x) a\\E c++ cxx",
    "malware #One#two x#3 ##Double #_ #é #É #情報 #one 𝐀#no 🔒#yes",
    "patch\x85",
    "malware "
    + " ".join(f"word{number % 700} #tag{number % 40}" for number in range(2_000)),
]
INVALID_UTF8_PAYLOADS = [
    b"malware caf\xe9",
    b"patch \xe2\x82",
    b"\xed\xa0\x80 malware \xf0\x9f\x94",
    b"\xc0\xaf\xff\xf4\x90",
]
VALID_LISTS = [
    "[]",
    "['a']",
    "['B', 'a', 'b', 'a']",
    "['Alba', 'newcomer']",
    "['x, y', 'É', 'é']",
    "['brixo']",
]
NAME_LISTS = [
    *VALID_LISTS,
    None,
    "[",
    "['a',]",
    "['a','b']",
    '["a"]',
    "['']",
    "[]\n",
    "",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>busy</html>",
    '{"errors": []}',
    '{"full_text": "malware cut',
    '{"full_text": "malware unclosed", "entities": {}',
    '{"full_text": "malware trailing"} extra',
    '{"full_text": "malware one"},{"full_text": "two"}',
    '{"full_text": "malware bracket"}]',
    '{"full_text": "malware broken inside", "entities": {"hashtags": [x]}}',
    '[{"full_text": "malware in a list"}]',
    "{'full_text': 'malware in single quotes'}",
    '{"full_text": null, "retweeted_status": {"full_text": null}}',
]
ADVERSARIAL_BODIES = [
    '{"full_text": "malware with ill-typed entities", "entities": []}',
    '{"full_text": "malware with an ill-typed original", "retweeted_status": false}',
    '{"full_text": "malware one"}], "documents": [{"full_text": "malware two"}',
]
CSV_RECORDS = [
    "account,retweet,hash_tags,user_mentions,tweet",
    '"account",retweet,hash_tags,user_mentions,"tweet"',
    "Account,retweet,hash_tags,user_mentions,tweet",
    "alba,True,[],[],plain",
    'alba,fALSE,"[\'a\', \'b\']",[],"say ""hi"",\r\nbye\\"',
    ',"true","",, padded ',
    'alba,true,"""",,""""""',
    "alba,true,,," + '"' + 'long ""text"", ' * 5_000 + '"',
    "",
    ",,,,",
    "alba, True,[],[],x",
    "alba,True,[],[]",
    "alba,True,[],[],one,too many",
    'alba,True,[],[],"unclosed',
    'alba,True,[],[],stray " quote',
    'alba,True,[],[],"closed" late',
    "alba,True,[],[],line\n",
]

TIMESTAMP = pa.timestamp("us", "UTC")
LONG, TEXT = pa.int64(), pa.string()


def _generate_texts(rng, count):
    choice = rng.choice
    typical_texts = [
        f"{choice(THEMES)} n{rng.randrange(12)} #{choice('aAbc')} #{choice('cde')}"
        for _ in range(count)
    ]
    return rng.sample(typical_texts + EDGE_CASE_TEXTS, count + len(EDGE_CASE_TEXTS))


def _generate_messages(rng):
    payloads = (
        [text.encode() for text in _generate_texts(rng, 220)]
        + INVALID_UTF8_PAYLOADS
        + [None] * 5
    )
    rows = []
    for payload in payloads:
        received = BASE_EPOCH_SECONDS + rng.choice(
            [rng.randrange(-60, 80, 10), rng.uniform(-60, 80)]
        )
        published = received - rng.choice(
            [0, 0.0005, -0.0005, 10, 30, 50, 70, 7_000, -25]
        )
        message_id = rng.choice(
            [7, rng.randrange(-400, 400), rng.getrandbits(62), rng.randrange(-400, 400)]
        )
        rows.append(
            (
                message_id,
                at(published),
                at(received),
                rng.choice([*ACCOUNTS, None]),
                payload,
            )
        )
    # After a gap in the feed, add windows with no security posts, then windows with exactly one.
    rows.append(
        (
            900,
            at(BASE_EPOCH_SECONDS + 200),
            at(BASE_EPOCH_SECONDS + 200),
            "alba",
            b"all quiet",
        )
    )
    rows.append(
        (
            901,
            at(BASE_EPOCH_SECONDS + 300),
            at(BASE_EPOCH_SECONDS + 300),
            "alba",
            b"lone malware",
        )
    )
    return [
        (post_id, *row)
        for post_id, row in zip(rng.sample(range(-500, 500), len(rows)), rows)
    ]


def _generate_statuses(rng):
    bodies = list(MALFORMED_BODIES)
    for text in _generate_texts(rng, 50):
        entities = {
            "hashtags": rng.choice(
                [None, [], [{"text": name} for name in ("b", "É", "b", "B")]]
            ),
            "user_mentions": [{"screen_name": "Alba", "id": 1}],
        }
        retweeted = {
            "full_text": f"patch {text}",
            "entities": {"hashtags": [{"text": "inner"}]},
        }
        original = rng.choice([None, {}, retweeted])
        status = {
            "full_text": text,
            "retweeted_status": original,
            "entities": rng.choice([entities, {}, None]),
        }
        bodies.append(f" {json.dumps(status, ensure_ascii=rng.random() < 0.5)}\n")
    rows = [
        (
            rng.randrange(-20, 25) << 19,
            rng.choice(ACCOUNTS),
            at(BASE_EPOCH_SECONDS - rng.randrange(5)),
            at(BASE_EPOCH_SECONDS + fetch_offset),
            body,
        )
        for fetch_offset, body in enumerate(rng.sample(bodies, len(bodies)))
    ]
    adversarial_rows = [
        (index + 1, "alba", at(BASE_EPOCH_SECONDS), at(BASE_EPOCH_SECONDS), body)
        for index, body in enumerate(ADVERSARIAL_BODIES)
    ]
    return rows + rows[:10] + adversarial_rows


def _generate_snapshots(rng, make_entry):
    timestamps = [
        BASE_EPOCH_SECONDS + rng.randrange(-200, 200, 5) for _ in range(70)
    ] + [BASE_EPOCH_SECONDS + 4 * 3_600, BASE_EPOCH_SECONDS + 3 * 86_400] * 2
    entry_lists = [
        rng.choice(
            [
                None,
                [],
                *[[make_entry() for _ in range(4)]] * 4,
                [None, make_entry(), make_entry()],
            ]
        )
        for _ in timestamps
    ]
    snapshot_ids = rng.sample(range(1_000), len(timestamps))
    return [
        (snapshot_id, rng.choice([1, 1, 2]), at(timestamp), entries)
        for snapshot_id, timestamp, entries in zip(
            snapshot_ids, timestamps, entry_lists
        )
    ]


def write_edge_case_tables(output_dir):
    rng = random.Random(5)

    def write(name, rows, **columns):
        records = [dict(zip(columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            f"{output_dir}/{name}.parquet",
        )

    def generate_gaussian_vector(length):
        return [rng.gauss(0, 1) for _ in range(length)]

    for name, lines in {
        "keywords": KEYWORDS,
        "stopwords": STOPWORDS,
        "watchlist": WATCHLIST,
    }.items():
        write(name, enumerate(lines), line_id=LONG, line_text=TEXT)
    timestamp_columns = {"published_at": TIMESTAMP, "received_at": TIMESTAMP}
    write(
        "messages",
        _generate_messages(rng),
        post_id=LONG,
        message_id=LONG,
        **timestamp_columns,
        account=TEXT,
        payload=pa.binary(),
    )
    write(
        "statuses",
        _generate_statuses(rng),
        status_id=LONG,
        account=TEXT,
        created_at=TIMESTAMP,
        fetched_at=TIMESTAMP,
        body=TEXT,
    )

    corpus = [
        (
            3 * index - 30,
            rng.choice(ACCOUNTS),
            rng.random() < 0.5,
            *rng.choices(NAME_LISTS, k=2),
            text,
        )
        for index, text in enumerate([None, *_generate_texts(rng, 120)])
    ]
    list_columns = {"hash_tags": TEXT, "user_mentions": TEXT}
    write(
        "corpus_rows",
        corpus[::-1],
        row_id=LONG,
        account=TEXT,
        retweet=pa.bool_(),
        **list_columns,
        tweet=TEXT,
    )
    labels = [
        (row_id, rng.choice([True, False, None])) for row_id in range(-30, 300, 2)
    ]
    write("relevance_labels", labels, row_id=LONG, relevant=pa.bool_())
    csv_rows = [
        (record_id, "export.csv", record)
        for record_id, record in enumerate(CSV_RECORDS)
    ]
    write("csv_records", csv_rows, record_id=LONG, file_name=TEXT, csv_text=TEXT)

    centers = [
        (cluster_id, weight, generate_gaussian_vector(500))
        for cluster_id, weight in [(40, 0), (-3, 2.5), (7, 0), (8, 0), (2, 1)]
    ]
    write(
        "start_centers",
        centers,
        cluster_id=LONG,
        weight=pa.float64(),
        center=pa.list_(pa.float64()),
    )
    invalid_vectors = [
        None,
        [],
        generate_gaussian_vector(63),
        *(
            generate_gaussian_vector(63) + [invalid_value]
            for invalid_value in (None, math.nan, -math.inf)
        ),
    ]
    vectors = [generate_gaussian_vector(64) for _ in range(40)]
    write(
        "embeddings",
        enumerate(vectors + vectors[:3] + invalid_vectors),
        vec_id=LONG,
        embedding=pa.list_(pa.float32()),
    )

    snapshot_columns = {"snapshot_id": LONG, "run_id": LONG, "stored_at": TIMESTAMP}
    clusters = _generate_snapshots(
        rng,
        lambda: (
            rng.choice([0.0, 1.0, 4.0, None]),
            rng.choice(["x", "X", "x ", "", None]),
        ),
    )
    representative_type = pa.struct({"cluster_id": pa.float64(), "tweet": TEXT})
    write(
        "cluster_snapshots",
        clusters,
        **snapshot_columns,
        clusters=pa.list_(representative_type),
    )
    hashtags = _generate_snapshots(
        rng,
        lambda: (
            rng.choice(["a", "a", "A", "b", "", None]),
            rng.choice([1, 5, 9, None]),
        ),
    )
    write(
        "hashtag_snapshots",
        hashtags,
        **snapshot_columns,
        hashtags=pa.list_(pa.struct({"name": TEXT, "occurrences": LONG})),
    )
