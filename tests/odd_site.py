"""Generate a small synthetic site dataset for tests, in which nearly every row is an edge case."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from askhouse.model import POST_UPDATES, POSTS, TAG_UPDATES, TAGS
from tests.support import make_answer, day, post, tag, update, write_table, xml_lines

TAG_NAMES = ["a", "ab", "abc-3", "abc", "c++", ".net", "A", " a", "", "%_"]
# NFC and NFD forms of one letter, and two names that sort differently by UTF-16 unit and code point.
TAG_NAMES += ["é", "e\N{COMBINING ACUTE ACCENT}", "😀x", "\N{HALFWIDTH WHITE CIRCLE}"]
BRACKETED_TAG_NAMES = ["a><ab", "<a", "abc>", "a> <c++"]
UNKNOWN_TAG_NAMES = ["ghost", "AB", "abc ", "É"]
IDS = [-5, *range(1, 70), 2**62 + 1, 2**63 - 1]

# Covers ties, a year boundary, a gap of one day plus a microsecond, and São Paulo's midnight DST gap.
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2017, 10, 14, 23, 30),
    datetime(2017, 10, 15, 0, 30),
    datetime(2017, 10, 15, 23, 30),
    datetime(2017, 11, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 1, 2),
    datetime(2023, 1, 2, microsecond=1),
    day(1),
    day(2),
    day(9, 12),
]
ARRIVAL_TIMES = [
    day(1),
    day(2),
    day(2, microsecond=1),
    day(3, 23),
    day(8),
    day(9),
    day(12),
    day(25),
]

MALFORMED_LINES = [
    '<row Id="1" Title="a & b" />',
    '<row Id="1" Note="&nbsp;" />',
    '<row Id="1" Id="1" />',
    '<row Id="1" Title="cut',
    '   Score="3" />',
    "transfer interrupted",
    '<row Id="1" /><row Id="2" />',
    '<row Id="1" /> and more',
    '<row Id="1">',
    '<rowset Id="1" />',
    '<row Id="x1" />',
    '<row Id="" />',
    '<row Id=" 1" />',
    '<row Id="+1" />',
    '<row Id="1" ViewCount="1.0" />',
    '<row Id="9223372036854775808" />',
    '<row Id="1" ClosedDate="2023-02-29T00:00:00" />',
    '<row Id="1" ClosedDate="2023-02-28" />',
    '<row Id="1" ClosedDate="2023-02-28T24:00:00" />',
    '<row Id="1" ClosedDate="2023-02-28T00:00:00Z" />',
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "<row/>",
    '<row Score="007" Title="" Heat="-0.5" IsPinned="true" />',
    "<row Id='2' Title='say \"Score=&apos;1&apos;\" > 0' Heat = '3'></row>\r",
    '<row id="x" ID="4" Id="-0" Empty="" />',
]


def write_edge_case_site(output_dir: Path, seed: int = 0) -> None:
    """Write the posts, tags, change feeds, XML line archives and orders to `output_dir`."""
    rng = random.Random(seed)
    posts = [
        _generate_edge_case_post(rng, post_id, 0.15) for post_id in rng.sample(IDS, 60)
    ]
    tag_names = [*TAG_NAMES, *BRACKETED_TAG_NAMES, "a", None, None, "unused"]
    tags = [
        _generate_edge_case_tag(rng, tag_id, name)
        for tag_id, name in enumerate(tag_names, -1)
    ]
    post_updates = [
        update(
            n,
            _generate_edge_case_post(rng, rng.choice(IDS[:20]), 0.004),
            rng.choice(ARRIVAL_TIMES),
            n % 5 == 0,
        )
        for n in range(120)
    ]
    tag_updates = [
        update(
            n,
            _generate_edge_case_tag(
                rng, rng.randrange(25), rng.choice(tag_names + UNKNOWN_TAG_NAMES)
            ),
            deleted=n % 4 == 0,
        )
        for n in range(20)
    ]
    tables = (
        (POSTS, posts),
        (TAGS, tags),
        (POST_UPDATES, post_updates),
        (TAG_UPDATES, tag_updates),
    )
    for table, records in tables:
        with_duplicates = records + rng.choices(records[:8], k=len(records) // 3)
        write_table(
            output_dir, table, rng.sample(with_duplicates, len(with_duplicates))
        )
    _write_xml_archives(output_dir, rng)
    _write_orders(output_dir)


def _generate_edge_case_post(
    rng: random.Random, post_id: int, corruption_rate: float
) -> dict:
    record = post(
        post_id,
        post_type_id=rng.choice([1 + post_id % 2] * 6 + [1, 2, 5]),
        accepted_answer_id=rng.choice([None, None, post_id - 1, rng.choice(IDS)]),
        parent_id=rng.choice([None, post_id - 1, *rng.sample(IDS[2:18:2], 3)]),
        creation_date=rng.choice([None, *TIMESTAMPS]),
        last_activity_date=rng.choice(TIMESTAMPS),
        score=rng.randint(-2, 3),
        view_count=rng.choice([None, 0, 1, 2**53 + 1]),
        owner_user_id=rng.choice([None, -1, 1, 1, 2, 3, 4, 5]),
        body=rng.choice(["", " ", "a\tb\r\n", "😀" * 70, "😀" * 70 + ".", "&lt;"]),
        title=rng.choice(["", " "]).join(
            rng.choices(TAG_NAMES + BRACKETED_TAG_NAMES, k=rng.randrange(5))
        ),
        tags=_generate_tag_string(rng),
        answer_count=rng.choice([None, 0, 1, 2]),
    )
    invalid_values = {
        "post_type_id": 3,
        "comment_count": -1,
        "content_license": "cc by-sa 4.0 ",
    }
    for column in POSTS.columns[1:]:
        if rng.random() < corruption_rate:
            record[column] = rng.choice([None, invalid_values.get(column)])
    return record


def _generate_tag_string(rng: random.Random) -> str:
    tokens = rng.choices(
        TAG_NAMES[:3] * 3 + TAG_NAMES + BRACKETED_TAG_NAMES + UNKNOWN_TAG_NAMES,
        k=rng.randrange(6),
    )
    template = rng.choice(["<{}>"] * 6 + ["<{}> ", "<<{}>>", "|{}|", "<{}"])
    return "".join(map(template.format, tokens))


def _generate_edge_case_tag(rng: random.Random, tag_id: int, name: str | None) -> dict:
    tag_count = rng.choice([None, -1, 0, 1, 2, 3])
    wiki_post_id = rng.choice([None, 999, *IDS[:9]])
    return tag(tag_id, name, tag_count=tag_count, wiki_post_id=wiki_post_id)


def _write_xml_archives(output_dir: Path, rng: random.Random) -> None:
    questions = [
        post(n, tags=_generate_tag_string(rng), title=" é &lt; \t")
        for n in range(1, 11)
    ]
    answers = [make_answer(n + 10, n * 3, body="😀\r\n") for n in range(1, 11)]
    tags = [
        tag(n, name) for n, name in enumerate([*TAG_NAMES, *BRACKETED_TAG_NAMES, "007"])
    ]
    versions = [
        _generate_edge_case_post(rng, rng.choice(IDS[:25]), 0.1) for _ in range(90)
    ]
    daily_records = [*versions, *MALFORMED_LINES, *EDGE_CASE_LINES]
    rng.shuffle(daily_records)
    archives = {
        "posts_xml": [
            xml_lines("posts", questions),
            xml_lines("posts", ["", *answers]),
        ],
        "tags_xml": [xml_lines("tags", tags)],
        "daily_xml": [
            *(xml_lines("posts", daily_records[start::9]) for start in range(9)),
            xml_lines("posts", []),
            xml_lines("posts", versions[:5])[:-1],
            xml_lines("posts", versions[:5] + EDGE_CASE_LINES),
        ],
    }
    for name, files in archives.items():
        lines = [
            {"file_id": file_id, "line_no": line_no, "line_text": line}
            | ({"arrived_at": day(file_id)} if name == "daily_xml" else {})
            for file_id, file in enumerate(files, 1)
            for line_no, line in enumerate(file, 1)
        ]
        rng.shuffle(lines)
        pq.write_table(pa.Table.from_pylist(lines), output_dir / f"{name}.parquet")


def _write_orders(output_dir: Path) -> None:
    orders = {
        "o_orderkey": [1, 2, 3, 4],
        "o_orderdate": [day(1), None, day(1), day(2)],
        "o_totalprice": [float("nan"), -0.0, None, -1.5],
        "o_orderstatus": ["F", "f", None, ""],
    }
    lineitem = {
        "l_orderkey": [1, 1, 2],
        "l_partkey": [None, 1, 1],
        "l_discount": [0.0, float("inf"), None],
        "l_linenumber": [1, 11, None],
    }
    pq.write_table(pa.table(orders), output_dir / "orders.parquet")
    pq.write_table(pa.table(lineitem), output_dir / "lineitem.parquet")
