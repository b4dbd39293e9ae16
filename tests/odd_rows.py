"""Synthetic edge-case rows appended to the sample tables. Most are deliberately malformed."""

import json
import math
from datetime import datetime, timedelta

from forumscope.functions.site import DEFAULT_SITE

LISTING_PREFIX = DEFAULT_SITE.listing_prefix
DETAIL_PREFIX = "https://stats.example/c/"
BIGINT_MAX = 2**63 - 1
# This local time does not exist in the test time zone: it falls in the daylight saving gap.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

PAGE_TEXT = (
    "Subscribers\n1200\nCreated\nMarch 3, 2019\nRanking\n7\n"
    "%-Subscriber Growth per Period\nDay: +   0.5 %\nWeek: -1.25 %\nMonth: +20 %\n"
    "New Subscribers per Period\nDay: +6\nWeek: -15\nMonth: +200"
)
TEXTS = [
    None,
    "",
    " \t\n",
    "0",
    "None",
    "a\xa0b\u2003c\vd\fe",
    ' "quoted", \\ back\\n\r\nnext\rline ',
    "#not a comment",
    "🌿 é ゆ?",
    "word " * 400,
]


def make_vector(*leading_values: float) -> list:
    return [*leading_values, *[0.0] * (64 - len(leading_values))]


def make_attempt(
    url: str, at: datetime = DST_GAP_TIMESTAMP, success: bool = True, **content
) -> dict:
    return {"url": url, "fetched_at": at, "success": success, **content}


def make_listing_attempt(page: int, content, **kwargs) -> dict:
    text = content if isinstance(content, str | None) else json.dumps(content)
    return make_attempt(
        f"{LISTING_PREFIX}0-100&page={page}", extracted_content=text, **kwargs
    )


def _assign_negative_ids(key: str, rows: list[dict]) -> list[dict]:
    return [{key: -i, **row} for i, row in enumerate(rows, start=1)]


_LINKS = [
    "///c/odd",
    "c/odd",
    "",
    None,
    "/c/odd-failed",
    "/c/odd-blank",
    "/c/ODD",
    7,
    True,
]
_BLANK_AND_OVERFLOW_TEXT = "Subscribers\n0\nCreated\n \nRanking\n1" + "0" * 30
_CRAWL_RESULTS = _assign_negative_ids(
    "result_id",
    [
        make_listing_attempt(
            900,
            [{"link": link, "link_name": "r/odd", "extra": [1]} for link in _LINKS]
            + [{}],
        ),
        make_listing_attempt(901, [{"link": "c/odd"}], at=DST_GAP_TIMESTAMP - DAY),
        make_listing_attempt(901, '[{"link": "c/od'),
        make_listing_attempt(
            902, [{"link": "c/odd", "link_name": ""}], at=DST_GAP_TIMESTAMP - DAY
        ),
        make_listing_attempt(902, None, success=False, error_message="late failure"),
        make_listing_attempt(903, [{"link": "c/odd"}], success=False),
        *(
            make_listing_attempt(910 + i, content)
            for i, content in enumerate(
                [None, "", "[]", "{}", "[1]", "[null]", "[{}] x", "null"]
            )
        ),
        make_attempt(f"{LISTING_PREFIX}0-100&page=", extracted_content="[{}]"),
        make_attempt(f"{LISTING_PREFIX}0-1000", extracted_content="[{}]"),
        make_attempt(
            f"{DETAIL_PREFIX}odd",
            markdown=PAGE_TEXT,
            links={"external": [None, {"href": "second"}]},
        ),
        make_attempt(f"{DETAIL_PREFIX}odd", markdown=PAGE_TEXT.replace("1200", "5")),
        make_attempt(
            f"{DETAIL_PREFIX}odd",
            DST_GAP_TIMESTAMP - TICK,
            markdown=f"Subscribers\r\n\xa0{BIGINT_MAX}",
        ),
        make_attempt(
            f"{DETAIL_PREFIX}odd",
            DST_GAP_TIMESTAMP - DAY,
            markdown=_BLANK_AND_OVERFLOW_TEXT,
        ),
        make_attempt(
            f"{DETAIL_PREFIX}odd",
            DST_GAP_TIMESTAMP + DAY,
            success=False,
            markdown=PAGE_TEXT,
        ),
        make_attempt(
            f"{DETAIL_PREFIX}odd-failed", success=False, error_message=" tie\n"
        ),
        make_attempt(
            f"{DETAIL_PREFIX}odd-failed", success=False, error_message="loses the tie"
        ),
        make_attempt(f"{DETAIL_PREFIX}odd-blank", error_message="loaded all the same"),
    ],
)

_PAGE_HTML = (
    PAGE_TEXT.replace("\n", "<BR>") + "<a href=' HTTP://forum.example/?a&amp;b '>"
)
_PAGES = [
    make_attempt(
        f"{LISTING_PREFIX}0-100&page=900",
        html="<div class=item><a href=c/odd>r/odd<div class=item>",
    ),
    make_attempt(
        f"{LISTING_PREFIX}0-100&page=901",
        DST_GAP_TIMESTAMP - DAY,
        html="<div class=item><a href=c/odd>",
    ),
    make_attempt(f"{LISTING_PREFIX}0-100&page=901"),
    make_attempt(
        f"{LISTING_PREFIX}0-100&page=902",
        success=False,
        html="<div class=item><a href=c/odd>",
    ),
    make_attempt(f"{DETAIL_PREFIX}odd", html=_PAGE_HTML),
    make_attempt(f"{DETAIL_PREFIX}odd", html=""),
    make_attempt(
        f"{DETAIL_PREFIX}odd", success=False, error_message="\xa0two\t words "
    ),
    make_attempt(
        f"{DETAIL_PREFIX}odd",
        DST_GAP_TIMESTAMP - TICK,
        success=False,
        error_message="Two words",
    ),
    make_attempt("no host", html='<a href="https://">x</a><a href="http://a">'),
]

_GROWTH = [
    "-0 %",
    "+ 1,250.5\xa0%",
    "−5",
    "1e3",
    ".5",
    "5.",
    "NaN",
    "٣",
    "7\n",
    "9" * 19,
]
_RECORDS = [
    {},
    {"name": "r/odd", "subscribers": 100, "ranking": -BIGINT_MAX, "growth_month": "1"},
    {
        "name": "r/",
        "subscribers": BIGINT_MAX,
        "ranking": -BIGINT_MAX,
        "size_class": "any",
    },
    {"name": "r/ODD", "subscribers": -1, "ranking": 0, "size_class": ""},
    *(
        {
            **dict.fromkeys(
                ["name", "description", "created_date", "external_link"], text
            ),
            **dict.fromkeys(["growth_month", "growth_absolute_month"], growth),
            "subscribers": 0,
        }
        for text, growth in zip(TEXTS, _GROWTH)
    ),
]

_PROMPTS = [*TEXTS, "[]", "['']", r"['a\\n  b\n']", "x " * 160, "x " * 161]
_EMBS = [
    str(make_vector()),
    str(make_vector(1.0)),
    str(make_vector(2.0)),
    "[]",
    " [ 1 ,\n2E+3 ] ",
    "[1e999]",
    "[1,]",
]

_INVALID_VECTORS = [
    None,
    [],
    [1.0],
    make_vector(None),
    make_vector(math.nan),
    make_vector(-math.inf),
]
_VECTORS = [
    *(
        {"model_id": "", "embedding": make_vector(*values)}
        for values in [(1, 1), (2, 2), (), (-1, 0)]
    ),
    *({"model_id": "007/a b:%", "embedding": make_vector(0.1, 0.7)} for _ in range(7)),
    *(
        {"model_id": "unusable", "embedding": invalid_vector}
        for invalid_vector in _INVALID_VECTORS
    ),
    {"model_id": "zeros", "embedding": make_vector()},
    {"model_id": "", "embedding": make_vector(3), "embedded_at": datetime(2025, 4, 1)},
    {"model_id": "", "embedding": None, "embedded_at": datetime(2025, 4, 2)},
]

_SEARCH_QUERIES = [
    *(
        {"text": text, "model_id": "lm-last", "embedding": invalid_vector}
        for text, invalid_vector in zip(TEXTS, _INVALID_VECTORS)
    ),
    *(
        {"model_id": model_id, "embedding": make_vector(1, 0), "size_class": size_class}
        for model_id in ("", "007/a b:%", "unusable", "zeros")
        for size_class in (None, "any", "")
    ),
]

_POST = {
    "chunk": 375,
    "community": "r/odd",
    "kind": "post",
    "author": "",
    "posted_at": DST_GAP_TIMESTAMP,
}
_POSTS = [
    *_assign_negative_ids("post_id", [{**_POST, "text": text} for text in TEXTS]),
    {**_POST, "post_id": -1, "chunk": 360, "text": "lost later"},
    {**_POST, "post_id": -2, "chunk": 360, "text": None},
    {
        **_POST,
        "post_id": -4,
        "chunk": 360,
        "text": "0",
        "posted_at": DST_GAP_TIMESTAMP + 6 * HOUR,
    },
    {**_POST, "post_id": -5, "chunk": 360, "text": "none", "kind": "comment"},
    {**_POST, "post_id": -20, "community": "", "posted_at": datetime(2025, 4, 10)},
    {
        **_POST,
        "post_id": -21,
        "posted_at": datetime(1969, 12, 31, 23),
        "text": "HTTP://old",
    },
    {"post_id": -22, "chunk": -1},
]

_READINGS = [
    (-TICK, 500),
    (0 * HOUR, None),
    (HOUR, -BIGINT_MAX),
    (6 * HOUR, BIGINT_MAX),
    (6 * HOUR + TICK, 100),
]
_METRICS = [
    {"post_id": post_id, "observed_at": DST_GAP_TIMESTAMP + age, "upvotes": upvotes}
    for post_id in (-1, -22, -99)
    for age, upvotes in _READINGS
]

# Synthetic conversation turns.
_TURNS = [
    (-1, None, "user", "no turn"),
    (-2, 2, "user", "b"),
    (-2, 2, "user", "a"),
    (-2, 10, "User", "another role"),
    (-2, 11, "user", None),
    (-3, 0, "user", " "),
    (-4, 0, "system", "alone"),
]

_EXPORTS = [
    "",
    "\r\n\n",
    "subscribers,other",
    'subscribers,ranking,ranking\r\n"12.0",1.2k,3\r\n\r\n1\r\n9223372036854775808,,',
    '\ndescription,"subredditName"\n" a ""b""\r\nc",5" disk\n"",""\n"never,\nclosed',
]

EDGE_CASE_ROWS = {
    "crawl_results": _CRAWL_RESULTS + _CRAWL_RESULTS[::2],
    "fetched_pages": _assign_negative_ids("fetch_id", _PAGES),
    "export_files": _assign_negative_ids(
        "file_id",
        [
            {"run_id": -1, "file_name": "Results_0_100.csv", "content": c}
            for c in _EXPORTS
        ],
    ),
    "community_records": _assign_negative_ids("record_id", _RECORDS),
    "processed_rows": _assign_negative_ids(
        "row_id",
        [
            {"name": p, "prompt": p, "embs": _EMBS[i % len(_EMBS)]}
            for i, p in enumerate(_PROMPTS)
        ],
    ),
    "record_vectors": _assign_negative_ids(
        "vector_id",
        [
            {"record_id": -(i % 4), "embedded_at": DST_GAP_TIMESTAMP, **row}
            for i, row in enumerate(_VECTORS)
        ],
    ),
    "search_queries": _assign_negative_ids("query_id", _SEARCH_QUERIES),
    "posts": _POSTS + _POSTS[::3],
    "post_metrics": _METRICS + _METRICS[::2],
    "post_labels": _assign_negative_ids(
        "post_id", [{"viral": 2, "sentiment": "Positive"}] * 5
    ),
    "conversations": [
        dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in _TURNS * 2
    ],
    "documents": _assign_negative_ids("doc_id", [{"text": text} for text in TEXTS]),
    "size_classes": [],
}
