"""Synthetic pages and captures for the tests. No name, license or address is real."""

import random

from rollbook.site import PROFILE_LABELS
from tests.support import at

# Well-formed fragments for random pages. They are concatenated in any order, so arbitrary nesting errors can occur.
_HTML_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in ("div", "DIV", "td", "tr", "span", "b", "p", "dt", "label", "a")
        for slash in ("", "/")
    ),
    *(
        "<br>",
        "<br/>",
        "<img src=x>",
        "<span/>",
        "<!-- <a href=/c>View more details</a> -->",
        "<!DOCTYPE html>",
    ),
    *(
        "<script>if (a<b) x='<div>ZED (M9999Z)'</script>",
        "<STYLE>td>b{}</STYLE>",
        '<label title="a > b">',
    ),
    *(
        '<a href="/detail?regNo=M1111A">',
        "<a HREF=' /x&amp;y ' class=z>",
        '<a href="#" onclick="if(n>0)go(\'M22B\')">',
    ),
    *(
        '<a href="javascript:void(0)">',
        "<a href>",
        "<a href=M3333C/>",
        '<a href="javascript:gotoPageDEFAULT(12)">',
    ),
    *("View more details</a>",) * 6,
    *(
        "<b>View more details</b></a>",
        "View <b>more</b>\ndetails",
        "View\n more  details</a>",
        " Last </a>",
        "Last</a>",
    ),
    *(
        "ALPHA BETA (M1111A)",
        "GAMMA, DELTA S/O OMEGA\n (M22222B)",
        "\n'ÉTA THETA&nbsp;(M3333C)",
        "(M1111A)",
        "K(M22B)",
    ),
    *(
        "NEW",
        "lower case",
        " , ",
        "\n",
        " ",
        "a < b",
        "&amp;amp; &amp &notit; &#x41;&#66 &#150; &bogus;",
    ),
    *(
        "Displaying",
        "records",
        "Singapore 012345",
        "Surgery (01/02/2010)",
        *list(PROFILE_LABELS)[5:],
    ),
]


def random_pages(count, seed=0):
    rng = random.Random(seed)
    return [
        None,
        "",
        *(
            "".join(rng.choices(_HTML_FRAGMENTS, k=rng.randint(1, 70)))
            for _ in range(count)
        ),
    ]


def make_listing_page(
    license_numbers, last_page=None, name="ALPHA BETA", include_banner=True
):
    entries = (
        f'<div>{name} (M{n:05d}A) <a href="/detail?regNo=M{n:05d}A">View more details</a></div>'
        for n in license_numbers
    )
    pager = (
        ""
        if last_page is None
        else f'<a href="javascript:gotoPageDEFAULT({last_page})">Last</a>'
    )
    return f"<body>{'Displaying some records' * include_banner}{''.join(entries)}{pager}</body>"


def random_listing_captures(count, seed=0):
    """Generate many captures of a few pages, with conflicting page counts, arbitrary attempt numbers and duplicates."""
    rng = random.Random(seed)
    captures = [
        {
            "capture_id": capture_id * 2**40 - 2**45,
            "run_id": rng.choice([1, 2]),
            "crawl_mode": rng.choice(["repair", "repair", "az", "letter_a", "monthly"]),
            "run_month": rng.choice(["2026-01", "2026-01", "2026-02"]),
            "query_letter": rng.choice("ABZb"),
            "page": rng.choice([0, 1, 1, 2, 2, 3, 4]),
            "attempt": rng.randint(0, 5),
            "captured_at": at(rng.randrange(0, 30000, 100)),
            "http_status": rng.choice([200, 200, 200, 302, 400, None]),
            "html": rng.choice([None, *[html] * 9]),
        }
        for capture_id in range(count)
        for license_numbers in [rng.choices(range(60), k=rng.choice([0, 1, 9, 10]))]
        for html in [
            make_listing_page(
                license_numbers,
                rng.choice([None, 0, 2, 3, 3, 4]),
                rng.choice(["AB", "CD"]),
                rng.random() < 0.5,
            )
        ]
    ]
    captures += rng.choices(captures, k=count // 5)
    return rng.sample(captures, len(captures))


def random_detail_captures(count, seed=0):
    rng = random.Random(seed)
    captures = [
        {
            "capture_id": capture_id * 2**40 - 2**45,
            "record_key": rng.choice(
                [
                    "LIC::M00000A",
                    f"LIC::M{rng.randrange(50):05d}A",
                    f"ROW::{rng.randrange(30)}",
                ]
            ),
            "run_month": rng.choice(["2026-01", "2026-02"]),
            "attempt": rng.randint(0, 6),
            "captured_at": at(rng.randrange(0, 9000, 1800)),
            "http_status": rng.choice([200, 204, 503, None]),
            "error": rng.choice([None, " timed out\n"]),
            "final_url": rng.choice([None, f"/page/{capture_id}"]),
            "html": rng.choice(
                [
                    None,
                    f"<h1>ALPHA (M{capture_id}A)</h1>Tel<br>{capture_id}",
                    "Please email us at REGISTRY_helpdesk",
                ]
            ),
        }
        for capture_id in range(count)
    ]
    captures += rng.choices(captures, k=count // 5)
    return rng.sample(captures, len(captures))


def random_records(count, seed=0):
    """Generate detail records skewed to one license, with tied timestamps and values that repeatedly revert."""
    rng = random.Random(seed)
    return [
        {
            "record_id": record_id,
            "run_month": rng.choice(["2026-01", "2026-02", "2026-04"]),
            "fetched_at": at(rng.randrange(0, 86400 * 100, 86400 * 5)),
            "license": rng.choice(
                [
                    "M0X",
                    " M0X\n",
                    "M0X",
                    f"M{rng.randrange(20)}A",
                    f"M{rng.randrange(20)}A",
                    "",
                    None,
                ]
            ),
            "name": rng.choice(["ALPHA BETA", "ALPHA  BETA", "ALPHA BETA", None]),
            "tel": rng.choice(["1", "1", "1", "2"]),
            "primary_place_of_practice": rng.choice(["North Clinic", None]),
            "page_error_flag": rng.choice(["N"] * 8 + [" Y", None]),
        }
        for record_id in rng.sample(range(10 * count), count)
    ]


def random_index_records(count, seed=0):
    rng = random.Random(seed)
    return [
        {
            "seq": seq,
            "run_month": rng.choice(["2026-01", "2026-02", "2026-04", "2026-13", ""]),
            "license": rng.choice(
                [
                    "M0X",
                    "M0X",
                    "m0x ",
                    f"M{rng.randrange(40)}A",
                    f"M{rng.randrange(40)}A",
                    "",
                    None,
                ]
            ),
            "name": rng.choice(["ALPHA (M1A)", 'a,"b"\\\r\n', " NA ", "NA", "", None]),
            "detail_url": rng.choice(
                [
                    "https://x/M0X",
                    "http://y/M0X",
                    " /M2A",
                    "/z",
                    "#",
                    "javascript:x",
                    "",
                    None,
                ]
            ),
            "query_letter": rng.choice([*"ABCDEa", " B", "AB", "A\n", "", None]),
            "seen_at": at(rng.randrange(0, 86400 * 100, 86400 * 5)),
        }
        for seq in rng.sample(range(10 * count), count)
    ]
