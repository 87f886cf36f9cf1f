"""Pure-Python reference implementation that computes the jobs' expected output from full capture tables."""

from collections import defaultdict
from operator import itemgetter

from tests import page_model

SEARCH_KEYS = ("run_id", "crawl_mode", "run_month", "query_letter")


def select_fields(row, *names):
    return {name: row[name] for name in names}


def distinct(captures):
    return sorted(
        {capture["capture_id"]: capture for capture in captures}.values(),
        key=itemgetter("capture_id"),
    )


def is_answered(capture):
    return capture["http_status"] is not None and capture["http_status"] < 400


def group_by_search(captures):
    searches = {}
    for capture in distinct(captures):
        if capture["page"] == 1 and is_answered(capture):
            search = select_fields(capture, *SEARCH_KEYS, "capture_id") | {
                "total_pages": page_model.total_pages(capture["html"])
            }
            searches.setdefault(itemgetter(*SEARCH_KEYS)(capture), search)
    return searches


def pages(captures, mode):
    """Return ``(search, page, captures)`` for each expected page that has a capture."""
    searches = group_by_search(captures)
    attempts_by_page = defaultdict(list)
    for capture in distinct(captures):
        key = itemgetter(*SEARCH_KEYS)(capture)
        if (
            capture["crawl_mode"] == mode
            and key in searches
            and 1 <= capture["page"] <= searches[key]["total_pages"]
        ):
            attempts_by_page[key, capture["page"]].append(capture)
    return [
        (searches[key], page, attempts)
        for (key, page), attempts in attempts_by_page.items()
    ]


def first_accepted_captures(captures, mode, predicate=lambda capture: True):
    accepted_per_page = (
        [attempt for attempt in attempts if is_answered(attempt) and predicate(attempt)]
        for _, _, attempts in pages(captures, mode)
    )
    return [attempts[0] for attempts in accepted_per_page if attempts]


def build_quality_log(captures):
    def count_records(capture):
        return len(page_model.by_anchor(capture["html"]))

    log = []
    for search, page, attempts in pages(captures, "repair"):
        ok_attempts = list(filter(is_answered, attempts))
        eligible = sorted(
            (capture for capture in ok_attempts if 1 <= capture["attempt"] <= 4),
            key=itemgetter("attempt"),
        )
        complete = [
            capture
            for capture in eligible
            if count_records(capture) >= (1 if page == search["total_pages"] else 10)
        ]
        if page == 1:
            selected = ok_attempts[0]
            retries = 0
            status = "ok" if count_records(ok_attempts[0]) else "weak"
        elif complete:
            selected = complete[0]
            retries = complete[0]["attempt"] - 1
            status = "ok"
        elif eligible and count_records(eligible[-1]):
            selected = eligible[-1]
            retries = 4
            status = "weak"
        else:
            selected = {"capture_id": None, "html": ""}
            retries = 4
            status = "failed"
        quality_fields = {
            "indexed_count": count_records(selected),
            "retry_count": retries,
            "status": status,
            **select_fields(selected, "capture_id"),
        }
        page_fields = {"page": page, "expected_total_pages": search["total_pages"]}
        log.append(
            select_fields(search, "run_id", "run_month", "query_letter")
            | page_fields
            | quality_fields
        )
    return log


def records(captures, parser):
    columns = "capture_id", "captured_at", "run_id", "run_month", "query_letter", "page"
    return [
        {**select_fields(capture, *columns), "pos": pos, **record}
        for capture in captures
        for pos, record in enumerate(parser(capture["html"]))
    ]


def extract_az_records(captures):
    selected = first_accepted_captures(
        captures,
        "az",
        lambda capture: capture["query_letter"] in set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    )
    return records(selected, page_model.by_position)


def extract_repair_records(captures):
    selected_ids = {row["capture_id"] for row in build_quality_log(captures)}
    return records(
        [
            capture
            for capture in distinct(captures)
            if capture["capture_id"] in selected_ids
        ],
        page_model.by_anchor,
    )


def snapshot(existing_rows, updates, keys=("run_month", "license")):
    rows_by_key = {itemgetter(*keys)(row): row for row in existing_rows}
    for update in sorted(updates, key=itemgetter("captured_at", "capture_id", "pos")):
        key = itemgetter(*keys)(update)
        captured_at = update["captured_at"]
        first_seen = rows_by_key.get(key, {}).get("first_seen") or captured_at
        rows_by_key[key] = select_fields(update, *keys, "name", "detail_url") | {
            "first_seen": first_seen,
            "last_seen": captured_at,
        }
    return list(rows_by_key.values())


def build_shared_snapshot(snapshot_rows, captures):
    letter_a_records = records(
        first_accepted_captures(captures, "letter_a"), page_model.by_position
    )
    monthly_captures = first_accepted_captures(
        captures,
        "monthly",
        lambda capture: any(page_model.detect_result_markers(capture["html"]).values()),
    )
    for updates in (
        letter_a_records,
        extract_az_records(captures),
        records(monthly_captures, page_model.by_block),
    ):
        snapshot_rows = snapshot(snapshot_rows, updates)
    return snapshot_rows


def routes(captures):
    return snapshot(
        [],
        extract_repair_records(captures),
        ("run_month", "license", "query_letter", "detail_url"),
    )


def successful_captures_by_key(captures):
    """Return the earliest successful capture for each record key that has one."""
    earliest_by_key = {}
    for capture in sorted(
        captures, key=itemgetter("captured_at", "attempt", "capture_id")
    ):
        if capture["http_status"] == 200 and 1 <= capture["attempt"] <= 5:
            earliest_by_key.setdefault(capture["record_key"], capture)
    return earliest_by_key
