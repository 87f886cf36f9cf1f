"""Exact DuckDB reference queries for ``practitioners``. They use brute force and are suitable for small tables only."""

from rollbook.plans.shared_sql import (
    LATEST_RECORDS,
    VALID_RECORDS,
    to_date,
    strip_trailing_date,
)
from rollbook.schemas import (
    ADDRESS_FIELD,
    LABELLED_FIELDS,
    PLACE_FIELD,
    SPECIALTY_FIELD,
)

_POSTAL_SECTOR = "CASE WHEN regexp_full_match(practice_postal_code, '[0-9]{6}') THEN left(practice_postal_code, 2) ELSE '' END"
_PRACTICE_PLACE = f"upper(string_split({PLACE_FIELD}, ' | ')[-1])"

# Connected components: propagate the minimum member label along the edges in "ties" until convergence.
_MIN_LABEL_CTE = """
lowest (member, label) USING KEY (member) AS (
    SELECT DISTINCT member, member FROM ties
    UNION ALL SELECT ties.member, min(offer.label)
    FROM (SELECT tie, min(label) AS label FROM lowest JOIN ties USING (member) GROUP BY tie) AS offer
    JOIN ties USING (tie) JOIN recurring.lowest AS held ON held.member = ties.member
    WHERE offer.label < held.label GROUP BY ties.member
)"""

FIELD_COMPLETENESS = f"""
SELECT run_month, field_name, count(*) AS n_records, count(*) FILTER (value <> '') AS n_filled,
       n_filled / n_records AS fill_rate,
       lag(fill_rate) OVER (PARTITION BY field_name ORDER BY run_month) AS previous_rate
FROM {VALID_RECORDS} UNPIVOT (value FOR field_name IN (name, {", ".join(LABELLED_FIELDS)}, practice_postal_code))
GROUP BY run_month, field_name
"""

CERTIFICATES = f"""
SELECT license, start_date, end_date, (end_date - today)::INT AS days_left,
       CASE WHEN coalesce(start_date > end_date, true) THEN 'unknown' WHEN days_left < 0 THEN 'expired'
            WHEN start_date > today THEN 'future' WHEN days_left <= 90 THEN 'expiring' ELSE 'valid' END AS status
FROM (SELECT license, {to_date("practising_certificate_start_date")} AS start_date,
             {to_date("practising_certificate_end_date")} AS end_date,
             (SELECT max(fetched_at)::DATE FROM detail_records) AS today
      FROM {LATEST_RECORDS})
"""

HEADCOUNT = f"""
WITH named AS (
    SELECT license, {strip_trailing_date("piece")} AS value
    FROM (SELECT license, unnest(string_split({SPECIALTY_FIELD}, ' | ')) AS piece FROM {LATEST_RECORDS}) WHERE value <> ''
)
SELECT ['both', 'specialty', 'sector', 'total'][grouping(field, sector) + 1] AS grain,
       coalesce(field, 'ALL') AS specialty, coalesce(sector, 'ALL') AS postal_sector,
       count(DISTINCT license) AS n_practitioners
FROM (SELECT license, coalesce(value, '') AS field, {_POSTAL_SECTOR} AS sector FROM {LATEST_RECORDS} LEFT JOIN named USING (license))
GROUP BY CUBE (field, sector) HAVING n_practitioners > 0
"""

TOP_PLACES = f"""
SELECT postal_sector, row_number() OVER (PARTITION BY postal_sector ORDER BY count(*) DESC, place)::INT AS place_rank,
       place, count(*) AS n_practitioners, count(*) / sum(count(*)) OVER (PARTITION BY postal_sector) AS sector_share
FROM (SELECT {_POSTAL_SECTOR} AS postal_sector, {_PRACTICE_PLACE} AS place FROM {LATEST_RECORDS})
WHERE postal_sector <> '' AND place <> '' GROUP BY postal_sector, place QUALIFY place_rank <= 3
"""

QUALIFICATIONS = rf"""
SELECT license, row_number() OVER (PARTITION BY license ORDER BY pos)::INT AS qualification_no,
       coalesce(nullif(parts.title, ''), piece) AS title, try_cast(parts.year AS INT) AS award_year,
       coalesce(parts.place, '') AS institution
FROM (SELECT *, regexp_extract(piece, '^(.+?) ([0-9]{{4}}) \((.*)\)$', ['title', 'year', 'place']) AS parts
      FROM (SELECT license, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos
            FROM (SELECT license, string_split(qualifications, ' | ') AS pieces FROM {LATEST_RECORDS})))
WHERE piece <> ''
"""

# DuckDB's levenshtein operates on bytes, so first map each pair's characters to single-byte codes.
SIMILAR_NAMES = f"""
WITH holders AS (
    SELECT license, practice_postal_code AS postal_code, string_split(upper(name), '') AS letters FROM {LATEST_RECORDS}
    WHERE name <> '' AND practice_postal_code <> ''
), pairs AS (
    SELECT a.license AS license_a, b.license AS license_b, postal_code, a.letters AS one, b.letters AS other
    FROM holders AS a JOIN holders AS b USING (postal_code)
    WHERE a.license < b.license AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT license_a, license_b, postal_code,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN other], ''))::INT AS distance
FROM (SELECT *, list_sort(list_distinct(one || other)) AS alphabet FROM pairs) WHERE distance <= 2
"""

SIMILAR_ADDRESSES = f"""
WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY address) AS size
    FROM (SELECT DISTINCT address, substring(address, unnest(range(1, length(address) - 1)), 3) AS gram
          FROM (SELECT DISTINCT upper({ADDRESS_FIELD}) AS address FROM {VALID_RECORDS}))
)
SELECT a.address AS address_a, b.address AS address_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams AS a JOIN grams AS b USING (gram) WHERE a.address < b.address
GROUP BY a.address, b.address, a.size, b.size HAVING similarity >= 0.8
"""

NETWORKS = f"""
WITH RECURSIVE ties AS (
    SELECT DISTINCT license AS member,
           unnest([nullif(upper(primary_place_of_practice), ''), nullif({_PRACTICE_PLACE}, '')]) AS tie
    FROM {VALID_RECORDS}
), {_MIN_LABEL_CTE}
SELECT member AS license, label AS network_id, count(*) OVER (PARTITION BY label) AS network_size FROM lowest
"""

ORGANISATIONS = f"""
WITH RECURSIVE placed AS (
    SELECT upper({ADDRESS_FIELD}) AS member, tel, fax FROM {VALID_RECORDS} WHERE {ADDRESS_FIELD} <> ''
), ties AS (
    SELECT DISTINCT member, CASE WHEN length(digits) >= 8 THEN digits END AS tie
    FROM (SELECT member, regexp_replace(unnest([tel, fax]), '[^0-9]', '', 'g') AS digits FROM placed)
), sizes AS (SELECT member, count(*) AS n_records FROM placed GROUP BY member), {_MIN_LABEL_CTE}
SELECT member AS address, n_records,
       first_value(member) OVER (PARTITION BY label ORDER BY n_records DESC, member) AS main_address,
       count(*) OVER (PARTITION BY label) AS n_addresses
FROM lowest JOIN sizes USING (member)
"""
