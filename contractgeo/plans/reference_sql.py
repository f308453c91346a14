"""DuckDB SQL stating what the jobs return, over the input tables registered as views.

These statements are an independent second implementation used by the tests: they re-derive
each result with plain SQL (successive joins for the fallback tiers, DuckDB's own regular
expressions and date functions) rather than the operators' single-pass plans.
"""

from __future__ import annotations

from contractgeo.schemas import NULL_TOKENS, STANDARD_COLUMNS

_WS = r"[\t\n\x{0B}\f\r \p{Z}\x{1C}-\x{1F}\x{85}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _up(c: str) -> str:
    return f"upper({_strip(c)})"


_TOKENS = ", ".join(f"'{t}'" for t in NULL_TOKENS)
_US = "('USA', 'US', 'UNITED STATES', 'UNITED STATES OF AMERICA')"
US_ROW = f"(coalesce({_up('recipient_country_code')} IN {_US}, false) OR coalesce({_up('recipient_country_name')} IN {_US}, false))"


def _clean_address(c: str) -> str:
    s = f"regexp_replace({_up(c)}, '[,.]', '', 'g')"
    s = f"regexp_replace({s}, '(?s){_WS}+(STE|SUITE|UNIT|APT|APARTMENT|BLDG|BLDNG)\\b.*$', '')"
    for word, short in [("STREET", "ST"), ("AVENUE", "AVE"), ("HIGHWAY", "HWY"), ("ROAD", "RD"), ("PLACE", "PL"),
                        ("BOULEVARD", "BLVD"), ("DRIVE", "DR"), ("LANE", "LN"), ("CIRCLE", "CIR")]:
        s = f"regexp_replace({s}, '\\b{word}\\b', '{short}')"
    s = f"regexp_replace({s}, '(?s){_WS}*#.*$', '')"
    for word, short in [("NORTH", "N"), ("SOUTH", "S"), ("EAST", "E"), ("WEST", "W")]:
        s = f"regexp_replace({s}, '\\b{word}\\b', '{short}')"
    return s


CLEAN_KEYS = ",\n  ".join(
    [
        f"{_strip('recipient_uei')} AS clean_uei",
        f"{_strip('recipient_name')} AS clean_name",
        f"{_clean_address('recipient_address_line_1')} AS clean_address",
        f"{_up('recipient_city_name')} AS clean_city",
        f"{_up('recipient_state_code')} AS clean_state",
        f"substr({_strip('recipient_zip_4_code')}, 1, 5) AS clean_zip",
    ]
)
_COLS = ", ".join(STANDARD_COLUMNS)
_NULLED = ",\n  ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in STANDARD_COLUMNS)
ARCHIVE_DATE = "try_strptime(nullif(regexp_extract(file_name, '(?i)([0-9]{8})\\.zip$', 1), ''), '%Y%m%d')::DATE"
ACTION_DATE = "try_strptime(action_date, '%Y-%m-%d')::DATE"
FISCAL_YEAR = f"CAST(year({ACTION_DATE} + INTERVAL 3 MONTH) AS INTEGER)"
AMOUNT = "TRY_CAST(federal_action_obligation AS DECIMAL(20,2))"

SELECTED_ARCHIVES = f"""
SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year, file_name, url, archive_date FROM (
  SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY archive_date DESC, file_name) AS r FROM (
    SELECT fiscal_year, file_name, url, {ARCHIVE_DATE} AS archive_date FROM archive_files
    WHERE contains(file_name, 'Contracts_Full') AND fiscal_year BETWEEN 2008 AND 2027
  ) WHERE archive_date IS NOT NULL
) WHERE r = 1"""

MASTER = f"""
SELECT *, {CLEAN_KEYS} FROM (
  SELECT {_NULLED}, archive_name FROM contract_actions
  WHERE archive_name IN (SELECT file_name FROM ({SELECTED_ARCHIVES}))
) WHERE {US_ROW}"""

WITH_MASTER = f"WITH master AS ({MASTER})\n"

LOCATIONS_FROM_MASTER = """
SELECT DISTINCT clean_uei AS uei, clean_name AS name, clean_address AS address, clean_city AS city,
  clean_state AS state, clean_zip AS zip, prime_award_transaction_recipient_cd_current AS cd,
  recipient_county_name AS county FROM master"""

NEW_ADDRESSES = """
SELECT DISTINCT clean_address AS address, clean_city AS city, clean_state AS state, clean_zip AS zip FROM master m
WHERE NOT EXISTS (SELECT 1 FROM geocoded_history h WHERE h.clean_address IS NOT DISTINCT FROM m.clean_address
  AND h.clean_city IS NOT DISTINCT FROM m.clean_city AND h.clean_state IS NOT DISTINCT FROM m.clean_state
  AND h.clean_zip IS NOT DISTINCT FROM m.clean_zip)"""

GEOCODED = f"""
SELECT n.address, n.city, n.state, n.zip, p.lat, p.lon, CASE WHEN p.lat IS NOT NULL THEN 'Match' ELSE 'No_Match' END AS match
FROM ({NEW_ADDRESSES}) n LEFT JOIN (
  SELECT address, city, state, zip, arg_min_null(lat, point_id) AS lat, arg_min_null(lon, point_id) AS lon
  FROM address_points GROUP BY ALL) p
ON n.address = p.address AND n.city = p.city AND n.state = p.state AND n.zip = p.zip"""

LOCATED = f"""
SELECT l.*, coalesce(g.lat, h.lat) AS lat, CASE WHEN g.lat IS NOT NULL THEN g.lon ELSE h.lon END AS lon,
  CASE WHEN g.lat IS NOT NULL THEN g.match WHEN h.lat IS NOT NULL THEN 'Match' END AS match
FROM ({LOCATIONS_FROM_MASTER}) l
LEFT JOIN ({GEOCODED}) g ON g.lat IS NOT NULL AND l.address IS NOT DISTINCT FROM g.address
  AND l.city IS NOT DISTINCT FROM g.city AND l.state IS NOT DISTINCT FROM g.state AND l.zip IS NOT DISTINCT FROM g.zip
LEFT JOIN (
  SELECT clean_address, clean_city, clean_state, clean_zip, min([lat, lon]) AS p, min([lat, lon])[1] AS lat, min([lat, lon])[2] AS lon
  FROM geocoded_history WHERE match = 'Match' AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL) h
ON l.address IS NOT DISTINCT FROM h.clean_address AND l.city IS NOT DISTINCT FROM h.clean_city
  AND l.state IS NOT DISTINCT FROM h.clean_state AND l.zip IS NOT DISTINCT FROM h.clean_zip"""

ZCTA = """
SELECT GEOID AS zip, CASE WHEN NOT isnan(TRY_CAST(trim(INTPTLAT) AS DOUBLE)) THEN TRY_CAST(trim(INTPTLAT) AS DOUBLE) END AS lat,
  CASE WHEN NOT isnan(TRY_CAST(trim(INTPTLONG) AS DOUBLE)) THEN TRY_CAST(trim(INTPTLONG) AS DOUBLE) END AS lon
FROM zcta_gazetteer"""


def _county_norm(c: str) -> str:
    s = f"strip_accents({_up(c)})"
    s = f"replace(replace({s}, '(', ' '), ')', ' ')"
    s = f"regexp_replace({s}, '{_WS}+(COUNTY|MUNICIPIO|BOROUGH|PARISH|CENSUS AREA|MUNICIPALITY|CITY AND BOROUGH|PLANNING REGION|CITY)$', '')"
    return f"regexp_replace({s}, '[^A-Z0-9]', '', 'g')"


COUNTIES = f"""
SELECT county_key, arg_min_null(lat, o) AS lat, arg_min_null(lon, o) AS lon FROM (
  SELECT {_up('USPS')} || '|' || {_county_norm('NAME')} AS county_key,
    CASE WHEN NOT isnan(TRY_CAST(trim(INTPTLAT) AS DOUBLE)) THEN TRY_CAST(trim(INTPTLAT) AS DOUBLE) END AS lat,
    CASE WHEN NOT isnan(TRY_CAST(trim(INTPTLONG) AS DOUBLE)) THEN TRY_CAST(trim(INTPTLONG) AS DOUBLE) END AS lon,
    [CASE WHEN lower(NAME) LIKE '% city' THEN 1 ELSE 0 END, CASE WHEN lat IS NULL THEN 1 ELSE 0 END,
     coalesce(lat, 0), CASE WHEN lon IS NULL THEN 1 ELSE 0 END, coalesce(lon, 0)] AS o
  FROM county_gazetteer) GROUP BY county_key"""

_TIERS = [
    ("UEI + Address", ["uei", "address", "city", "state"]),
    ("UEI + Zip", ["uei", "zip"]),
    ("UEI + City", ["uei", "city", "state"]),
    ("UEI + CD", ["uei", "cd"]),
    ("UEI + State", ["uei", "state"]),
    ("CD + Zip", ["cd", "zip"]),
    ("CD + City", ["cd", "city"]),
    ("Zip Only", ["zip"]),
]
_LOC = "uei, name, address, city, state, zip, cd, county"


def _donor_step(prev: str, keys: list[str], label: str) -> str:
    on = " AND ".join(f"s.{k} = d.{k}" for k in keys)
    nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    ks = ", ".join(keys)
    return f"""
SELECT {", ".join("s." + c for c in _LOC.split(", "))},
  coalesce(s.lat, d.lat) AS lat, CASE WHEN s.lat IS NULL AND d.lat IS NOT NULL THEN d.lon ELSE s.lon END AS lon,
  CASE WHEN s.lat IS NULL AND d.lat IS NOT NULL THEN '{label}' ELSE s.match END AS match
FROM ({prev}) s LEFT JOIN (
  SELECT {ks}, min([lat, lon])[1] AS lat, min([lat, lon])[2] AS lon FROM donors WHERE {nn} GROUP BY ALL) d
ON s.lat IS NULL AND {on}"""


def _cascade() -> str:
    step = "SELECT * FROM located"
    for label, keys in _TIERS:
        step = _donor_step(step, keys, label)
    step = f"""
SELECT {", ".join("s." + c for c in _LOC.split(", "))},
  coalesce(s.lat, z.lat) AS lat, CASE WHEN s.lat IS NULL AND z.lat IS NOT NULL THEN z.lon ELSE s.lon END AS lon,
  CASE WHEN s.lat IS NULL AND z.lat IS NOT NULL THEN 'ZCTA Centroid' ELSE s.match END AS match
FROM ({step}) s LEFT JOIN (SELECT * FROM zcta WHERE lat IS NOT NULL) z ON s.lat IS NULL AND s.zip = z.zip"""
    step = f"""
SELECT {", ".join("s." + c for c in _LOC.split(", "))},
  coalesce(s.lat, k.lat) AS lat, CASE WHEN s.lat IS NULL AND k.lat IS NOT NULL THEN k.lon ELSE s.lon END AS lon,
  CASE WHEN s.lat IS NULL AND k.lat IS NOT NULL THEN 'County Centroid' ELSE s.match END AS match
FROM ({step}) s LEFT JOIN (SELECT * FROM counties WHERE lat IS NOT NULL) k
ON s.lat IS NULL AND {_up('s.state')} || '|' || {_county_norm('s.county')} = k.county_key"""
    return _donor_step(step, ["cd"], "CD Only")


_RANK = """CASE match WHEN 'Match' THEN 0 WHEN 'UEI + Address' THEN 1 WHEN 'UEI + Zip' THEN 2 WHEN 'UEI + City' THEN 3
  WHEN 'UEI + CD' THEN 4 WHEN 'UEI + State' THEN 5 WHEN 'CD + Zip' THEN 6 WHEN 'CD + City' THEN 7 WHEN 'Zip Only' THEN 8
  WHEN 'ZCTA Centroid' THEN 9 WHEN 'County Centroid' THEN 10 WHEN 'CD Only' THEN 11 END"""

GEO_CTES = f"""WITH master AS ({MASTER}),
located AS ({LOCATED}),
donors AS (SELECT * FROM located WHERE lat IS NOT NULL),
zcta AS ({ZCTA}),
counties AS ({COUNTIES}),
cascade AS (SELECT *, CAST({_RANK} AS INTEGER) AS match_rank FROM ({_cascade()})),
imputed AS (
  SELECT clean_address AS address, clean_city AS city, clean_state AS state, clean_zip AS zip,
    arg_min_null(lat, o) AS lat, arg_min_null(lon, o) AS lon, arg_min_null(match, o) AS match FROM (
    SELECT *, [CAST({_RANK} AS DOUBLE), lat, CASE WHEN lon IS NULL THEN 1 ELSE 0 END, coalesce(lon, 0)] AS o
    FROM geocoded_history WHERE lat IS NOT NULL AND match IS NOT NULL AND match != 'Match') GROUP BY ALL),
enriched AS (
  SELECT m.*, coalesce(n.lat, o.lat) AS lat,
    CASE WHEN n.lat IS NOT NULL THEN n.lon WHEN o.lat IS NOT NULL THEN o.lon END AS lon,
    CASE WHEN n.lat IS NOT NULL THEN n.match WHEN o.lat IS NOT NULL THEN o.match END AS match
  FROM master m
  LEFT JOIN cascade n ON m.clean_uei IS NOT DISTINCT FROM n.uei AND m.clean_name IS NOT DISTINCT FROM n.name
    AND m.clean_address IS NOT DISTINCT FROM n.address AND m.clean_city IS NOT DISTINCT FROM n.city
    AND m.clean_state IS NOT DISTINCT FROM n.state AND m.clean_zip IS NOT DISTINCT FROM n.zip
    AND m.prime_award_transaction_recipient_cd_current IS NOT DISTINCT FROM n.cd
    AND m.recipient_county_name IS NOT DISTINCT FROM n.county
  LEFT JOIN imputed o ON m.clean_address IS NOT DISTINCT FROM o.address AND m.clean_city IS NOT DISTINCT FROM o.city
    AND m.clean_state IS NOT DISTINCT FROM o.state AND m.clean_zip IS NOT DISTINCT FROM o.zip)
"""

REFERENCE_SQL: dict[str, str] = {
    "select_archives": SELECTED_ARCHIVES,
    "build_master_table": WITH_MASTER + "SELECT * FROM master",
    "filter_us_rows": f"SELECT * FROM contract_actions WHERE {US_ROW}",
    "clean_address_lines": f"""SELECT recipient_address_line_1, {_clean_address('recipient_address_line_1')} AS clean_address
FROM (SELECT DISTINCT recipient_address_line_1 FROM contract_actions WHERE recipient_address_line_1 IS NOT NULL)""",
    "clean_recipient_keys": f"SELECT contract_transaction_unique_key, {CLEAN_KEYS} FROM contract_actions",
    "congress_window": WITH_MASTER + f"""SELECT *, 118 AS congress FROM master
WHERE {ACTION_DATE} >= DATE '2023-01-03' AND {ACTION_DATE} < DATE '2025-01-03'""",
    "fiscal_year_check": f"""
SELECT contract_transaction_unique_key, archive_name, arg_min_null(action_date, o) AS action_date,
  arg_min_null(stated_fiscal_year, o) AS stated_fiscal_year, arg_min_null(computed_fiscal_year, o) AS computed_fiscal_year,
  min(archive_fiscal_year) AS archive_fiscal_year FROM (SELECT *, {{'a': action_date IS NOT NULL,
  'b': coalesce(action_date, DATE '0001-01-01'), 'c': stated_fiscal_year IS NOT NULL, 'd': coalesce(stated_fiscal_year, '')}} AS o FROM (
  SELECT contract_transaction_unique_key, archive_name, {ACTION_DATE} AS action_date,
    action_date_fiscal_year AS stated_fiscal_year, {FISCAL_YEAR} AS computed_fiscal_year,
    TRY_CAST(nullif(regexp_extract(archive_name, '^FY([0-9]+)', 1), '') AS INTEGER) AS archive_fiscal_year
  FROM contract_actions))
WHERE computed_fiscal_year IS NULL OR TRY_CAST(stated_fiscal_year AS INTEGER) IS DISTINCT FROM computed_fiscal_year
  OR archive_fiscal_year IS DISTINCT FROM computed_fiscal_year
GROUP BY ALL""",
    "duplicate_transactions": f"""
SELECT contract_transaction_unique_key, count(*) AS n_rows, count(DISTINCT archive_name) AS n_archives,
  count(DISTINCT row({_COLS})) AS n_versions, count(DISTINCT row(federal_action_obligation)) > 1 AS obligation_differs
FROM contract_actions GROUP BY ALL HAVING count(*) > 1""",
    "award_rollup": WITH_MASTER + f"""
SELECT contract_award_unique_key, count(*) AS actions, count(DISTINCT modification_number) AS modifications,
  CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS total_obligation, min({ACTION_DATE}) AS first_action_date,
  max({ACTION_DATE}) AS last_action_date,
  arg_max_null(clean_uei, {{'hd': {ACTION_DATE} IS NOT NULL, 'd': coalesce({ACTION_DATE}, DATE '0001-01-01'),
    'hm': modification_number IS NOT NULL, 'm': coalesce(modification_number, ''),
    'hu': clean_uei IS NOT NULL, 'u': coalesce(clean_uei, '')}}) AS recipient_uei
FROM master WHERE contract_award_unique_key IS NOT NULL GROUP BY ALL""",
    "obligation_by_year_agency": WITH_MASTER + f"""
SELECT {FISCAL_YEAR} AS fiscal_year, awarding_sub_agency_name AS agency, CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS total_obligation,
  count(*) AS actions, count(*) FILTER (WHERE {AMOUNT} < 0) AS deobligations FROM master GROUP BY ALL""",
    "parent_rollup": WITH_MASTER + f"""
SELECT coalesce({_strip('recipient_parent_uei')}, clean_uei) AS parent_uei, {FISCAL_YEAR} AS fiscal_year,
  CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS total_obligation, count(DISTINCT clean_uei) AS recipients,
  count(DISTINCT contract_award_unique_key) AS awards FROM master GROUP BY ALL""",
    "recipient_address_history": WITH_MASTER + f"""
SELECT *, coalesce(last_seen = max(last_seen) OVER (PARTITION BY clean_uei), false) AS is_current FROM (
  SELECT clean_uei, clean_address, clean_city, clean_state, clean_zip, min({ACTION_DATE}) AS first_seen,
    max({ACTION_DATE}) AS last_seen, count(*) AS actions FROM master WHERE clean_uei IS NOT NULL GROUP BY ALL)""",
    "distinct_addresses": WITH_MASTER + "SELECT DISTINCT clean_address AS address, clean_city AS city, clean_state AS state, clean_zip AS zip FROM master",
    "new_addresses": WITH_MASTER + NEW_ADDRESSES,
    "parse_geocoder_replies": """
SELECT DISTINCT result_file, id, input_address, match, match_type, matched_address,
  CASE WHEN NOT isnan(TRY_CAST(trim(split_part(lonlat, ',', 1)) AS DOUBLE)) THEN TRY_CAST(trim(split_part(lonlat, ',', 1)) AS DOUBLE) END AS lon,
  CASE WHEN strpos(lonlat, ',') > 0 AND NOT isnan(TRY_CAST(trim(substr(lonlat, strpos(lonlat, ',') + 1)) AS DOUBLE))
    THEN TRY_CAST(trim(substr(lonlat, strpos(lonlat, ',') + 1)) AS DOUBLE) END AS lat,
  tiger_line_id, side FROM geocode_replies""",
    "resume_geocode_batches": """
SELECT batch_file, id, street, city, state, zip FROM geocode_requests q
WHERE NOT EXISTS (SELECT 1 FROM geocode_replies r WHERE r.id = q.id AND r.result_file = regexp_replace(q.batch_file, '^batch', 'result'))""",
    "attach_geocoder_results": """
SELECT q.batch_file, q.id, q.street, q.city, q.state, q.zip, r.match, r.match_type,
  CASE WHEN r.match = 'Match' THEN r.lon END AS lon, CASE WHEN r.match = 'Match' THEN r.lat END AS lat
FROM geocode_requests q LEFT JOIN (
  SELECT DISTINCT result_file, id, match, match_type,
    CASE WHEN NOT isnan(TRY_CAST(trim(split_part(lonlat, ',', 1)) AS DOUBLE)) THEN TRY_CAST(trim(split_part(lonlat, ',', 1)) AS DOUBLE) END AS lon,
    CASE WHEN strpos(lonlat, ',') > 0 AND NOT isnan(TRY_CAST(trim(substr(lonlat, strpos(lonlat, ',') + 1)) AS DOUBLE))
      THEN TRY_CAST(trim(substr(lonlat, strpos(lonlat, ',') + 1)) AS DOUBLE) END AS lat
  FROM geocode_replies) r ON r.id = q.id AND r.result_file = regexp_replace(q.batch_file, '^batch', 'result')""",
    "geocode_addresses": WITH_MASTER + GEOCODED,
    "locate_recipients": WITH_MASTER + LOCATED,
    "zcta_centroids": ZCTA,
    "county_centroids": COUNTIES,
    "donor_lookup": WITH_MASTER + f"""SELECT uei, zip, min([lat, lon])[1] AS lat, min([lat, lon])[2] AS lon
FROM ({LOCATED}) WHERE lat IS NOT NULL AND uei IS NOT NULL AND zip IS NOT NULL GROUP BY ALL""",
    "donor_fill": f"WITH master AS ({MASTER}), located AS ({LOCATED}), donors AS (SELECT * FROM located WHERE lat IS NOT NULL)\n"
    + _donor_step("SELECT * FROM located", ["uei", "zip"], "UEI + Zip"),
    "zcta_fill": f"""WITH master AS ({MASTER}), located AS ({LOCATED}), zcta AS ({ZCTA})
SELECT {", ".join("s." + c for c in _LOC.split(", "))}, coalesce(s.lat, z.lat) AS lat,
  CASE WHEN s.lat IS NULL AND z.lat IS NOT NULL THEN z.lon ELSE s.lon END AS lon,
  CASE WHEN s.lat IS NULL AND z.lat IS NOT NULL THEN 'ZCTA Centroid' ELSE s.match END AS match
FROM located s LEFT JOIN (SELECT * FROM zcta WHERE lat IS NOT NULL) z ON s.lat IS NULL AND s.zip = z.zip""",
    "county_fill": f"""WITH master AS ({MASTER}), located AS ({LOCATED}), counties AS ({COUNTIES})
SELECT {", ".join("s." + c for c in _LOC.split(", "))}, coalesce(s.lat, k.lat) AS lat,
  CASE WHEN s.lat IS NULL AND k.lat IS NOT NULL THEN k.lon ELSE s.lon END AS lon,
  CASE WHEN s.lat IS NULL AND k.lat IS NOT NULL THEN 'County Centroid' ELSE s.match END AS match
FROM located s LEFT JOIN (SELECT * FROM counties WHERE lat IS NOT NULL) k
ON s.lat IS NULL AND {_up('s.state')} || '|' || {_county_norm('s.county')} = k.county_key""",
    "geocode_cascade": GEO_CTES + "SELECT * FROM cascade",
    "previous_imputed": GEO_CTES + "SELECT * FROM imputed",
    "enrich_transactions": GEO_CTES + f"SELECT *, CAST({_RANK} AS INTEGER) AS match_rank FROM enriched",
    "match_rate": GEO_CTES + """SELECT count(*) AS processed, count(*) FILTER (WHERE match = 'Match') AS matched,
  count(lat) AS located, CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE match = 'Match')) / count(*) END AS match_rate,
  CASE WHEN count(*) > 0 THEN count(lat) / count(*) END AS located_rate FROM cascade""",
    "match_label_counts": GEO_CTES + f"""SELECT match, CAST({_RANK} AS INTEGER) AS match_rank, count(*) AS transactions,
  CAST(sum({AMOUNT}) AS DECIMAL(38,2)) AS obligation FROM enriched GROUP BY ALL""",
    "unresolved_locations": GEO_CTES + f"""SELECT c.uei, c.name, c.address, c.city, c.state, c.zip, c.cd, c.county,
  count(*) AS transactions, CAST(sum(TRY_CAST(m.federal_action_obligation AS DECIMAL(20,2))) AS DECIMAL(38,2)) AS total_obligation
FROM cascade c JOIN master m ON m.clean_uei IS NOT DISTINCT FROM c.uei AND m.clean_name IS NOT DISTINCT FROM c.name
  AND m.clean_address IS NOT DISTINCT FROM c.address AND m.clean_city IS NOT DISTINCT FROM c.city
  AND m.clean_state IS NOT DISTINCT FROM c.state AND m.clean_zip IS NOT DISTINCT FROM c.zip
  AND m.prime_award_transaction_recipient_cd_current IS NOT DISTINCT FROM c.cd AND m.recipient_county_name IS NOT DISTINCT FROM c.county
WHERE c.lat IS NULL GROUP BY ALL""",
    "state_names": """SELECT d.OBJECTID, d.STATEFP, s.STATE_NAME AS state_name FROM districts d
LEFT JOIN state_codes s ON s.STATEFP = d.STATEFP""",
    "drop_unassigned_districts": """SELECT OBJECTID, GEOID, STATEFP, OFFICE_ID FROM districts
WHERE NOT coalesce(suffix(GEOID, 'ZZ'), false)""",
    "reproject_installations": """SELECT land_id, 4326 AS srid_out, CASE WHEN srid IN (4326, 4269) THEN rings
  WHEN srid = 3857 THEN list_transform(rings, lambda r: list_transform(r, lambda v: [degrees(v[1] / 6378137.0),
    degrees(2 * atan(exp(v[2] / 6378137.0)) - pi() / 2)])) END AS rings FROM installations""",
}


def _slug(c: str) -> str:
    return f"regexp_replace(regexp_replace(lower({c}), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')"


COMMITTEES = f"""coalesce(list_sort(list_distinct(list_filter(list_transform(string_split(COMMITTEE_ASSIGNMENTS, ';'),
  lambda t: {_slug('t')}), lambda x: x != ''))), [])"""
REP_NAME = f"{_strip(f'regexp_replace(concat_ws(chr(32), FIRSTNAME, MIDDLENAME, LASTNAME), {chr(39)}{_WS}+{chr(39)}, chr(32), {chr(39)}g{chr(39)})')}"
_NUM = "TRY_CAST(substr(OFFICE_ID, 3, 2) AS INTEGER)"
PRETTY = f"""CASE WHEN substr(OFFICE_ID, 3, 2) = '00' THEN s.STATE_NAME ELSE s.STATE_NAME || ' ' || CAST({_NUM} AS VARCHAR) ||
  CASE WHEN {_NUM} % 100 BETWEEN 10 AND 20 THEN 'th' WHEN {_NUM} % 10 = 1 THEN 'st' WHEN {_NUM} % 10 = 2 THEN 'nd'
  WHEN {_NUM} % 10 = 3 THEN 'rd' ELSE 'th' END END"""
_CLOSED = "(CASE WHEN len(r) > 0 AND r[1] != r[-1] THEN list_append(r, r[1]) ELSE r END)"
REPAIRED = f"""list_filter(list_transform(rings, lambda r: list_filter({_CLOSED}, lambda v, i: i = 1 OR v != {_CLOSED}[i - 1])),
  lambda r: len(r) >= 4)"""

LABELED = f"""
SELECT d.OBJECTID, d.GEOID, d.OFFICE_ID, d.CDSESSN, d.PARTY, d.BIOGUIDE_ID, {REP_NAME} AS rep_name,
  {PRETTY} AS district_pretty, {COMMITTEES} AS committees, {REPAIRED} AS rings
FROM districts d LEFT JOIN state_codes s ON s.STATEFP = d.STATEFP"""

LAYER = f"SELECT * FROM ({LABELED}) WHERE NOT coalesce(suffix(GEOID, 'ZZ'), false)"

SPATIAL_CTES = GEO_CTES + f""",
layer AS ({LAYER}),
points AS (SELECT DISTINCT lon, lat FROM enriched WHERE lon IS NOT NULL AND lat IS NOT NULL),
ring_rows AS (SELECT GEOID, unnest(rings) AS ring FROM layer WHERE GEOID IS NOT NULL),
edges AS (
  SELECT GEOID, CASE WHEN low THEN p ELSE q END AS a, CASE WHEN low THEN q ELSE p END AS b FROM (
    SELECT GEOID, ring[i] AS p, ring[i + 1] AS q,
      (ring[i][2] < ring[i + 1][2] OR (ring[i][2] = ring[i + 1][2] AND ring[i][1] <= ring[i + 1][1])) AS low
    FROM ring_rows, range(1, len(ring)) t(i))),
crossings AS (
  SELECT pt.lon, pt.lat, e.GEOID, count(*) AS n FROM points pt JOIN edges e
  ON e.a[2] <= pt.lat AND pt.lat < e.b[2] AND pt.lon < e.a[1] + (pt.lat - e.a[2]) * (e.b[1] - e.a[1]) / (e.b[2] - e.a[2])
  GROUP BY ALL),
assigned AS (
  SELECT p.lon, p.lat, min(c.GEOID) FILTER (WHERE c.n % 2 = 1) AS GEOID
  FROM points p LEFT JOIN crossings c ON c.lon = p.lon AND c.lat = p.lat GROUP BY ALL),
win AS (SELECT * FROM enriched WHERE {ACTION_DATE} >= DATE '2023-01-03' AND {ACTION_DATE} < DATE '2025-01-03'),
placed AS (
  SELECT w.*, a.GEOID, {AMOUNT} AS amt FROM win w JOIN assigned a ON a.lon = w.lon AND a.lat = w.lat WHERE a.GEOID IS NOT NULL),
top_agency AS (
  SELECT GEOID, agency AS top_agency, t AS top_agency_obligation FROM (
    SELECT *, row_number() OVER (PARTITION BY GEOID ORDER BY t DESC, agency) AS r FROM (
      SELECT GEOID, awarding_sub_agency_name AS agency, CAST(sum(amt) AS DECIMAL(38,2)) AS t FROM placed
      WHERE awarding_sub_agency_name IS NOT NULL GROUP BY ALL HAVING sum(amt) IS NOT NULL)) WHERE r = 1),
top_vendor AS (
  SELECT GEOID, clean_name AS top_vendor, t AS top_vendor_obligation FROM (
    SELECT *, row_number() OVER (PARTITION BY GEOID ORDER BY t DESC, clean_name) AS r FROM (
      SELECT GEOID, clean_name, CAST(sum(amt) AS DECIMAL(38,2)) AS t FROM placed
      WHERE clean_name IS NOT NULL GROUP BY ALL HAVING sum(amt) IS NOT NULL)) WHERE r = 1),
summary AS (
  SELECT g.*, a.top_agency, a.top_agency_obligation, v.top_vendor, v.top_vendor_obligation FROM (
    SELECT GEOID, CAST(sum(amt) AS DECIMAL(38,2)) AS total_obligation, count(*) AS transactions,
      count(DISTINCT contract_award_unique_key) AS unique_awards, count(DISTINCT clean_uei) AS recipients
    FROM placed GROUP BY GEOID) g
  LEFT JOIN top_agency a USING (GEOID) LEFT JOIN top_vendor v USING (GEOID)),
agency_summary AS (
  SELECT g.*, t.top_recipient, t.top_recipient_obligation FROM (
    SELECT GEOID, awarding_sub_agency_name AS agency, CAST(sum(amt) AS DECIMAL(38,2)) AS total_obligation, count(*) AS transactions,
      count(DISTINCT contract_award_unique_key) AS unique_awards, count(DISTINCT clean_uei) AS recipients
    FROM placed GROUP BY ALL) g
  LEFT JOIN (
    SELECT GEOID, agency, clean_name AS top_recipient, t AS top_recipient_obligation FROM (
      SELECT *, row_number() OVER (PARTITION BY GEOID, agency ORDER BY t DESC, clean_name) AS r FROM (
        SELECT GEOID, awarding_sub_agency_name AS agency, clean_name, CAST(sum(amt) AS DECIMAL(38,2)) AS t FROM placed
        WHERE clean_name IS NOT NULL GROUP BY ALL HAVING sum(amt) IS NOT NULL)) WHERE r = 1) t
  ON t.GEOID = g.GEOID AND t.agency IS NOT DISTINCT FROM g.agency)
"""


def _label(v: str) -> str:
    return f"""CASE WHEN {v} IS NULL THEN NULL WHEN abs({v}) >= 1000000000
  THEN regexp_replace(CAST(round(CAST({v} AS DECIMAL(38,2)) / 1000000000, 1) AS VARCHAR), '\\.0$', '') || 'B'
  ELSE CAST(CAST(round(CAST({v} AS DECIMAL(38,2)) / 1000000, 0) AS DECIMAL(38,0)) AS VARCHAR) END"""


REFERENCE_SQL.update(
    {
        "district_labels": f"SELECT OBJECTID, GEOID, rep_name, district_pretty FROM ({LABELED})",
        "build_district_layer": f"SELECT GEOID, CDSESSN, rep_name, district_pretty, PARTY, BIOGUIDE_ID, committees, rings FROM ({LAYER})",
        "committee_one_hot": f"""
WITH listed AS (SELECT OBJECTID, {COMMITTEES} AS committees FROM districts),
vocab AS (SELECT DISTINCT {_slug('t')} AS committee FROM (SELECT unnest(string_split(COMMITTEE_ASSIGNMENTS, ';')) AS t FROM districts)
  WHERE {_slug('t')} != '')
SELECT l.OBJECTID, v.committee, CASE WHEN list_contains(l.committees, v.committee) THEN 1 ELSE 0 END AS flag
FROM listed l CROSS JOIN vocab v""",
        "assign_district": SPATIAL_CTES + "SELECT lon, lat, GEOID FROM assigned",
        "district_summary": SPATIAL_CTES + "SELECT * FROM summary",
        "district_agency_summary": SPATIAL_CTES + "SELECT * FROM agency_summary",
        "obligation_label": SPATIAL_CTES + f"SELECT GEOID, total_obligation, {_label('total_obligation')} AS label FROM summary",
        "top_vendor_per_district": SPATIAL_CTES + """
SELECT GEOID, CAST(r AS INTEGER) AS rank, clean_uei AS uei, name, obligation FROM (
  SELECT *, row_number() OVER (PARTITION BY GEOID ORDER BY obligation DESC NULLS LAST, clean_uei) AS r FROM (
    SELECT GEOID, clean_uei, min(clean_name) AS name, CAST(sum(amt) AS DECIMAL(38,2)) AS obligation
    FROM placed WHERE clean_uei IS NOT NULL GROUP BY ALL)) WHERE r <= 5""",
        "map_ready_addresses": GEO_CTES + f"""
SELECT clean_address, clean_city, clean_state, clean_zip, arg_min_null(lat, o) AS lat, arg_min_null(lon, o) AS lon,
  arg_min_null(match, o) AS match FROM (
  SELECT *, [CAST(coalesce({_RANK}, 99) AS DOUBLE), lat, CASE WHEN lon IS NULL THEN 1 ELSE 0 END, coalesce(lon, 0)] AS o
  FROM enriched WHERE lat IS NOT NULL AND {ACTION_DATE} >= DATE '2023-01-03' AND {ACTION_DATE} < DATE '2025-01-03')
GROUP BY ALL""",
        "reported_vs_located_district": SPATIAL_CTES + """
SELECT reported, located, count(*) AS transactions, coalesce(reported = located, false) AS agree FROM (
  SELECT e.prime_award_transaction_recipient_cd_current AS reported,
    substr(o.OFFICE_ID, 1, 2) || '-' || substr(o.OFFICE_ID, -2, 2) AS located
  FROM enriched e LEFT JOIN assigned a ON a.lon = e.lon AND a.lat = e.lat
  LEFT JOIN (SELECT GEOID, min(OFFICE_ID) AS OFFICE_ID FROM layer WHERE GEOID IS NOT NULL GROUP BY GEOID) o ON o.GEOID = a.GEOID)
GROUP BY ALL""",
        "committee_agency_view": SPATIAL_CTES + f"""
SELECT l.GEOID, l.rep_name, l.PARTY, l.district_pretty, s.total_obligation AS obligation,
  CASE WHEN list_contains(l.committees, 'armed_services') THEN 1 ELSE 0 END AS on_committee,
  {_label('s.total_obligation')} AS label
FROM layer l LEFT JOIN (SELECT * FROM agency_summary WHERE agency = 'DEPT OF THE ARMY') s ON s.GEOID = l.GEOID
WHERE l.GEOID IS NOT NULL""",
        "committee_district_obligations": SPATIAL_CTES + """
SELECT committee, count(*) AS districts, CAST(sum(total_obligation) AS DECIMAL(38,2)) AS total_obligation,
  CAST(sum(total_obligation) AS DOUBLE) / (SELECT CAST(sum(total_obligation) AS DOUBLE) FROM summary) AS share
FROM (SELECT l.GEOID, unnest(l.committees) AS committee FROM layer l WHERE l.GEOID IS NOT NULL) m
LEFT JOIN summary s ON s.GEOID = m.GEOID GROUP BY committee""",
    }
)


def _orient(ax: str, ay: str, bx: str, by: str, cx: str, cy: str) -> str:
    dx1, dy1, dx2, dy2 = f"({bx} - {ax})", f"({by} - {ay})", f"({cx} - {ax})", f"({cy} - {ay})"
    cross = f"({dx1} * {dy2} - {dy1} * {dx2})"
    tol = f"(1e-12 * (abs({dx1}) + abs({dy1})) * (abs({dx2}) + abs({dy2})))"
    return f"(CASE WHEN {cross} > {tol} THEN 1 WHEN {cross} < -{tol} THEN -1 ELSE 0 END)"


def _touch_or_cross(a: str, b: str) -> str:
    o1 = _orient(f"{a}.x1", f"{a}.y1", f"{a}.x2", f"{a}.y2", f"{b}.x1", f"{b}.y1")
    o2 = _orient(f"{a}.x1", f"{a}.y1", f"{a}.x2", f"{a}.y2", f"{b}.x2", f"{b}.y2")
    o3 = _orient(f"{b}.x1", f"{b}.y1", f"{b}.x2", f"{b}.y2", f"{a}.x1", f"{a}.y1")
    o4 = _orient(f"{b}.x1", f"{b}.y1", f"{b}.x2", f"{b}.y2", f"{a}.x2", f"{a}.y2")
    boxes = (
        f"greatest({a}.x1, {a}.x2) >= least({b}.x1, {b}.x2) AND greatest({b}.x1, {b}.x2) >= least({a}.x1, {a}.x2) AND "
        f"greatest({a}.y1, {a}.y2) >= least({b}.y1, {b}.y2) AND greatest({b}.y1, {b}.y2) >= least({a}.y1, {a}.y2)"
    )
    return f"(({boxes}) AND (({o1} != {o2} AND {o3} != {o4}) OR ({o1} = 0 AND {o2} = 0 AND {o3} = 0 AND {o4} = 0)))"


VALIDATED = f"""
WITH rep AS (SELECT OBJECTID, GEOID, {REPAIRED} AS fixed, CAST(len(rings) - len({REPAIRED}) AS INTEGER) AS n_rings_dropped FROM districts),
ring_rows AS (SELECT OBJECTID, ri, fixed[ri] AS ring FROM rep, range(1, len(fixed) + 1) t(ri)),
edges AS (SELECT OBJECTID, ri, i AS ei, len(ring) - 1 AS n, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2,
  ring[i + 1][2] AS y2 FROM ring_rows, range(1, len(ring)) t(i)),
crossing AS (SELECT DISTINCT a.OBJECTID FROM edges a JOIN edges b ON a.OBJECTID = b.OBJECTID AND a.ri = b.ri
  AND a.ei + 1 < b.ei AND NOT (a.ei = 1 AND b.ei = a.n) WHERE {_touch_or_cross('a', 'b')})
SELECT r.OBJECTID, r.GEOID, r.fixed AS rings, (c.OBJECTID IS NOT NULL OR len(r.fixed) = 0) AS invalid, r.n_rings_dropped
FROM rep r LEFT JOIN crossing c ON c.OBJECTID = r.OBJECTID"""

_CLOSED_RING = "(CASE WHEN len(rings[ri]) > 0 AND rings[ri][1] != rings[ri][-1] THEN list_append(rings[ri], rings[ri][1]) ELSE rings[ri] END)"
ASSEMBLED = f"""
WITH rr AS (SELECT OBJECTID, CAST(ri - 1 AS INTEGER) AS ring_index, {_CLOSED_RING} AS ring FROM districts, range(1, len(rings) + 1) t(ri)),
kept AS (
  SELECT *, coalesce(list_sum(list_transform(range(1, len(ring)),
    lambda i: ring[i][1] * ring[i + 1][2] - ring[i + 1][1] * ring[i][2])), 0) / 2 AS signed
  FROM rr WHERE len(list_distinct(ring)) >= 3),
classified AS (SELECT OBJECTID, ring_index, CASE WHEN signed < 0 THEN 'shell' ELSE 'hole' END AS role, abs(signed) AS area, ring FROM kept),
shell_edges AS (
  SELECT OBJECTID, ring_index AS s_idx, area AS s_area,
    CASE WHEN low THEN p ELSE q END AS a, CASE WHEN low THEN q ELSE p END AS b FROM (
      SELECT OBJECTID, ring_index, area, ring[i] AS p, ring[i + 1] AS q,
        (ring[i][2] < ring[i + 1][2] OR (ring[i][2] = ring[i + 1][2] AND ring[i][1] <= ring[i + 1][1])) AS low
      FROM classified, range(1, len(ring)) t(i) WHERE role = 'shell')),
holes AS (SELECT OBJECTID, ring_index AS h_idx, ring[1][1] AS x, ring[1][2] AS y FROM classified WHERE role = 'hole'),
inside AS (
  SELECT h.OBJECTID, h.h_idx, e.s_idx, e.s_area FROM holes h JOIN shell_edges e ON e.OBJECTID = h.OBJECTID
    AND e.a[2] <= h.y AND h.y < e.b[2] AND h.x < e.a[1] + (h.y - e.a[2]) * (e.b[1] - e.a[1]) / (e.b[2] - e.a[2])
  GROUP BY ALL HAVING count(*) % 2 = 1),
parent AS (SELECT OBJECTID, h_idx, arg_min_null(s_idx, [s_area, s_idx]) AS shell_index FROM inside GROUP BY ALL)
SELECT c.OBJECTID, c.ring_index, c.role, c.area, CAST(p.shell_index AS INTEGER) AS shell_index
FROM classified c LEFT JOIN parent p ON p.OBJECTID = c.OBJECTID AND p.h_idx = c.ring_index"""

REFERENCE_SQL.update(
    {
        "validate_polygons": VALIDATED,
        "assemble_polygons": ASSEMBLED,
        "district_checks": f"""
WITH v AS ({VALIDATED}), layer AS ({LAYER})
SELECT count(*) AS districts, count(DISTINCT l.GEOID) AS distinct_geoids,
  count(DISTINCT CASE WHEN l.rep_name != '' THEN l.rep_name END) AS representatives,
  count(*) FILTER (WHERE coalesce(v.invalid, false)) AS invalid_geometries
FROM layer l LEFT JOIN v ON v.OBJECTID = l.OBJECTID""",
    }
)

REFERENCE_SQL.update(
    {
        "replace_fiscal_year": WITH_MASTER + "SELECT * FROM master",
        "streaming_new_addresses": f"""
WITH cleaned AS (
  SELECT {CLEAN_KEYS} FROM (SELECT {_NULLED}, archive_name FROM contract_actions) WHERE {US_ROW})
SELECT DISTINCT clean_address AS address, clean_city AS city, clean_state AS state, clean_zip AS zip FROM cleaned m
WHERE NOT EXISTS (SELECT 1 FROM geocoded_history h WHERE h.clean_address IS NOT DISTINCT FROM m.clean_address
  AND h.clean_city IS NOT DISTINCT FROM m.clean_city AND h.clean_state IS NOT DISTINCT FROM m.clean_state
  AND h.clean_zip IS NOT DISTINCT FROM m.clean_zip)""",
    }
)


def _proper(a: str, b: str) -> str:
    o1 = _orient(f"{a}.x1", f"{a}.y1", f"{a}.x2", f"{a}.y2", f"{b}.x1", f"{b}.y1")
    o2 = _orient(f"{a}.x1", f"{a}.y1", f"{a}.x2", f"{a}.y2", f"{b}.x2", f"{b}.y2")
    o3 = _orient(f"{b}.x1", f"{b}.y1", f"{b}.x2", f"{b}.y2", f"{a}.x1", f"{a}.y1")
    o4 = _orient(f"{b}.x1", f"{b}.y1", f"{b}.x2", f"{b}.y2", f"{a}.x2", f"{a}.y2")
    return f"({o1} * {o2} < 0 AND {o3} * {o4} < 0)"


def _strictly_inside(points: str, pid: str, edges: str, eid: str) -> str:
    """Pairs (point id, polygon id) where the point is inside by ray parity and on no edge."""
    return f"""
SELECT p.{pid}, p.x, p.y, e.{eid} FROM {points} p JOIN {edges} e ON
  (e.a[2] <= p.y AND p.y < e.b[2] AND p.x < e.a[1] + (p.y - e.a[2]) * (e.b[1] - e.a[1]) / (e.b[2] - e.a[2]))
  OR (abs((e.b[1] - e.a[1]) * (p.y - e.a[2]) - (e.b[2] - e.a[2]) * (p.x - e.a[1]))
      / greatest(sqrt((e.b[1] - e.a[1]) * (e.b[1] - e.a[1]) + (e.b[2] - e.a[2]) * (e.b[2] - e.a[2])), 1e-300) <= 1e-9
    AND p.x BETWEEN least(e.a[1], e.b[1]) - 1e-9 AND greatest(e.a[1], e.b[1]) + 1e-9
    AND p.y BETWEEN e.a[2] - 1e-9 AND e.b[2] + 1e-9)
GROUP BY ALL
HAVING sum(CASE WHEN e.a[2] <= p.y AND p.y < e.b[2]
    AND p.x < e.a[1] + (p.y - e.a[2]) * (e.b[1] - e.a[1]) / (e.b[2] - e.a[2]) THEN 1 ELSE 0 END) % 2 = 1
  AND NOT bool_or(abs((e.b[1] - e.a[1]) * (p.y - e.a[2]) - (e.b[2] - e.a[2]) * (p.x - e.a[1]))
      / greatest(sqrt((e.b[1] - e.a[1]) * (e.b[1] - e.a[1]) + (e.b[2] - e.a[2]) * (e.b[2] - e.a[2])), 1e-300) <= 1e-9
    AND p.x BETWEEN least(e.a[1], e.b[1]) - 1e-9 AND greatest(e.a[1], e.b[1]) + 1e-9
    AND p.y BETWEEN e.a[2] - 1e-9 AND e.b[2] + 1e-9)"""


def _edges_of(table: str, key: str) -> str:
    return f"""(SELECT {key}, CASE WHEN low THEN p ELSE q END AS a, CASE WHEN low THEN q ELSE p END AS b,
  p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2 FROM (
  SELECT {key}, ring[i] AS p, ring[i + 1] AS q,
    (ring[i][2] < ring[i + 1][2] OR (ring[i][2] = ring[i + 1][2] AND ring[i][1] <= ring[i + 1][1])) AS low
  FROM (SELECT {key}, unnest(rings) AS ring FROM {table}), range(1, len(ring)) t(i)))"""


REFERENCE_SQL["lands_in_districts"] = f"""
WITH lands AS (SELECT land_id, rings FROM ({REFERENCE_SQL['reproject_installations']}) WHERE rings IS NOT NULL),
polys AS (SELECT GEOID, rings FROM ({LAYER}) WHERE GEOID IS NOT NULL),
land_edges AS {_edges_of('lands', 'land_id')},
poly_edges AS {_edges_of('polys', 'GEOID')},
land_pts AS (SELECT DISTINCT land_id, v[1] AS x, v[2] AS y FROM (SELECT land_id, unnest(flatten(rings)) AS v FROM lands)),
poly_pts AS (SELECT DISTINCT GEOID, v[1] AS x, v[2] AS y FROM (SELECT GEOID, unnest(flatten(rings)) AS v FROM polys)),
pairs AS (
  SELECT land_id, GEOID FROM ({_strictly_inside('land_pts', 'land_id', 'poly_edges', 'GEOID')})
  UNION SELECT land_id, GEOID FROM ({_strictly_inside('poly_pts', 'GEOID', 'land_edges', 'land_id')})
  UNION SELECT l.land_id, d.GEOID FROM land_edges l JOIN poly_edges d
    ON greatest(l.x1, l.x2) >= least(d.x1, d.x2) AND greatest(d.x1, d.x2) >= least(l.x1, l.x2)
    AND greatest(l.y1, l.y2) >= least(d.y1, d.y2) AND greatest(d.y1, d.y2) >= least(l.y1, l.y2)
    WHERE {_proper('l', 'd')})
SELECT p.land_id, i.name, p.GEOID FROM pairs p JOIN installations i ON i.land_id = p.land_id"""
