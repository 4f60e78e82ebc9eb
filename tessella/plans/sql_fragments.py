"""Reusable SQL text for the statements that state job results in plain SQL.

The fragments are written for any engine with window functions and regular-expression
functions; the full statements live beside each job and combine these pieces.
"""

# Live cells of a cell table: newest version per key, a delete marker winning ties and
# then the greatest value; keys whose winner is a delete marker are dropped.
LIVE_CELLS = """
SELECT row_id, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (
    PARTITION BY row_id, family, qualifier ORDER BY version DESC, is_delete DESC, value DESC) AS rn
  FROM {table}) ranked
WHERE rn = 1 AND NOT is_delete
"""


def live_cells(table: str) -> str:
    return LIVE_CELLS.format(table=table)


# Cells of counter mutations without violations (deletes exempt; a value violates when
# it is not a plain 64-bit integer or is 100 or more). Exact repeated rows count once;
# equal cells written by two different mutations both stay.
ACCEPTED_COUNTERS = """
SELECT c.row_id, c.family, c.qualifier, c.version, c.value, c.is_delete
FROM (SELECT DISTINCT * FROM counter_cells) c
WHERE c.mutation_id NOT IN (
  SELECT mutation_id FROM counter_cells
  WHERE NOT is_delete AND (NOT regexp_full_match(value, '[+-]?[0-9]+')
                           OR TRY_CAST(value AS BIGINT) IS NULL OR TRY_CAST(value AS BIGINT) >= 100))
"""

# Statuses of the feed: JSON objects with id, text and user and no delete/limit key;
# for a repeated id the line with the greatest (file, line_no) wins.
STATUSES = """
SELECT * FROM (
  SELECT file, line_no, line,
         row_number() OVER (PARTITION BY CAST(json_extract(line, '$.id') AS BIGINT)
                            ORDER BY file DESC, line_no DESC) AS rn
  FROM post_json
  WHERE {file_filter} json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.id') NOT IN ('NULL') AND json_type(line, '$.text') NOT IN ('NULL')
    AND json_type(line, '$.user') NOT IN ('NULL')
    AND json_extract(line, '$.delete') IS NULL AND json_extract(line, '$.limit') IS NULL) s
WHERE rn = 1
"""

POSTS = """
SELECT CAST(json_extract(line, '$.id') AS BIGINT) AS id,
       json_extract_string(line, '$.text') AS text,
       CAST(strptime(substr(json_extract_string(line, '$.created_at'), 5), '%b %d %H:%M:%S %z %Y') AS TIMESTAMP) AS created_at,
       CAST(json_extract(line, '$.geo.coordinates[0]') AS DOUBLE) AS lat,
       CAST(json_extract(line, '$.geo.coordinates[1]') AS DOUBLE) AS lon,
       CAST(json_extract(line, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(line, '$.user.screen_name') AS screenname,
       json_extract_string(line, '$.user.lang') AS user_lang
FROM ({statuses}) st
"""


def posts(json_files_only: bool = True) -> str:
    file_filter = "file LIKE '%.json' AND" if json_files_only else ""
    return POSTS.format(statuses=STATUSES.format(file_filter=file_filter))


# Terms: URLs stay whole, a token of one word keeps a single sign right before it, and of
# other tokens all punctuation goes but the first apostrophe right behind a word.
TERMS = """
SELECT DISTINCT id, lower(CASE
    WHEN regexp_matches(tok, '^(http|https|ftp|file)://.') AND NOT contains(tok, chr(39)) AND right(tok, 1) NOT IN ('.', ':') THEN tok
    WHEN words = 1 AND signs = 0 THEN word
    WHEN words = 1 AND signs = 1 AND right(before, 1) IN ('@', '#') THEN right(before, 1) || word
    ELSE replace(regexp_replace(regexp_replace(tok, '(\\w+)\\x27(\\w*)', '\\1\u2019\\2', 'g'), '[^\\w\u2019]', '', 'g'), '\u2019', chr(39))
  END) AS term
FROM (SELECT *, length(before) - length(translate(before, '@#', '')) AS signs
      FROM (SELECT id, tok, regexp_extract(tok, '\\w+') AS word, regexp_extract(tok, '^\\W*') AS before,
                   len(regexp_extract_all(tok, '\\w+')) AS words
            FROM (SELECT id, unnest(regexp_extract_all(text, '[\\w@#\\x27:/.]+')) AS tok FROM ({docs}) d) t) w) s
WHERE words > 0
"""


def terms(docs: str) -> str:
    return TERMS.format(docs=docs)


def live_texts() -> str:
    return (
        "SELECT row_id AS id, value AS text FROM ("
        + live_cells("tweet_cells")
        + ") lc WHERE family = 'tweet' AND qualifier = 'text'"
    )


def located() -> str:
    return (
        "SELECT id, lat, lon FROM (SELECT row_id AS id,"
        " TRY_CAST(max(CASE WHEN qualifier = 'lat' THEN value END) AS DOUBLE) AS lat,"
        " TRY_CAST(max(CASE WHEN qualifier = 'lon' THEN value END) AS DOUBLE) AS lon"
        " FROM (" + live_cells("tweet_cells") + ") lc WHERE family = 'tweet' AND qualifier IN ('lat', 'lon')"
        " GROUP BY row_id) p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    )


def z_key(lat: str, lon: str) -> str:
    la = f"lpad(CAST(CAST(trunc(({lat} + 90.0) * 100000) AS BIGINT) AS VARCHAR), 8, '0')"
    lo = f"lpad(CAST(CAST(trunc(({lon} + 180.0) * 100000) AS BIGINT) AS VARCHAR), 8, '0')"
    return "concat(" + ", ".join(f"substr({la}, {i}, 1), substr({lo}, {i}, 1)" for i in range(1, 9)) + ")"


def z_decode(z: str) -> tuple[str, str]:
    lat = "CAST(concat(" + ", ".join(f"substr({z}, {i}, 1)" for i in range(1, 17, 2)) + ") AS DOUBLE) / 100000.0 - 90.0"
    lon = "CAST(concat(" + ", ".join(f"substr({z}, {i}, 1)" for i in range(2, 17, 2)) + ") AS DOUBLE) / 100000.0 - 180.0"
    return lat, lon
