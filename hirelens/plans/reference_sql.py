"""Reference SQL for DuckDB: an independent statement of what the queries return.

Each constant is one self-contained DuckDB query over the tables registered
as views named ``postings``, ``posting_skills``, ``skill_aliases`` and
``excluded_titles``. The tests run these next to the Spark queries and
compare the results. They use regular expressions and joins where the Spark
code uses native string functions and inline maps, so agreement is a real
cross-check. Timestamps here are naive UTC.
"""

from __future__ import annotations

from hirelens.functions.text import WHITESPACE, WHITESPACE_CLASS

# ------------------------------------------------------------- fragments

WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _strip(x: str) -> str:
    return f"trim({x}, {WS})"


def _job_name_raw(link: str) -> str:
    piece = f"regexp_extract(coalesce({link}, ''), '(?s)^.*/([^/]*)-[^-]*$', 1)"
    t = f"translate({piece}, '-%0123456789', ' ')"
    return (
        f"(CASE WHEN strpos(substr({t}, 2), ' at ') > 0 "
        f"THEN substr({t}, 1, strpos(substr({t}, 2), ' at ')) ELSE {t} END)"
    )


def _job_name(link: str) -> str:
    return _strip(_job_name_raw(link))


def _unit(purpose: str, key: str) -> str:
    return f"((CAST('0x' || substr(md5('{purpose}:42:' || {key}), 1, 8) AS BIGINT) % 10000) / 10000.0)"


def _parse_first_seen(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


# Token separators: space, tab, line feed, vertical tab, form feed, carriage return.
TOKEN_WS = "(chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _tokens(x: str) -> str:
    trimmed = f"rtrim(lower({x}), {TOKEN_WS})"
    return (
        f"(CASE WHEN length({x}) > 0 AND {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({trimmed}, '[ \\t\\n\\x{{0B}}\\f\\r]') END)"
    )


PROCESSED = f"""processed AS (
  SELECT job_link, CAST(last_processed_time AS TIMESTAMP) AS last_processed_time, job_title, company,
         job_location, {_parse_first_seen('first_seen')} AS first_seen, search_country, job_type,
         job_skills, CAST(length(job_title) AS INTEGER) AS title_length,
         {_tokens('job_title')} AS title_words,
         CAST(len({_tokens('job_title')}) AS INTEGER) AS title_word_count
  FROM postings
  WHERE job_link IS NOT NULL AND job_title IS NOT NULL AND company IS NOT NULL
    AND job_location IS NOT NULL AND length(job_title) <= 150
)"""

CLEANED = f"""cleaned AS (
  SELECT job_link, {_job_name('job_link')} AS job_name, job_skills
  FROM posting_skills WHERE job_skills IS NOT NULL
)"""


def _mentions(source: str, cols: str) -> str:
    """Normalised mentions of ``source`` rows: (rid, <cols>, skill), through an alias join."""
    return f"""src AS (SELECT row_number() OVER () AS rid, {cols}, job_skills FROM {source}),
pieces AS (SELECT rid, {cols}, unnest(string_split(job_skills, ',')) AS piece FROM src),
mentions AS (
  SELECT p.rid, {', '.join('p.' + c.strip() for c in cols.split(','))},
         coalesce(a.skill, lower({_strip('p.piece')})) AS skill
  FROM pieces p LEFT JOIN skill_aliases a ON a.alias = lower({_strip('p.piece')})
)"""


# ------------------------------------------------------- posting reports

TOP_JOB_TITLES_SQL = f"""WITH {PROCESSED}
SELECT job_title, count(*) AS postings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, job_title) AS INTEGER) AS rank
FROM processed GROUP BY job_title ORDER BY postings DESC, job_title LIMIT 10"""

TOP_COMPANIES_SQL = f"""WITH {PROCESSED}
SELECT company, count(*) AS postings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, company) AS INTEGER) AS rank
FROM processed GROUP BY company ORDER BY postings DESC, company LIMIT 5"""

TOP_LOCATIONS_SQL = f"""WITH {PROCESSED}
SELECT job_location, count(*) AS postings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, job_location) AS INTEGER) AS rank
FROM processed GROUP BY job_location ORDER BY postings DESC, job_location LIMIT 5"""

TOP_SKILLS_RAW_SQL = f"""WITH {PROCESSED},
pieces AS (SELECT unnest(string_split(job_skills, ',')) AS skill FROM processed WHERE job_skills IS NOT NULL)
SELECT skill, count(*) AS mentions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS rank
FROM pieces GROUP BY skill ORDER BY mentions DESC, skill LIMIT 10"""

DUPLICATE_POSTINGS_SQL = f"""WITH {PROCESSED}
SELECT company, job_title, count(*) AS postings
FROM processed GROUP BY company, job_title HAVING count(*) > 1"""

REPOST_PATTERNS_SQL = f"""WITH {PROCESSED}
SELECT company, job_title, count(*) AS postings, count(DISTINCT job_link) AS links,
       count(DISTINCT job_location) AS locations, min(first_seen) AS first_seen_min,
       max(first_seen) AS first_seen_max
FROM processed GROUP BY company, job_title HAVING count(*) > 1"""

TOP_TITLES_PER_LOCATION_SQL = f"""WITH {PROCESSED},
counts AS (SELECT job_location, job_title, count(*) AS postings FROM processed GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY job_location
                  ORDER BY postings DESC, job_title) AS INTEGER) AS rank FROM counts)
SELECT job_location, rank, job_title, postings FROM ranked WHERE rank <= 3"""

POSTING_TREND_SQL = f"""WITH {PROCESSED}
SELECT CAST(first_seen AS DATE) AS day, count(*) AS postings
FROM processed WHERE first_seen IS NOT NULL GROUP BY 1"""

SCRAPE_LAG_BY_DAY_SQL = f"""WITH {PROCESSED},
lags AS (SELECT CAST(first_seen AS DATE) AS day,
                (epoch_us(last_processed_time) - epoch_us(first_seen)) / 3.6e9 AS lag_hours
         FROM processed WHERE first_seen IS NOT NULL)
SELECT day, count(*) AS postings, avg(lag_hours) AS avg_lag_hours, max(lag_hours) AS max_lag_hours,
       count(*) FILTER (WHERE lag_hours > 336) AS late_postings
FROM lags GROUP BY day"""

TITLE_VARIANTS_SQL = f"""WITH {PROCESSED},
keyed AS (SELECT regexp_replace({_strip('lower(job_title)')}, '{WHITESPACE_CLASS}+', ' ', 'g') AS title_key,
                 job_title FROM processed)
SELECT title_key, count(DISTINCT job_title) AS variants, count(*) AS postings
FROM keyed GROUP BY title_key HAVING count(DISTINCT job_title) >= 2"""

PREVIEW_POSTINGS_SQL = f"""WITH {PROCESSED}
SELECT CAST(row_number() OVER (ORDER BY last_processed_time, job_link) AS INTEGER) AS row_number,
       job_link, last_processed_time, job_title, company, job_location, title_word_count
FROM processed ORDER BY last_processed_time, job_link LIMIT 25"""

ANALYZE_POSTINGS_SQL = f"""WITH {PROCESSED} SELECT * FROM processed"""

QUARANTINE_BAD_POSTINGS_SQL = f"""SELECT job_link, CAST(last_processed_time AS TIMESTAMP) AS last_processed_time,
       job_title, first_seen, reason FROM (
  SELECT *, CASE
    WHEN job_link IS NULL OR job_title IS NULL OR company IS NULL OR job_location IS NULL THEN 'missing_required'
    WHEN length(job_title) > 150 THEN 'title_too_long'
    WHEN first_seen IS NOT NULL AND {_parse_first_seen('first_seen')} IS NULL THEN 'bad_first_seen'
  END AS reason FROM postings) WHERE reason IS NOT NULL"""

NULL_COUNTS_SQL = f"""SELECT * FROM (VALUES
  {', '.join(
      f"('{c}', (SELECT count(*) FROM postings), (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM postings), "
      + (f"(SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND {_strip(c)} = '') FROM postings))"
         if c != 'last_processed_time' else "0)")
      for c in ['job_link', 'last_processed_time', 'job_title', 'company', 'job_location',
                'first_seen', 'search_country', 'job_type', 'job_skills'])}
) AS t(column_name, rows, nulls, blanks)"""

LATEST_POSTINGS_SQL = """SELECT job_link, CAST(last_processed_time AS TIMESTAMP) AS last_processed_time, job_title,
       company, job_location, first_seen, search_country, job_type, job_skills
FROM (SELECT *, row_number() OVER (PARTITION BY job_link ORDER BY last_processed_time DESC) AS n
      FROM postings WHERE job_link IS NOT NULL) WHERE n = 1"""

POSTING_CHANGES_SQL = """WITH versions AS (
  SELECT DISTINCT ON (job_link, last_processed_time) job_link,
         CAST(last_processed_time AS TIMESTAMP) AS t, job_title, job_skills
  FROM postings WHERE job_link IS NOT NULL),
lagged AS (
  SELECT job_link, lag(t) OVER w AS previous_time, t AS changed_time,
         lag(job_title) OVER w IS DISTINCT FROM job_title AS title_changed,
         lag(job_skills) OVER w IS DISTINCT FROM job_skills AS skills_changed
  FROM versions WINDOW w AS (PARTITION BY job_link ORDER BY t))
SELECT * FROM lagged WHERE previous_time IS NOT NULL AND (title_changed OR skills_changed)"""

COMPANY_SKILL_CONCENTRATION_SQL = f"""WITH {PROCESSED},
per AS (SELECT company, count(*) AS postings,
               CAST(coalesce(sum(len(string_split(job_skills, ','))), 0) AS BIGINT) AS mentions
        FROM processed GROUP BY company)
SELECT company, postings, postings / (SELECT sum(postings) FROM per) AS share, mentions,
       mentions / (SELECT sum(mentions) FROM per) AS mention_share FROM per"""

# ---------------------------------------------------- skill-set reports


SKILL_COUNT_DISTRIBUTION_SQL = f"""WITH {PROCESSED},
{_mentions('processed', 'company')},
per_row AS (SELECT rid, count(DISTINCT skill) FILTER (WHERE skill <> '') AS n FROM mentions GROUP BY rid)
SELECT CAST(coalesce(n, 0) AS INTEGER) AS skill_count, count(*) AS postings
FROM (SELECT row_number() OVER () AS rid FROM processed) r LEFT JOIN per_row USING (rid)
GROUP BY 1"""

TITLE_SKILL_CORRELATION_SQL = f"""WITH {PROCESSED},
{_mentions("(SELECT * FROM processed WHERE job_skills IS NOT NULL)", 'title_word_count, title_length')},
per_row AS (SELECT rid, count(DISTINCT skill) FILTER (WHERE skill <> '') AS x FROM mentions GROUP BY rid),
joined AS (SELECT CAST(coalesce(p.x, 0) AS DOUBLE) AS x, CAST(s.title_word_count AS DOUBLE) AS w,
                  CAST(s.title_length AS DOUBLE) AS l FROM src s LEFT JOIN per_row p USING (rid))
SELECT count(*) AS rows,
       CASE WHEN stddev_pop(x) * stddev_pop(w) > 0 THEN covar_pop(x, w) / (stddev_pop(x) * stddev_pop(w)) END
         AS corr_word_count,
       CASE WHEN stddev_pop(x) * stddev_pop(l) > 0 THEN covar_pop(x, l) / (stddev_pop(x) * stddev_pop(l)) END
         AS corr_length
FROM joined"""

TOP_SKILLS_PER_COMPANY_SQL = f"""WITH {PROCESSED},
{_mentions("(SELECT * FROM processed WHERE job_skills IS NOT NULL)", 'company')},
per AS (SELECT company, skill, count(DISTINCT rid) AS postings FROM mentions WHERE skill <> '' GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY company ORDER BY postings DESC, skill)
                  AS INTEGER) AS rank FROM per)
SELECT company, rank, skill, postings FROM ranked WHERE rank <= 5"""

WEEKLY_SKILL_TREND_SQL = f"""WITH {PROCESSED},
{_mentions("(SELECT *, CAST(date_trunc('week', first_seen) AS DATE) AS week_start FROM processed "
           "WHERE first_seen IS NOT NULL AND job_skills IS NOT NULL)", 'week_start')},
weeks AS (SELECT week_start, count(*) AS week_postings FROM src GROUP BY ALL)
SELECT week_start, skill, count(DISTINCT rid) AS postings, any_value(week_postings) AS week_postings
FROM mentions JOIN weeks USING (week_start) WHERE skill <> '' GROUP BY week_start, skill"""

SKILL_VOCABULARY_SQL = f"""WITH {PROCESSED},
{_mentions("(SELECT *, CAST(first_seen AS DATE) AS day FROM processed WHERE job_skills IS NOT NULL)", 'day')}
SELECT skill, count(*) AS mentions, count(DISTINCT rid) AS postings, min(day) AS first_day,
       max(day) AS last_day
FROM mentions WHERE skill <> '' GROUP BY skill"""

# ------------------------------------------------------ job-skills table

BUILD_CLEANED_JOB_SKILLS_SQL = f"""WITH {CLEANED} SELECT job_name, job_skills FROM cleaned"""

READ_CLEANED_CSV_INFERRED_SQL = f"""WITH {CLEANED}
SELECT nullif(job_name, '') AS job_name, job_skills FROM cleaned"""

TITLE_FROM_LINK_SQL = f"""SELECT job_link, {_job_name_raw('job_link')} AS job_name_raw,
       {_job_name('job_link')} AS job_name FROM posting_skills"""

UNPARSEABLE_LINKS_SQL = f"""SELECT job_link, CASE
    WHEN job_link IS NULL THEN 'null_link'
    WHEN strpos(job_link, '-') = 0 THEN 'no_hyphen'
    WHEN NOT regexp_matches(job_link, '(?s)/[^/]*-[^-]*$') THEN 'no_slash'
    ELSE 'empty_name' END AS reason
FROM posting_skills WHERE {_job_name('job_link')} = ''"""

EXPLODE_SKILLS_SQL = """SELECT job_link, CAST(generate_subscripts(string_split(job_skills, ','), 1) AS INTEGER) AS position,
       unnest(string_split(job_skills, ',')) AS skill
FROM posting_skills WHERE job_skills IS NOT NULL"""

NORMALIZE_SKILLS_SQL = f"""WITH e AS ({EXPLODE_SKILLS_SQL})
SELECT e.job_link, e.position, coalesce(a.skill, lower({_strip('e.skill')})) AS skill
FROM e LEFT JOIN skill_aliases a ON a.alias = lower({_strip('e.skill')})"""

TOP_SKILLS_SQL = f"""WITH {CLEANED},
{_mentions('cleaned', 'job_name')}
SELECT skill, count(*) AS mentions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS rank
FROM mentions GROUP BY skill ORDER BY mentions DESC, skill LIMIT 20"""

TOP_TITLE_WORDS_SQL = f"""WITH words AS (
  SELECT unnest(regexp_split_to_array({_job_name('job_link')}, '{WHITESPACE_CLASS}+')) AS word
  FROM posting_skills)
SELECT word, count(*) AS occurrences,
       CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank
FROM words WHERE word <> '' GROUP BY word HAVING count(*) >= 2
ORDER BY occurrences DESC, word LIMIT 20"""

EXCLUDE_TITLES_SQL = f"""WITH {CLEANED}
SELECT job_name, job_skills FROM cleaned
WHERE job_name NOT IN (SELECT {_strip('job_name')} FROM excluded_titles)"""

TOP_JOB_NAMES_SQL = f"""WITH kept AS ({EXCLUDE_TITLES_SQL})
SELECT job_name, count(*) AS postings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, job_name) AS INTEGER) AS rank
FROM kept GROUP BY job_name ORDER BY postings DESC, job_name LIMIT 25"""

COLUMN_SUMMARY_SQL = f"""WITH {CLEANED},
stacked AS (SELECT 'job_name' AS column_name, job_name AS value FROM cleaned
            UNION ALL SELECT 'job_skills', job_skills FROM cleaned),
per AS (SELECT column_name, value, count(*) AS n FROM stacked WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS unique,
       arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM per GROUP BY column_name"""

TITLE_LABEL_INDEX_SQL = f"""WITH {CLEANED}
SELECT job_name, count(*) AS postings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, job_name) - 1 AS INTEGER) AS label
FROM cleaned WHERE job_name <> '' GROUP BY job_name"""

KEEP_TOP_TITLES_SQL = f"""WITH {CLEANED},
top AS (SELECT job_name FROM cleaned WHERE job_name <> '' GROUP BY job_name
        ORDER BY count(*) DESC, job_name LIMIT 100)
SELECT job_name, job_skills FROM cleaned WHERE job_name IN (SELECT job_name FROM top)"""

BERNOULLI_SAMPLE_SQL = f"""SELECT job_link, job_skills FROM posting_skills
WHERE job_link IS NOT NULL AND {_unit('sample', 'job_link')} < 0.1"""

TRAIN_TEST_SPLIT_SQL = f"""SELECT job_link, job_skills,
       CASE WHEN {_unit('split', 'job_link')} >= 0.8 THEN 'test' ELSE 'train' END AS split
FROM posting_skills WHERE job_link IS NOT NULL"""

_SET_PAIRS = """skill_sets AS (SELECT rid, list_sort(list(DISTINCT skill)) AS s FROM mentions
                                 WHERE skill <> '' GROUP BY rid),
pairs AS (SELECT rid, s[i] AS skill_a, s[j] AS skill_b
          FROM skill_sets, range(1, len(s) + 1) a(i), range(1, len(s) + 1) b(j) WHERE i < j)"""

SKILL_COOCCURRENCE_SQL = f"""WITH {CLEANED},
{_mentions('cleaned', 'job_name')},
{_SET_PAIRS}
SELECT skill_a, skill_b, count(*) AS postings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, skill_a, skill_b) AS INTEGER) AS rank
FROM pairs GROUP BY skill_a, skill_b ORDER BY postings DESC, skill_a, skill_b LIMIT 20"""

SKILL_PAIR_LIFT_SQL = f"""WITH {CLEANED},
{_mentions('cleaned', 'job_name')},
{_SET_PAIRS},
n_total AS (SELECT count(*) AS n FROM skill_sets),
singles AS (SELECT skill, count(DISTINCT rid) AS n FROM mentions WHERE skill <> '' GROUP BY skill),
pc AS (SELECT skill_a, skill_b, count(*) AS pair_postings FROM pairs GROUP BY ALL HAVING count(*) >= 20)
SELECT pc.skill_a, pc.skill_b, pc.pair_postings, a.n AS postings_a, b.n AS postings_b,
       pc.pair_postings * (SELECT n FROM n_total) / (a.n * b.n) AS lift
FROM pc JOIN singles a ON a.skill = pc.skill_a JOIN singles b ON b.skill = pc.skill_b"""

SKILLS_FOR_TITLE_SQL = f"""WITH {CLEANED},
{_mentions("(SELECT * FROM cleaned WHERE job_name <> '')", 'job_name')},
titles AS (SELECT job_name, count(*) AS title_postings FROM src GROUP BY job_name),
per AS (SELECT job_name, skill, count(DISTINCT rid) AS postings FROM mentions WHERE skill <> '' GROUP BY ALL),
ranked AS (SELECT per.*, titles.title_postings,
                  CAST(row_number() OVER (PARTITION BY per.job_name ORDER BY postings DESC, skill) AS INTEGER)
                    AS rank
           FROM per JOIN titles USING (job_name))
SELECT job_name, rank, skill, postings, title_postings, postings / title_postings AS share
FROM ranked WHERE rank <= 10"""

WORK_TYPE_MIX_BY_TITLE_SQL = f"""WITH {PROCESSED}
SELECT job_title, count(*) AS postings,
       count(*) FILTER (WHERE job_type = 'Onsite') AS onsite,
       count(*) FILTER (WHERE job_type = 'Hybrid') AS hybrid,
       count(*) FILTER (WHERE job_type = 'Remote') AS remote,
       CASE WHEN count(job_type) > 0
            THEN (count(*) FILTER (WHERE job_type = 'Remote')) / count(job_type) END AS remote_share
FROM processed GROUP BY job_title"""

TOP_SKILLS_PER_COUNTRY_SQL = f"""WITH {PROCESSED},
{_mentions("(SELECT * FROM processed WHERE job_skills IS NOT NULL)", 'search_country')},
countries AS (SELECT search_country, count(*) AS country_postings FROM src GROUP BY ALL),
per AS (SELECT search_country, skill, count(DISTINCT rid) AS postings FROM mentions
        WHERE skill <> '' GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY search_country ORDER BY postings DESC, skill)
                  AS INTEGER) AS rank FROM per)
SELECT search_country, rank, skill, postings, country_postings, postings / country_postings AS share
FROM ranked JOIN countries USING (search_country) WHERE rank <= 10"""

BLOCKLIST_CANDIDATES_SQL = f"""WITH {PROCESSED},
named AS (SELECT {_job_name('job_link')} AS job_name, company, job_location FROM processed)
SELECT job_name, any_value(company) AS company, count(DISTINCT job_location) AS locations,
       count(*) AS postings,
       job_name IN (SELECT {_strip('job_name')} FROM excluded_titles) AS listed
FROM named WHERE job_name <> '' GROUP BY job_name
HAVING count(DISTINCT company) = 1 AND count(DISTINCT job_location) >= 2"""

JOIN_POSTINGS_WITH_SKILLS_SQL = f"""WITH latest AS ({LATEST_POSTINGS_SQL}),
extract AS (SELECT job_link, min(job_skills) AS extracted FROM posting_skills
            WHERE job_link IS NOT NULL AND job_skills IS NOT NULL GROUP BY job_link)
SELECT latest.* REPLACE (coalesce(extracted, job_skills) AS job_skills),
       CASE WHEN extracted IS NOT NULL THEN 'extract' WHEN job_skills IS NOT NULL THEN 'posting'
            ELSE 'none' END AS skills_source
FROM latest LEFT JOIN extract USING (job_link)"""

_CURRENT_SETS = f"""latest AS ({LATEST_POSTINGS_SQL}),
current_pieces AS (SELECT job_link, unnest(string_split(job_skills, ',')) AS piece FROM latest),
current_skills AS (
  SELECT DISTINCT job_link, coalesce(a.skill, lower({_strip('piece')})) AS skill
  FROM current_pieces LEFT JOIN skill_aliases a ON a.alias = lower({_strip('piece')})
  WHERE coalesce(a.skill, lower({_strip('piece')})) <> ''),
sizes AS (SELECT job_link, count(*) AS n FROM current_skills GROUP BY job_link)"""

GROUP_REPOSTS_SQL = f"""WITH RECURSIVE {_CURRENT_SETS},
comparable AS (
  SELECT job_link, company, n,
         regexp_replace({_strip('lower(job_title)')}, '{WHITESPACE_CLASS}+', ' ', 'g') AS title_key
  FROM latest JOIN sizes USING (job_link)
  WHERE n >= 5 AND company IS NOT NULL AND job_title IS NOT NULL),
links AS (
  SELECT a.job_link AS x, b.job_link AS y
  FROM comparable a JOIN comparable b
    ON a.company = b.company AND a.title_key = b.title_key AND a.job_link <> b.job_link
  JOIN current_skills sa ON sa.job_link = a.job_link
  JOIN current_skills sb ON sb.job_link = b.job_link AND sb.skill = sa.skill
  GROUP BY a.job_link, b.job_link, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))),
reached AS (
  SELECT job_link AS x, job_link AS y FROM latest
  UNION SELECT reached.x, links.y FROM reached JOIN links ON links.x = reached.y)
SELECT x AS job_link, min(y) AS opening_link, count(*) AS opening_postings FROM reached GROUP BY x"""

_USUAL_SKILLS = f"""usual AS (SELECT job_name, list(skill ORDER BY rank) AS skills,
                 any_value(title_postings) AS title_postings
          FROM ({SKILLS_FOR_TITLE_SQL}) GROUP BY job_name),
frequent AS (SELECT * FROM usual WHERE job_name IN (
  SELECT job_name FROM ({TITLE_LABEL_INDEX_SQL}) WHERE label < 100))"""

MATCH_SEEKERS_TO_POSTINGS_SQL = f"""WITH {_CURRENT_SETS},
{_USUAL_SKILLS},
wanted AS (SELECT job_name AS seeker, len(skills) AS wishes, unnest(skills) AS skill FROM frequent),
fits AS (
  SELECT seeker, job_link, CAST(count(*) AS INTEGER) AS shared, count(*) / (n + wishes - count(*)) AS fit
  FROM wanted JOIN current_skills USING (skill) JOIN sizes USING (job_link)
  GROUP BY seeker, job_link, n, wishes),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY seeker ORDER BY fit DESC, job_link) AS INTEGER)
                  AS rank FROM fits)
SELECT seeker, rank, job_link, job_title, company, shared, fit
FROM ranked JOIN latest USING (job_link) WHERE rank <= 10"""

CAREER_MOVES_SQL = f"""WITH {_USUAL_SKILLS},
moves AS (
  SELECT u.job_name, t.job_name AS target, t.title_postings AS postings,
         list_filter(t.skills, lambda s: NOT list_contains(u.skills, s)) AS missing_skills
  FROM usual u JOIN frequent t ON t.job_name <> u.job_name),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY job_name
                  ORDER BY len(missing_skills), postings DESC, target) AS INTEGER) AS rank FROM moves)
SELECT job_name, rank, target, CAST(len(missing_skills) AS INTEGER) AS missing, missing_skills, postings
FROM ranked WHERE rank <= 5"""

EVALUATE_SKILL_SUGGESTIONS_SQL = f"""WITH {CLEANED},
{_mentions("(SELECT * FROM cleaned WHERE job_name <> '' AND job_link IS NOT NULL)", 'job_name, job_link')},
listed AS (SELECT DISTINCT rid, job_name, skill, {_unit('split', 'job_link')} >= 0.8 AS is_test
           FROM mentions WHERE skill <> ''),
overall AS (SELECT skill FROM listed WHERE NOT is_test GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 10),
by_title AS (
  SELECT job_name, skill FROM listed WHERE NOT is_test GROUP BY job_name, skill
  QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY count(*) DESC, skill) <= 10),
judged AS (SELECT rid, job_name, count(*) AS n FROM listed WHERE is_test GROUP BY rid, job_name),
suggested AS (
  SELECT 'overall' AS method, rid, skill FROM judged, overall
  UNION ALL SELECT 'by_title', rid, skill FROM judged JOIN by_title USING (job_name)
  UNION ALL SELECT 'by_title', rid, skill FROM judged, overall
            WHERE job_name NOT IN (SELECT job_name FROM by_title)),
scored AS (SELECT method, count(*) AS made, count(l.rid) AS hits
           FROM suggested s LEFT JOIN listed l ON l.rid = s.rid AND l.skill = s.skill GROUP BY method)
SELECT m.method, (SELECT count(*) FROM judged) AS test_postings, coalesce(hits, 0) AS hits,
       hits / nullif(made, 0) AS precision,
       coalesce(hits, 0) / nullif((SELECT sum(n) FROM judged), 0) AS recall
FROM (VALUES ('overall'), ('by_title')) m(method) LEFT JOIN scored USING (method)"""

# Registered reference SQL by query name.
# Groups grow by one skill at a time, each larger than the ones before it.
SKILL_BUNDLES_SQL = f"""WITH RECURSIVE {CLEANED},
{_mentions('cleaned', 'job_name')},
listed AS (SELECT DISTINCT rid, skill FROM mentions WHERE skill <> ''),
total AS (SELECT count(DISTINCT rid) AS rows FROM listed),
frequent AS (SELECT skill FROM listed GROUP BY skill HAVING 50 * count(*) >= (SELECT rows FROM total)),
kept AS (SELECT rid, skill FROM listed SEMI JOIN frequent USING (skill)),
grown AS (
  SELECT [skill] AS skills, list(rid) AS rids FROM kept GROUP BY skill
  UNION ALL
  SELECT list_append(g.skills, k.skill), list(k.rid)
  FROM (SELECT skills, unnest(rids) AS rid FROM grown) g
  JOIN kept k ON k.rid = g.rid AND k.skill > g.skills[-1]
  GROUP BY g.skills, k.skill HAVING 50 * count(*) >= (SELECT rows FROM total))
SELECT array_to_string(skills, ',') AS skills, CAST(len(skills) AS INTEGER) AS size, len(rids) AS postings,
       len(rids) / (SELECT rows FROM total) AS share
FROM grown WHERE len(skills) >= 3"""

SKILL_ALIAS_CANDIDATES_SQL = f"""WITH {CLEANED},
{_mentions('cleaned', 'job_name')},
counts AS (SELECT skill, count(*) AS mentions FROM mentions WHERE skill <> '' GROUP BY skill),
pairs AS (
  SELECT a.skill, b.skill AS suggested, a.mentions, b.mentions AS suggested_mentions
  FROM counts a JOIN counts b ON b.mentions > a.mentions AND abs(length(a.skill) - length(b.skill)) <= 1
  WHERE len(list_filter(range(1, greatest(length(a.skill), length(b.skill)) + 1), lambda i:
      left(a.skill, i - 1) = left(b.skill, i - 1)
      AND substr(a.skill, i + CAST(length(a.skill) >= length(b.skill) AS INTEGER))
        = substr(b.skill, i + CAST(length(b.skill) >= length(a.skill) AS INTEGER)))) > 0)
SELECT skill, suggested, mentions, suggested_mentions FROM pairs
QUALIFY row_number() OVER (PARTITION BY skill ORDER BY suggested_mentions DESC, suggested) = 1"""

OPEN_POSTINGS_BY_DAY_SQL = f"""WITH {PROCESSED},
lives AS (
  SELECT CAST(min(first_seen) AS DATE) AS opening,
         greatest(CAST(min(first_seen) AS DATE), CAST(max(last_processed_time) AS DATE)) AS last
  FROM processed GROUP BY job_link HAVING min(first_seen) IS NOT NULL),
open_days AS (SELECT opening, last, CAST(unnest(range(opening, last + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM lives)
SELECT day, count(*) AS open_postings, count(*) FILTER (opening = day) AS opened, count(*) FILTER (last = day) AS ended
FROM open_days GROUP BY day"""

HARD_TO_FILL_TITLES_SQL = f"""WITH openings AS ({GROUP_REPOSTS_SQL}),
latest AS ({LATEST_POSTINGS_SQL}),
spans AS (
  SELECT job_link, min({_parse_first_seen('first_seen')}) AS seen,
         CAST(max(last_processed_time) AS TIMESTAMP) AS processed
  FROM postings GROUP BY job_link),
lengths AS (
  SELECT any_value(regexp_replace({_strip('lower(job_title)')}, '{WHITESPACE_CLASS}+', ' ', 'g')) AS title_key,
         count(*) AS links, (epoch_us(max(processed)) - epoch_us(min(seen))) / 86.4e9 AS days_open
  FROM openings JOIN latest USING (job_link) JOIN spans USING (job_link)
  WHERE job_title IS NOT NULL GROUP BY opening_link HAVING min(seen) IS NOT NULL)
SELECT title_key, count(*) AS openings, count(*) FILTER (links > 1) AS reposted, median(days_open) AS median_days_open
FROM lengths GROUP BY title_key"""

RECONCILE_SKILLS_EXTRACT_SQL = f"""WITH {_CURRENT_SETS},
extract_pieces AS (SELECT job_link, unnest(string_split(job_skills, ',')) AS piece FROM posting_skills),
extract_skills AS (
  SELECT DISTINCT job_link, coalesce(a.skill, lower({_strip('piece')})) AS skill
  FROM extract_pieces LEFT JOIN skill_aliases a ON a.alias = lower({_strip('piece')})
  WHERE job_link IS NOT NULL AND coalesce(a.skill, lower({_strip('piece')})) <> ''),
one_sided AS (
  SELECT job_link, skill, c.job_link IS NOT NULL AND e.job_link IS NULL AS posting_only,
         c.job_link IS NULL AND e.job_link IS NOT NULL AS extract_only
  FROM current_skills c FULL JOIN extract_skills e USING (job_link, skill)),
lists AS (
  SELECT job_link, list(skill ORDER BY skill) FILTER (posting_only) AS posting_only,
         list(skill ORDER BY skill) FILTER (extract_only) AS extract_only
  FROM one_sided GROUP BY job_link),
links AS (
  SELECT job_link, bool_or(posted) AS posted, bool_or(NOT posted) AS extracted
  FROM (SELECT job_link, true AS posted FROM latest UNION ALL SELECT job_link, false FROM posting_skills)
  WHERE job_link IS NOT NULL GROUP BY job_link)
SELECT job_link, CASE WHEN NOT extracted THEN 'no_extract' WHEN NOT posted THEN 'no_posting' ELSE 'differs' END AS status,
       coalesce(posting_only, []) AS posting_only, coalesce(extract_only, []) AS extract_only
FROM links LEFT JOIN lists USING (job_link)
WHERE NOT extracted OR NOT posted OR posting_only IS NOT NULL OR extract_only IS NOT NULL"""

REFERENCE_SQL = {
    "top_job_titles": TOP_JOB_TITLES_SQL,
    "top_companies": TOP_COMPANIES_SQL,
    "top_locations": TOP_LOCATIONS_SQL,
    "top_skills_raw": TOP_SKILLS_RAW_SQL,
    "duplicate_postings": DUPLICATE_POSTINGS_SQL,
    "repost_patterns": REPOST_PATTERNS_SQL,
    "top_titles_per_location": TOP_TITLES_PER_LOCATION_SQL,
    "posting_trend": POSTING_TREND_SQL,
    "scrape_lag_by_day": SCRAPE_LAG_BY_DAY_SQL,
    "title_variants": TITLE_VARIANTS_SQL,
    "preview_postings": PREVIEW_POSTINGS_SQL,
    "analyze_postings": ANALYZE_POSTINGS_SQL,
    "quarantine_bad_postings": QUARANTINE_BAD_POSTINGS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "latest_postings": LATEST_POSTINGS_SQL,
    "posting_changes": POSTING_CHANGES_SQL,
    "company_skill_concentration": COMPANY_SKILL_CONCENTRATION_SQL,
    "skill_count_distribution": SKILL_COUNT_DISTRIBUTION_SQL,
    "title_skill_correlation": TITLE_SKILL_CORRELATION_SQL,
    "top_skills_per_company": TOP_SKILLS_PER_COMPANY_SQL,
    "weekly_skill_trend": WEEKLY_SKILL_TREND_SQL,
    "skill_vocabulary": SKILL_VOCABULARY_SQL,
    "build_cleaned_job_skills": BUILD_CLEANED_JOB_SKILLS_SQL,
    "read_cleaned_csv_inferred": READ_CLEANED_CSV_INFERRED_SQL,
    "title_from_link": TITLE_FROM_LINK_SQL,
    "unparseable_links": UNPARSEABLE_LINKS_SQL,
    "explode_skills": EXPLODE_SKILLS_SQL,
    "normalize_skills": NORMALIZE_SKILLS_SQL,
    "top_skills": TOP_SKILLS_SQL,
    "top_title_words": TOP_TITLE_WORDS_SQL,
    "exclude_titles": EXCLUDE_TITLES_SQL,
    "top_job_names": TOP_JOB_NAMES_SQL,
    "column_summary": COLUMN_SUMMARY_SQL,
    "title_label_index": TITLE_LABEL_INDEX_SQL,
    "keep_top_titles": KEEP_TOP_TITLES_SQL,
    "bernoulli_sample": BERNOULLI_SAMPLE_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "skill_cooccurrence": SKILL_COOCCURRENCE_SQL,
    "skill_pair_lift": SKILL_PAIR_LIFT_SQL,
    "skills_for_title": SKILLS_FOR_TITLE_SQL,
    "work_type_mix_by_title": WORK_TYPE_MIX_BY_TITLE_SQL,
    "top_skills_per_country": TOP_SKILLS_PER_COUNTRY_SQL,
    "blocklist_candidates": BLOCKLIST_CANDIDATES_SQL,
    "join_postings_with_skills": JOIN_POSTINGS_WITH_SKILLS_SQL,
    "group_reposts": GROUP_REPOSTS_SQL,
    "match_seekers_to_postings": MATCH_SEEKERS_TO_POSTINGS_SQL,
    "career_moves": CAREER_MOVES_SQL,
    "evaluate_skill_suggestions": EVALUATE_SKILL_SUGGESTIONS_SQL,
    "skill_bundles": SKILL_BUNDLES_SQL,
    "skill_alias_candidates": SKILL_ALIAS_CANDIDATES_SQL,
    "open_postings_by_day": OPEN_POSTINGS_BY_DAY_SQL,
    "hard_to_fill_titles": HARD_TO_FILL_TITLES_SQL,
    "reconcile_skills_extract": RECONCILE_SKILLS_EXTRACT_SQL,
}
