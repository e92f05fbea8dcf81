"""Common table expressions (CTEs) shared by the SQL queries."""

EPISODES_CTE = """episodes AS (
    SELECT parenttconst AS series_id, tconst AS episode_id,
           seasonnumber AS season, episodenumber AS episode
    FROM title_episode)"""

FACTS_CTE = f"""{EPISODES_CTE},
ratings AS (
    SELECT tconst AS episode_id, averagerating AS rating, numvotes AS votes FROM title_ratings),
facts AS (SELECT * FROM episodes JOIN ratings USING (episode_id))"""

RATED_CTE = f"""{FACTS_CTE},
rated AS (
    SELECT DISTINCT *, round(rating * 10)::BIGINT AS tenths
    FROM facts WHERE rating BETWEEN 1 AND 10)"""

CREDITS_CTE = """all_credits AS (
    SELECT tconst AS episode_id, 'director' AS role, unnest(split(directors, ',')) AS person_id
    FROM title_crew
    UNION ALL
    SELECT tconst, 'writer', unnest(split(writers, ',')) FROM title_crew),
credits AS (SELECT * FROM all_credits SEMI JOIN title_episode ON tconst = episode_id),
distinct_credits AS (SELECT DISTINCT * FROM all_credits WHERE person_id <> ''),
people AS (SELECT nconst AS person_id, primaryname AS person_name FROM name_basics)"""

REQUESTED_EPISODES_CTE = """requested_episodes AS (
    SELECT e.* FROM title_episode e
    JOIN (title_basics JOIN series_requests USING (tconst, startyear)) s
      ON s.tconst = e.parenttconst)"""

READINGS_CTE = """readings AS (
    SELECT DISTINCT * FROM rating_updates
    WHERE (averagerating NOT BETWEEN 1 AND 10 OR numvotes <= 0) IS NOT TRUE),
latest AS (
    SELECT * FROM readings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC))"""

# Split each data line into fields (`f`) and flag whether it is valid (`good`). A dataset's schema
# is its header plus a type pattern for the fields after the key: I = integer, D = decimal, T = text.
LINES_CTE = r"""layouts(dataset, header, pattern) AS (VALUES
    ('title_basics', 'tconst titletype primarytitle originaltitle isadult startyear endyear '
                     || 'runtimeminutes genres', ' T T T I I I I T'),
    ('title_episode', 'tconst parenttconst seasonnumber episodenumber', ' T I I'),
    ('title_ratings', 'tconst averagerating numvotes', ' D I'),
    ('title_crew', 'tconst directors writers', ' T T'),
    ('name_basics', 'nconst primaryname birthyear deathyear primaryprofession knownfortitles',
                    ' T I I T T')),
lines AS (
    SELECT *, [nullif(nullif(x, '\N'), '') FOR x IN split(raw_line, chr(9))] AS f,
           f[1] IS NOT NULL AND regexp_full_match(raw_line, ('T' || pattern)
               .replace('I', '(-?[0-9]{1,18}|\\N|)')
               .replace('D', '(-?[0-9]{1,18}(\.[0-9]+)?|\\N|)')
               .replace('T', '[^\t]*').replace(' ', '\t')) AS good
    FROM dump_lines JOIN layouts USING (dataset) WHERE line_no > 1)"""

WATCH_ORDER_WINDOW = (
    "PARTITION BY series_id ORDER BY season NULLS LAST, episode NULLS LAST, episode_id"
)

# Number the facts in watch order. Window frames sort by that number, as it is unique for duplicates.
NUMBERED_CTE = f"""{FACTS_CTE},
numbered AS (SELECT *, row_number() OVER ({WATCH_ORDER_WINDOW}) AS watch_order FROM facts),
rolling AS (
    SELECT *, avg(rating) OVER (PARTITION BY series_id ORDER BY watch_order ROWS 4 PRECEDING)
              AS rolling_avg
    FROM numbered)"""
