-- One entry for each group of quotes that are joined by their authors' names or addresses.
WITH RECURSIVE keyed AS (
    SELECT quote_id, author_name, nullif(author_url, '') AS url,
        row_number() OVER (ORDER BY scraped_at, quote_id) AS turn,
        nullif(lower(regexp_replace(author_name, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')), '') AS name_key
    FROM quote_records
),
nodes AS (
    SELECT *, min(turn) OVER (PARTITION BY name_key, url) AS node FROM keyed WHERE coalesce(name_key, url) IS NOT NULL
),
bylines AS (SELECT DISTINCT node, name_key, url FROM nodes),
links AS (
    SELECT a.node, b.node AS neighbour FROM bylines a JOIN bylines b USING (name_key)
    UNION
    SELECT a.node, b.node FROM bylines a JOIN bylines b USING (url)
),
reach(origin, node) AS (
    SELECT node, node FROM bylines
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (node)
),
quotes AS (
    SELECT *, count(*) OVER (PARTITION BY author, author_name) AS uses
    FROM nodes JOIN (SELECT node, min(origin) AS author FROM reach GROUP BY node) USING (node)
),
informative AS (
    SELECT author_url, details FROM author_cache
    WHERE concat(details.bio, details.born_date, details.born_location, details.death_date) <> ''
),
authors AS (
    SELECT arg_min(quote_id, turn) AS author_id,
        first(author_name ORDER BY uses DESC, turn) FILTER (name_key IS NOT NULL) AS author_name,
        count(DISTINCT author_name) FILTER (name_key IS NOT NULL) AS spellings, count(DISTINCT url) AS urls,
        count(*) AS quotes, arg_min(author_url, turn) AS details_url
    FROM quotes LEFT JOIN informative ON url = author_url GROUP BY author
)
SELECT authors.*, details FROM authors LEFT JOIN informative ON details_url = author_url
