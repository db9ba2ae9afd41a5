"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states, in plain SQL over views named like the input tables
(``follow_lines``, ``post_lines``, ``term_count_lines``, ``post_topics``,
``seed_lines``), what the query of the same name returns.  The test suite runs
them with DuckDB and compares the results with the Spark queries; they are a
second, independent statement of the parsing rules and the algorithms.

Iterative algorithms are unrolled into one materialized CTE per round.
"""

from __future__ import annotations

READER = 7900004021
USER = 7900004021

_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+\z'"
_NUMBER = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, {_TRIM}, '', 'g')"


def _whole(expr: str, bound: str | None = None) -> str:
    """BIGINT value of a whole number written in ``expr``, else NULL."""
    d = f"(CASE WHEN regexp_full_match({expr}, {_NUMBER}) THEN TRY_CAST({expr} AS DECIMAL(38,18)) END)"
    rng = (
        f"{d} BETWEEN -9223372036854775808 AND 9223372036854775807"
        if bound is None
        else f"abs({d}) < {bound}"
    )
    return f"(CASE WHEN {d} = floor({d}) AND {rng} THEN CAST({d} AS BIGINT) END)"


# ----------------------------------------------------------------- shared CTEs

EDGES_CTE = f"""
follow_parts AS (
  SELECT line, string_split(regexp_replace(line, ' +\\z', ''), ' ') AS p FROM follow_lines
),
follow_fields AS (
  SELECT line, len(p) AS n, {_trim("p[1]")} AS a, {_trim("p[2]")} AS b FROM follow_parts
),
edges AS (
  SELECT TRY_CAST(a AS BIGINT) AS src, TRY_CAST(b AS BIGINT) AS dst
  FROM follow_fields
  WHERE n >= 2 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
    AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(b AS BIGINT) IS NOT NULL
),
users AS (SELECT src AS user_id FROM edges UNION SELECT dst FROM edges)"""

POSTS_CTE = f"""
post_parts AS (
  SELECT line, string_split(regexp_replace(line, '\\t+\\z', ''), chr(9)) AS p FROM post_lines
),
post_fields AS (
  SELECT line, {_trim("p[1]")} AS id_text,
         CASE WHEN len(p) >= 2 THEN {_trim("p[2]")} END AS content
  FROM post_parts
),
posts AS (
  SELECT {_whole("id_text")} AS post_id, content FROM post_fields WHERE {_whole("id_text")} IS NOT NULL
)"""

SEEDS_CTE = f"""
seed_tokens AS (
  SELECT reader_id, line, split_part({_trim("line")}, ' ', 1) AS tok FROM seed_lines
),
seeds AS (SELECT reader_id, {_whole("tok", "9007199254740992")} AS post_id FROM seed_tokens)"""

TOPICS_CTE = """
topic_rows AS (SELECT DISTINCT post_id, CAST(topics AS DOUBLE[]) AS topics FROM post_topics)"""


def _profile_cte(reader: int) -> str:
    return f"""
matched AS (
  SELECT t.post_id, CAST(t.topics AS DOUBLE[]) AS topics
  FROM post_topics t JOIN seeds s ON s.post_id = t.post_id WHERE s.reader_id = {reader}
),
profile_elems AS (
  SELECT i, avg(v) AS m FROM (SELECT unnest(topics) AS v, generate_subscripts(topics, 1) AS i FROM matched) GROUP BY i
),
profile AS (SELECT list(m ORDER BY i) AS p, (SELECT count(*) FROM matched) AS matched FROM profile_elems),
candidates AS (
  SELECT DISTINCT post_id, CAST(topics AS DOUBLE[]) AS topics FROM post_topics
  WHERE post_id NOT IN (SELECT post_id FROM seeds WHERE reader_id = {reader})
),
scored AS (
  SELECT c.post_id,
         CASE WHEN list_dot_product(c.topics, c.topics) = 0 OR list_dot_product(pr.p, pr.p) = 0 THEN NULL
              ELSE list_dot_product(c.topics, pr.p) / (sqrt(list_dot_product(c.topics, c.topics)) * sqrt(list_dot_product(pr.p, pr.p)))
         END AS cosine
  FROM candidates c, profile pr
)"""


# ----------------------------------------------------------------- readers

READ_FOLLOWS_SQL = f"WITH {EDGES_CTE} SELECT src, dst FROM edges"

GRAPH_USERS_SQL = f"WITH {EDGES_CTE} SELECT user_id FROM users"

FOLLOWER_COUNTS_SQL = f"""WITH {EDGES_CTE}
SELECT u.user_id,
       (SELECT count(*) FROM edges e WHERE e.dst = u.user_id) AS in_edges,
       (SELECT count(*) FROM edges e WHERE e.src = u.user_id) AS out_edges
FROM users u"""

FOLLOW_GRAPH_QUALITY_SQL = f"""WITH {EDGES_CTE}
SELECT (SELECT count(*) FROM follow_lines) AS lines,
       (SELECT count(*) FROM follow_lines) - (SELECT count(*) FROM edges) AS malformed,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS pairs,
       (SELECT count(*) FROM edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS repeats,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_follows,
       (SELECT count(*) FROM users) AS users,
       (SELECT count(*) FROM users WHERE user_id NOT IN (SELECT src FROM edges)) AS silent_users"""

INGEST_POSTS_SQL = f"WITH {POSTS_CTE} SELECT post_id, content FROM posts"

POST_LINE_QUALITY_SQL = f"""WITH {POSTS_CTE}
SELECT (SELECT count(*) FROM post_lines) AS lines,
       (SELECT count(*) FROM post_lines) - (SELECT count(*) FROM posts) AS malformed,
       (SELECT count(*) FROM posts) AS posts,
       (SELECT count(*) FROM posts WHERE content IS NULL) AS null_content,
       (SELECT count(*) FROM posts WHERE content = '') AS blank_content,
       (SELECT count(DISTINCT post_id) FROM posts) AS distinct_ids,
       (SELECT count(*) FROM (SELECT post_id FROM posts WHERE content IS NOT NULL
                              GROUP BY post_id HAVING count(DISTINCT content) >= 2)) AS conflicting_ids"""

READ_SEEDS_SQL = f"WITH {SEEDS_CTE} SELECT reader_id, post_id FROM seeds"

READ_TERM_VECTORS_SQL = f"""WITH
term_lines AS (
  SELECT line, {_trim("line")} AS t FROM term_count_lines
),
kept AS (SELECT line, t, string_split(t, ' ') AS raw FROM term_lines WHERE t <> '' AND NOT starts_with(t, '#')),
tokens AS (SELECT line, raw[1] AS head, list_filter(raw[2:], lambda x: x <> '') AS tail FROM kept)
SELECT {_whole("head", "9007199254740992")} AS post_id,
       CAST(list_transform(tail, lambda x: CAST(split_part(x, ':', 1) AS INTEGER) - 1) AS INTEGER[]) AS terms,
       CAST(list_transform(tail, lambda x: CAST(split_part(x, ':', 2) AS DOUBLE)) AS DOUBLE[]) AS counts
FROM tokens"""

# ----------------------------------------------------------------- content

SEED_VECTORS_SQL = f"""WITH {SEEDS_CTE}
SELECT t.post_id, CAST(t.topics AS DOUBLE[]) AS topics
FROM post_topics t JOIN seeds s ON s.post_id = t.post_id WHERE s.reader_id = {READER}"""

INTEREST_PROFILE_SQL = f"WITH {SEEDS_CTE}, {_profile_cte(READER)} SELECT p AS profile, matched FROM profile"

READER_PROFILES_SQL = f"""WITH {SEEDS_CTE},
m AS (SELECT s.reader_id, CAST(t.topics AS DOUBLE[]) AS topics FROM seeds s JOIN post_topics t ON t.post_id = s.post_id),
e AS (SELECT reader_id, i, avg(v) AS v FROM (
        SELECT reader_id, unnest(topics) AS v, generate_subscripts(topics, 1) AS i FROM m) GROUP BY reader_id, i)
SELECT e.reader_id, list(e.v ORDER BY e.i) AS profile, any_value(c.n) AS matched
FROM e JOIN (SELECT reader_id, count(*) AS n FROM m GROUP BY reader_id) c ON c.reader_id = e.reader_id
GROUP BY e.reader_id"""

CANDIDATE_POSTS_SQL = f"""WITH {SEEDS_CTE}
SELECT DISTINCT post_id, CAST(topics AS DOUBLE[]) AS topics FROM post_topics
WHERE post_id NOT IN (SELECT post_id FROM seeds WHERE reader_id = {READER})"""

SCORE_POSTS_SQL = f"WITH {SEEDS_CTE}, {_profile_cte(READER)} SELECT post_id, cosine FROM scored"

TOP_POSTS_SQL = f"""WITH {SEEDS_CTE}, {_profile_cte(READER)}
SELECT CAST(position AS INTEGER) AS position, post_id, cosine FROM (
  SELECT row_number() OVER (ORDER BY round(cosine, 12) DESC NULLS LAST, post_id) AS position, post_id, cosine FROM scored
) WHERE position <= 10"""

RECOMMEND_POSTS_SQL = f"""WITH {SEEDS_CTE}, {_profile_cte(READER)}, {POSTS_CTE},
top AS (SELECT post_id, cosine FROM scored ORDER BY round(cosine, 12) DESC NULLS LAST, post_id LIMIT 10)
SELECT top.post_id, top.cosine, posts.content FROM top JOIN posts ON posts.post_id = top.post_id"""

DOMINANT_TOPICS_SQL = f"""WITH {TOPICS_CTE}
SELECT post_id,
       CASE WHEN list_max(topics) > 0 THEN CAST(list_position(topics, list_max(topics)) - 1 AS INTEGER) END AS topic,
       list_max(topics) AS weight
FROM topic_rows"""

TOPIC_POPULARITY_SQL = f"""WITH {TOPICS_CTE},
nz AS (SELECT * FROM topic_rows WHERE NOT list_bool_and(list_transform(topics, lambda x: x = 0))),
dom AS (SELECT CAST(list_position(topics, list_max(topics)) - 1 AS INTEGER) AS topic, count(*) AS n
        FROM nz WHERE list_max(topics) > 0 GROUP BY 1),
share AS (SELECT CAST(i - 1 AS INTEGER) AS topic, avg(v) AS share FROM (
          SELECT unnest(topics) AS v, generate_subscripts(topics, 1) AS i FROM nz) GROUP BY i)
SELECT share.topic, CAST(coalesce(dom.n, 0) AS BIGINT) AS posts, share.share
FROM share LEFT JOIN dom ON dom.topic = share.topic"""

TOPIC_TOP_POSTS_SQL = f"""WITH {TOPICS_CTE},
ex AS (SELECT post_id, unnest(topics) AS w, CAST(generate_subscripts(topics, 1) - 1 AS INTEGER) AS topic FROM topic_rows),
ranked AS (SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY w DESC, post_id) AS position, post_id, w
           FROM ex WHERE w > 0)
SELECT topic, CAST(position AS INTEGER) AS position, post_id, w AS weight FROM ranked WHERE position <= 10"""

POST_NEIGHBOURS_SQL = f"""WITH {TOPICS_CTE},
nz AS (SELECT post_id, topics, sqrt(list_dot_product(topics, topics)) AS nrm FROM topic_rows
       WHERE NOT list_bool_and(list_transform(topics, lambda x: x = 0))),
pairs AS (
  SELECT a.post_id, a.topics AS a_topics, b.post_id AS neighbour_id,
         list_dot_product(a.topics, b.topics) / (a.nrm * b.nrm) AS cosine
  FROM nz a JOIN nz b ON a.post_id <> b.post_id
),
ranked AS (SELECT post_id, neighbour_id, cosine,
                  row_number() OVER (PARTITION BY post_id, a_topics ORDER BY round(cosine, 12) DESC, neighbour_id) AS position
           FROM pairs)
SELECT post_id, CAST(position AS INTEGER) AS position, neighbour_id, cosine FROM ranked WHERE position <= 10"""

RECOMMEND_POSTS_ALL_READERS_SQL = f"""WITH {SEEDS_CTE}, {TOPICS_CTE}, {POSTS_CTE},
m AS (SELECT s.reader_id, CAST(t.topics AS DOUBLE[]) AS topics FROM seeds s JOIN post_topics t ON t.post_id = s.post_id),
e AS (SELECT reader_id, i, avg(v) AS v FROM (
        SELECT reader_id, unnest(topics) AS v, generate_subscripts(topics, 1) AS i FROM m) GROUP BY reader_id, i),
prof AS (SELECT reader_id, list(v ORDER BY i) AS p FROM e GROUP BY reader_id),
scored AS (
  SELECT pr.reader_id, c.post_id,
         CASE WHEN list_dot_product(c.topics, c.topics) = 0 OR list_dot_product(pr.p, pr.p) = 0 THEN NULL
              ELSE list_dot_product(c.topics, pr.p) / (sqrt(list_dot_product(c.topics, c.topics)) * sqrt(list_dot_product(pr.p, pr.p)))
         END AS cosine
  FROM prof pr JOIN topic_rows c
    ON c.post_id NOT IN (SELECT post_id FROM seeds s WHERE s.reader_id = pr.reader_id)
),
top AS (SELECT * FROM (
  SELECT reader_id, post_id, cosine,
         row_number() OVER (PARTITION BY reader_id ORDER BY round(cosine, 12) DESC NULLS LAST, post_id) AS position FROM scored
) WHERE position <= 10)
SELECT top.reader_id, CAST(top.position AS INTEGER) AS position, top.post_id, top.cosine, posts.content
FROM top JOIN posts ON posts.post_id = top.post_id"""

UNSCORED_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT DISTINCT post_id FROM posts WHERE post_id NOT IN (SELECT post_id FROM post_topics)"""

ORPHAN_TOPIC_VECTORS_SQL = f"""WITH {POSTS_CTE}
SELECT post_id, count(*) AS rows FROM post_topics
WHERE post_id NOT IN (SELECT post_id FROM posts) GROUP BY post_id"""

VALIDATE_POST_TOPICS_SQL = """WITH
checks AS (
  SELECT post_id, CAST(topics AS DOUBLE[]) AS topics,
         len(topics) <> 50 AS w,
         list_bool_or(list_transform(CAST(topics AS DOUBLE[]), lambda v: v IS NULL OR v < 0 OR isnan(v) OR isinf(v))) AS v,
         NOT list_bool_and(list_transform(CAST(topics AS DOUBLE[]), lambda x: x = 0))
           AND NOT (abs(list_sum(CAST(topics AS DOUBLE[])) - 1.0) <= 1e-6) AS s
  FROM post_topics
),
per_id AS (
  SELECT post_id, bool_or(w) AS w, bool_or(coalesce(v, false)) AS v, bool_or(coalesce(s, true)) AS s,
         count(DISTINCT topics) AS n
  FROM checks GROUP BY post_id
)
SELECT post_id, list_sort(list_filter([
         CASE WHEN n > 1 THEN 'conflict' END, CASE WHEN s THEN 'sum' END,
         CASE WHEN v THEN 'value' END, CASE WHEN w THEN 'width' END], lambda c: c IS NOT NULL)) AS problems
FROM per_id WHERE n > 1 OR s OR v OR w"""

# ----------------------------------------------------------------- graph


def _pagerank_rounds(rounds: int = 20, reset: float = 0.01) -> str:
    ctes = [
        EDGES_CTE,
        """
trans AS MATERIALIZED (
  SELECT p.src, p.dst, p.n / d.deg AS w
  FROM (SELECT src, dst, CAST(count(*) AS DOUBLE) AS n FROM edges GROUP BY src, dst) p
  JOIN (SELECT src, CAST(count(*) AS DOUBLE) AS deg FROM edges GROUP BY src) d ON d.src = p.src
)""",
        "\nv0 AS MATERIALIZED (SELECT user_id, CAST(1.0 AS DOUBLE) AS value FROM users)",
    ]
    for r in range(1, rounds + 1):
        ctes.append(
            f"""
v{r} AS MATERIALIZED (
  SELECT u.user_id, {reset} + {1 - reset} * coalesce(s.s, 0.0) AS value
  FROM users u LEFT JOIN (
    SELECT t.dst, sum(t.w * v.value) AS s FROM trans t JOIN v{r - 1} v ON v.user_id = t.src GROUP BY t.dst
  ) s ON s.dst = u.user_id
)"""
        )
    return ",".join(ctes)


_PR = _pagerank_rounds()

PAGERANK_SQL = f"""WITH {_PR}
SELECT user_id, value * (SELECT count(*) FROM v20) / (SELECT sum(value) FROM v20) AS rank FROM v20"""

PAGERANK_DELTAS_SQL = f"WITH {_PR}\n" + "\nUNION ALL\n".join(
    f"""SELECT CAST({r} AS INTEGER) AS round, sum(abs(a.value - b.value)) AS l1_change,
       max(abs(a.value - b.value)) AS max_change, sum(a.value) AS total
FROM v{r} a JOIN v{r - 1} b ON a.user_id = b.user_id"""
    for r in range(1, 21)
)

INFLUENTIAL_USERS_SQL = f"""WITH {_PR},
ranks AS (SELECT user_id, value * (SELECT count(*) FROM v20) / (SELECT sum(value) FROM v20) AS rank FROM v20)
SELECT CAST(position AS INTEGER) AS position, user_id, rank FROM (
  SELECT row_number() OVER (ORDER BY round(rank, 9) DESC, user_id) AS position, user_id, rank FROM ranks
) WHERE position <= 11"""


def _propagation_rounds(rounds: int = 5) -> str:
    ctes = [
        EDGES_CTE,
        """
pairs AS MATERIALIZED (
  SELECT x, y, count(*) AS w FROM (SELECT src AS x, dst AS y FROM edges UNION ALL SELECT dst, src FROM edges)
  GROUP BY x, y
)""",
        "\nl0 AS MATERIALIZED (SELECT user_id, user_id AS label FROM users)",
    ]
    for r in range(1, rounds + 1):
        ctes.append(
            f"""
l{r} AS MATERIALIZED (
  SELECT x AS user_id, label FROM (
    SELECT x, label, row_number() OVER (PARTITION BY x ORDER BY n DESC, label) AS rn FROM (
      SELECT p.x, l.label, sum(p.w) AS n FROM pairs p JOIN l{r - 1} l ON l.user_id = p.y GROUP BY p.x, l.label
    )
  ) WHERE rn = 1
)"""
        )
    return ",".join(ctes)


_LP = _propagation_rounds()

LABEL_PROPAGATION_SQL = f"WITH {_LP} SELECT user_id, label AS community FROM l5"

LABEL_CHANGES_PER_ROUND_SQL = f"WITH {_LP}\n" + "\nUNION ALL\n".join(
    f"""SELECT CAST({r} AS INTEGER) AS round, count(*) FILTER (WHERE a.label <> b.label) AS changed,
       count(DISTINCT a.label) AS communities
FROM l{r} a JOIN l{r - 1} b ON a.user_id = b.user_id"""
    for r in range(1, 6)
)

USER_COMMUNITY_SQL = f"WITH {_LP} SELECT user_id, label AS community FROM l5 WHERE user_id = {USER}"

COMMUNITY_MEMBERS_SQL = f"""WITH {_LP}
SELECT user_id, label AS community FROM l5 WHERE label = (SELECT label FROM l5 WHERE user_id = {USER})"""

COMMUNITY_SIZES_SQL = f"""WITH {_LP}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS position, label AS community,
       count(*) AS members
FROM l5 GROUP BY label"""

FOLLOWEES_SQL = f"WITH {EDGES_CTE} SELECT DISTINCT dst AS user_id FROM edges WHERE src = {USER}"

KNOWN_USERS_SQL = f"WITH {EDGES_CTE} SELECT dst AS user_id FROM edges WHERE src = {USER} UNION SELECT CAST({USER} AS BIGINT)"

RELATED_USERS_SQL = f"""WITH {_LP}
SELECT user_id, label AS community FROM l5
WHERE label = (SELECT label FROM l5 WHERE user_id = {USER}) AND user_id <> {USER}
  AND user_id NOT IN (SELECT dst FROM edges WHERE src = {USER})"""

EXPORT_RELATED_USERS_SQL = f"""WITH {_LP}
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS position,
       '(' || user_id || ',' || label || ')' AS line
FROM l5
WHERE label = (SELECT label FROM l5 WHERE user_id = {USER}) AND user_id <> {USER}
  AND user_id NOT IN (SELECT dst FROM edges WHERE src = {USER})"""

COMMUNITY_INFLUENCERS_SQL = f"""WITH {_PR}, {_propagation_rounds().replace(EDGES_CTE + ",", "", 1)},
ranks AS (SELECT user_id, value * (SELECT count(*) FROM v20) / (SELECT sum(value) FROM v20) AS rank FROM v20),
j AS (SELECT l5.label AS community, ranks.user_id, ranks.rank FROM l5 JOIN ranks ON ranks.user_id = l5.user_id)
SELECT community, CAST(position AS INTEGER) AS position, user_id, rank FROM (
  SELECT community, user_id, rank, row_number() OVER (PARTITION BY community ORDER BY round(rank, 9) DESC, user_id) AS position FROM j
) WHERE position <= 3"""

SUGGEST_FOLLOWS_SQL = f"""WITH {_PR}, {_propagation_rounds().replace(EDGES_CTE + ",", "", 1)},
ranks AS (SELECT user_id, value * (SELECT count(*) FROM v20) / (SELECT sum(value) FROM v20) AS rank FROM v20),
cand AS (
  SELECT l5.user_id, ranks.rank FROM l5 JOIN ranks ON ranks.user_id = l5.user_id
  WHERE l5.label = (SELECT label FROM l5 WHERE user_id = {USER}) AND l5.user_id <> {USER}
    AND l5.user_id NOT IN (SELECT dst FROM edges WHERE src = {USER})
)
SELECT CAST(position AS INTEGER) AS position, user_id, rank FROM (
  SELECT row_number() OVER (ORDER BY round(rank, 9) DESC, user_id) AS position, user_id, rank FROM cand
) WHERE position <= 10"""

SIMILAR_READERS_SQL = f"""WITH {SEEDS_CTE},
m AS (SELECT s.reader_id, CAST(t.topics AS DOUBLE[]) AS topics FROM seeds s JOIN post_topics t ON t.post_id = s.post_id),
e AS (SELECT reader_id, i, avg(v) AS v FROM (
        SELECT reader_id, unnest(topics) AS v, generate_subscripts(topics, 1) AS i FROM m) GROUP BY reader_id, i),
prof AS (SELECT reader_id, list(v ORDER BY i) AS p FROM e GROUP BY reader_id),
pairs AS (
  SELECT a.reader_id, b.reader_id AS similar_reader_id,
         CASE WHEN list_dot_product(a.p, a.p) = 0 OR list_dot_product(b.p, b.p) = 0 THEN NULL
              ELSE list_dot_product(a.p, b.p) / (sqrt(list_dot_product(a.p, a.p)) * sqrt(list_dot_product(b.p, b.p)))
         END AS cosine
  FROM prof a JOIN prof b ON a.reader_id <> b.reader_id
)
SELECT reader_id, CAST(position AS INTEGER) AS position, similar_reader_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY reader_id ORDER BY round(cosine, 12) DESC NULLS LAST, similar_reader_id) AS position
  FROM pairs
) WHERE position <= 5"""

POST_REACH_SQL = (
    RECOMMEND_POSTS_ALL_READERS_SQL.rsplit("\nSELECT top.reader_id", 1)[0]
    + "\nSELECT post_id, count(DISTINCT reader_id) AS readers FROM top GROUP BY post_id"
)

WHO_TO_FOLLOW_SQL = f"""WITH {EDGES_CTE},
pairs AS (SELECT DISTINCT src, dst FROM edges),
common AS (
  SELECT a.src AS user_id, b.dst AS suggested_id, count(DISTINCT a.dst) AS common
  FROM pairs a JOIN pairs b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY common DESC, suggested_id) AS INTEGER) AS position,
       suggested_id, common
FROM common ANTI JOIN pairs ON pairs.src = common.user_id AND pairs.dst = common.suggested_id
QUALIFY position <= 10"""

TRIANGLE_COUNTS_SQL = f"""WITH {EDGES_CTE},
ends AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
degrees AS (SELECT a AS user_id, count(*) AS contacts FROM ends GROUP BY a),
closed AS (
  SELECT x.a AS user_id, count(*) AS triangles
  FROM ends x JOIN ends y ON x.a = y.a AND x.b < y.b JOIN ends z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT user_id, coalesce(contacts, 0) AS contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts >= 2 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS closeness
FROM users LEFT JOIN degrees USING (user_id) LEFT JOIN closed USING (user_id)"""

RECOMMEND_FROM_FOLLOWEES_SQL = f"""WITH {EDGES_CTE},
counted AS (
  SELECT src AS user_id, post_id, count(DISTINCT dst) AS friends, max(liked_at) AS last_like
  FROM edges JOIN post_likes ON reader_id = dst WHERE src <> dst GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, last_like DESC, post_id) AS INTEGER) AS position,
       post_id, friends, last_like
FROM counted c
WHERE NOT EXISTS (FROM post_likes l WHERE l.reader_id = c.user_id AND l.post_id = c.post_id)
  AND NOT EXISTS (FROM post_authors w WHERE w.author_id = c.user_id AND w.post_id = c.post_id)
QUALIFY position <= 10"""

BUILD_TERM_COUNTS_SQL = rf"""WITH {POSTS_CTE},
texts AS (
  SELECT row_number() OVER () AS row, post_id,
    regexp_replace(regexp_replace(regexp_replace(split_part(coalesce(content, ''), '//@', 1),
      'https?://[^\s\v\pZ\x{{85}}]*', chr(1), 'g'), '#[^#]*#', chr(1), 'g'), '@[^\s\v\pZ\x{{85}}:：]*', chr(1), 'g') AS own
  FROM (SELECT DISTINCT post_id, content FROM posts)
),
pairs AS (SELECT row, unnest(list_transform(range(1, length(own)), lambda i: substring(own, i, 2))) AS term FROM texts),
counts AS (SELECT row, term, count(*) AS n FROM pairs WHERE regexp_full_match(term, '[\x{{4E00}}-\x{{9FFF}}]{{2}}') GROUP BY ALL),
vocabulary AS (
  SELECT term, row_number() OVER (ORDER BY posts DESC, term) AS i
  FROM (SELECT term, count(*) AS posts FROM counts GROUP BY term) QUALIFY i <= 8000
)
SELECT post_id, concat_ws(' ', post_id, string_agg(i || ':' || n, ' ' ORDER BY i)) AS line
FROM texts LEFT JOIN (FROM counts JOIN vocabulary USING (term)) USING (row) GROUP BY row, post_id"""

INFLUENTIAL_POSTS_SQL = f"""WITH typical AS (
  SELECT topic, author_id, post_id, weight FROM ({DOMINANT_TOPICS_SQL}) JOIN post_authors USING (post_id)
  WHERE topic IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, author_id ORDER BY weight DESC, post_id) = 1
)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY round(rank, 9) DESC, author_id) AS INTEGER) AS position,
       author_id, rank, post_id, weight
FROM typical JOIN ({PAGERANK_SQL}) r ON r.user_id = author_id
QUALIFY position <= 10"""

COMMUNITY_TOPICS_SQL = f"""WITH {TOPICS_CTE},
written AS (
  SELECT community, author_id, topics FROM topic_rows JOIN post_authors USING (post_id)
  JOIN ({LABEL_PROPAGATION_SQL}) c ON c.user_id = author_id WHERE list_max(topics) > 0
),
means AS (
  SELECT community, i, avg(v) AS v FROM (
    SELECT community, unnest(topics) AS v, generate_subscripts(topics, 1) AS i FROM written) GROUP BY ALL
)
SELECT community, any_value(authors) AS authors, any_value(posts) AS posts, list(v ORDER BY i) AS topics
FROM means JOIN (SELECT community, count(DISTINCT author_id) AS authors, count(*) AS posts FROM written GROUP BY ALL)
USING (community) GROUP BY community"""

STREAM_TRENDING_POSTS_SQL = """SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY readers DESC, post_id) AS INTEGER) AS position,
       post_id, readers
FROM (SELECT CAST(liked_at AS DATE) AS day, post_id, count(DISTINCT reader_id) AS readers FROM post_likes GROUP BY ALL)
QUALIFY position <= 10"""

ALSO_LIKED_POSTS_SQL = """WITH liked AS (SELECT DISTINCT reader_id, post_id FROM post_likes),
pairs AS (
  SELECT a.post_id, b.post_id AS other_id, count(*) AS readers
  FROM liked a JOIN liked b USING (reader_id) WHERE a.post_id <> b.post_id GROUP BY ALL HAVING count(*) >= 2
)
SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY readers DESC, other_id) AS INTEGER) AS position,
       other_id, readers
FROM pairs QUALIFY position <= 10"""


def _best_by_weighed_seeds(seeds: str) -> str:
    """CTEs that end in ``top``, each reader's ten best candidates for ``seeds`` (reader_id, post_id, weight)."""
    return f"""{TOPICS_CTE}, seeds AS ({seeds}),
m AS (SELECT reader_id, weight, CAST(topics AS DOUBLE[]) AS topics FROM seeds JOIN post_topics USING (post_id)),
e AS (SELECT reader_id, i, sum(v * weight) / sum(weight) AS v FROM (
        SELECT reader_id, weight, unnest(topics) AS v, generate_subscripts(topics, 1) AS i FROM m) GROUP BY reader_id, i),
prof AS (SELECT reader_id, list(v ORDER BY i) AS p FROM e GROUP BY reader_id),
scored AS (
  SELECT reader_id, post_id, CASE WHEN list_max(topics) > 0 AND list_max(p) > 0 THEN list_cosine_similarity(topics, p) END AS cosine
  FROM prof, topic_rows
  WHERE NOT EXISTS (FROM seeds WHERE seeds.reader_id = prof.reader_id AND seeds.post_id = topic_rows.post_id)
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY reader_id ORDER BY round(cosine, 9) DESC NULLS LAST, post_id) AS position
  FROM scored QUALIFY position <= 10
)"""


RECOMMEND_RECENT_INTERESTS_SQL = f"""WITH {POSTS_CTE},
liked AS (SELECT reader_id, post_id, max(liked_at) AS liked_at FROM post_likes GROUP BY ALL),
{_best_by_weighed_seeds("""SELECT reader_id, post_id,
  pow(0.5, (epoch(max(liked_at) OVER (PARTITION BY reader_id)) - epoch(liked_at)) / 86400 / 30) AS weight FROM liked""")}
SELECT reader_id, CAST(position AS INTEGER) AS position, post_id, cosine, content FROM top JOIN posts USING (post_id)"""

EVALUATE_RECOMMENDATIONS_SQL = f"""WITH firsts AS (
  SELECT reader_id, post_id, min(liked_at) >= (SELECT max(liked_at) FROM post_likes) - INTERVAL 30 DAYS AS is_later
  FROM post_likes GROUP BY ALL
),
{_best_by_weighed_seeds("SELECT reader_id, post_id, 1 AS weight FROM firsts WHERE NOT is_later")}
SELECT reader_id, count(DISTINCT f.post_id) AS later, count(DISTINCT top.post_id) AS hits,
       CAST(min(position) AS INTEGER) AS first_hit
FROM firsts f JOIN prof USING (reader_id) LEFT JOIN top USING (reader_id, post_id)
WHERE is_later GROUP BY reader_id"""

# name of each query -> its reference SQL
BY_QUERY = {
    "read_follows": READ_FOLLOWS_SQL,
    "graph_users": GRAPH_USERS_SQL,
    "follower_counts": FOLLOWER_COUNTS_SQL,
    "follow_graph_quality": FOLLOW_GRAPH_QUALITY_SQL,
    "ingest_posts": INGEST_POSTS_SQL,
    "post_line_quality": POST_LINE_QUALITY_SQL,
    "read_seeds": READ_SEEDS_SQL,
    "read_term_vectors": READ_TERM_VECTORS_SQL,
    "seed_vectors": SEED_VECTORS_SQL,
    "interest_profile": INTEREST_PROFILE_SQL,
    "reader_profiles": READER_PROFILES_SQL,
    "candidate_posts": CANDIDATE_POSTS_SQL,
    "score_posts": SCORE_POSTS_SQL,
    "top_posts": TOP_POSTS_SQL,
    "recommend_posts": RECOMMEND_POSTS_SQL,
    "dominant_topics": DOMINANT_TOPICS_SQL,
    "topic_popularity": TOPIC_POPULARITY_SQL,
    "topic_top_posts": TOPIC_TOP_POSTS_SQL,
    "post_neighbours": POST_NEIGHBOURS_SQL,
    "recommend_posts_all_readers": RECOMMEND_POSTS_ALL_READERS_SQL,
    "unscored_posts": UNSCORED_POSTS_SQL,
    "orphan_topic_vectors": ORPHAN_TOPIC_VECTORS_SQL,
    "validate_post_topics": VALIDATE_POST_TOPICS_SQL,
    "pagerank": PAGERANK_SQL,
    "pagerank_deltas": PAGERANK_DELTAS_SQL,
    "label_propagation": LABEL_PROPAGATION_SQL,
    "label_changes_per_round": LABEL_CHANGES_PER_ROUND_SQL,
    "similar_readers": SIMILAR_READERS_SQL,
    "post_reach": POST_REACH_SQL,
    "triangle_counts": TRIANGLE_COUNTS_SQL,
    "build_term_counts": BUILD_TERM_COUNTS_SQL,
    "influential_posts": INFLUENTIAL_POSTS_SQL,
    "community_topics": COMMUNITY_TOPICS_SQL,
}
