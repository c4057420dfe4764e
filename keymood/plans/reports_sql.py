"""DuckDB SQL equivalents of the keyword reports."""

from keymood.plans.common_sql import (
    COMMENT_KEYWORDS,
    COUNTS,
    CURRENT_COMMENTS,
    MENTIONS,
    PERCENT_POSITIVE,
    canonicalize,
    percent,
    period_start,
    utc_day,
)

HOURLY_TREND = f"""
WITH hourly AS (
    SELECT keyword, {period_start("created_utc", 3600)} AS hour_start, {COUNTS} FROM {MENTIONS} GROUP BY ALL
)
SELECT *, {percent("positive_24h", "total_24h")} AS percent_24h FROM (
    SELECT *, {PERCENT_POSITIVE},
           (sum(positive) OVER last_day)::BIGINT AS positive_24h, (sum(total) OVER last_day)::BIGINT AS total_24h
    FROM hourly WINDOW last_day AS (PARTITION BY keyword ORDER BY hour_start RANGE 23 * 3600 PRECEDING)
)
"""

_DAY_OVER_DAY = f"""
WITH daily AS (SELECT keyword, {utc_day("created_utc")} AS day, {COUNTS} FROM {COMMENT_KEYWORDS} GROUP BY ALL),
day_on_day AS (
    SELECT today.*, coalesce(earlier.positive, 0) AS previous_positive, coalesce(earlier.total, 0) AS previous_total
    FROM daily today LEFT JOIN daily earlier ON earlier.keyword = today.keyword AND earlier.day = today.day - 1
)"""

TRENDING_KEYWORDS = f"""{_DAY_OVER_DAY}
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY growth DESC, total DESC, keyword))::INT AS place,
       keyword, positive, total, previous_total, growth
FROM (SELECT *, (total + 1) / (previous_total + 1) AS growth FROM day_on_day)
WHERE growth > 1 AND day > (SELECT min(day) FROM daily)
QUALIFY place <= 20
"""

SENTIMENT_SHIFTS = f"""{_DAY_OVER_DAY}
SELECT * EXCLUDE (pooled),
       if(positive * previous_total = previous_positive * total, 0,
          (positive / total - previous_positive / previous_total)
              / sqrt(pooled * (1 - pooled) * (1 / total + 1 / previous_total))) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'up' WHEN z_score < -1.96 THEN 'down' ELSE 'none' END AS shift
FROM (SELECT *, (positive + previous_positive) / (total + previous_total) AS pooled FROM day_on_day)
WHERE total >= 5 AND previous_total >= 5
"""

BEST_AND_WORST_KEYWORDS = f"""
WITH sides AS (
    SELECT if(is_positive, 'best', 'worst') AS side, keyword, count(*) AS votes,
           (sum(count(*)) OVER (PARTITION BY keyword))::BIGINT AS total
    FROM {COMMENT_KEYWORDS} GROUP BY side, keyword
), bounded AS (
    SELECT side, keyword, votes, total,
           (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS lower_bound
    FROM (SELECT *, votes / total AS p, total::DOUBLE AS n, 1.96::DOUBLE AS z FROM sides)
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY lower_bound DESC, keyword))::INT AS place, * EXCLUDE (side)
FROM bounded QUALIFY place <= 50
"""

WEIGHTED_SENTIMENT = f"""
WITH voiced AS (SELECT *, greatest(coalesce(score, 1), 1) AS weight FROM {COMMENT_KEYWORDS}),
by_author AS (
    SELECT keyword, count(*) AS authors, avg(own_share) AS author_share
    FROM (
        SELECT keyword, author, avg(is_positive::INT) AS own_share FROM voiced WHERE author <> '[deleted]' GROUP BY ALL
    )
    GROUP BY keyword
)
SELECT keyword, count(*) AS total, avg(is_positive::INT) AS plain_share,
       sum(weight * is_positive::INT) / sum(weight) AS vote_share,
       coalesce(min(authors), 0) AS authors, min(author_share) AS author_share,
       count(*) FILTER (controversiality) AS controversial
FROM voiced LEFT JOIN by_author USING (keyword) GROUP BY keyword
"""

EXAMPLE_COMMENTS = f"""
SELECT keyword, if(is_positive, 'positive', 'negative') AS side,
       (row_number() OVER (
           PARTITION BY keyword, is_positive ORDER BY if(is_positive, -sentiment, sentiment), score DESC NULLS LAST, id
       ))::INT AS place,
       id, sentiment, score
FROM {COMMENT_KEYWORDS} WHERE sentiment <> 0.5 QUALIFY place <= 3
"""

LEXICON_GAPS = f"""
SELECT word, count(*) AS comment_count,
       count(*) FILTER (sentiment > 0.5) AS above, count(*) FILTER (sentiment < 0.5) AS below,
       (above - below) / comment_count AS lean, avg(sentiment) AS mean_sentiment
FROM (SELECT DISTINCT id, sentiment, unnest(regexp_extract_all(cleaned, '[^ !?/#]+')) AS word FROM {CURRENT_COMMENTS})
WHERE sentiment BETWEEN 0 AND 1 AND word NOT IN (
    SELECT word FROM word_lexicon WHERE polarity_milli IS NOT NULL OR intensity_pct IS NOT NULL OR is_stopword
)
GROUP BY word HAVING comment_count >= 5 AND abs(lean) >= 0.5
"""

COMMUNITY_TOP_KEYWORDS = f"""
WITH cells AS (SELECT subreddit, keyword, {COUNTS} FROM {MENTIONS} GROUP BY ALL),
overall AS (SELECT keyword, {percent("sum(positive)", "sum(total)")} AS overall_percent FROM cells GROUP BY keyword)
SELECT subreddit, (row_number() OVER (PARTITION BY subreddit ORDER BY total DESC, keyword))::INT AS place,
       keyword, positive, total, {PERCENT_POSITIVE}, overall_percent
FROM cells JOIN overall USING (keyword) WHERE subreddit IS NOT NULL QUALIFY place <= 10
"""

COMMUNITY_ROLLUP = f"""
SELECT CASE grouping(subreddit, day) WHEN 0 THEN 'day' WHEN 1 THEN 'subreddit' ELSE 'all' END AS level,
       subreddit, day, count(*) AS comment_count, count(DISTINCT nullif(author, '[deleted]')) AS authors,
       count(*) FILTER (mood > 0.5) AS above, count(*) FILTER (mood = 0.5) AS neutral,
       count(*) FILTER (mood < 0.5) AS below, avg(mood) AS mean_sentiment
FROM (
    SELECT *, {utc_day("created_utc")} AS day, if(sentiment BETWEEN 0 AND 1, sentiment, NULL) AS mood
    FROM {CURRENT_COMMENTS}
)
GROUP BY ROLLUP (subreddit, day)
"""

COMMUNITY_PREFERENCES = f"""
WITH terms AS (SELECT DISTINCT comparison_id, nullif({canonicalize("keyword")}, '') AS form FROM lookup_requests),
pairs AS (
    SELECT a.form AS keyword_a, b.form AS keyword_b, count(*) AS comparisons
    FROM terms a JOIN terms b ON a.comparison_id = b.comparison_id AND a.form < b.form GROUP BY ALL
),
cells AS (SELECT {canonicalize("keyword")} AS form, subreddit, {COUNTS} FROM {MENTIONS} GROUP BY ALL HAVING total >= 5)
SELECT pairs.*, count(b.form) AS shared,
       count(*) FILTER (a.positive * b.total > b.positive * a.total) AS a_wins,
       count(*) FILTER (a.positive * b.total < b.positive * a.total) AS b_wins,
       count(*) FILTER (a.positive * b.total = b.positive * a.total) AS draws
FROM pairs
LEFT JOIN cells a ON a.form = keyword_a
LEFT JOIN cells b ON b.form = keyword_b AND b.subreddit = a.subreddit
GROUP BY ALL
"""

_COOCCURRENCES = f"""
holdings AS MATERIALIZED (
    SELECT id, keyword, is_positive, count(*) OVER (PARTITION BY keyword) AS uses FROM {COMMENT_KEYWORDS}
), meetings AS MATERIALIZED (
    SELECT a.keyword, b.keyword AS partner, count(*) AS together, count(*) FILTER (a.is_positive) AS positive,
           min(a.uses + b.uses) - count(*) AS either
    FROM holdings a JOIN holdings b ON a.id = b.id AND a.keyword <> b.keyword
    GROUP BY ALL HAVING together >= 2
)"""

RELATED_KEYWORDS = f"""
WITH {_COOCCURRENCES}
SELECT keyword,
       (row_number() OVER (PARTITION BY keyword ORDER BY together / either DESC, together DESC, partner))::INT AS place,
       partner, together, positive, together / either AS overlap
FROM meetings QUALIFY place <= 10
"""

KEYWORD_TOPICS = f"""
WITH RECURSIVE {_COOCCURRENCES},
reach(keyword, origin) AS (
    SELECT keyword, keyword FROM holdings
    UNION
    SELECT partner, origin FROM reach JOIN meetings USING (keyword) WHERE 10 * together >= either AND origin < partner
),
assigned AS (SELECT keyword, min(origin) AS topic FROM reach GROUP BY keyword)
SELECT * FROM assigned JOIN (
    SELECT topic, count(DISTINCT keyword) AS topic_size, count(DISTINCT id) AS topic_comments,
           count(DISTINCT id) FILTER (is_positive) AS topic_positive
    FROM assigned JOIN holdings USING (keyword) GROUP BY topic
) USING (topic)
"""
