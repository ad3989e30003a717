"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from __future__ import annotations

WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]"

TOKENS = r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+')"

REVIEW_CLASS = """CASE
    regexp_matches(lower(text), 'good|great|amazing|excellent|delicious|wonderful|awesome')::INT
    - regexp_matches(lower(text), 'bad|poor|slow|terrible|awful')::INT
    WHEN 1 THEN 'good' WHEN -1 THEN 'bad' ELSE 'neutral' END"""

MEAN_SENTIMENT = "sum(points)::DOUBLE / (10000 * count(*))"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def sentiment_band(score: str) -> str:
    return f"CASE WHEN {score} < 0.4 THEN 'Negative' WHEN {score} < 0.6 THEN 'Neutral' ELSE 'Positive' END"


def parse_number(text: str) -> str:
    cast_expr = f"TRY_CAST({strip_whitespace(text)} AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({strip_whitespace(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite({cast_expr}) THEN {cast_expr} END"""


def is_keyword(token: str) -> str:
    return (
        f"(NOT contains({token}, '_') AND {token} NOT IN (SELECT word FROM stop_words))"
    )


def classed(source: str) -> str:
    """Build a subquery that adds ``review_class`` to ``source``."""
    return f"(SELECT *, {REVIEW_CLASS} AS review_class FROM {source})"


def with_time_columns(source: str) -> str:
    """Build a subquery that adds ``review_time``, ``year`` and ``window_start`` to ``source``."""
    return rf"""(
        SELECT * EXCLUDE (part), year(review_time)::INT AS year,
            time_bucket(INTERVAL 5 MINUTE, review_time) AS window_start
        FROM (
            SELECT *, TRY_CAST(part.wall AS TIMESTAMP) - to_minutes(coalesce(
                60 * TRY_CAST(part.sign || part.hh AS INT) + TRY_CAST(part.sign || part.mm AS INT), 0)) AS review_time
            FROM (
                SELECT *, regexp_extract({strip_whitespace("date")},
                    '^(\d{{4}}-\d\d-\d\d(?:$|[ T]\d\d:\d\d:\d\d(?:\.\d+)?))(?:Z|([+-])(\d\d):(\d\d))?$',
                    ['wall', 'sign', 'hh', 'mm']) AS part
                FROM {source})))"""


def explode_tokens(source: str, distinct: bool = False) -> str:
    """Build a subquery that explodes ``source`` into one row per token, aliased as ``keyword``."""
    return f"(SELECT *, unnest({f'list_distinct({TOKENS})' if distinct else TOKENS}) AS keyword FROM {source})"


def explode_keywords(source: str, distinct: bool = False) -> str:
    return f"(SELECT * FROM {explode_tokens(source, distinct)} WHERE {is_keyword('keyword')})"


def with_sentiment_points(source: str) -> str:
    """Build a subquery that adds ``points``, the text's sentiment score scaled by 10,000, to ``source``."""
    return rf"""(
        WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS text_no FROM {source}),
        words AS (
            SELECT text_no, has_lower, unnest(words) AS written, generate_subscripts(words, 1) AS place
            FROM (
                SELECT text_no, regexp_matches(text, '\p{{Ll}}') AS has_lower, list_filter(list_transform(
                    regexp_split_to_array(text, '{WHITESPACE_PATTERN}+'),
                    lambda w: regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')), lambda w: w <> '') AS words
                FROM texts)),
        in_context AS (
            SELECT text_no, place, valence::DECIMAL(12, 6) AS valence,
                CASE lag(effect) OVER so_far WHEN 'booster' THEN 1 WHEN 'damper' THEN -1 ELSE 0 END AS degree,
                has_lower AND regexp_matches(written, '\p{{Lu}}') AND NOT regexp_matches(written, '\p{{Ll}}') AS loud,
                bool_or(effect = 'negator') OVER (so_far ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negated,
                min(place) FILTER (lower(written) = 'but') OVER (PARTITION BY text_no) AS turn
            FROM words
            LEFT JOIN lexicon ON token = lower(written)
            LEFT JOIN modifier_words ON word = lower(written)
            WINDOW so_far AS (PARTITION BY text_no ORDER BY place)),
        sums AS (
            SELECT text_no, sum(
                (valence + sign(valence) * (0.293 * degree + 0.733 * loud::INT))::DECIMAL(12, 6)
                * CASE WHEN negated THEN -0.74 ELSE 1.00 END
                * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1.0 END) AS opinion
            FROM in_context GROUP BY text_no)
        SELECT * EXCLUDE (text_no, opinion, s), coalesce(round(10000 * s / sqrt(s * s + 15)), 0)::BIGINT AS points
        FROM (
            SELECT *,
                (opinion + sign(opinion) * 0.292 * least(4, length(text) - length(replace(text, '!', ''))))::DOUBLE AS s
            FROM texts LEFT JOIN sums USING (text_no)))"""


def with_parsed_review(source: str, json_expr: str) -> str:
    """Build a subquery that adds the parsed review fields and a ``malformed`` flag to ``source``.

    Trailing commas after the JSON object are tolerated, but other trailing content is not.
    """
    string_columns = ", ".join(
        f"doc ->> '{name}' AS {name}"
        for name in ("review_id", "user_id", "business_id", "text", "date")
    )
    vote_columns = ", ".join(
        f"CASE WHEN json_type(doc -> '{name}') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '{name}' AS INT) END AS {name}"
        for name in ("useful", "funny", "cool")
    )
    return f"""(
        SELECT * EXCLUDE (body, doc), doc IS NULL AS malformed, {string_columns}, {vote_columns},
            CASE WHEN json_type(doc -> 'stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'stars')::DOUBLE END AS stars
        FROM (
            SELECT *, CASE WHEN body LIKE '{{%' AND json_valid(body) THEN body::JSON END AS doc
            FROM (SELECT *, rtrim({strip_whitespace(json_expr)}, ',') AS body FROM {source})))"""


def histogram(source: str) -> str:
    """Build a subquery for a 20-bin histogram of the ``value`` column of ``source``, ignoring nulls."""
    return f"""(
        WITH series AS (SELECT value FROM {source} WHERE value IS NOT NULL),
        bins AS (
            SELECT bin, bin * ((hi - lo) / 20) + lo AS lower_edge,
                CASE WHEN bin = 19 THEN hi ELSE (bin + 1) * ((hi - lo) / 20) + lo END AS upper_edge
            FROM (
                SELECT unnest(range(20))::INT AS bin, lo - 0.5 * (lo = hi)::INT AS lo, hi + 0.5 * (lo = hi)::INT AS hi
                FROM (SELECT min(value) AS lo, max(value) AS hi FROM series HAVING count(*) > 0)))
        SELECT bin, lower_edge, upper_edge, count(value) AS frequency
        FROM bins LEFT JOIN series ON value >= lower_edge AND (value < upper_edge OR bin = 19)
        GROUP BY ALL)"""


def percent(total: str) -> str:
    return f"((2000 * frequency + {total}) // (2 * {total}))::DOUBLE / 10"


REVIEW_COLUMNS = (
    "review_id, user_id, business_id, stars, useful, funny, cool, text, date"
)
REVIEWS_WITH_BUSINESS_ID = "(SELECT * FROM reviews WHERE business_id <> '')"
PARSED_DUMP = with_parsed_review(
    f"(SELECT * FROM review_lines WHERE {strip_whitespace('value')} <> '')", "value"
)
PARSED_STREAM = with_parsed_review("review_stream", "TRY(decode(data))")
LATEST_STORE_ITEMS = """(
    SELECT analysis_type, key, value, put_no FROM store_puts
    QUALIFY row_number() OVER (PARTITION BY analysis_type, key ORDER BY put_no DESC) = 1)"""
