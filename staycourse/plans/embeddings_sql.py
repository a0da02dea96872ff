"""DuckDB reference queries for the embedding jobs."""

from staycourse.plans.courses_sql import (
    COURSE_KEY_SQL,
    COURSE_ID,
    UNPIVOTED_COURSE_STATISTICS,
)

CATALOGUE = f"""
SELECT {COURSE_KEY_SQL}, {COURSE_ID} AS course_id, count(*) AS num_students,
       printf('Course %s offered in semester %s. Enrolled %d students. Duration %d days.',
              {COURSE_KEY_SQL}, count(*), module_presentation_length) AS description
FROM courses JOIN student_info USING ({COURSE_KEY_SQL}) GROUP BY {COURSE_KEY_SQL}, module_presentation_length
"""

_DESCRIPTION_WORDS = f"""
SELECT {COURSE_KEY_SQL}, lower(unnest(regexp_extract_all(description, '[A-Za-z]+|[0-9]+'))) AS word
FROM ({CATALOGUE})
"""

TEXT_VECTORS = f"""
WITH tokens AS (
    SELECT {COURSE_KEY_SQL},
           unnest(if(word IN (SELECT token FROM token_vectors), [word], split(word, ''))) AS token
    FROM ({_DESCRIPTION_WORDS})),
sums AS (
    SELECT {COURSE_KEY_SQL}, place, coalesce(sum(vector[place]::double), 0) AS x
    FROM tokens LEFT JOIN token_vectors USING (token), range(1, 385) AS places(place) GROUP BY ALL),
vectors AS (
    SELECT {COURSE_KEY_SQL}, list(x ORDER BY place) AS total, sqrt(sum(x * x)) AS size
    FROM sums GROUP BY ALL)
SELECT {COURSE_KEY_SQL}, description, [if(size = 0, 0, x / size) FOR x IN total] AS text_vector
FROM ({CATALOGUE}) JOIN vectors USING ({COURSE_KEY_SQL})
"""

TFIDF_VECTORS = f"""
WITH counts AS (
    SELECT {COURSE_KEY_SQL}, word AS term, count(*) AS term_count,
           count(*) OVER (PARTITION BY word) AS num_courses
    FROM ({_DESCRIPTION_WORDS}) GROUP BY {COURSE_KEY_SQL}, word),
weighted AS (
    SELECT *, term_count * ln((SELECT count(*) + 1 FROM ({CATALOGUE})) / (num_courses + 1)) AS raw
    FROM counts)
SELECT * EXCLUDE (raw),
       coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY {COURSE_KEY_SQL})), 0), 0) AS weight
FROM weighted
"""

ONEHOT_VECTORS = f"""
SELECT {COURSE_KEY_SQL},
       count(DISTINCT code_module) OVER () + count(DISTINCT code_presentation) OVER ()
           AS vector_size,
       dense_rank() OVER (ORDER BY code_module) - 1 AS module_index,
       count(DISTINCT code_module) OVER () + dense_rank() OVER (ORDER BY code_presentation) - 1
           AS presentation_index
FROM ({CATALOGUE})
"""

COURSE_EMBEDDINGS = f"""
WITH scaled AS (
    SELECT {COURSE_KEY_SQL}, slot,
           coalesce((raw_value - min(raw_value) OVER w)
                    / nullif(max(raw_value) OVER w - min(raw_value) OVER w, 0), 0) AS x
    FROM ({UNPIVOTED_COURSE_STATISTICS}) WINDOW w AS (PARTITION BY slot))
SELECT {COURSE_KEY_SQL}, description, text_vector || numbers AS embedding
FROM ({TEXT_VECTORS})
JOIN (SELECT {COURSE_KEY_SQL}, list(x ORDER BY slot) AS numbers FROM scaled GROUP BY ALL) USING ({COURSE_KEY_SQL})
"""

EMBEDDING_STATISTICS = f"""
SELECT block, count(x) // num_dims AS num_vectors, num_dims, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value
FROM (VALUES ('all', 0, 394), ('text', 0, 384), ('numeric', 384, 10))
    AS blocks(block, skipped, num_dims)
LEFT JOIN (SELECT unnest(embedding) AS x, generate_subscripts(embedding, 1) AS place
           FROM ({COURSE_EMBEDDINGS})) ON place > skipped AND place <= skipped + num_dims
GROUP BY block, num_dims
"""
