"""Reference SQL for the reporting and catalog queries.

Each constant states, in plain SQL over the tables registered under their
own names (``anon_persons``, ``person_records``, ``field_catalog``,
``fetch_runs``), what the corresponding DataFrame query returns.  The
dialect is DuckDB's; the test suite runs these with DuckDB over the same
Parquet files and compares the results with the Spark queries.
Parameters match ``masque.jobs``: ages as of 2026-07-01, provider
``gmail.example``, country ``Germany``.
"""

EMAIL_PROVIDER_STATS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_count DESC, email_provider ASC NULLS LAST) AS INTEGER) AS position,
       email_provider, user_count, percentage
FROM (SELECT email AS email_provider, COUNT(*) AS user_count,
             ROUND(COUNT(*) * 100.0::DOUBLE / (SELECT COUNT(*) FROM anon_persons), 2) AS percentage
      FROM anon_persons GROUP BY email)
"""

COUNTRY_STATS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_count DESC, country ASC NULLS LAST) AS INTEGER) AS position,
       country, user_count, percentage
FROM (SELECT country, COUNT(*) AS user_count,
             ROUND(COUNT(*) * 100.0::DOUBLE / (SELECT COUNT(*) FROM anon_persons), 2) AS percentage
      FROM anon_persons GROUP BY country)
"""

AGE_GROUP_STATS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age_group ASC NULLS LAST) AS INTEGER) AS position,
       age_group, user_count, percentage
FROM (SELECT birthday AS age_group, COUNT(*) AS user_count,
             ROUND(COUNT(*) * 100.0::DOUBLE / (SELECT COUNT(*) FROM anon_persons), 2) AS percentage
      FROM anon_persons GROUP BY birthday)
"""

EMAIL_BY_COUNTRY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country ASC NULLS LAST, user_count DESC,
                                        email_provider ASC NULLS LAST) AS INTEGER) AS position,
       country, email_provider, user_count,
       ROUND(user_count * 100.0::DOUBLE / NULLIF((SELECT COUNT(*) FROM anon_persons p2
                                                  WHERE p2.country = g.country), 0), 2) AS country_percentage
FROM (SELECT country, email AS email_provider, COUNT(*) AS user_count
      FROM anon_persons GROUP BY country, email) g
"""

GENDER_SHARE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_count DESC, gender ASC NULLS LAST) AS INTEGER) AS position,
       gender, user_count, percentage
FROM (SELECT gender, COUNT(*) AS user_count,
             ROUND(COUNT(*) * 100.0::DOUBLE / (SELECT COUNT(*) FROM anon_persons), 2) AS percentage
      FROM anon_persons GROUP BY gender)
"""

COUNTRY_AGE_SHARE_SQL = """
SELECT country, birthday AS age_group, COUNT(*) AS user_count,
       CASE WHEN country IS NOT NULL THEN
         ROUND(COUNT(*) * 100.0::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY country), 2) END AS country_percentage
FROM anon_persons GROUP BY country, birthday
"""

GERMANY_GMAIL_PERCENTAGE_SQL = """
SELECT COALESCE(CASE WHEN hits > 0 THEN ROUND(hits * 100.0::DOUBLE / users, 2) END, 0.0) AS percentage
FROM (SELECT COUNT(*) FILTER (WHERE email = 'gmail.example') AS hits, COUNT(*) AS users
      FROM anon_persons WHERE country = 'Germany')
"""

PROVIDER_SHARE_BY_COUNTRY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country_percentage DESC, country ASC) AS INTEGER) AS position,
       country, user_count, country_users, country_percentage
FROM (SELECT country, user_count, country_users,
             ROUND(user_count * 100.0::DOUBLE / country_users, 2) AS country_percentage
      FROM (SELECT country, COUNT(*) FILTER (WHERE email = 'gmail.example') AS user_count,
                   COUNT(*) AS country_users
            FROM anon_persons WHERE country IS NOT NULL GROUP BY country)
      WHERE user_count > 0)
"""

SENIORS_WITH_GMAIL_SQL = """
SELECT COUNT(*) AS senior_count FROM anon_persons
WHERE email = 'gmail.example'
  AND birthday IN ('[60-70]', '[70-80]', '[80-90]', '[90-100]', '[100-110]')
"""

SENIORS_WITH_GMAIL_OPEN_SQL = """
SELECT COUNT(*) AS senior_count FROM anon_persons
WHERE email = 'gmail.example'
  AND regexp_full_match(birthday, '\\[(-?[0-9]+)-(-?[0-9]+)\\]')
  AND TRY_CAST(regexp_extract(birthday, '^\\[(-?[0-9]+)-(-?[0-9]+)\\]$', 1) AS BIGINT) >= 60
  AND TRY_CAST(regexp_extract(birthday, '^\\[(-?[0-9]+)-(-?[0-9]+)\\]$', 2) AS BIGINT)
      = TRY_CAST(regexp_extract(birthday, '^\\[(-?[0-9]+)-(-?[0-9]+)\\]$', 1) AS BIGINT) + 10
"""

TOP_GMAIL_COUNTRIES_SQL = """
SELECT rank, country, user_count FROM (
  SELECT CAST(rank() OVER (ORDER BY user_count DESC) AS BIGINT) AS rank, country, user_count
  FROM (SELECT country, COUNT(*) AS user_count FROM anon_persons
        WHERE email = 'gmail.example' GROUP BY country))
WHERE rank <= 3
"""

DISTINCT_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country ASC NULLS LAST) AS INTEGER) AS position, country
FROM (SELECT DISTINCT country FROM anon_persons)
"""

ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM anon_persons"

COUNTS_CUBE_SQL = """
SELECT country, email AS email_provider, birthday AS age_group, COUNT(*) AS user_count
FROM anon_persons GROUP BY country, email, birthday
"""

FILTER_PERSONS_SQL = """
SELECT * FROM anon_persons
WHERE country = 'Germany' AND email IN ('gmail.example', 'hotmail.example')
"""

PII_LEAK_CHECK_SQL = """
SELECT column_name, violations FROM (
  SELECT
    COUNT(*) FILTER (WHERE firstname IS NOT NULL AND firstname <> '****') AS firstname,
    COUNT(*) FILTER (WHERE lastname IS NOT NULL AND lastname <> '****') AS lastname,
    COUNT(*) FILTER (WHERE phone IS NOT NULL AND phone <> '****') AS phone,
    COUNT(*) FILTER (WHERE street IS NOT NULL AND street <> '****') AS street,
    COUNT(*) FILTER (WHERE streetName IS NOT NULL AND streetName <> '****') AS streetName,
    COUNT(*) FILTER (WHERE buildingNumber IS NOT NULL AND buildingNumber <> '****') AS buildingNumber,
    COUNT(*) FILTER (WHERE zipcode IS NOT NULL AND zipcode <> '****') AS zipcode,
    COUNT(*) FILTER (WHERE image IS NOT NULL AND image <> '****') AS image,
    COUNT(*) FILTER (WHERE website IS NOT NULL AND website <> '****') AS website,
    COUNT(*) FILTER (WHERE contains(email, '@') AND email <> '****@****') AS email,
    COUNT(*) FILTER (WHERE NOT (birthday IS NULL OR birthday = '[unknown]' OR COALESCE(
        regexp_full_match(birthday, '\\[(-?[0-9]+)-(-?[0-9]+)\\]')
        AND TRY_CAST(regexp_extract(birthday, '^\\[(-?[0-9]+)-', 1) AS BIGINT) % 10 = 0
        AND TRY_CAST(regexp_extract(birthday, '^\\[(-?[0-9]+)-(-?[0-9]+)\\]$', 2) AS BIGINT)
            = TRY_CAST(regexp_extract(birthday, '^\\[(-?[0-9]+)-', 1) AS BIGINT) + 10, false))) AS birthday
  FROM anon_persons)
UNPIVOT (violations FOR column_name IN (firstname, lastname, phone, street, streetName, buildingNumber,
                                       zipcode, image, website, email, birthday))
"""

_STATS_CTE = """
WITH total AS (SELECT COUNT(*) AS n FROM anon_persons),
providers AS (
  SELECT email AS label, COUNT(*) AS user_count,
         ROUND(COUNT(*) * 100.0::DOUBLE / (SELECT n FROM total), 2) AS value,
         row_number() OVER (ORDER BY COUNT(*) DESC, email ASC NULLS LAST) AS position
  FROM anon_persons GROUP BY email),
countries AS (
  SELECT country AS label, COUNT(*) AS user_count,
         ROUND(COUNT(*) * 100.0::DOUBLE / (SELECT n FROM total), 2) AS value,
         row_number() OVER (ORDER BY COUNT(*) DESC, country ASC NULLS LAST) AS position
  FROM anon_persons GROUP BY country),
bands AS (
  SELECT birthday AS label, COUNT(*) AS user_count,
         ROUND(COUNT(*) * 100.0::DOUBLE / (SELECT n FROM total), 2) AS value,
         row_number() OVER (ORDER BY birthday ASC NULLS LAST) AS position
  FROM anon_persons GROUP BY birthday),
top_countries AS (
  SELECT country AS label, user_count, rank,
         row_number() OVER (ORDER BY rank, country ASC NULLS LAST) AS position
  FROM (SELECT country, COUNT(*) AS user_count, rank() OVER (ORDER BY COUNT(*) DESC) AS rank
        FROM anon_persons WHERE email = 'gmail.example' GROUP BY country)
  WHERE rank <= 3)
"""

FULL_REPORT_SQL = _STATS_CTE + """
SELECT 'germany_gmail_percentage' AS section, 1 AS position, NULL::VARCHAR AS label, NULL::BIGINT AS rank,
       NULL::BIGINT AS user_count, (""" + GERMANY_GMAIL_PERCENTAGE_SQL + """) AS value
UNION ALL
SELECT 'top_gmail_countries', CAST(position AS INTEGER), label, CAST(rank AS BIGINT), user_count, NULL
FROM top_countries
UNION ALL
SELECT 'seniors_with_gmail', 1, NULL, NULL, (""" + SENIORS_WITH_GMAIL_SQL + """), NULL
UNION ALL
SELECT 'email_provider_stats', CAST(position AS INTEGER), label, NULL, user_count, value FROM providers
WHERE position <= 5
UNION ALL
SELECT 'country_stats', CAST(position AS INTEGER), label, NULL, user_count, value FROM countries
WHERE position <= 5
UNION ALL
SELECT 'age_group_stats', CAST(position AS INTEGER), label, NULL, user_count, value FROM bands
WHERE position <= 10
"""

VIEW_TOP_N_SQL = "SELECT * FROM (" + EMAIL_PROVIDER_STATS_SQL + ") WHERE position <= 5"

VIEW_SIZES_SQL = """
SELECT 'email_provider_stats' AS view_name, COUNT(*) AS row_count FROM (SELECT DISTINCT email FROM anon_persons)
UNION ALL SELECT 'country_stats', COUNT(*) FROM (SELECT DISTINCT country FROM anon_persons)
UNION ALL SELECT 'email_by_country', COUNT(*) FROM (SELECT DISTINCT country, email FROM anon_persons)
UNION ALL SELECT 'age_group_stats', COUNT(*) FROM (SELECT DISTINCT birthday FROM anon_persons)
"""

NON_MASKED_PROJECTION_SQL = """
SELECT gender, country, city, country_code, email, birthday, latitude, longitude FROM anon_persons
"""

SENSITIVITY_LISTS_SQL = """
SELECT table_name, list_name,
       CAST(row_number() OVER (PARTITION BY table_name, list_name ORDER BY position, field_name) AS INTEGER)
         AS ordinal, field_name
FROM (SELECT table_name, 'all' AS list_name, position, field_name FROM field_catalog
      UNION ALL
      SELECT table_name, CASE WHEN COALESCE(is_masked, false) THEN 'masked' ELSE 'non_masked' END,
             position, field_name FROM field_catalog)
"""

RETAIN_COLUMNS_SQL = """
SELECT gender, address.country AS country, address.city AS city, address.country_code AS country_code
FROM person_records
"""

EMAIL_DOMAIN_SQL = """
SELECT email,
       CASE WHEN length(email) - length(replace(email, '@', '')) = 1 THEN split_part(email, '@', 2)
            ELSE '****@****' END AS email_domain
FROM (SELECT DISTINCT email FROM person_records)
"""

_BIRTH_DATE = ("CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
               "AND substr(birthday, 1, 4) <> '0000' THEN try_strptime(birthday, '%Y-%m-%d') END")

_AGE = ("(2026 - year({d}) - CASE WHEN 7 * 100 + 1 < month({d}) * 100 + day({d}) THEN 1 ELSE 0 END)")

AGE_YEARS_SQL = f"""
SELECT birthday, CAST({_AGE.format(d='d')} AS INTEGER) AS age
FROM (SELECT birthday, {_BIRTH_DATE} AS d FROM (SELECT DISTINCT birthday FROM person_records))
"""

AGE_BAND_SQL = f"""
SELECT birthday,
       COALESCE('[' || CAST(floor(age / 10.0) * 10 AS BIGINT) || '-' || CAST(floor(age / 10.0) * 10 + 10 AS BIGINT)
                || ']', '[unknown]') AS age_group
FROM (SELECT birthday, {_AGE.format(d='d')} AS age
      FROM (SELECT birthday, {_BIRTH_DATE} AS d FROM (SELECT DISTINCT birthday FROM person_records)))
"""

SOURCE_FILTER_SQL = f"""
SELECT source_file, row_in_file, landed_at, gender, birthday FROM person_records
WHERE gender = 'female' AND ({_BIRTH_DATE}) >= DATE '1950-01-01'
"""

LANDING_LEDGER_SQL = """
SELECT source_file, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at,
       COUNT(DISTINCT row_in_file) AS rows, COUNT(*) AS received_rows
FROM person_records GROUP BY source_file
"""

REQUEST_PLAN_SQL = """
SELECT run_id, CAST(b AS INTEGER) AS batch_no,
       CAST(LEAST(size, total_persons - b * size) AS INTEGER) AS quantity,
       NULLIF(gender, '') AS gender, birthday_start
FROM (SELECT run_id, gender, birthday_start, total_persons, LEAST(1000, total_persons) AS size
      FROM fetch_runs WHERE total_persons > 0) r,
     range(CAST(ceil(total_persons / size) AS BIGINT)) t(b)
"""

TYPED_ISSUE_COUNTS_SQL = f"""
WITH one AS (SELECT DISTINCT ON (source_file, row_in_file) * FROM person_records),
flags AS (
  SELECT address IS NULL AS no_address,
         address IS NOT NULL AND NOT COALESCE(length(email) - length(replace(email, '@', '')) = 1, false)
           AS bad_email,
         address IS NOT NULL AND ({_BIRTH_DATE}) IS NULL AS bad_birthday,
         address IS NOT NULL AND (address.latitude IS NULL OR isnan(address.latitude)) AS null_lat,
         address IS NOT NULL AND (address.longitude IS NULL OR isnan(address.longitude)) AS null_lon
  FROM one)
SELECT 'address' AS field, 'null' AS issue, COUNT(*) FILTER (WHERE no_address) AS n FROM flags
UNION ALL SELECT 'email', 'invalid', COUNT(*) FILTER (WHERE bad_email) FROM flags
UNION ALL SELECT 'birthday', 'invalid', COUNT(*) FILTER (WHERE bad_birthday) FROM flags
UNION ALL SELECT 'latitude', 'null', COUNT(*) FILTER (WHERE null_lat) FROM flags
UNION ALL SELECT 'longitude', 'null', COUNT(*) FILTER (WHERE null_lon) FROM flags
"""

PARQUET_EXPORT_SQL = "SELECT * FROM anon_persons"

REIDENTIFICATION_RISK_SQL = """
SELECT CAST(CASE group_size WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3-4' THEN 3 WHEN '5-9' THEN 4 ELSE 5 END AS INTEGER)
         AS position, group_size, COUNT(*) AS groups, SUM(k) AS persons
FROM (SELECT k, CASE WHEN k = 1 THEN '1' WHEN k = 2 THEN '2' WHEN k <= 4 THEN '3-4' WHEN k <= 9 THEN '5-9'
                     ELSE '10+' END AS group_size
      FROM (SELECT COUNT(*) AS k FROM anon_persons GROUP BY gender, country, city, birthday))
GROUP BY group_size
"""

PROVIDER_AGE_MATRIX_SQL = """
SELECT email AS email_provider, birthday AS age_group, COUNT(*) AS user_count,
       CASE WHEN email IS NOT NULL THEN
         ROUND(COUNT(*) * 100.0::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY email), 2) END AS provider_percentage
FROM anon_persons GROUP BY email, birthday
"""
