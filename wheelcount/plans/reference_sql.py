"""Reference SQL of the published tables, for checking the Spark jobs against a second engine.

Each constant is one complete query over the three landed tables registered
as views named ``counter_sites``, ``feed_exports`` and ``feed_records``. The
queries are written for DuckDB and state each table's meaning directly, with
no shared code with the Spark operators: parsing uses DuckDB's JSON functions,
the donor search ranks every candidate day, and the cascading repair repairs
one calendar year at a time, each year reading the previous year's result.
"""

from __future__ import annotations

# Calendar years the year-by-year repair steps through (the feeds run 2012-2026).
REPAIR_YEARS = list(range(2008, 2031))

_CURRENT_RECORDS = r"""
current_exports AS (
    SELECT dataset_code, arg_max(export_id, (requested_at, export_id)) AS export_id
    FROM feed_exports
    WHERE status = 'complete' AND dataset_code IN (SELECT dataset_code FROM counter_sites)
    GROUP BY dataset_code
),
site_records AS (
    SELECT s.site_id, r.export_id, r.line_no, r.record, s.total_column, s.a_column, s.b_column
    FROM feed_records r
    JOIN current_exports c ON c.export_id = r.export_id
    JOIN counter_sites s ON s.dataset_code = c.dataset_code
),
json_records AS (
    SELECT *,
           CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN record::JSON END AS j
    FROM site_records
),
texts AS (
    SELECT *,
           json_extract_string(j, '$.date') AS date_text,
           CASE WHEN total_column IS NOT NULL THEN json_extract_string(j, '$."' || total_column || '"') END AS total_text,
           CASE WHEN a_column IS NOT NULL THEN json_extract_string(j, '$."' || a_column || '"') END AS dir_a_text,
           CASE WHEN b_column IS NOT NULL THEN json_extract_string(j, '$."' || b_column || '"') END AS dir_b_text
    FROM json_records
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                     AND substr(date_text, 18, 2) < '60'
                THEN CAST(try_strptime(replace(substr(date_text, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
                     + to_microseconds(CAST(rpad(coalesce(nullif(substr(date_text, 21), ''), '0'), 6, '0') AS BIGINT))
           END AS ts,
           CASE WHEN regexp_full_match(total_text, ' *-?[0-9]+ *') THEN TRY_CAST(trim(total_text) AS BIGINT) END AS total_n,
           CASE WHEN regexp_full_match(dir_a_text, ' *-?[0-9]+ *') THEN TRY_CAST(trim(dir_a_text) AS BIGINT) END AS dir_a_n,
           CASE WHEN regexp_full_match(dir_b_text, ' *-?[0-9]+ *') THEN TRY_CAST(trim(dir_b_text) AS BIGINT) END AS dir_b_n
    FROM texts
),
classified AS (
    SELECT *,
           CASE WHEN j IS NULL THEN 'not_json'
                WHEN date_text IS NULL THEN 'no_date'
                WHEN ts IS NULL THEN 'bad_date'
                WHEN total_text IS NOT NULL AND total_n IS NULL THEN 'bad_total'
                WHEN dir_a_text IS NOT NULL AND dir_a_n IS NULL THEN 'bad_dir_a'
                WHEN dir_b_text IS NOT NULL AND dir_b_n IS NULL THEN 'bad_dir_b'
           END AS reason
    FROM parsed
),
clean AS (
    SELECT site_id, export_id, line_no, ts,
           coalesce(total_n, 0) AS total, coalesce(dir_a_n, 0) AS dir_a, coalesce(dir_b_n, 0) AS dir_b
    FROM classified WHERE reason IS NULL
),
hourly AS (
    SELECT DISTINCT site_id, ts, total, dir_a, dir_b FROM clean
),
daily AS (
    SELECT site_id, CAST(ts AS DATE) AS date,
           CAST(sum(total) AS BIGINT) AS total, CAST(sum(dir_a) AS BIGINT) AS dir_a, CAST(sum(dir_b) AS BIGINT) AS dir_b
    FROM hourly GROUP BY 1, 2
),
daily_cal AS (
    SELECT *, CAST(year(date) AS INT) AS year, CAST(isodow(date) - 1 AS INT) AS weekday,
           CAST(dayofyear(date) AS INT) AS dayofyear
    FROM daily
)"""


def _repair_ctes() -> str:
    """CTEs ``targets``, ``donor_pairs`` and ``repaired``: the year-by-year cascading repair."""
    steps = [
        """
targets AS (
    SELECT d.* FROM daily_cal d JOIN counter_sites s ON s.site_id = d.site_id
    WHERE d.total = 0 AND s.repair
),
donor_pairs AS (
    SELECT t.site_id, t.date AS target_date, t.year AS target_year, c.date AS donor_date
    FROM targets t JOIN daily_cal c
      ON c.site_id = t.site_id AND c.weekday = t.weekday AND c.year < t.year
    QUALIFY rank() OVER (PARTITION BY t.site_id, t.date, c.year
                         ORDER BY abs(c.dayofyear - t.dayofyear)) = 1
),
rep_start AS (SELECT site_id, date, total FROM daily_cal)"""
    ]
    previous = "rep_start"
    for year in REPAIR_YEARS:
        steps.append(
            f"""
rep_{year} AS (
    SELECT p.site_id, p.date, coalesce(m.value, p.total) AS total
    FROM {previous} p LEFT JOIN (
        SELECT dp.site_id, dp.target_date,
               CAST(trunc(quantile_cont(v.total, 0.5)) AS BIGINT) AS value
        FROM donor_pairs dp JOIN {previous} v ON v.site_id = dp.site_id AND v.date = dp.donor_date
        WHERE dp.target_year = {year}
        GROUP BY 1, 2
    ) m ON m.site_id = p.site_id AND m.target_date = p.date
)"""
        )
        previous = f"rep_{year}"
    steps.append(
        f"""
repaired AS (
    SELECT d.site_id, d.date, r.total, d.total AS observed_total, d.dir_a, d.dir_b,
           CASE WHEN t.date IS NULL THEN 'observed'
                WHEN EXISTS (SELECT 1 FROM donor_pairs dp WHERE dp.site_id = d.site_id AND dp.target_date = d.date)
                THEN 'repaired' ELSE 'no_donor' END AS repair_status
    FROM daily_cal d
    JOIN {previous} r ON r.site_id = d.site_id AND r.date = d.date
    LEFT JOIN targets t ON t.site_id = d.site_id AND t.date = d.date
),
repaired_cal AS (
    SELECT *, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
           CAST(day(date) AS INT) AS day, CAST(isodow(date) - 1 AS INT) AS weekday,
           CAST(dayofyear(date) AS INT) AS dayofyear, dayname(date) AS day_name
    FROM repaired
)"""
    )
    return ",".join(steps)


_CHAIN = "WITH " + _CURRENT_RECORDS + "," + _repair_ctes()

CLEAN_RECORDS = _CHAIN + """
SELECT site_id, export_id, line_no, CAST(ts AS TIMESTAMP) AS ts, total, dir_a, dir_b FROM clean"""

QUARANTINED_RECORDS = _CHAIN + """
SELECT site_id, export_id, line_no, record, reason FROM classified WHERE reason IS NOT NULL"""

PARSED_RECORD_TEXTS = _CHAIN + """
SELECT site_id, export_id, line_no, date_text, total_text, dir_a_text, dir_b_text FROM texts"""

HOURLY_READINGS = _CHAIN + """
SELECT site_id, ts, total, dir_a, dir_b,
       CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, CAST(day(ts) AS INT) AS day,
       CAST(hour(ts) AS INT) AS hour, CAST(isodow(ts) - 1 AS INT) AS weekday,
       CAST(dayofyear(ts) AS INT) AS dayofyear,
       CAST(dayofyear(ts) + hour(ts) / 24.0 AS DOUBLE) AS dayofyear_float, dayname(ts) AS day_name
FROM hourly"""

DAILY_TOTALS = _CHAIN + """
SELECT site_id, date, total, dir_a, dir_b, year, CAST(month(date) AS INT) AS month,
       CAST(day(date) AS INT) AS day, weekday, dayofyear, dayname(date) AS day_name
FROM daily_cal"""

REPAIRED_DAILY = _CHAIN + """
SELECT site_id, date, total, observed_total, dir_a, dir_b, repair_status FROM repaired"""

MONTHLY_PROFILE = _CHAIN + """
SELECT site_id, month, year, monthname(make_date(2000, month, 1)) AS month_name,
       CAST(sum(total) AS BIGINT) AS total_crossings, avg(total) AS total_crossings_mean
FROM repaired_cal GROUP BY site_id, month, year"""

WEEKDAY_PROFILE = _CHAIN + """
SELECT site_id, weekday, year, any_value(day_name) AS day_name,
       avg(total) AS total_crossings_mean, stddev_samp(total) AS total_crossings_std
FROM repaired_cal GROUP BY site_id, weekday, year"""

ROLLING_YEARLY_SUM = _CHAIN + """
SELECT site_id, date, total,
       CASE WHEN count(*) OVER w = 365 THEN CAST(sum(total) OVER w AS BIGINT) END AS rolling_total,
       year, month, day, weekday, day_name
FROM repaired_cal
WINDOW w AS (PARTITION BY site_id ORDER BY date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW)"""

OUTAGE_DAYS = _CHAIN + """
SELECT site_id, date, year, weekday, dayofyear FROM targets"""

PRIOR_YEAR_DONORS = _CHAIN + """
SELECT dp.site_id, dp.target_date, dp.donor_date, CAST(year(dp.donor_date) AS INT) AS donor_year,
       CAST(abs(dayofyear(dp.donor_date) - dayofyear(dp.target_date)) AS INT) AS distance,
       d.total AS donor_total
FROM donor_pairs dp JOIN daily_cal d ON d.site_id = dp.site_id AND d.date = dp.donor_date"""
