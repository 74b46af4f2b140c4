WITH {{first_arguments}},
texts AS (
    SELECT
        *,
        list_filter(
            arguments ->> ['report_start_date', 'start_date', 'startDate', 'settlement_start_date'],
            lambda text: text <> ''
        )[1] AS start_text,
        list_filter(
            arguments ->> ['report_end_date', 'end_date', 'endDate', 'settlement_end_date'],
            lambda text: text <> ''
        )[1] AS end_text,
        regexp_extract_all(arguments ->> 'report_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS in_range
    FROM requests
),
days AS (
    SELECT
        *,
        list_transform(
            CASE
                WHEN start_text IS NOT NULL THEN [start_text, end_text]
                ELSE list_filter(in_range, lambda text: try_cast(text AS DATE) IS NOT NULL)
            END,
            lambda text: try_cast(regexp_extract(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
        ) AS found
    FROM texts
)
SELECT
    request_id,
    found[1] AS start_date,
    CASE WHEN start_date IS NOT NULL THEN coalesce(found[2], start_date) END AS end_date,
    CASE
        WHEN start_date IS NULL THEN 'unknown_period'
        WHEN last_day(start_date) = last_day(end_date) THEN strftime(start_date, '%Y年%-m月')
        ELSE strftime(start_date, '%Y年%-m月-') || strftime(end_date, '%Y年%-m月')
    END AS period_label,
    coalesce(
        arguments ->> 'report_date',
        (arguments ->> 'start_date') || ' - ' || (arguments ->> 'end_date')
    ) AS date_key
FROM days
